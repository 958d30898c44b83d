"""Convert well-known text (WKT) to GeoJSON and validate the result.

WKT and GeoJSON nest coordinates the same way, so the conversion validates the WKT structure and
then rewrites its delimiters. It does not reproject, reorder, close rings or check ranges.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docforge.functions.columns import ColumnOrName, as_column, let

DECIMALS = 9
SIMPLE_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)

_NUMBER = r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:E[-+]?\d++)?"
_NORMALIZED_NUMBER = rf"(?!-0[ )])-?(?:0|[1-9]\d*+)(?:\.\d{{0,{DECIMALS - 1}}}[1-9])?"
_NORMALIZED_POINT = rf"\APOINT\(({_NORMALIZED_NUMBER}) ({_NORMALIZED_NUMBER})\)\z"
_NUMBER_BOUNDARY = r"(?<=[\[,])(?=[-+.\d])|(?<=[.\d])(?=[,\]])"
_KEYWORD = "|".join(name.upper() for name in SIMPLE_TYPES)
_HEADER = rf"\A({_KEYWORD})(?: ?(?:ZM|Z|M))? ?"
_MEASURED = r"\A[A-Z ]+M\("
_FOUR_NUMBERS = r"\((?:[^ ,()]++ ){3}"
_COLLECTION = r"\AGEOMETRYCOLLECTION(?: ?(?:ZM|Z|M))?(?: EMPTY|\((.+)\))\z"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _build_shape_pattern() -> str:
    """Build a regex matching any valid simple geometry whose numbers are replaced by `n`."""

    def list_of(item: str) -> str:
        return rf"\((?:{item})(?:,(?:{item}))*+\)"

    shapes = []
    for marker, position in (
        ("", "n n"),
        ("(?: ?[ZM])?", "n n n"),
        ("(?: ?ZM)?", "n n n n"),
    ):
        point = rf"\({position}\)"
        line = list_of(position)
        polygon = list_of(line)
        bodies = {
            "POINT": point,
            "LINESTRING": line,
            "POLYGON": polygon,
            "MULTIPOINT": list_of(f"{position}|{point}|EMPTY"),
            "MULTILINESTRING": list_of(f"{line}|EMPTY"),
            "MULTIPOLYGON": list_of(f"{polygon}|EMPTY"),
        }
        shapes += [
            f"{keyword}{marker}(?: EMPTY|{body})" for keyword, body in bodies.items()
        ]
    return rf"\A(?:{'|'.join(shapes)})\z"


_SHAPE = _build_shape_pattern()


def _normalize_wkt(wkt: Column) -> Column:
    """Uppercase keywords, collapse whitespace and remove spaces around delimiters."""
    upper = F.translate(wkt, _ASCII_LOWER, _ASCII_LOWER.upper())
    return F.regexp_replace(
        F.trim(F.regexp_replace(upper, r"\s+", " ")), r" ?([(),]) ?", "$1"
    )


def _simple_geometry_to_geojson(text: Column, in_measured_collection: Column) -> Column:
    """Convert normalized simple-type WKT to GeoJSON with numbers as is, or null if malformed."""
    type_names = F.create_map(
        *(F.lit(s) for name in SIMPLE_TYPES for s in (name.upper(), name))
    )
    has_measure = text.rlike(f"{_MEASURED}|{_FOUR_NUMBERS}") | in_measured_collection
    without_measure = F.when(
        has_measure, F.regexp_replace(text, r"([\d.] [^ ,()]+) [^ ,()]+(?=[,)])", "$1")
    ).otherwise(text)
    body = F.regexp_replace(without_measure, _HEADER, "")

    # A point's parentheses become its position's brackets; other positions need brackets added.
    position = F.when(
        text.contains("POINT"), r"(?<=[(,])\(([^()]++)\)|([-+.\d][^(),]*+)"
    )
    bracketed = F.when(text.startswith("POINT"), body).otherwise(
        F.regexp_replace(
            body, position.otherwise(r"()([-+.\d][^(),]*+)"), F.lit("[$1$2]")
        )
    )
    coordinates = F.replace(
        F.translate(bracketed, "() ", "[],"), F.lit("EMPTY"), F.lit("[]")
    )
    geojson = F.concat(
        F.lit('{"type":"'),
        type_names[F.regexp_extract(text, _HEADER, 1)],
        F.lit('","coordinates":'),
        coordinates,
        F.lit("}"),
    )
    return F.when(F.regexp_replace(text, _NUMBER, "n").rlike(_SHAPE), geojson)


def _geometry_to_geojson(text: Column) -> Column:
    """Convert normalized WKT of a simple type or flat collection to GeoJSON with numbers as is."""
    is_collection = text.rlike(_COLLECTION)
    members = (
        F.when(~is_collection, F.array(text))
        .when(text.endswith("EMPTY"), F.array())
        .otherwise(F.split(F.regexp_extract(text, _COLLECTION, 1), f",(?={_KEYWORD})"))
    )

    def combine(converted: Column) -> Column:
        collection = F.concat(
            F.lit('{"type":"GeometryCollection","geometries":['),
            F.array_join(converted, ","),
            F.lit("]}"),
        )
        all_valid = F.forall(converted, lambda member: member.isNotNull())
        return F.when(~is_collection, converted[0]).when(all_valid, collection)

    has_measure = text.rlike(_MEASURED)
    return let(
        F.transform(
            members, lambda member: _simple_geometry_to_geojson(member, has_measure)
        ),
        combine,
    )


def _normalize_number(token: Column) -> Column:
    """Round to nine decimals (half away from zero), with no exponent or trailing zeros."""
    decimal_text = token.try_cast(f"decimal(38,{DECIMALS})").try_cast("string")
    overflow_fallback = F.format_string(
        f"%.{DECIMALS}f", token.try_cast("double") + 0.0
    )
    return F.regexp_replace(F.coalesce(decimal_text, overflow_fallback), r"\.?0+\z", "")


def _normalize_coordinates(geojson: Column) -> Column:
    # Splitting on number boundaries puts the numbers at odd indices.
    tokens = F.transform(
        F.split(geojson, _NUMBER_BOUNDARY),
        lambda token, index: F.when(index % 2 == 1, _normalize_number(token)).otherwise(
            token
        ),
    )
    return let(
        F.array_join(tokens, ""), lambda text: F.when(~text.contains("Infinity"), text)
    )


def wkt_to_geojson(wkt: ColumnOrName) -> Column:
    """Convert WKT points, lines, polygons, multi types and flat collections to compact GeoJSON.

    Z is kept and M is dropped. Returns null for null or malformed input, curves and nested
    collections. Plain points, by far the most common input, use a single-replacement fast path.
    """
    wkt = as_column(wkt)
    plain_point = F.regexp_replace(
        wkt, _NORMALIZED_POINT, '{"type":"Point","coordinates":[$1,$2]}'
    )
    general_case = _normalize_coordinates(
        let(_normalize_wkt(wkt), _geometry_to_geojson)
    )
    return F.when(wkt.rlike(_NORMALIZED_POINT), plain_point).when(
        wkt.isNotNull(), general_case
    )


def is_binary_geometry(location: ColumnOrName) -> Column:
    """Check for hex-encoded well-known binary (WKB), the default format in database dumps."""
    return as_column(location).rlike(r"\A *+0[01](?:\p{XDigit}{2}){8,}+ *+\z")


def geometry_type(geojson: ColumnOrName) -> Column:
    """Extract the top-level geometry type from `wkt_to_geojson` output."""
    return F.regexp_extract(geojson, r'\A\{"type":"(\w+)"', 1)


def extract_positions(geojson: ColumnOrName) -> Column:
    """Extract all positions from `wkt_to_geojson` output, each as an array of doubles."""
    position_texts = F.regexp_extract_all(geojson, F.lit(r"\[(-?\d[^\]]*+)\]"))
    return F.transform(
        position_texts, lambda text: F.split(text, ",").cast("array<double>")
    )


def is_out_of_bounds(position: Column) -> Column:
    """Check whether a position's longitude or latitude is out of range."""
    return (F.abs(position[0]) > 180) | (F.abs(position[1]) > 90)


def has_invalid_ring(geojson: ColumnOrName) -> Column:
    """Check whether any polygon ring has fewer than four positions or is not closed."""
    polygons = F.regexp_extract_all(geojson, F.lit(r'Polygon","coordinates":([^}]*+)'))
    ring_texts = F.regexp_extract_all(
        F.array_join(polygons, ","), F.lit(r"\[\[(-?\d.*?)\]\]")
    )
    rings = F.transform(ring_texts, lambda text: F.split(text, r"\],\["))
    return F.exists(
        rings, lambda ring: (F.size(ring) < 4) | (ring[0] != F.element_at(ring, -1))
    )
