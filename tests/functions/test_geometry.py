import json

from docforge.functions.geometry import wkt_to_geojson
from tests import brute_force
from tests.support import evaluate_expression, read_table_rows

CONVERSION_CASES = {
    "POINT(-17.5 48)": ("Point", "[-17.5,48]"),
    " point\t( 1.50   -0.0 ) ": ("Point", "[1.5,0]"),
    "POINT(-0 100)": ("Point", "[0,100]"),
    "POINT(+.5 007.)": ("Point", "[0.5,7]"),
    "POINT(1.5e-7 1E3)": ("Point", "[0.00000015,1000]"),
    "POINT(0.0000000005 -0.0000000005)": ("Point", "[0.000000001,-0.000000001]"),
    "POINT(-0.0000000004 0.9999999996)": ("Point", "[0,1]"),
    "POINT(1e30 -1e-400)": ("Point", f"[1{'0' * 30},0]"),
    "POINT Z (1 2 3)": ("Point", "[1,2,3]"),
    "POINT(1 2 3)": ("Point", "[1,2,3]"),
    "POINT M (1 2 9)": ("Point", "[1,2]"),
    "POINT ZM (1 2 3 9)": ("Point", "[1,2,3]"),
    "POINT(1 2 3 9)": ("Point", "[1,2,3]"),
    "POINT EMPTY": ("Point", "[]"),
    "POLYGON Z EMPTY": ("Polygon", "[]"),
    "LINESTRING(0 0,1 1.5)": ("LineString", "[[0,0],[1,1.5]]"),
    "LINESTRING M (0 0 7, 1 1 8)": ("LineString", "[[0,0],[1,1]]"),
    "POLYGON((0 0,4 0),(1 1))": ("Polygon", "[[[0,0],[4,0]],[[1,1]]]"),
    "MULTIPOINT(0 0,1 1)": ("MultiPoint", "[[0,0],[1,1]]"),
    "MULTIPOINT((0 0),(1 1))": ("MultiPoint", "[[0,0],[1,1]]"),
    "MULTIPOINT(0 0)": ("MultiPoint", "[[0,0]]"),
    "MULTILINESTRING((0 0,1 1),EMPTY)": ("MultiLineString", "[[[0,0],[1,1]],[]]"),
    "MULTIPOLYGON(((0 0,1 1)),((2 2)))": (
        "MultiPolygon",
        "[[[[0,0],[1,1]]],[[[2,2]]]]",
    ),
}
# Synthetic locations that are deliberately malformed or unsupported.
UNCONVERTIBLE = [
    None,
    "",
    "POINT",
    "POINT()",
    "POINT(1)",
    "POINT(1 2",
    "POINT(1,2)",
    "POINT(1 2) x",
    "POINT(1 2,3 4)",
    "POINT(1.2.3 4)",
    "POINT(n n)",
    "POINT(NaN 1)",
    "POINT(1e999 1)",
    "POINT Z (1 2)",
    "LINESTRING(0 0,1 1,)",
    "LINESTRING(0 0,1 1 1)",
    "POLYGON(0 0,1 1)",
    "CIRCULARSTRING(0 0,1 1,2 0)",
    "GEOMETRYCOLLECTION()",
    "GEOMETRYCOLLECTION(POINT(1 2),TIN EMPTY)",
    "GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(POINT(1 2)))",
]
VALIDATION_CASES = {
    "POINT(180 -90)": (1, "ok"),
    "POINT(180.0000000004 0)": (1, "ok"),
    "POINT(0 90.000000001)": (1, "out_of_range"),
    "POINT Z (0 0 9000)": (1, "ok"),
    "LINESTRING(0 0,0 0)": (2, "ok"),
    "POLYGON((0 0,1 0,1 1,0.0 -0))": (4, "ok"),
    "POLYGON((0 0,1 0,0 0))": (3, "bad_ring"),
    "POLYGON((0 0,999 0,0 0))": (3, "out_of_range"),
    "POLYGON Z ((0 0 1,1 0 1,1 1 1,0 0 2))": (4, "bad_ring"),
    "MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((0 0,1 0,1 1,0 0),(0 0,1 0,1 1,0 1)))": (
        12,
        "bad_ring",
    ),
    "GEOMETRYCOLLECTION(POLYGON EMPTY,MULTILINESTRING((0 0,1 1)))": (2, "ok"),
    "GEOMETRYCOLLECTION(POINT EMPTY)": (0, "empty"),
    "POINT(": (None, "unconvertible"),
}


def test_converts_simple_types_to_compact_geojson(spark):
    converted = dict(
        zip(
            CONVERSION_CASES,
            evaluate_expression(spark, wkt_to_geojson, list(CONVERSION_CASES)),
        )
    )
    template = '{"type":"%s","coordinates":%s}'
    assert converted == {
        wkt: template % expected for wkt, expected in CONVERSION_CASES.items()
    }


def test_converts_geometry_collections(spark):
    texts = [
        "GEOMETRYCOLLECTION(POINT(1 2), LINESTRING EMPTY)",
        "geometrycollection empty",
    ]
    members = (
        '{"type":"Point","coordinates":[1,2]},{"type":"LineString","coordinates":[]}'
    )
    template = '{"type":"GeometryCollection","geometries":[%s]}'
    assert evaluate_expression(spark, wkt_to_geojson, texts) == [
        template % members,
        template % "",
    ]


def test_malformed_or_unsupported_wkt_returns_null(spark):
    converted = dict(
        zip(UNCONVERTIBLE, evaluate_expression(spark, wkt_to_geojson, UNCONVERTIBLE))
    )
    assert converted == dict.fromkeys(UNCONVERTIBLE)


def test_converts_long_linestring_without_truncation(spark):
    positions = [[i, i + 0.5] for i in range(50_000)]
    texts = [
        f"LINESTRING({separator.join(f'{x} {y}' for x, y in positions)})"
        for separator in (",", " , ")
    ]
    for geojson in evaluate_expression(spark, wkt_to_geojson, texts):
        assert json.loads(geojson)["coordinates"] == positions


def _parsed_locations(data_dir):
    rows_with_location = [
        row
        for row in read_table_rows(data_dir, "tweets")
        if row["location"] is not None
    ]
    return {
        row["id"]: brute_force.parse_wkt(row["location"]) for row in rows_with_location
    }
