"""Naive pure-Python reference implementations for results that cannot be expressed in SQL."""

import re
from decimal import ROUND_HALF_UP, Decimal

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
SIMPLE_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)


def walk(value, path="$"):
    """Recursively yield (path, value) for every descendant of a parsed JSON value."""
    if isinstance(value, dict):
        children = [(f"{path}.{key}", child) for key, child in value.items()]
    else:
        children = (
            [(f"{path}[]", child) for child in value] if isinstance(value, list) else []
        )
    for child_path, child in children:
        yield child_path, child
        yield from walk(child, child_path)


def json_type(value):
    """Return the JSON type name of a parsed value."""
    return JSON_TYPES.get(type(value), "number")


def without_null_fields(value):
    """Return a parsed JSON value with null object fields removed recursively."""
    if isinstance(value, dict):
        return {
            key: without_null_fields(v) for key, v in value.items() if v is not None
        }
    return [without_null_fields(v) for v in value] if isinstance(value, list) else value


def count_null_fields(value):
    """Count the null object fields in a parsed JSON value, at any depth."""
    objects = [node for _, node in walk([value]) if isinstance(node, dict)]
    return sum(field is None for obj in objects for field in obj.values())


def _parse_position(tokens, max_dimensions):
    coordinates = []
    while tokens[0] not in ",)":
        coordinates.append(
            float(Decimal(tokens.pop(0)).quantize(Decimal("1e-9"), ROUND_HALF_UP))
        )
    if not 2 <= len(coordinates) <= 4:
        raise ValueError(coordinates)
    return coordinates[:max_dimensions]


def _parse_list(tokens, parse_element):
    opening_token = tokens.pop(0)
    if opening_token == "EMPTY":
        return []
    elements = [parse_element()]
    while (delimiter := tokens.pop(0)) == ",":
        elements.append(parse_element())
    if opening_token + delimiter != "()":
        raise ValueError(delimiter)
    return elements


def _parse_simple_geometry(tokens):
    geometry_type = {name.upper(): name for name in SIMPLE_TYPES}[tokens.pop(0)]
    dimension_tag = tokens.pop(0) if tokens[0] in ("Z", "M", "ZM") else ""

    def parse_point():
        if tokens[0] == "(" and geometry_type == "MultiPoint":
            (point,) = _parse_list(tokens, parse_point)
            return point
        return _parse_position(tokens, 2 if dimension_tag == "M" else 3)

    def parse_nested(depth):
        return (
            _parse_list(tokens, lambda: parse_nested(depth - 1))
            if depth
            else parse_point()
        )

    coordinates = parse_nested(
        {"Polygon": 2, "MultiLineString": 2, "MultiPolygon": 3}.get(geometry_type, 1)
    )
    if geometry_type == "Point" and coordinates:
        (coordinates,) = coordinates
    return {"type": geometry_type, "coordinates": coordinates}


def parse_wkt(wkt):
    """Parse WKT into a GeoJSON dict by recursive descent, or return None if it is unconvertible."""
    tokens = re.findall(r"[(),]|[^\s(),]+", wkt.upper())
    try:
        if tokens[0] == "GEOMETRYCOLLECTION":
            tokens.pop(0)
            members = _parse_list(tokens, lambda: _parse_simple_geometry(tokens))
            geometry = {"type": "GeometryCollection", "geometries": members}
        else:
            geometry = _parse_simple_geometry(tokens)
    except (LookupError, ValueError, ArithmeticError):
        return None
    return None if tokens else geometry


def validate_geometry(geometry):
    """Return a GeoJSON geometry's position count and its validation status for indexing."""
    if geometry is None:
        return None, "unconvertible"
    arrays = [value for _, value in walk(geometry) if isinstance(value, list) and value]
    positions = [value for value in arrays if isinstance(value[0], float)]
    rings = []
    for member in geometry.get("geometries", [geometry]):
        if member["type"] == "Polygon":
            rings += member["coordinates"]
        elif member["type"] == "MultiPolygon":
            rings += [ring for polygon in member["coordinates"] for ring in polygon]
    if not positions:
        return 0, "empty"
    if any(abs(position[0]) > 180 or abs(position[1]) > 90 for position in positions):
        return len(positions), "out_of_range"
    if any(len(ring) < 4 or ring[0] != ring[-1] for ring in rings):
        return len(positions), "bad_ring"
    return len(positions), "ok"
