"""DuckDB expression builders shared by the SQL equivalents of the jobs."""


def clean_text(text: str) -> str:
    """Strip surrounding double quotes and replace each escaped newline with a space."""
    return rf"""replace(trim({text}, '"'), '\n', ' ')"""


def as_json(value: str) -> str:
    """Serialize a value as a JSON string."""
    return f"to_json({value})::VARCHAR"


def iso_time(timestamp: str) -> str:
    """Format a timestamp as ISO 8601, trimming trailing zeros from the fractional seconds."""
    return (
        rf"regexp_replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '\.?0*$', '')"
    )


def json_object(**fields: str) -> str:
    """Build a JSON object from already serialized field values, omitting nulls."""
    members = ", ".join(f"""'"{name}":' || {value}""" for name, value in fields.items())
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def json_array(element: str, order_by: str) -> str:
    """Aggregate a group's serialized JSON values into an ordered JSON array."""
    return f"'[' || string_agg({element}, ',' ORDER BY {order_by}) || ']'"


def is_json(text: str) -> str:
    """Check for strictly valid JSON. DuckDB's own check allows trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[]}}]|nan|inf')"
    return f"(json_valid({text}) AND NOT {is_nonstandard})"


def single_line(text: str) -> str:
    """Replace each carriage return and line feed with a space."""
    return f"translate({text}, chr(13) || chr(10), '  ')"


def framed(index: str, doc_id: str | None = None) -> str:
    """Build the bulk create action and source lines. Without `doc_id`, `jsn` is kept verbatim."""
    id_field = (
        f""" || ', "_id": ' || {as_json(f"{doc_id}::VARCHAR")}""" if doc_id else ""
    )
    action = (
        f"""'{{ "create": {{ "_index": ' || {as_json(index)}{id_field} || ' }} }}'"""
    )
    return (
        f"({action} || chr(10) || {single_line('jsn') if doc_id else 'jsn'} || chr(10))"
    )
