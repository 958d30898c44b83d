"""Column expressions for building, validating and compacting JSON text.

Documents are assembled from JSON fragments, so an account is serialized only once no matter how
many documents embed it, and numbers inside a fragment keep their exact digits.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from docforge.functions.columns import ColumnOrName, as_column, let
from docforge.functions.text import iso_time

_UNLIMITED = str(2**31 - 1)
_SENTINEL = "docforge_seal"
TAG = "~"

# Parser options for strict RFC 8259 JSON, with no size or depth limits.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# Possessive quantifiers prevent a regex engine stack overflow on long strings.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_CONTENT}"'
_NUMBER = r"[-\d][-+.\deE]*+"
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NULL_FIELD = rf"{_STRING}\s*+:\s*+null"
_LEADING_NULL_FIELDS = rf"(?<=\{{)(?:\s*+{_NULL_FIELD}\s*+,?)++"
_LATER_NULL_FIELD = rf",\s*+{_NULL_FIELD}"


def to_sparse_json(value: ColumnOrName) -> Column:
    """Serialize a struct or array to compact JSON, omitting null fields but not null elements."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def json_string(text: ColumnOrName) -> Column:
    """Encode text as a quoted and escaped JSON string. Nulls are preserved."""
    # `to_json` rejects plain strings, so wrap the text in an array. Slicing the brackets off as
    # bytes is much faster than trimming.
    array_bytes = F.to_json(F.array(text)).cast("binary")
    element = F.substring(array_bytes, 2, F.length(array_bytes) - 2).cast("string")
    return F.when(element != "null", element)


def json_time(timestamp: ColumnOrName) -> Column:
    """Encode a timestamp without time zone as a JSON string. Nulls are preserved."""
    return F.concat(F.lit('"'), iso_time(timestamp), F.lit('"'))


def json_float(number: ColumnOrName) -> Column:
    """Encode a float as a JSON number. NaN and infinities, invalid in JSON, become strings."""
    text = as_column(number).cast("string")
    return F.when(
        text.isin("NaN", "Infinity", "-Infinity"), json_string(text)
    ).otherwise(text)


def json_object(fields: Mapping[str, ColumnOrName]) -> Column:
    """Build a compact JSON object from `fields`, preserving order and omitting nulls.

    Each value must be serialized JSON, an integer or a boolean, and is embedded as is.
    """
    members = [
        F.concat(
            F.lit(json.dumps(name, ensure_ascii=False) + ":"),
            as_column(value).cast("string"),
        )
        for name, value in fields.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def starts_like_object(text: ColumnOrName) -> Column:
    """Check whether text starts with an opening brace, ignoring leading whitespace."""
    return as_column(text).rlike(r"\A\s*+\{")


def _is_json_object_fast(text: ColumnOrName) -> Column:
    """Validate in a single parse, accepting nearly all valid objects and no invalid JSON.

    The text is wrapped in an array and followed by a sentinel it cannot forge: its own hash. The
    sentinel is the second element only if the text is exactly one complete value.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    elements = F.from_json(
        wrapped, f"array<struct<{_SENTINEL}:bigint>>", STRICT_JSON_OPTIONS
    )
    return F.get(elements, 1)[_SENTINEL].eqNullSafe(checksum)


def _is_json_value(text: ColumnOrName) -> Column:
    """Run the full check: only one complete value parses both as a field value and in an array."""
    # The parser limits key length, so replace valid strings with empty ones first.
    skeleton = F.regexp_replace(text, rf'\G([^"]*+){_VALID_STRING}', '$1""')

    def can_parse(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"v":{prefix}'), skeleton, F.lit(f'{suffix},"reached":true}}')
        )
        return F.from_json(wrapped, "reached boolean", STRICT_JSON_OPTIONS)[
            "reached"
        ].isNotNull()

    return can_parse("", "") & can_parse("[", "]")


def is_json(text: ColumnOrName) -> Column:
    """Check whether the entire text is exactly one strictly valid JSON value. False for null.

    Spark's parsers ignore anything after the first value, so the text is embedded before a
    sentinel that the parser must reach. The value is skipped, not materialized.
    """
    return _is_json_object_fast(text) | _is_json_value(text)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the entire text is one strictly valid JSON object. False for null."""
    return starts_like_object(text) & is_json(text)


def strip_null_fields(valid_json: ColumnOrName) -> Column:
    """Minify valid JSON and remove null object fields at any depth.

    Strings are matched as whole tokens and written back, so their contents are unchanged. Numbers
    are never parsed, so no precision is lost.
    """
    pattern = rf"{_LEADING_NULL_FIELDS}|{_LATER_NULL_FIELD}|({_STRING})|\s++"
    return F.regexp_replace(valid_json, pattern, "$1")


def count_null_fields(valid_json: ColumnOrName) -> Column:
    """Count the null object fields in valid JSON, at any depth."""
    without_strings = F.regexp_replace(valid_json, _STRING, "")
    return F.regexp_count(without_strings, F.lit(r":\s*+null")).cast("bigint")


def json_skeleton(valid_json: ColumnOrName) -> Column:
    """Minify valid JSON, replacing string values with empty strings and numbers with 0."""
    strings_emptied = F.regexp_replace(
        valid_json, rf'({_STRING})\s*+(:)|("){_STRING_CONTENT}(")|\s++', "$1$2$3$4"
    )
    return F.regexp_replace(
        strings_emptied, rf'\G((?:{_STRING}|[^"\d-]++)*+){_NUMBER}', r"$1\0"
    )


def tag_scalars(valid_json: ColumnOrName) -> Column:
    """Tag the scalars in valid JSON so `from_json` can read them losslessly as strings.

    Without tags, `from_json` cannot distinguish the string "1" from the number 1, and it rounds
    floats. All strings, including keys, are prefixed with `TAG`, and floats become strings
    prefixed with #. Unlike the variant type, this allows duplicate keys.
    """
    tagged = F.regexp_replace(valid_json, f'"({_STRING_CONTENT}")', f'"{TAG}$1')
    next_float_pattern = rf'\G((?:{_STRING}|[^"\d-]++|-?\d++(?![.eE]))*+)({_NUMBER})'
    with_quoted_floats = F.regexp_replace(tagged, next_float_pattern, '$1"#$2"')
    # Most inputs contain no floats, and checking is faster than replacing.
    may_have_float = as_column(valid_json).rlike(
        r"[.eE](?<=\d.)[-+]?\d++\s*+(?:[,\]}]|\z)"
    )
    return F.when(may_have_float, with_quoted_floats).otherwise(tagged)


def parse_tagged_string(value: Column) -> Column:
    """Strip the tag from a value parsed from `tag_scalars` output; null if not a JSON string."""
    return F.when(value.startswith(TAG), F.substr(value, F.lit(2)))


def untag_json(value: Column) -> Column:
    """Convert a value parsed from `tag_scalars` output back to plain JSON text."""
    restored = F.regexp_replace(
        value, rf'\A#|"#([^"]*+)"|("){TAG}({_STRING_CONTENT}")', "$1$2$3"
    )
    return F.coalesce(json_string(parse_tagged_string(value)), restored)


def parse_tagged_fields(value: Column, **types: str) -> Column:
    """Parse an object from `tag_scalars` output into a struct of the given fields and DDL types."""

    def build_schema(tag: str) -> str:
        return f"struct<{', '.join(f'`{tag}{name}`: {ddl}' for name, ddl in types.items())}>"

    return F.from_json(
        F.when(starts_like_object(value), value), build_schema(TAG), STRICT_JSON_OPTIONS
    ).cast(build_schema(""))


def parse_single_key_object(value: Column, *fields: str) -> Column:
    """Parse a single-key object from `tag_scalars` output into a struct of `key` and `value`.

    The nested value must also be an object and is returned as a struct of `fields`. Any other
    input returns null. If the key is duplicated, the last occurrence is used.
    """

    def extract_single_entry(entries: Column) -> Column:
        last = F.try_element_at(entries, F.lit(-1))
        untagged = F.struct(*(last["value"][TAG + name].alias(name) for name in fields))
        is_valid = (F.size(F.array_distinct(entries["key"])) == 1) & last[
            "value"
        ].isNotNull()
        return F.when(
            is_valid,
            F.struct(
                parse_tagged_string(last["key"]).alias("key"), untagged.alias("value")
            ),
        )

    fields_ddl = ", ".join(f"`{TAG}{name}`: string" for name in fields)
    return let(
        F.map_entries(
            F.from_json(
                value, f"map<string, struct<{fields_ddl}>>", STRICT_JSON_OPTIONS
            )
        ),
        extract_single_entry,
    )
