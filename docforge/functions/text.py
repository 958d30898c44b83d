"""Column expressions for cleaning, hashing and measuring text and for formatting timestamps."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from docforge.functions.columns import ColumnOrName, as_column

# Artifacts of an upstream CSV import: surrounding quotes, and newlines escaped as a literal
# backslash followed by n.
WRAPPING_QUOTE = '"'
ESCAPED_NEWLINE = "\\n"


def replace_if_present(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply `replacements` in order. Most texts need none, so a cheaper match check runs first."""
    text = replaced = as_column(text)
    for old, new in replacements.items():
        replaced = F.replace(replaced, F.lit(old), F.lit(new))
    has_match = reduce(or_, (text.contains(old) for old in replacements))
    return F.when(has_match, replaced).otherwise(text)


def clean_text(text: ColumnOrName) -> Column:
    """Strip all leading and trailing double quotes, then replace escaped newlines with spaces.

    Actual line breaks, spaces, inner quotes and nulls are preserved.
    """
    text = as_column(text)
    cleaned = F.replace(
        F.btrim(text, F.lit(WRAPPING_QUOTE)), F.lit(ESCAPED_NEWLINE), F.lit(" ")
    )
    has_outer_quote = text.startswith(WRAPPING_QUOTE) | text.endswith(WRAPPING_QUOTE)
    return F.when(has_outer_quote | text.contains(ESCAPED_NEWLINE), cleaned).otherwise(
        text
    )


def single_line(text: ColumnOrName) -> Column:
    """Replace each carriage return and line feed character with a space."""
    return replace_if_present(text, {"\r": " ", "\n": " "})


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of a long text in comparisons."""
    return F.unhex(F.sha2(text, 256))


def byte_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-8 bytes as a bigint."""
    return F.octet_length(text).cast("bigint")


def iso_time(time: ColumnOrName, zoned: bool = False) -> Column:
    """Format a timestamp as ISO 8601 with microsecond precision, e.g. 2024-03-02T03:04:05.12.

    Trailing zeros in fractional seconds are omitted. `zoned` appends the session time zone offset.
    Uses a cast because `date_format` would shift timestamps without time zone in a DST gap.
    """
    local = F.replace(as_column(time).cast("string"), F.lit(" "), F.lit("T"))
    return F.concat(local, F.date_format(time, "xxx")) if zoned else local
