"""Helpers for writing column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def is_true(flag: ColumnOrName) -> Column:
    """Return a boolean column with nulls replaced by false."""
    return F.coalesce(as_column(flag), F.lit(False))


def zero_if_null(count: ColumnOrName) -> Column:
    """Return a count as a bigint with nulls replaced by 0."""
    return F.coalesce(as_column(count), F.lit(0)).cast("bigint")


def bisect_right(value: ColumnOrName, bounds: Sequence[int] | Sequence[str]) -> Column:
    """Count the ascending `bounds` that are <= `value` using binary search. Return 0 for null."""
    element_type = (
        "string" if any(isinstance(bound, str) for bound in bounds) else "bigint"
    )
    # One string literal is much cheaper to pass to Spark than thousands of numeric literals.
    bounds_array = F.from_json(
        F.lit(json.dumps(list(bounds))), f"array<{element_type}>"
    )
    steps = [2**power for power in reversed(range(len(bounds).bit_length() + 1))]

    def advance(count: Column, step: Column) -> Column:
        can_advance = F.get(bounds_array, count + step - 1) <= as_column(value)
        return F.when(can_advance, count + step).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
