"""Apply change data capture (CDC) logs and diff the resulting documents.

Each change has a `change_id` that increases over time, an `op` (`delete`, or anything else for an
upsert), and the full new row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions.text import digest
from docforge.operators.balance import fits_broadcast
from docforge.operators.layout import PART, RangeLayout, partition_columns
from docforge.operators.sets import union_with_label


def is_delete() -> Column:
    """Return whether a change log row is a delete."""
    return F.col("op").eqNullSafe("delete")


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_col: str = "change_id"
) -> DataFrame:
    """Return the row with the highest `version_col` per key, for batch or streaming input.

    Partial aggregation within each task prevents skew from frequently updated keys.
    """
    value_struct = F.struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(F.max_by(value_struct, version_col).alias("_latest"))
    return latest.select(*key, "_latest.*").select(*df.columns)


def apply_changes(
    table: DataFrame,
    latest: DataFrame,
    key: str = "id",
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Apply the upserts and deletes in `latest`, which has one change per key, to `table`.

    If the changed keys are too large to broadcast, the shuffle partitions the result by `layout`.
    """
    keys = latest.select(key)
    upserts = latest.where(~is_delete()).select(*table.columns)
    if not layout or fits_broadcast(keys):
        return table.join(keys, key, "left_anti").unionByName(upserts)
    combined_df = layout.place(
        union_with_label({"table": table, "log": upserts}, "_origin"), key
    )
    changed_keys = layout.place(keys.withColumn("_changed", F.lit(True)), key)
    flagged_df = combined_df.join(changed_keys.hint("merge"), [PART, key], "left")
    is_current = (F.col("_origin") == "log") | F.col("_changed").isNull()
    return flagged_df.where(is_current).select(PART, *table.columns)


def with_digest(docs: DataFrame) -> DataFrame:
    """Add a `digest` of `jsn` so that stored documents can be compared without reading them."""
    return docs.withColumn("digest", digest("jsn"))


def diff_documents(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    keys_df: DataFrame,
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Return the bulk actions that turn `old_df` into `new_df` for the keys in `keys_df`.

    Both tables come from `with_digest`. `action` is `create`, `index` (replace) or `delete`. The
    other columns come from `new_df`, which is not shuffled if already partitioned by `layout`.
    """
    old_digests = old_df.select(key, F.col("digest").alias("old_digest"))
    if layout:
        keys_df, old_digests, new_df = (
            layout.place(df, key) for df in (keys_df, old_digests, new_df)
        )
    join_keys = [*partition_columns(new_df), key]
    joined_df = keys_df.join(old_digests, join_keys, "left").join(
        new_df, join_keys, "left"
    )
    action = (
        F.when(F.col("old_digest").isNull(), "create")
        .when(F.col("digest").isNull(), "delete")
        .otherwise("index")
    )
    changed_df = joined_df.where(~F.col("digest").eqNullSafe(F.col("old_digest")))
    return changed_df.select(
        key, action.alias("action"), *new_df.drop(*join_keys).columns
    )
