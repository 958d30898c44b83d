"""Assign globally ordered row numbers without shuffling to a single partition.

Rows are range-partitioned, sorted and staged. A row's number comes from its offset within its
partition plus the total of all preceding partitions, which is one value per shuffle partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.functions.columns import ColumnOrName
from docforge.operators.balance import with_shuffle_hint
from docforge.operators.joins import lookup
from docforge.storage import stage

_RANGE, _PLACE = "_range", "_place"
# monotonically_increasing_id stores the row offset within a partition in its low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1
# Each Spark bitmap holds 32,768 ids in 4 KB, so this caps the broadcast at 16 MB.
MAX_BROADCAST_BITMAPS = 4096


def _stage_sorted_ranges(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and stage `df` with partition ids and row offsets, fixing Spark's sampled range bounds."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return stage(
        sorted_df.withColumns({_RANGE: F.spark_partition_id(), _PLACE: row_offset})
    )


def _range_offset(staged_df: DataFrame, amount: Column) -> Column:
    totals = dict(staged_df.groupBy(_RANGE).agg(F.sum(amount)).collect())
    preceding_totals = (
        totals.get(range_id) or 0 for range_id in range(max(totals, default=0))
    )
    # One string literal is much cheaper to pass to Spark than thousands of numeric literals.
    offsets = ",".join(map(str, accumulate(preceding_totals, initial=0)))
    return F.split(F.lit(offsets), ",").cast("array<bigint>")[F.col(_RANGE)]


def assign_sequence(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "seq"
) -> DataFrame:
    """Add consecutive ids starting at 1, ordered by `order_by`. Deterministic if there are no ties.

    All columns are shuffled and staged, so for a wide table, number the keys and join them back.
    """
    staged_df = _stage_sorted_ranges(df, order_by)
    row_number = _range_offset(staged_df, F.lit(1)) + F.col(_PLACE) + 1
    return staged_df.withColumn(name, row_number).drop(_RANGE, _PLACE)


def assign_group_sequence(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], name: str = "seq"
) -> DataFrame:
    """Add consecutive ids starting at 1 per non-null `group_col`. Large groups span many tasks."""
    numbered = assign_sequence(df, [group_col, *order_by], name)
    group_starts = numbered.groupBy(group_col).agg(F.min(name).alias("_start"))
    group_seq = F.col(name) - F.col("_start") + 1
    return (
        lookup(numbered, group_starts, group_col)
        .withColumn(name, group_seq)
        .drop("_start")
    )


def running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of the integer `amount`, including the current row."""
    staged_df = _stage_sorted_ranges(df, order_by)
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(_PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = _range_offset(staged_df, amount) + F.sum(amount).over(window)
    return staged_df.withColumn(name, total).drop(_RANGE, _PLACE)


def filter_by_sequence_ids(df: DataFrame, seq_col: str, ids_df: DataFrame) -> DataFrame:
    """Return rows whose sequence id `seq_col` appears in the single-column DataFrame `ids_df`.

    Bitmap encoding allows broadcasting about 100 million ids. `df` is only shuffled above that.
    """
    bucket = F.bitmap_bucket_number(seq_col).alias("_bucket")
    bit_pos = F.bitmap_bit_position(seq_col)
    grouped = ids_df.toDF(seq_col).dropna().groupBy(bucket)
    bitmaps = stage(grouped.agg(F.bitmap_construct_agg(bit_pos).alias("_bits")))
    hinted_bitmaps = (
        F.broadcast(bitmaps)
        if bitmaps.count() <= MAX_BROADCAST_BITMAPS
        else with_shuffle_hint(bitmaps)
    )
    byte = F.substring("_bits", F.shiftright(bit_pos, 3).cast("int") + 1, 1)
    is_bit_set = (
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit_pos % 8).cast("int"))
        == 1
    )
    return (
        df.select("*", bucket)
        .join(hinted_bitmaps, "_bucket")
        .where(is_bit_set)
        .select(*df.columns)
    )


def id_gaps(df: DataFrame, key: str = "id") -> DataFrame:
    """Return the ranges of missing integers between the minimum and maximum of a unique key.

    Each id emits +1 at `id` and -1 at `id + 1`. Consecutive ids cancel out, mostly before the
    shuffle, leaving only the gap boundaries to sort and pair.
    """
    value = F.col(key).cast("bigint")
    deltas = F.array(
        F.struct(value.alias("edge"), F.lit(1).alias("step")),
        F.struct(F.try_add(value, F.lit(1)).alias("edge"), F.lit(-1).alias("step")),
    )
    edges = df.select(F.inline(deltas)).groupBy("edge").agg(F.sum("step").alias("step"))
    edges = edges.where(F.col("edge").isNotNull() & (F.col("step") != 0)).select("edge")
    gaps = (
        assign_sequence(edges, ["edge"])
        .groupBy(F.expr("seq div 2"))
        .agg(F.min("edge").alias("first_missing"), F.max("edge").alias("next_present"))
        .where(F.col("first_missing") < F.col("next_present"))
    )
    return gaps.select(
        "first_missing",
        (F.col("next_present") - 1).alias("last_missing"),
        F.try_subtract("next_present", "first_missing").alias("n_missing"),
    )
