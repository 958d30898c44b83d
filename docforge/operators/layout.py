"""Range partitioning with one key range per task, so that wide rows are shuffled only once.

A partitioned DataFrame stores its partition id in the `PART` column. Joins and aggregations whose
keys include that column need no shuffle, regardless of their other keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions.columns import bisect_right

PART, _PARTS = "_part", "_parts"
# A task can sort this many documents of 1-2 KB in memory.
ROWS_PER_PART = 2**17
_SAMPLES_PER_PARTITION = 100


@dataclass(frozen=True)
class RangeLayout:
    """Range partitions on `key`. `starts` has the ascending lower bounds of all but the first."""

    key: str
    starts: Sequence[int] | Sequence[str]

    def place(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Range-partition `df` by `key` (default: the layout's key), unless already partitioned."""
        return df if partition_columns(df) else self._gather(self._label(df, key))

    def demand(self, df: DataFrame, fk: str) -> DataFrame:
        """Return one row per non-null `fk`, with the partitions in which `df` references it."""
        references = self._label(df.where(F.col(fk).isNotNull()))
        return references.groupBy(fk).agg(F.collect_set(PART).alias(_PARTS))

    def supply(self, df: DataFrame) -> DataFrame:
        """Replicate rows joined to the output of `demand` to each partition that needs them."""
        return self._gather(df.withColumn(PART, F.explode(_PARTS)).drop(_PARTS))

    def _label(self, df: DataFrame, key: str | None = None) -> DataFrame:
        partition_id = (
            bisect_right(key or self.key, self.starts) if self.starts else F.lit(0)
        )
        # A non-nullable generator output stops Spark from inferring join filters on this column.
        return df.withColumn(
            PART, F.explode(F.array(F.coalesce(partition_id, F.lit(0))))
        )

    def _gather(self, df: DataFrame) -> DataFrame:
        # Use at least two partitions, as Spark would reshuffle a single one for every join.
        return df.repartitionById(max(len(self.starts) + 1, 2), PART)


def partition_columns(df: DataFrame) -> list[str]:
    """Return the columns to keep, and to join or group by, to preserve the partitioning of `df`."""
    return [PART] if PART in df.columns else []


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Make all uses of a range-partitioned `df` within one query read the same shuffle files."""
    # The generator blocks filter pushdown and column pruning, so the plan below it stays the same.
    return df.select(PART, F.inline(F.array(F.struct(*df.drop(PART).columns))))


def _rows_per_partition(df: DataFrame, n_rows: int) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(ROWS_PER_PART, ceil(n_rows / cores)) or 1


def batch_aligned_layout(
    df: DataFrame, key: str, seq_col: str, batch_size: int = 1
) -> RangeLayout:
    """Build even ranges that never split a batch. `seq_col` must count from 1 in `key` order."""
    n_rows = df.count()
    step = batch_size * ceil(_rows_per_partition(df, n_rows) / batch_size)
    key_by_seq = dict(
        df.where(F.col(seq_col) % step <= 1).select(seq_col, key).collect()
    )
    boundaries = (
        (key_by_seq[seq], key_by_seq[seq + 1]) for seq in range(step, n_rows, step)
    )
    return RangeLayout(
        key, [next_key for prev_key, next_key in boundaries if next_key != prev_key]
    )


def balanced_layout(df: DataFrame, key: str) -> RangeLayout:
    """Build ranges with roughly equal row counts from a sample, which only affects balance."""
    keys = df.select(key).dropna()
    partition_size = _rows_per_partition(keys, keys.count())
    step = min(partition_size, _SAMPLES_PER_PARTITION)
    sampled_keys = sorted(
        value for (value,) in keys.sample(step / partition_size, seed=0).collect()
    )
    return RangeLayout(key, sorted(set(sampled_keys[step::step])))
