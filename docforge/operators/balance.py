"""Size estimation, broadcast checks and hot-key salting to mitigate data skew."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from docforge.functions.columns import quote_identifier

KEY_SAMPLE_FRACTION = 0.01
# Salt buckets hash to arbitrary partitions, so keep them well below the size of a partition.
_SPLITS_PER_PARTITION = 8
# In memory, each row and each value takes one word; variable-length values take more.
_WORD_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _size_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that computes the in-memory size of the SQL expression `expr`."""
    if isinstance(data_type, StructType):
        terms = [
            _size_bytes_sql(f"{expr}.{quote_identifier(f.name)}", f.dataType)
            for f in data_type
        ]
    elif isinstance(data_type, ArrayType):
        item_size = _size_bytes_sql("item", data_type.elementType)
        terms = [f"aggregate({expr}, 0L, (total, item) -> total + {item_size})"]
    elif isinstance(data_type, (StringType, BinaryType, MapType, VariantType)):
        terms = [f"octet_length(cast({expr} AS string))"]
    else:
        terms = []
    return " + ".join([f"{_WORD_BYTES}L", *(f"coalesce({term}, 0)" for term in terms)])


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of `df` by scanning it."""
    size_exprs = (
        _size_bytes_sql(quote_identifier(field.name), field.dataType)
        for field in df.schema
    )
    return (
        df.selectExpr(f"sum({' + '.join([str(_WORD_BYTES), *size_exprs])})").first()[0]
        or 0
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast `df`, as it may for a highly compressed file."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` truly is within `spark.sql.autoBroadcastJoinThreshold`.

    Only what looks small is measured, so the check never reads much.
    """
    return estimate_fits_broadcast(df) and measure_size_bytes(
        df.coalesce(1)
    ) <= _get_broadcast_threshold(df)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a merge join hint if Spark would otherwise broadcast `df` based on its size estimate."""
    return df.hint("merge") if estimate_fits_broadcast(df) else df


def broadcast_or_shuffle(df: DataFrame) -> DataFrame:
    """Mark `df` for a broadcast join if it fits, or for a shuffle join otherwise."""
    return F.broadcast(df) if fits_broadcast(df) else with_shuffle_hint(df)


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Partitions by `unique_key`, if given, so that a later join on it needs no shuffle. An input
    that can already use more than half of the cores is returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_splits = estimate_size_bytes(df) // spark._jconf.filesMaxPartitionBytes()
    if n_splits < cores / 2 and len(df.inputFiles()) <= cores / 2:
        return df.repartition(cores, *unique_key)
    return df


def find_hot_keys(df: DataFrame, key: str, partitions: int) -> dict[int, list]:
    """Return the keys that would skew a shuffle, grouped by the number of salt buckets they need.

    A key is hot if it has more than half the rows of an average partition, so there are fewer
    than `2 * partitions` hot keys regardless of data size. Detection uses a sample, which can
    only affect balance, never results.
    """
    counts = (
        df.select(key).dropna().sample(KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    total = counts.agg(F.sum("count")).scalar()
    skew_ratios = counts.select(
        key, (F.col("count") * (2 * partitions) / total).alias("shares")
    )
    keys_by_bucket_count = defaultdict(list)
    for value, skew_ratio in skew_ratios.where(F.col("shares") > 1).collect():
        keys_by_bucket_count[
            _SPLITS_PER_PARTITION * 2 ** int(skew_ratio).bit_length()
        ].append(value)
    return dict(keys_by_bucket_count)


def salt_bucket_count(value: Column, keys_from: DataFrame, key: str) -> Column:
    """Return the number of salt buckets for `value`, based on the skew of `keys_from[key]`.

    The count is 1 except for hot keys and null.
    """
    partitions = int(keys_from.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = F.when(value.isNull(), _SPLITS_PER_PARTITION * partitions)
    for bucket_count, hot_keys in find_hot_keys(keys_from, key, partitions).items():
        n_buckets = n_buckets.when(value.isin(hot_keys), bucket_count)
    return n_buckets.otherwise(1)


def row_salt(df: DataFrame, n_buckets: Column) -> Column:
    """Return a salt in `[0, n_buckets)` for each row.

    The salt hashes the row's values and its input partition id, which also spreads out large
    numbers of duplicate rows. Neither depends on row order, so task retries give the same salts.
    """
    hashable_cols = [
        quote_identifier(f.name)
        for f in df.schema
        if isinstance(f.dataType, AtomicType)
        and not isinstance(f.dataType, VariantType)
    ]
    return F.when(
        n_buckets > 1, F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), n_buckets)
    ).otherwise(0)


def all_salts(n_buckets: Column) -> Column:
    """Return all salts in `[0, n_buckets)`, for replicating a row to every salt bucket."""
    return F.sequence(F.lit(0), n_buckets - 1)
