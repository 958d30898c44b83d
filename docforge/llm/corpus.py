"""Shared helpers for corpus operators: building document keys and joining results to documents.

A document is identified by its `doc_id` and `text`, either of which may be null. Rows that share
only the id are distinct documents; rows that share both are duplicates.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.sampling import is_sampled

DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
# Maps a struct of row attributes to the columns to add to that row.
Unpack = Callable[[Column], Mapping[str, Column]]


def doc_key() -> Column:
    """Build `doc`, a compact document key that is never null and sorts by id, nulls first."""
    # Match the stored type exactly, so joins on the key need no cast and preserve partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(DOC_KEY_TYPE).alias("doc")


def unique_column_name(df: DataFrame, suffix: str = "work") -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    return "_" * max(map(len, df.columns)) + suffix


def with_unpacked_columns(df: DataFrame, value: Column, unpack: Unpack) -> DataFrame:
    """Evaluate `value` once per row and add the columns that `unpack` derives from it."""
    temp_col = unique_column_name(df)
    return (
        df.withColumn(temp_col, value)
        .withColumns(unpack(F.col(temp_col)))
        .drop(temp_col)
    )


def join_doc_attributes(
    docs: DataFrame, attributes: DataFrame, unpack: Unpack
) -> DataFrame:
    """Add columns derived from `attributes`, which has at most one row per `doc`; see `doc_key`.

    `unpack` receives null for unmatched documents. `attributes` grows with the corpus, so it is
    never broadcast; a shuffle hash join streams the texts without sorting them.
    """
    temp_col = unique_column_name(docs)
    packed_df = attributes.select(F.struct("*").alias(temp_col)).hint("shuffle_hash")
    joined_df = docs.join(packed_df, doc_key() == F.col(temp_col)["doc"], "left")
    return joined_df.withColumns(unpack(F.col(temp_col))).drop(temp_col)


def bounded_sample(
    df: DataFrame,
    key: Column,
    max_rows: int,
    project: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deterministically sample at most `max_rows` rows from the whole table by hashing `key`.

    `project` shrinks the sampled rows before they are collected in one task. It must keep `key`.
    """
    if max_rows < 1:
        raise ValueError(f"A sample needs at least one row, not {max_rows}")
    fraction = max_rows / max(df.count(), max_rows)
    sampled_df = project(df.where(is_sampled(key, fraction, seed=0)))
    return sampled_df.orderBy(F.xxhash64(key)).limit(max_rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total_text_bytes() -> Column:
    """Return an aggregate that estimates the in-memory size of `text`, including null rows."""
    row_overhead_bytes = 32
    return F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + row_overhead_bytes)


def estimate_text_partitions(df: DataFrame, partition_bytes: int) -> int:
    """Return the partition count needed for about `partition_bytes` of `text` per partition."""
    total_bytes = df.agg(total_text_bytes()).first()[0]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))
