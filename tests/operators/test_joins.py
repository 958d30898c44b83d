from collections import Counter

import pytest
from pyspark.sql import functions as F

from docforge.operators.balance import (
    find_hot_keys,
    estimate_fits_broadcast,
    measure_size_bytes,
    spread,
)
from docforge.operators.joins import semi_join, lookup, lookup_root
from docforge.operators.nesting import attach_optional
from tests.support import get_physical_plan, settings, create_df, collect_row_counts

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: one third each of key 1, null keys and unique keys."""
    bucket = F.col("id") % 3
    join_key = F.when(bucket == 0, 1).when(bucket == 2, F.col("id") * 2)
    return spark.range(N_ROWS, numPartitions=4).withColumn("key", join_key)


@pytest.fixture
def names(spark):
    return spark.range(N_ROWS).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, skewed, names, how):
    assert collect_row_counts(lookup(skewed, names, "key", how)) == collect_row_counts(
        skewed.join(names, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    as_if_large, skewed, names
):
    assert get_max_partition_fraction(skewed.join(names, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup(skewed, names, "key")) < 0.2


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large, names):
    duplicates_df = spark.range(N_ROWS, numPartitions=64).select(
        F.lit(1).cast("bigint").alias("key")
    )
    assert get_max_partition_fraction(lookup(duplicates_df, names, "key")) < 0.3


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert list(find_hot_keys(skewed, "key", partitions=8).values()) == [[1]]
    assert find_hot_keys(skewed.limit(0), "key", partitions=8) == {}


def test_lookup_broadcasts_only_tables_below_threshold(spark, skewed, names):
    assert "BroadcastExchange" in get_physical_plan(lookup(skewed, names, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert "BroadcastExchange" not in get_physical_plan(
            lookup(skewed, names, "key")
        )


def test_broadcast_decision_uses_uncompressed_size(spark, skewed, tmp_path):
    profiles_df = spark.range(200_000).select(
        F.col("id").alias("key"), F.lit("x" * 1000).alias("bio")
    )
    profiles_df.write.parquet(str(tmp_path / "profiles"))
    parquet_df = spark.read.parquet(str(tmp_path / "profiles"))
    assert estimate_fits_broadcast(parquet_df)
    for joined_df in (
        lookup(skewed, parquet_df, "key"),
        attach_optional(skewed, parquet_df, "key"),
    ):
        broadcast_joins = [
            line
            for line in get_physical_plan(joined_df).splitlines()
            if "BroadcastHashJoin" in line
        ]
        assert all("LeftSemi" in line for line in broadcast_joins)
        assert joined_df.where(F.length("bio") == 1000).count() == 2 * N_ROWS // 3


def test_measured_size_includes_nested_values(spark):
    nested_expr = (
        "named_struct('a.b', array('abc', NULL), 'n', id, 'm', map('k', 'v')) AS `x.y`"
    )
    assert measure_size_bytes(spark.range(10).selectExpr(nested_expr)) == 10 * (
        7 * 8 + 3 + len("{k -> v}")
    )
    assert measure_size_bytes(spark.range(0)) == 0


def test_small_input_prefilters_large_lookup_table_with_semi_join(spark, names):
    small_df = create_df(spark, [(10,), (10,), (None,), (-1,)], "key bigint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        result_df = lookup(small_df, names, "key")
        assert "LeftSemi" in get_physical_plan(result_df)
        assert collect_row_counts(result_df) == {
            (10, "A"): 2,
            (None, None): 1,
            (-1, None): 1,
        }


def test_semi_join_preserves_left_duplicates_and_ignores_right_duplicates(spark):
    df = create_df(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", None)], "name string, key int"
    )
    keys_df = create_df(spark, [(1,), (1,), (None,)], "anything int")
    assert collect_row_counts(semi_join(df, "key", keys_df)) == {("a", 1): 2}


def test_lookup_root_matches_self_join_without_skew(as_if_large, skewed):
    value_col = F.when(F.col("id") % 5 != 0, F.hex("id"))
    roots_df = (
        skewed.where(F.col("key").isNull()).select("id", value_col).toDF("key", "name")
    )
    expected_df = skewed.join(roots_df, "key", "left")
    result_df = lookup_root(skewed, value_col, "name", fk="key", pk="id")
    assert collect_row_counts(result_df) == collect_row_counts(
        expected_df, *result_df.columns
    )
    assert get_max_partition_fraction(result_df) < 0.2


def test_spread_repartitions_only_small_inputs(spark):
    assert "Exchange" in get_physical_plan(spread(spark.range(1000, numPartitions=1)))
    assert "Exchange" not in get_physical_plan(spread(spark.range(10**12)))
