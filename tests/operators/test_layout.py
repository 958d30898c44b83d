import pytest
from pyspark.sql import functions as F

from docforge.operators.joins import lookup, lookup_root
from docforge.operators.layout import PART, RangeLayout, batch_aligned_layout
from tests.support import create_df, collect_row_counts

LAYOUT = RangeLayout("id", [100, 200, 300])


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: one third each of key 1, null keys and unique keys."""
    bucket = F.col("id") % 3
    join_key = F.when(bucket == 0, 1).when(bucket == 2, F.col("id") * 2)
    return spark.range(400).withColumn("key", join_key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_with_range_layout_matches_plain_join(spark, as_if_large, skewed, how):
    names_df = spark.range(400).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    expected_df = skewed.join(names_df, "key", how)
    result_df = lookup(skewed, names_df, "key", how, layout=LAYOUT)
    assert collect_row_counts(result_df, *expected_df.columns) == collect_row_counts(
        expected_df
    )


def test_lookup_root_resolves_across_ranges_and_preserves_partitioning(
    as_if_large, skewed
):
    value_col = F.when(F.col("id") % 5 != 0, F.hex("id"))
    roots_df = (
        skewed.where(F.col("key").isNull()).select("id", value_col).toDF("key", "name")
    )
    expected_df = skewed.join(roots_df, "key", "left")
    result_df = lookup_root(skewed, value_col, "name", "key", "id", layout=LAYOUT)
    assert collect_row_counts(
        result_df, *expected_df.columns, F.spark_partition_id()
    ) == collect_row_counts(expected_df, "*", F.expr("id div 100"))


@pytest.mark.parametrize(
    ("keys", "n_ranges"),
    [
        ([None, "", "a", "b", '～"\\', "😀"], 2),
        ([None, None, None, None, "", "a"], 2),
        (["a", "b", "c", "twice", "twice", "z"], 1),
        ([], 0),
    ],
)
def test_batches_are_not_split_across_range_partitions(spark, keys, n_ranges):
    numbered_df = create_df(spark, enumerate(keys, start=1), "seq bigint, key string")
    partitioned_df = batch_aligned_layout(
        numbered_df, "key", "seq", batch_size=2
    ).place(numbered_df)
    batch_partitions = collect_row_counts(
        partitioned_df, F.expr("(seq - 1) div 2"), PART
    )
    assert len(batch_partitions) == len(keys) // 2
    assert len({partition_id for _, partition_id in batch_partitions}) == n_ranges
