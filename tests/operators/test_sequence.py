import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docforge.operators import sequence
from tests.support import collect_as_dict, create_df, collect_row_counts

LONG_MAX = 2**63 - 1


@pytest.fixture
def shuffled(spark):
    """Return a DataFrame with unique, unsorted keys and most rows in a single group."""
    group_col = F.when(F.col("id") % 10 < 7, "large").otherwise(
        (F.col("id") % 10).cast("string")
    )
    return spark.range(5000, numPartitions=5).select(
        F.xxhash64("id").alias("key"), group_col.alias("group")
    )


def test_sequence_across_range_partitions_matches_global_sort(as_if_large, shuffled):
    seq_by_key = collect_as_dict(
        sequence.assign_sequence(shuffled, [F.desc("key")]), "key", "seq"
    )
    assert seq_by_key == {
        key: seq for seq, key in enumerate(sorted(seq_by_key, reverse=True), start=1)
    }


def test_sequence_restarts_in_each_group(as_if_large, shuffled):
    expected_df = shuffled.withColumn(
        "seq", F.rank().over(Window.partitionBy("group").orderBy("key"))
    )
    result_df = sequence.assign_group_sequence(shuffled, "group", ["key"])
    assert collect_as_dict(result_df, "key", "seq") == collect_as_dict(
        expected_df, "key", "seq"
    )


def test_running_total_accumulates_across_range_partitions(as_if_large, shuffled):
    result_df = sequence.running_total(
        shuffled, ["key"], F.pmod("key", F.lit(7)) - 3, "total"
    )
    totals = collect_as_dict(result_df, "key", "total")
    keys = sorted(totals)
    assert [totals[key] for key in keys] == list(
        accumulate(key % 7 - 3 for key in keys)
    )


@pytest.mark.parametrize(
    "ids",
    [
        [5],
        [3, 1, 2],
        [-LONG_MAX - 1, -5, LONG_MAX - 9, LONG_MAX - 2, LONG_MAX],
        random.Random(0).sample(range(-300, 300), 350),
    ],
    ids=["single", "dense", "extreme", "random"],
)
def test_finds_gaps_between_adjacent_ids(spark, as_if_large, ids):
    expected = {
        (a + 1, b - 1, b - a - 1): 1 for a, b in pairwise(sorted(ids)) if b - a > 1
    }
    assert (
        collect_row_counts(sequence.id_gaps(create_df(spark, zip(ids), "id bigint")))
        == expected
    )


@pytest.mark.parametrize("max_bitmaps", [0, 10])
def test_filters_by_sequence_id_across_bitmaps(spark, monkeypatch, max_bitmaps):
    monkeypatch.setattr(sequence, "MAX_BROADCAST_BITMAPS", max_bitmaps)
    sequence_ids = [1, 8, 9, 14, 32_768, 32_769, 99_999]
    ids_df = create_df(spark, zip([*sequence_ids, 9, None, 200_000]), "number bigint")
    filtered_df = sequence.filter_by_sequence_ids(spark.range(1, 100_000), "id", ids_df)
    assert collect_row_counts(filtered_df) == dict.fromkeys(zip(sequence_ids), 1)
