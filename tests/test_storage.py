import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from docforge import storage
from docforge.session import run_concurrently
from tests.support import get_physical_plan, collect_row_counts


def test_stage_writes_to_checkpoint_dir_and_truncates_lineage(spark):
    staged_df = storage.stage(
        spark.range(50).groupBy(F.col("id") % 5).count().toDF("key", "n")
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )
    assert "Aggregate" not in get_physical_plan(staged_df)
    assert collect_row_counts(staged_df) == {(key, 10): 1 for key in range(5)}


@pytest.mark.parametrize("master", ["yarn", "spark://master.invalid:7077"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_short_lived_scratch_removes_only_its_own_folders(spark):
    existing_dir = storage.scratch_folder(spark)
    with storage.short_lived_scratch():
        scoped_dir = storage.scratch_folder(spark)
        assert storage.exists(spark, scoped_dir)
    assert storage.exists(spark, existing_dir) and not storage.exists(spark, scoped_dir)


def test_join_path_preserves_uri_scheme():
    assert storage.join_path("hdfs://names/data/", "a", "b") == "hdfs://names/data/a/b"


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_owner_property():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "tests")
    assert run_concurrently(spark, get_owner_property, get_owner_property) == [
        "tests",
        "tests",
    ]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
