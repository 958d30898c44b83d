"""Tests that streaming jobs support the same table layouts as batch jobs."""

import pytest
from pyspark.sql import functions as F

from docforge.sinks.tables import write_with_quarantine
from docforge.sources.schemas import SourceError
from docforge.sources.tables import read_table, table_path
from docforge.streaming import delivery, documents
from tests.awkward_tables import TABLES
from tests.support import assert_matches_sql, collect_row_counts, write_tables
from tests.test_jobs_match_sql import SQL_BY_JOB


def create_partitioned_copy(
    spark, source_dir, target_dir, table, partition_column="day"
):
    """Copy the edge-case tables, partitioning `table` by a schema column or an extra `day` column."""
    target_dir = write_tables(
        target_dir, **{name: rows for name, rows in TABLES.items() if name != table}
    )
    df = read_table(spark, source_dir, table).withColumn(
        "day", F.pmod(F.hash("*"), F.lit(3))
    )
    df.write.partitionBy(partition_column).parquet(table_path(target_dir, table))
    return target_dir


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (documents.stream_tweet_documents, "tweets", "day"),
        (documents.stream_account_documents, "account_changes", "op"),
        (documents.stream_hashtag_arrays, "tweet_hashtags", "day"),
        (documents.stream_parent_match, "tweets", "day"),
        (delivery.stream_response_health, "responses", "day"),
        (delivery.stream_delivery_state, "responses", "index_name"),
    ],
)
def test_stream_over_partitioned_table_matches_sql(
    spark, awkward, output, job, table, column
):
    data_dir = create_partitioned_copy(spark, awkward, output, table, column)
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], awkward)


def test_partitioned_table_export_matches_single_file_export(spark, awkward, output):
    responses_df = delivery.stream_bulk_export(
        spark, create_partitioned_copy(spark, awkward, output, "docs")
    )
    assert collect_row_counts(responses_df) == collect_row_counts(
        delivery.stream_bulk_export(spark, awkward)
    )


def test_quarantined_rows_are_skipped(spark, awkward, output):
    write_with_quarantine(
        read_table(spark, awkward, "docs"), F.col("id") != 1, f"{output}/docs"
    )
    assert collect_row_counts(delivery.stream_bulk_export(spark, output), "id") == {
        (1,): 1
    }


def test_missing_table_raises(spark, output):
    with pytest.raises(SourceError, match="Table responses is missing"):
        delivery.stream_response_health(spark, output)
