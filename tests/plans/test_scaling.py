"""Tests for large-table query plans: same results, with no single-task bottleneck."""

import pytest

from docforge.plans import (
    document_reports,
    other_documents,
    retweets,
)
from tests.support import get_physical_plan, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_job_name(job):
    return job.__name__


def test_document_build_scans_tweets_and_link_tables_once(spark, small):
    plan = get_physical_plan(retweets.tweet_documents_all_roots(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    for column in ("parent_id", "account_id", "hashtag_id"):
        assert sum(column in scan for scan in scans) == 1


def get_shuffles(job, spark, input_dir):
    """Return (partitioning, {column: type}) for each shuffle in the job's physical plan."""

    def iter_exchanges(node):
        if node.nodeName() == "Exchange":
            column_types = {
                f.name(): f.dataType().catalogString() for f in node.schema().fields()
            }
            yield node.outputPartitioning().toString(), column_types
        for i in range(node.children().size()):
            yield from iter_exchanges(node.children().apply(i))

    # Simulate a large table with many input splits, so the tweets are not repartitioned first.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8kb"}):
        df = job(spark, input_dir)
    return list(iter_exchanges(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_field_coverage_shuffles_no_string_columns_except_keys(spark, small):
    shuffles = get_shuffles(document_reports.field_coverage, spark, small)
    string_columns = {
        name for _, types in shuffles for name, ddl in types.items() if "string" in ddl
    }
    assert string_columns == {"tweet_id", "parent_id", "_family"}


def test_author_shuffle_excludes_tweet_payload(spark, small):
    shuffles = get_shuffles(retweets.tweet_documents_all_roots, spark, small)
    author_shuffle_columns = set().union(
        *(columns for key, columns in shuffles if "author_id" in key)
    )
    assert author_shuffle_columns == {"tweet_id", "author_id", "author", "_salt"}
    assert sum("content" in columns for _, columns in shuffles) == 2


def test_timeline_limit_is_applied_before_shuffle(spark, small):
    plan = get_physical_plan(other_documents.account_timeline_documents(spark, small))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
