"""Check that approximate aggregates stay within their stated error bounds."""

import json
from collections import defaultdict

import pytest

from docforge.plans import document_reports, response_reports, tweet_model_sql
from tests import brute_force
from tests.support import is_valid_json, run_sql, read_table_rows


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def tweet_documents(data_dir):
    return run_sql(tweet_model_sql.TWEET_DOCUMENTS, data_dir)["jsn"].to_pylist()


def assert_is_percentile(estimate, values, quantile, error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - error) * len(values) - 1
    )


def test_document_sizes(spark, folder):
    sizes_by_group = defaultdict(list)
    for doc_json in tweet_documents(folder):
        sizes_by_group["parent" in json.loads(doc_json)].append(len(doc_json.encode()))
    for row in document_reports.document_sizes(spark, folder).collect():
        sizes = sizes_by_group.pop(row.has_parent)
        assert (row.n_docs, row.total_bytes, row.max_bytes) == (
            len(sizes),
            sum(sizes),
            max(sizes),
        )
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_is_percentile(row[column], sizes, quantile, error=0.005)
    assert not sizes_by_group


def test_field_cardinality(spark, folder):
    values_by_path = defaultdict(list)
    for doc_json in tweet_documents(folder):
        for path, value in brute_force.walk(json.loads(doc_json)):
            if isinstance(value, str) and ".location." not in path:
                values_by_path[path].append(value)
    for path, n_values, estimate in document_reports.field_cardinality(
        spark, folder
    ).collect():
        values = values_by_path.pop(path)
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
    assert not values_by_path


def test_bulk_latency(spark, folder):
    latencies_by_group = defaultdict(list)
    for row in {
        row["response_id"]: row for row in read_table_rows(folder, "responses")
    }.values():
        body = json.loads(row["content"]) if is_valid_json(row["content"]) else None
        if (
            row["status"] == 200
            and isinstance(body, dict)
            and type(body.get("took")) is int
        ):
            hour = row["received_at"].replace(minute=0, second=0, microsecond=0)
            latencies_by_group[row["index_name"], hour].append(body["took"])
    for row in response_reports.bulk_latency(spark, folder).collect():
        latencies = latencies_by_group.pop((row.index_name, row.hour_start))
        assert (row.n_responses, row.max_ms) == (len(latencies), max(latencies))
        assert_is_percentile(row.p50_ms, latencies, 0.5, error=0.01)
        assert_is_percentile(row.p95_ms, latencies, 0.95, error=0.01)
    assert not latencies_by_group
