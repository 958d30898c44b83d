"""Tests that streaming results are unaffected by arrival order, micro-batching and crashes."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from docforge.sinks.endpoint import Reply
from docforge.streaming import delivery, documents, runner
from docforge.streaming.runner import Pace
from tests.awkward_tables import TABLES, tweet
from tests.endpoints import ScriptedIndex
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    collect_as_dict,
    collect_row_counts,
    write_tables,
)
from tests.test_jobs_match_sql import SQL_BY_JOB

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


@pytest.fixture
def crash_once(monkeypatch):
    """Fail the second micro-batch once, after it writes its output but before it commits."""
    run_stream = runner.run_stream
    batch_ids_to_fail = {1}

    def run_stream_with_crash(stream_df, process_batch, output, trigger):
        def process_batch_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.clear()
                raise RuntimeError("a crash made up for the test")

        run_stream(stream_df, process_batch_then_crash, output, trigger)

    monkeypatch.setattr(runner, "run_stream", run_stream_with_crash)


def run_with_crash_and_restart(run_job, data_dir, table):
    """Append two files of randomly ordered rows, expect a crash, then append a third and restart."""
    rows = random.Random(5).sample(TABLES[table], len(TABLES[table]))
    append_parquet_file(data_dir, table, rows[0::3])
    append_parquet_file(data_dir, table, rows[1::3])
    with pytest.raises(StreamingQueryException, match="a crash made up"):
        run_job()
    append_parquet_file(data_dir, table, rows[2::3])
    return run_job()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (documents.stream_account_documents, "account_changes"),
        (documents.stream_hashtag_arrays, "tweet_hashtags"),
        (documents.stream_parent_match, "tweets"),
        (delivery.stream_response_health, "responses"),
        (delivery.stream_delivery_state, "responses"),
    ],
)
def test_crash_does_not_lose_or_duplicate_rows(
    spark, tmp_path, output, crash_once, job, table
):
    static_tables = {name: rows for name, rows in TABLES.items() if name != table}
    data_dir = write_tables(tmp_path / "tables", **static_tables)
    result_df = run_with_crash_and_restart(
        lambda: job(spark, data_dir, output, ONE_FILE_PER_TRIGGER), data_dir, table
    )
    assert_matches_sql(result_df, SQL_BY_JOB[job], data_dir)


def test_tweet_documents_are_written_exactly_once(
    spark, tmp_path, awkward, output, crash_once
):
    job = documents.stream_tweet_documents
    landing_dir = str(tmp_path / "arrivals")
    result_df = run_with_crash_and_restart(
        lambda: job(spark, awkward, output, ONE_FILE_PER_TRIGGER, landing_dir),
        landing_dir,
        "tweets",
    )
    assert_matches_sql(result_df, SQL_BY_JOB[job], awkward)


def test_retweet_matches_late_arriving_parent_across_restarts(spark, tmp_path, output):
    input_batches = [
        [tweet("early", parent="root"), tweet("orphan", parent="never")],
        [tweet("of a retweet", parent="early")],
        [tweet("root", '"hello"')],
        [tweet("late", parent="root")],
    ]
    matches_per_run = []
    for rows in input_batches:
        append_parquet_file(tmp_path, "tweets", rows)
        matches_df = documents.stream_parent_match(spark, str(tmp_path), output)
        matches_per_run.append(
            collect_as_dict(matches_df, "tweet_id", "parent_content")
        )
    assert matches_per_run == [
        {},
        {},
        {"early": "hello"},
        {"early": "hello", "late": "hello"},
    ]
    buffered_retweets = collect_as_dict(
        spark.read.parquet(f"{output}/waiting"), "tweet_id", "portion"
    )
    assert buffered_retweets == {"early": 0, "orphan": 0}


def test_resumed_export_sends_only_undelivered_documents(spark, tmp_path, output):
    append_parquet_file(tmp_path, "docs", [(10, "{}"), (500, "[]"), (11, None)])
    append_parquet_file(
        tmp_path, "docs", [(doc_id, "{}") for doc_id in (5, 4, 3, 2, 1)]
    )
    index = ScriptedIndex(
        tmp_path / "received", {delivery.IDS_PER_MICRO_BATCH + 1: [Reply(503, "")]}
    )

    def run_export():
        endpoint = index.endpoint(max_in_flight=1)
        return delivery.stream_bulk_export(
            spark, str(tmp_path), output, ONE_FILE_PER_TRIGGER, endpoint, batch_size=2
        )

    with pytest.raises(StreamingQueryException, match="status 503"):
        run_export()
    assert index.doc_ids() == ["10", "500", "1", "2", "3", "4"]
    index.script = {}
    responses_df = run_export()
    assert index.doc_ids()[6:] == ["3", "4", "5"]
    created_statuses = dict.fromkeys([1, 2, 3, 4, 5, 10], 201)
    assert collect_as_dict(responses_df, "id", "item_status") == created_statuses | {
        500: 400
    }
    assert sorted(collect_row_counts(responses_df, "request_id").values()) == [
        1,
        2,
        2,
        2,
    ]
