import pytest

from docforge.operators.responses import BulkResponseError, response_items
from docforge.plans.archives import send_archive
from docforge.plans.exports import attempt_report, request_report
from docforge.sinks import bulk
from docforge.sinks.endpoint import DryRunTransport, Endpoint, Reply, Retry
from tests.awkward_tables import item, reply
from tests.endpoints import ScriptedIndex
from tests.support import (
    collect_as_dict,
    get_physical_plan,
    settings,
    create_df,
    collect_row_counts,
)

THROTTLED_RESPONSE = Reply(429, "{}")


@pytest.fixture
def index(tmp_path):
    return ScriptedIndex(tmp_path / "received")


@pytest.fixture
def export(spark, output):
    """Export ten documents in five batches. The index rejects document 3."""

    def run_export(endpoint, **overrides):
        json_by_id = {str(key): "{}" for key in range(10)} | {"3": "[]"} | overrides
        docs_df = create_df(
            spark,
            [(int(k), jsn) for k, jsn in json_by_id.items()],
            "id bigint, jsn string",
        )
        return bulk.export_documents(docs_df, endpoint, "cards", output, batch_size=2)

    return run_export


def test_rereading_results_does_not_resend_requests(index, export):
    delivery = export(index.endpoint(headers={"X-Team": "search"}))
    assert collect_row_counts(delivery.responses) == collect_row_counts(
        delivery.responses
    )
    assert collect_row_counts(delivery.refused, "doc_id", "item_status") == {
        ("3", 400): 1
    }
    assert sorted(index.batch_ids()) == [0, 1, 2, 3, 4]
    first_request = min(index.requests(), key=lambda request: request["batch_id"])
    assert (first_request["url"], first_request["timeout_s"]) == (
        "http://search.invalid:9200/_bulk",
        100,
    )
    assert first_request["headers"]["Content-Type"] == "application/x-ndjson"
    assert first_request["headers"]["X-Team"] == "search"
    action_template = '{ "create": { "_index": "cards", "_id": "%d" } }\n{}\n'
    assert first_request["body"] == action_template % 0 + action_template % 1


@pytest.mark.parametrize(
    ("answer", "status", "message"),
    [
        (Reply(503, "no node"), 503, "status 503: no node"),
        (Reply(201, "{}"), 201, "status 201"),
        (Reply(200, "<html>"), 200, "status 200: <html>"),
        (TimeoutError("timed out"), None, "no reply: TimeoutError"),
    ],
)
def test_fatal_response_stops_the_sender(
    spark, output, index, export, answer, status, message
):
    index.script = {2: [answer]}
    with pytest.raises(BulkResponseError, match=message):
        export(index.endpoint(max_in_flight=1))
    assert index.batch_ids() == [0, 1, 2]
    log_df = bulk.read_log(spark, f"{output}/responses")
    assert collect_as_dict(log_df, "batch_id", "status") == {0: 200, 1: 200, 2: status}
    assert spark.read.parquet(f"{output}/refused").count() == 1


def test_rerun_sends_only_unaccepted_batches(index, export):
    index.script = {2: [Reply(503, "")]}
    with pytest.raises(BulkResponseError):
        export(index.endpoint(max_in_flight=1))
    index.script = {}
    export(index.endpoint(max_in_flight=1))
    responses_df = export(index.endpoint()).responses
    assert index.batch_ids() == [0, 1, 2, 2, 3, 4]
    accepted_run_by_batch = collect_as_dict(
        attempt_report(responses_df), "batch_id", "accepted_in_run"
    )
    assert accepted_run_by_batch == {0: 1, 1: 1, 2: 2, 3: 2, 4: 2}
    assert len(collect_as_dict(responses_df, "response_id", "run")) == 6


def test_batch_is_resent_when_content_or_url_changes(index, export):
    export(index.endpoint())
    responses_df = export(index.endpoint(), **{"3": "{}"}).responses
    assert index.batch_ids()[5:] == [1]
    assert collect_row_counts(response_items(responses_df), "item_status") == {
        (201,): 10
    }
    export(index.endpoint("https://elsewhere.invalid"))
    assert sorted(index.batch_ids()[6:]) == [0, 1, 2, 3, 4]


def test_retries_are_bounded_and_dead_letter_requests_can_be_resent(
    spark, output, index, export
):
    index.script = {
        0: [THROTTLED_RESPONSE] * 9,
        1: [TimeoutError(), Reply(502, "")],
        2: [OSError()] * 3,
    }
    responses_df = export(
        index.endpoint(retry=Retry(max_attempts=3, first_wait_s=0))
    ).responses
    assert set(
        collect_row_counts(
            attempt_report(responses_df), "batch_id", "n_attempts", "status"
        )
    ) == {
        (0, 3, 429),
        (1, 3, 200),
        (2, 3, None),
        (3, 1, 200),
        (4, 1, 200),
    }
    index.script, n_sent = {}, len(index.doc_ids())
    send_archive(
        spark, f"{output}/given_up", endpoint=index.endpoint(), from_table=True
    )
    assert sorted(index.doc_ids()[n_sent:]) == ["0", "1", "4", "5"]


@pytest.mark.parametrize("answer", [Reply(401, "who?"), Reply(200, "who?")])
def test_non_retryable_error_aborts_export_despite_retry_policy(
    spark, output, index, export, answer
):
    index.script = {0: [THROTTLED_RESPONSE] * 2, 1: [answer]}
    with pytest.raises(BulkResponseError, match="Batch 1 .* who?"):
        export(
            index.endpoint(max_in_flight=1, retry=Retry(max_attempts=2, first_wait_s=0))
        )
    assert index.batch_ids() == [0, 0, 1]


def test_already_indexed_document_is_not_reported_as_rejected(index, export):
    index.script = {0: [Reply(200, reply(item("0", 409), item("1", 409)))]}
    delivery = export(index.endpoint())
    assert collect_row_counts(delivery.refused, "doc_id") == {("3",): 1}
    assert collect_row_counts(request_report(delivery), "n_failed", "outcome") == {
        (0, "ok"): 4,
        (1, "item_errors"): 1,
    }


def test_rerun_report_does_not_rebuild_requests(index, export):
    export(index.endpoint())
    assert "collect_list" not in get_physical_plan(
        request_report(export(index.endpoint()))
    )


def test_export_shuffles_documents_once(index, export, monkeypatch):
    monkeypatch.setattr(
        bulk, "deliver", lambda requests_df, *_: get_physical_plan(requests_df)
    )
    assert export(index.endpoint()).count("Exchange") == 1


def test_waves_are_split_by_batch_count_when_ids_are_sparse(spark):
    ids_df = (
        spark.range(100_000).union(spark.range(10**15, 10**15 + 1)).toDF("batch_id")
    )
    assert bulk.wave_starts(ids_df, 25_000) == [25_000, 50_000, 75_000, 10**15]


def test_wave_planning_reads_only_the_id_column(
    spark, tmp_path, output, index, monkeypatch
):
    plans, table_path = [], str(tmp_path / "docs")
    monkeypatch.setattr(
        bulk,
        "wave_starts",
        lambda ids_df, _: plans.append(get_physical_plan(ids_df)) or [],
    )
    spark.range(3).selectExpr("id", "'{}' AS jsn").write.parquet(table_path)
    bulk.export_documents(
        spark.read.parquet(table_path), index.endpoint(), "cards", output
    )
    assert len(plans) == 1 and "ReadSchema: struct<id:bigint>" in plans[0]


def test_wave_with_only_null_documents_sends_nothing(index, export, monkeypatch):
    monkeypatch.setattr(bulk, "REQUESTS_PER_SENDER", 1)
    responses_df = export(
        index.endpoint(max_in_flight=1), **{"2": None, "3": None}
    ).responses
    assert index.batch_ids() == [0, 2, 3, 4]
    assert collect_as_dict(responses_df, "response_id", "batch_id") == {
        0: 0,
        1: 2,
        2: 3,
        3: 4,
    }


def test_large_batches_reduce_requests_per_wave(
    spark, output, index, export, monkeypatch
):
    monkeypatch.setattr(bulk, "ROWS_PER_PART", 4)
    index.script = {3: [RuntimeError("the task is lost")]}
    with pytest.raises(Exception, match="the task is lost"):
        export(index.endpoint(max_in_flight=1))
    assert set(
        collect_as_dict(bulk.read_log(spark, f"{output}/responses"), "batch_id", "run")
    ) == {0, 1}


@pytest.mark.parametrize(
    "files",
    [
        [range(12)],
        [range(6), range(6, 14)],
        [[3, 2, 1, 0, 4, 6, 8], [5, 7, 9, 10, 11, 13, 14, 15, 2**40]],
    ],
)
def test_partition_local_batching_matches_shuffled_batching(
    spark, tmp_path, index, files, monkeypatch
):
    monkeypatch.setattr(bulk, "REQUESTS_PER_SENDER", 2)
    table_path = str(tmp_path / "docs")
    endpoint = index.endpoint(max_in_flight=1)
    for ids in files:
        rows = [
            (n, f"{'é😀aｚ'[n % 4]}{n}", None if n == 14 else f'{{"n":\n{n}}}')
            for n in ids
        ]
        docs_df = create_df(spark, rows, "id bigint, name string, jsn string")
        docs_df.coalesce(1).write.parquet(table_path, mode="append")

    def export_and_collect(dir_name, ordered):
        docs_df = spark.read.parquet(table_path)
        output = str(tmp_path / dir_name)
        delivery = bulk.export_documents(
            docs_df, endpoint, "cards", output, 4, "name", ordered=ordered
        )
        return collect_row_counts(delivery.responses.drop("received_at"))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        expected = export_and_collect("shuffled", ordered=False)
        bodies = [request["body"] for request in index.requests()]
        assert export_and_collect("in place", ordered=True) == expected
        # The shuffled export's log already marks these batches as accepted, so nothing is resent.
        assert export_and_collect("shuffled", ordered=True) == expected
    assert [request["body"] for request in index.requests()] == 2 * bodies


def test_small_export_uses_multiple_senders(index, export):
    export(index.endpoint(max_in_flight=4))
    assert len({request["sender"] for request in index.requests()}) > 1


def test_sender_count_is_capped_by_max_in_flight(as_if_large, index, export):
    responses_df = export(index.endpoint(max_in_flight=2)).responses
    assert {request["sender"] for request in index.requests()} == {0, 1}
    assert len(collect_as_dict(responses_df, "response_id", "batch_id")) == 5


def test_completed_waves_are_not_resent_after_task_failure(
    spark, output, index, export, monkeypatch
):
    monkeypatch.setattr(bulk, "REQUESTS_PER_SENDER", 2)
    index.script = {3: [RuntimeError("the task is lost")]}
    with pytest.raises(Exception, match="the task is lost"):
        export(index.endpoint(max_in_flight=1))
    assert set(
        collect_as_dict(bulk.read_log(spark, f"{output}/responses"), "batch_id", "run")
    ) == {0, 1}
    index.script = {}
    export(index.endpoint(max_in_flight=1))
    responses_df = export(index.endpoint(max_in_flight=1)).responses
    assert index.batch_ids() == [0, 1, 2, 3, 2, 3, 4]
    assert collect_as_dict(responses_df, "batch_id", "run") == {
        0: 1,
        1: 1,
        2: 2,
        3: 2,
        4: 2,
    }


def test_no_wave_starts_after_a_fatal_response(index, export, monkeypatch):
    monkeypatch.setattr(bulk, "REQUESTS_PER_SENDER", 1)
    index.script = {1: [Reply(503, "")]}
    with pytest.raises(BulkResponseError):
        export(index.endpoint(max_in_flight=2))
    assert sorted(index.batch_ids()) == [0, 1]


def test_sender_arrow_batch_size_is_bounded(spark, output, monkeypatch):
    original_post = bulk._post_partition

    def check_batch_size(batch):
        assert batch.nbytes < 3 * 2**20
        return batch

    monkeypatch.setattr(
        bulk,
        "_post_partition",
        lambda *args: original_post(*args[:-1], map(check_batch_size, args[-1])),
    )
    docs_df = spark.range(100).selectExpr(
        "id", "concat('{', space(100000), '}') AS jsn"
    )
    endpoint = Endpoint(
        "http://search.invalid", max_in_flight=1, transport=DryRunTransport()
    )
    delivery = bulk.export_documents(docs_df, endpoint, "cards", output, batch_size=2)
    assert collect_row_counts(delivery.responses, "status") == {(200,): 50}
