"""Send bulk requests from the executors and record every response in a log.

Sending is a side effect, so it only happens while the log is being written. Returned DataFrames
read from the log, and evaluating them never resends a request. Spark retries a lost task, which
resends its requests, so exports set an explicit id on each document to make a resend a harmless 409.
"""

import itertools
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone
from functools import partial
from math import ceil
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from docforge.functions.bulk import is_action_applied
from docforge.functions.columns import bisect_right
from docforge.functions.text import byte_length
from docforge.operators import batching
from docforge.operators.balance import with_shuffle_hint
from docforge.operators.layout import ROWS_PER_PART
from docforge.operators.responses import (
    failed_items,
    item_error_report,
    raise_first_fatal,
)
from docforge.operators.sequence import assign_sequence
from docforge.session import unless_configured
from docforge.sinks.endpoint import Endpoint
from docforge.sinks.tables import read_or_empty, refresh_table
from docforge.sources.schemas import INT, LONG, RESPONSES, TEXT, columns
from docforge.storage import (
    REQUEST_WRITE_OPTIONS,
    join_path,
    exists,
    stage,
    staged_groups,
)

# Maximum number of requests a sender task posts before its responses are committed. Roughly this
# many are resent when an executor is lost.
REQUESTS_PER_SENDER = 500
# A sender posts one request at a time, so keep its Arrow batches small.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# With one open writer for each of its few waves, a task can stage request bodies without a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# The response columns, followed by request metadata. The body, `request`, is only stored on the
# final attempt of an unaccepted request. On that row, `stops` indicates whether the failure
# aborted the export.
LOG_SCHEMA = StructType(
    [
        *RESPONSES,
        *columns(run=INT, attempt=INT, accepted=BooleanType(), request_hash=LONG),
        *columns(first_id=TEXT, last_id=TEXT, n_docs=LONG, n_bytes=LONG, request=TEXT),
        *columns(stops=BooleanType()),
    ]
)
# The hash covers the URL and body, so a batch is resent if its content or destination changes.
REQUEST_KEY = ["index_name", "batch_id", "request_hash"]
REQUEST_COLUMNS = ["index_name", "batch_id", "first_id", "last_id", "n_docs", "request"]


class StagedRequests(NamedTuple):
    """Staged requests, each with a `request_hash` and a `wave` number of at most `last_wave`."""

    requests: DataFrame
    last_wave: int


class SendResult(NamedTuple):
    """All responses to a set of requests, plus the final response to each unaccepted request."""

    responses: DataFrame
    unaccepted: DataFrame


class DeliveryResult(NamedTuple):
    """All responses to an export's requests, plus the items that the index rejected."""

    responses: DataFrame
    refused: DataFrame


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the response log at `path`, across all runs. Timestamps are in UTC."""
    return read_or_empty(spark, path, LOG_SCHEMA)


def _post_with_retries(endpoint: Endpoint, request: dict) -> list[dict]:
    """Post a request and return one log row per attempt."""
    opaque_id = quote(f"{request['index_name']}/{request['batch_id']}")
    attempts = []
    for reply in endpoint.post(request["body"], opaque_id):
        response = {
            "status": reply.status,
            "content": reply.content,
            "accepted": reply.is_accepted(),
        }
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        attempts.append(
            request | response | {"received_at": now, "attempt": len(attempts) + 1}
        )
    if not attempts[-1]["accepted"]:
        body = request["body"].decode(errors="replace")
        attempts[-1] |= {"request": body, "stops": endpoint.stops_at(reply)}
    return attempts


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(batch.num_rows):
            yield from batch.slice(offset, 1).to_pylist()


def _post_partition(
    endpoint: Endpoint,
    first_response_id: int,
    n_senders: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Post a partition's requests. Error responses never raise, as that would lose earlier ones."""
    schema = to_arrow_schema(LOG_SCHEMA)
    response_ids = itertools.count(
        first_response_id + TaskContext.get().partitionId(), n_senders
    )
    aborted = False
    with closing(endpoint):
        for request in _iter_rows(batches):
            if aborted:
                continue  # Spark expects the input iterator to be fully consumed.
            rows = [
                {**row, "response_id": next(response_ids)}
                for row in _post_with_retries(endpoint, request)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)
            aborted = rows[-1].get("stops")


def _post_requests(
    requests: DataFrame, endpoint: Endpoint, run: int, first_response_id: int
) -> DataFrame:
    prepared = requests.select(
        *REQUEST_KEY,
        F.lit(run).alias("run"),
        F.col("first_id").cast("string"),
        F.col("last_id").cast("string"),
        "n_docs",
        byte_length("request").alias("n_bytes"),
        F.col("request").cast("binary").alias("body"),
    )
    n_senders = endpoint.n_senders(requests.sparkSession)
    partitioned = prepared.coalesce(n_senders).sortWithinPartitions(*REQUEST_KEY)
    post = partial(_post_partition, endpoint, first_response_id, n_senders)
    return partitioned.mapInArrow(post, LOG_SCHEMA)


def wave_starts(requests: DataFrame, wave_size: int) -> list[int]:
    """Return the starting batch id of each wave after the first. Batch ids may be sparse."""
    batch_ids = requests.select("batch_id")
    if batch_ids.count() <= wave_size:
        return []
    numbered = assign_sequence(batch_ids, ["batch_id"])
    boundaries = numbered.where(f"seq > 1 AND (seq - 1) % {wave_size} = 0")
    return sorted({row.batch_id for row in boundaries.collect()})


def _plan_waves(df: DataFrame, n_senders: int, batch_size: int) -> tuple[Column, int]:
    """Return an expression mapping each `batch_id` in `df` to its wave, and the number of waves.

    One task packs and sorts each partition of a wave, so large batches mean fewer requests per task.
    """
    requests_per_sender = min(REQUESTS_PER_SENDER, ceil(ROWS_PER_PART / batch_size))
    boundaries = wave_starts(
        df.select("index_name", "batch_id").distinct(), n_senders * requests_per_sender
    )
    return bisect_right("batch_id", boundaries), len(boundaries) + 1


def _partition_into_waves(
    df: DataFrame, endpoint: Endpoint, batch_size: int = 1, are_packed: bool = False
) -> DataFrame:
    """Assign requests or documents to a `wave` and repartition by `share`, one per wave and sender.

    The shuffle is skipped if `are_packed` is set and there is at least one input file per sender.
    """
    n_senders = endpoint.n_senders(df.sparkSession)
    wave, n_waves = _plan_waves(df, n_senders, batch_size)
    sender_id = F.pmod(F.xxhash64("index_name", "batch_id"), F.lit(n_senders))
    partition_id = (F.col("wave") * n_senders + sender_id).cast("int")
    assigned = df.withColumn("wave", wave).withColumn("share", partition_id)
    if are_packed and len(df.inputFiles()) >= n_senders:
        return assigned
    return assigned.repartitionById(n_waves * n_senders, "share")


def _stage_waves(
    requests: DataFrame, endpoint: Endpoint, *extra_cols: str
) -> StagedRequests:
    observation = Observation()
    request_hash = F.xxhash64(F.lit(endpoint.bulk_url), "request").alias("request_hash")
    hashed = requests.select(*REQUEST_COLUMNS, *extra_cols, request_hash, "wave")
    with unless_configured(requests.sparkSession, _CONCURRENT_WRITERS_CONF):
        staged = stage(
            hashed.observe(observation, F.max("wave").alias("last")),
            ["wave"],
            REQUEST_WRITE_OPTIONS,
        )
    return StagedRequests(staged, observation.get["last"] or 0)


def _stage_runs(runs: DataFrame, endpoint: Endpoint, batch_size: int) -> StagedRequests:
    """Stage the output of `pack_runs` as requests. Only partial batches are shuffled."""
    staged, last_wave = _stage_waves(runs, endpoint, "id")
    is_partial = F.col("n_docs") < batch_size
    group_keys = ["wave", "index_name", "batch_id"]
    merged_batches = batching.pack_requests(
        staged.where(is_partial), group_keys, from_runs=True
    )
    full_batches = staged.where(~is_partial).drop("id")
    return StagedRequests(
        full_batches.unionByName(_stage_waves(merged_batches, endpoint).requests),
        last_wave,
    )


def _pending_waves(staged: DataFrame, log: DataFrame) -> Iterator[DataFrame]:
    """Yield each wave's requests that are not yet accepted in `log`. The anti-join uses only keys."""
    accepted_keys = with_shuffle_hint(log.where("accepted").select(*REQUEST_KEY))
    pending_keys = staged.select("wave", *REQUEST_KEY).join(
        accepted_keys, REQUEST_KEY, "left_anti"
    )
    for wave_keys in staged_groups(pending_keys, "wave"):
        # The broadcast is bounded by the wave size.
        wave_requests = staged.where(F.col("wave") == wave_keys.first().wave)
        yield wave_requests.join(F.broadcast(wave_keys), REQUEST_KEY, "left_semi")


def send_bulk(
    requests: DataFrame | StagedRequests,
    endpoint: Endpoint,
    log_path: str,
    first_response_id: int = 0,
) -> SendResult:
    """Post the requests not yet logged as accepted, and append the responses to the log.

    `requests` must have the `REQUEST_COLUMNS`, and its bodies are computed once. Requests are sent
    in batch id order, in waves of up to `REQUESTS_PER_SENDER` per sender. Each wave's responses are
    committed before the next wave starts, and no further wave starts after a fatal response.
    """
    if not isinstance(requests, StagedRequests):
        is_partitioned = "share" in requests.columns
        partitioned = (
            requests
            if is_partitioned
            else _partition_into_waves(requests, endpoint, are_packed=True)
        )
        requests = _stage_waves(partitioned, endpoint)
    staged, last_wave = requests
    spark = staged.sparkSession
    waves = (staged.where(F.col("wave") == wave) for wave in range(last_wave + 1))
    run, next_id = 1, first_response_id
    if exists(spark, log_path):
        existing_log = read_log(spark, log_path)
        last_run, last_id = existing_log.agg(F.max("run"), F.max("response_id")).first()
        if last_run is not None:
            run = last_run + 1
            next_id = last_id + 1
            waves = _pending_waves(staged, existing_log)

    for wave in waves:
        observation = Observation()
        responses = _post_requests(wave, endpoint, run, next_id).observe(
            observation,
            F.coalesce(F.max("response_id") + 1, F.lit(next_id)).alias("next_id"),
            F.bool_or("stops").alias("stops"),
        )
        with unless_configured(spark, _SMALL_ARROW_BATCH_CONF):
            responses.write.options(**REQUEST_WRITE_OPTIONS).parquet(
                log_path, mode="append"
            )
        next_id = observation.get["next_id"]
        if observation.get["stops"]:
            break

    log = read_log(spark, log_path)
    request_keys = with_shuffle_hint(staged.select(*REQUEST_KEY))
    matching_responses = (
        log.join(request_keys, REQUEST_KEY, "left_semi") if run > 1 else log
    )
    is_unaccepted = (F.col("run") == run) & F.col("request").isNotNull()
    return SendResult(matching_responses.select(*log.columns), log.where(is_unaccepted))


def deliver(
    requests: DataFrame | StagedRequests,
    endpoint: Endpoint,
    output: str,
    first_response_id: int = 0,
) -> DeliveryResult:
    """Send requests with `send_bulk` and record any failures.

    Under `output`, `responses` holds the log and `refused` holds the items that the index rejected,
    excluding documents that already existed. If the endpoint has a retry policy, `given_up` holds
    the requests that were never accepted. A fatal response raises `BulkResponseError`.
    """
    result = send_bulk(
        requests, endpoint, join_path(output, "responses"), first_response_id
    )
    failures = failed_items(result.responses).where(
        ~is_action_applied("action", "item_status")
    )
    rejected_items = refresh_table(
        item_error_report(failures), join_path(output, "refused")
    )
    if endpoint.retry:
        failed_requests = result.unaccepted.select(*REQUEST_COLUMNS)
        refresh_table(
            failed_requests, join_path(output, "given_up"), REQUEST_WRITE_OPTIONS
        )
    raise_first_fatal(result.unaccepted.where("stops"))
    return DeliveryResult(result.responses, rejected_items)


def export_documents(
    docs: DataFrame,
    endpoint: Endpoint,
    index: str,
    output: str,
    batch_size: int = batching.DEFAULT_BATCH_SIZE,
    id_col: str = "id",
    number_from: int = 0,
    ordered: bool = False,
) -> DeliveryResult:
    """Batch and `deliver` a table with `id` and `jsn` columns, using `id_col` as the document id.

    Batch and response ids start at `number_from`, which avoids id collisions between the logs of
    multiple exports to the same index.

    Set `ordered` if the table has unique ids and is stored in id order. Batches are then packed as
    they are read, and only incomplete or fragmented batches are shuffled.
    """
    first_id = docs.agg(F.min("id")).first()[0] or 0
    batched = batching.assign_batches(docs, batch_size, first_id=first_id)
    routed_docs = batched.withColumns(
        {"index_name": F.lit(index), "batch_id": F.col("batch_id") + number_from}
    )
    # Plan waves before dropping null documents, so that planning only scans the id column.
    if ordered:
        wave, _ = _plan_waves(
            routed_docs, endpoint.n_senders(docs.sparkSession), batch_size
        )
        actions = batching.frame_actions(
            routed_docs.dropna(subset="jsn"), "jsn", index, id_col
        )
        runs = batching.pack_runs(actions, id_col)
        routed_runs = runs.withColumns({"index_name": F.lit(index), "wave": wave})
        return deliver(
            _stage_runs(routed_runs, endpoint, batch_size),
            endpoint,
            output,
            number_from,
        )
    # Partitioning by `share` also co-locates each batch, so documents are shuffled only once.
    partitioned = _partition_into_waves(routed_docs, endpoint, batch_size).dropna(
        subset="jsn"
    )
    actions = batching.frame_actions(partitioned, "jsn", index, id_col)
    requests = batching.pack_requests(
        actions, ["share", "wave", "index_name", "batch_id"], id_col
    )
    return deliver(requests, endpoint, output, number_from)
