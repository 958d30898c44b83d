"""Classify logged bulk responses and parse their per-item results.

A response log has `response_id`, `index_name`, `batch_id`, `received_at`, `status` and `content`
columns. Rows with the same `response_id` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions import bulk
from docforge.functions.columns import let
from docforge.functions.json_text import (
    is_json,
    parse_single_key_object,
    tag_scalars,
    parse_tagged_fields,
    parse_tagged_string,
    untag_json,
)


class BulkResponseError(RuntimeError):
    """Raised when a bulk request is not accepted or its response cannot be parsed."""

    def __init__(
        self, index_name: str, batch_id: int, status: int | None, content: str | None
    ):
        super().__init__(index_name, batch_id, status, content)
        self.index_name = index_name
        self.batch_id = batch_id
        self.status, self.content = status, content

    def __str__(self) -> str:
        status_text = "no reply" if self.status is None else f"status {self.status}"
        return (
            f"Batch {self.batch_id} of index {self.index_name} got {status_text}: {self.content}\n"
            "Fix the cause and rerun with the same output folder; accepted requests are not resent."
        )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming response log by `response_id`."""
    if responses.isStreaming:
        # Unlike batch jobs, streams do no map-side deduplication. Deduplicate per input partition
        # first so that a heavily duplicated response does not skew a single task.
        with_partition_id = responses.withColumn("_origin", F.spark_partition_id())
        responses = with_partition_id.dropDuplicates(["response_id", "_origin"]).drop(
            "_origin"
        )
    return responses.dropDuplicates(["response_id"])


def flag_bad_responses(responses: DataFrame) -> DataFrame:
    """Add `is_bad`: whether the status is anything other than 200."""
    return responses.withColumn("is_bad", bulk.is_http_error("status"))


def flag_item_errors(responses: DataFrame) -> DataFrame:
    """Add `has_item_errors`: whether the body is valid JSON with `errors` set to true."""
    has_errors = bulk.has_item_errors("content") & is_json("content")
    return responses.withColumn("has_item_errors", has_errors)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `outcome`: the first match among `http_error`, `unparseable`, `item_errors` and `ok`."""
    return responses.withColumn("outcome", bulk.classify_response("status", "content"))


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Add `outcome` and deduplicate responses, dropping the body first to avoid shuffling it."""
    return deduplicate_responses(classify_responses(responses).drop("content"))


def gate_report(responses: DataFrame) -> DataFrame:
    """Report pass/fail per index, including the fatal response with the lowest batch id, if any."""
    flagged = classify_responses(responses).withColumn(
        "fatal", bulk.is_fatal("outcome")
    )
    deduped = deduplicate_responses(
        flagged.withColumn("content", F.when(flagged.fatal, flagged.content))
    )
    fatal_details = F.when(
        F.col("fatal"), F.struct("batch_id", "response_id", "status", "content")
    )
    report = deduped.groupBy("index_name").agg(
        F.count("*").alias("n_responses"),
        F.count_if("fatal").alias("n_fatal"),
        F.min(fatal_details).alias("first_fatal"),
    )
    passed = (F.col("n_fatal") == 0).alias("passed")
    return report.select(
        "index_name", "n_responses", "n_fatal", passed, "first_fatal.*"
    )


def raise_first_fatal(fatal_responses: DataFrame) -> None:
    """Raise `BulkResponseError` for the first response by index name and batch id, if any."""
    first_fatal = fatal_responses.orderBy(
        "index_name", "batch_id", "response_id"
    ).limit(1)
    if row := first_fatal.select("index_name", "batch_id", "status", "content").first():
        raise BulkResponseError(*row)


def require_success(responses: DataFrame) -> DataFrame:
    """Raise `BulkResponseError` for the first fatal response; otherwise return the log unchanged.

    Item errors are not fatal. This runs eagerly, because Spark would prune an unused lazy check.
    """
    raise_first_fatal(classify_responses(responses).where(bulk.is_fatal("outcome")))
    return responses


def _item_elements() -> Column:
    """Extract `items` as tagged JSON strings; null if `content` is invalid or lacks that array."""
    tagged = F.when(is_json("content"), tag_scalars("content"))
    return let(
        tagged, lambda body: parse_tagged_fields(body, items="array<string>")["items"]
    )


def count_item_elements(responses: DataFrame) -> DataFrame:
    """Add `n_elements`: the length of `items` for a parseable 200 response, otherwise null."""
    is_http_ok = F.col("status") == bulk.OK
    return responses.withColumn(
        "n_elements", F.when(is_http_ok, F.array_size(_item_elements()))
    )


def _items(
    responses: DataFrame, response_filter: Column, item_filter: Column
) -> DataFrame:
    # Use when() instead of a filter: predicate pushdown would move the checks into the scan,
    # before any repartitioning, and evaluate them more than once.
    item_array = F.when(response_filter, _item_elements())
    ok_responses = responses.where(F.col("status") == bulk.OK)
    exploded = ok_responses.select(
        "*", F.posexplode(item_array).alias("pos", "item")
    ).drop("content")
    action_result = parse_single_key_object(F.col("item"), "_id", "status", "error")
    parsed = exploded.where(item_filter).select(
        "*", F.inline(F.array(action_result)).alias("action", "result")
    )
    error = F.col("result.error")
    with_cause = parsed.withColumn(
        "cause", parse_tagged_fields(error, type="string", reason="string")
    )
    items = with_cause.withColumns(
        {
            "doc_id": parse_tagged_string(F.col("result._id")),
            "item_status": F.col("result.status").try_cast("int"),
            "error_type": parse_tagged_string(F.col("cause.type")),
            "error_reason": parse_tagged_string(F.col("cause.reason")),
            "error": untag_json(error),
            "item": untag_json(F.col("item")),
        }
    )
    return items.where(F.col("item_status").isNotNull()).drop("result", "cause")


def response_items(responses: DataFrame) -> DataFrame:
    """Explode each parseable 200 response into one row per item, dropping the response body.

    A valid element of `items` has a single key, the action, mapped to an object with an integer
    status. Adds `pos`, `action`, `doc_id`, `item_status`, `error_type` and `error_reason`, plus
    the full `item` and `error` as JSON strings.
    """
    return _items(responses, F.lit(True), F.lit(True))


def failed_items(
    responses: DataFrame, actions: Sequence[str] | None = None
) -> DataFrame:
    """Return items whose status is not 201 Created, optionally filtered to `actions`.

    Only responses that report errors are exploded; a regex prefilter skips parsing clear successes.
    """
    may_have_failed = F.col("item").rlike(rf'status"(?!:{bulk.CREATED}[,}}])|\\u')
    items = _items(responses, bulk.has_item_errors("content"), may_have_failed)
    failed = items.where(F.col("item_status") != bulk.CREATED)
    return failed if actions is None else failed.where(F.col("action").isin(*actions))


def item_error_report(items: DataFrame) -> DataFrame:
    """Select the report columns for failed items, including the full `error` as a JSON string."""
    return items.select(
        "response_id",
        "pos",
        "index_name",
        "batch_id",
        "action",
        "doc_id",
        "item_status",
        "error_type",
        "error_reason",
        "error",
    )
