"""Reports on `responses`, the bulk endpoint's response log. Duplicate rows are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docforge.operators import delivery_history as history
from docforge.operators import responses as triage
from docforge.operators.balance import spread
from docforge.sources.tables import read_table

__all__ = [
    "flag_bad_responses",
    "flag_item_errors",
    "classify_responses",
    "gate_report",
    "response_items",
    "failed_items",
    "item_error_report",
    "error_summary",
    "error_reason_groups",
    "batch_attempts",
    "outage_periods",
    "bulk_latency",
]


def _read_responses(spark: SparkSession, location: str) -> DataFrame:
    return spread(read_table(spark, location, "responses"))


def _read_distinct_responses(spark: SparkSession, location: str) -> DataFrame:
    return spread(
        triage.deduplicate_responses(read_table(spark, location, "responses"))
    )


def _read_failed_items(
    spark: SparkSession, location: str, actions: Sequence[str] | None = None
) -> DataFrame:
    return triage.failed_items(_read_distinct_responses(spark, location), actions)


def flag_bad_responses(spark: SparkSession, location: str) -> DataFrame:
    """Flag responses whose HTTP status is not 200."""
    statuses = read_table(spark, location, "responses").select("response_id", "status")
    return triage.flag_bad_responses(triage.deduplicate_responses(statuses))


def flag_item_errors(spark: SparkSession, location: str) -> DataFrame:
    """Flag responses whose body reports item errors, regardless of HTTP status."""
    flagged = triage.flag_item_errors(_read_responses(spark, location))
    return triage.deduplicate_responses(
        flagged.select("response_id", "has_item_errors")
    )


def classify_responses(spark: SparkSession, location: str) -> DataFrame:
    """Classify each response as `http_error`, `unparseable`, `item_errors` or `ok`."""
    outcomes = triage.response_outcomes(_read_responses(spark, location))
    return outcomes.select("response_id", "index_name", "batch_id", "status", "outcome")


def gate_report(spark: SparkSession, location: str, enforce: bool = False) -> DataFrame:
    """Report whether each index's export passed, with the first fatal response if it failed.

    If `enforce` is set, a fatal response raises `BulkResponseError` instead.
    """
    responses = _read_responses(spark, location)
    return triage.gate_report(
        triage.require_success(responses) if enforce else responses
    )


def response_items(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per response item, whether the document was accepted or rejected."""
    return triage.response_items(_read_distinct_responses(spark, location)).select(
        "response_id",
        "pos",
        "index_name",
        "batch_id",
        "received_at",
        "action",
        "doc_id",
        "item_status",
        "error_type",
        "error_reason",
    )


def failed_items(
    spark: SparkSession, location: str, actions: Sequence[str] = ("index",)
) -> DataFrame:
    """Return the full JSON text of each failed item for the given bulk actions."""
    failed = _read_failed_items(spark, location, actions)
    return failed.select("response_id", "pos", "item_status", "item")


def item_error_report(spark: SparkSession, location: str) -> DataFrame:
    """Report the error for each document that was not created, across all action types."""
    return triage.item_error_report(_read_failed_items(spark, location))


def error_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate failed items by index, status and error type to help prioritize fixes."""
    return history.error_summary(_read_failed_items(spark, location))


def error_reason_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group free-text error reasons by recurring message, with a count and example for each."""
    return history.error_reason_groups(_read_failed_items(spark, location))


def batch_attempts(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each batch's attempts across reruns. `n_accepted > 1` means duplicate delivery."""
    return history.batch_attempts(
        triage.response_outcomes(_read_responses(spark, location))
    )


def outage_periods(spark: SparkSession, location: str) -> DataFrame:
    """Find periods of consecutive fatal responses per index, with their recovery times."""
    return history.outage_periods(
        triage.response_outcomes(_read_responses(spark, location))
    )


def bulk_latency(spark: SparkSession, location: str) -> DataFrame:
    """Compute hourly server-side latency percentiles for tuning timeouts and batch sizes."""
    return history.hourly_latency(_read_responses(spark, location))
