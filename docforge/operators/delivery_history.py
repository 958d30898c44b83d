"""Aggregate a response log into delivery history per document, batch and index.

Index names have low cardinality, so nothing here partitions by index alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions import bulk
from docforge.functions.json_text import STRICT_JSON_OPTIONS, is_json
from docforge.operators.responses import deduplicate_responses
from docforge.operators.sequence import running_total

# Masks for the parts of an error message that vary by document or node.
_MESSAGE_MASKS = {
    r'"[^"]*+"': "<text>",
    r"(?<!\w)'[^']*+'(?!\w)": "<text>",
    r"\[[^\]]*+\]": "[<value>]",
    r"(?<![\w.-])[\w-]++(?:\.[\w-]++){2,}+(?::\d++)?": "<host>",
    r"(?<!\w)[-+]?\d[\w.]*(?<!\.)": "<number>",
    r"\s+": " ",
}


def document_states(items: DataFrame) -> DataFrame:
    """Return `n_items`, whether it was ever `stored`, and the `latest` item per index and doc."""
    arrival_struct = F.struct(
        "received_at", "response_id", "pos", "item_status", "error_type", "error_reason"
    )
    items_with_id = items.where(F.col("doc_id").isNotNull())
    return items_with_id.groupBy("index_name", "doc_id").agg(
        F.count("*").alias("n_items"),
        F.bool_or(bulk.is_stored("item_status")).alias("stored"),
        F.max(arrival_struct).alias("latest"),
    )


def batch_attempts(outcomes: DataFrame) -> DataFrame:
    """Return attempt and acceptance counts and times, and the last outcome, per index and batch."""
    is_accepted = ~bulk.is_fatal("outcome")
    return outcomes.groupBy("index_name", "batch_id").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(is_accepted).alias("n_accepted"),
        F.min("received_at").alias("first_at"),
        F.min(F.when(is_accepted, F.col("received_at"))).alias("accepted_at"),
        F.max_by("outcome", F.struct("received_at", "response_id")).alias(
            "last_outcome"
        ),
    )


def outage_periods(outcomes: DataFrame) -> DataFrame:
    """Return each run of consecutive fatal responses per index, with its recovery time.

    This is a gaps-and-islands query: the responses in a run, and the one that ends it, follow the
    same number of non-fatal responses. Grouping by that running count identifies the runs.
    """
    is_fatal = F.col("fatal")
    order_cols = ["index_name", "received_at", "response_id"]
    accepted_flag = (~is_fatal).cast("bigint")
    flagged_df = outcomes.select(
        *order_cols, "batch_id", bulk.is_fatal("outcome").alias("fatal")
    )
    cumulative_df = running_total(flagged_df, order_cols, accepted_flag, "n_good")
    runs = cumulative_df.groupBy(
        "index_name", (F.col("n_good") - accepted_flag).alias("n_good_before")
    ).agg(
        F.min(F.when(is_fatal, F.struct("received_at", "response_id"))).alias("first"),
        F.max(F.when(is_fatal, F.col("received_at"))).alias("last_at"),
        F.count_if(is_fatal).alias("n_responses"),
        F.count_distinct(F.when(is_fatal, F.col("batch_id"))).alias("n_batches"),
        F.max(F.when(~is_fatal, F.col("received_at"))).alias("recovered_at"),
    )
    return runs.where(F.col("n_responses") > 0).select(
        "index_name",
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.received_at").alias("started_at"),
        "last_at",
        "n_responses",
        "n_batches",
        "recovered_at",
    )


def response_health(
    outcomes: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Count responses by outcome per index and time window, for batch or streaming input."""
    counts = [
        F.count_if(F.col("outcome") == name).alias(f"n_{name}")
        for name in bulk.OUTCOMES
    ]
    windowed_df = outcomes.groupBy(
        "index_name", F.window("received_at", window_duration)
    ).agg(F.count("*").alias("n_responses"), *counts)
    result_df = windowed_df.withColumn("window", F.col("window.start"))
    return result_df.withColumnRenamed("window", "window_start")


def hourly_latency(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute percentiles of the endpoint's reported latency, `took`, per index and hour."""
    took = F.when(
        is_json("content"),
        F.from_json("content", "took bigint", STRICT_JSON_OPTIONS)["took"],
    )
    ok_responses = responses.where(F.col("status") == bulk.OK).withColumn("took", took)
    latencies = deduplicate_responses(
        ok_responses.select("response_id", "index_name", "received_at", "took")
    )
    hourly_df = latencies.groupBy("index_name", F.window("received_at", "1 hour")).agg(
        F.count("took").alias("n_responses"),
        F.max("took").alias("max_ms"),
        F.percentile_approx("took", [0.5, 0.95], accuracy).alias("percentiles"),
    )
    return hourly_df.where(F.col("n_responses") > 0).select(
        "index_name",
        F.col("window.start").alias("hour_start"),
        "n_responses",
        "max_ms",
        F.col("percentiles")[0].alias("p50_ms"),
        F.col("percentiles")[1].alias("p95_ms"),
    )


def _error_type() -> Column:
    return F.coalesce("error_type", F.lit("unknown")).alias("error_type")


def error_summary(failed_items: DataFrame) -> DataFrame:
    """Count failed items by index, status and error type."""
    return failed_items.groupBy("index_name", "item_status", _error_type()).agg(
        F.count("*").alias("n_items"),
        F.count_distinct("doc_id").alias("n_docs"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def message_template(message: Column) -> Column:
    """Mask the quoted text, bracketed values, hosts and numbers in a message."""
    for pattern, mask in _MESSAGE_MASKS.items():
        message = F.regexp_replace(message, pattern, mask)
    return F.trim(message)


def error_reason_groups(failed_items: DataFrame) -> DataFrame:
    """Count failed items by error type and message template, with an example of each.

    A plain-text error is used as the reason. Items with no reason are excluded.
    """
    plain_text = F.when(F.col("error").startswith('"'), F.get_json_object("error", "$"))
    reason = F.coalesce("error_reason", plain_text)
    items_with_reason = failed_items.withColumn("reason", reason).where(
        F.col("reason").isNotNull()
    )
    template = message_template(F.col("reason")).alias("template")
    example = F.struct(
        F.col("reason").alias("example_reason"), F.col("doc_id").alias("example_doc_id")
    )
    groups = items_with_reason.groupBy(_error_type(), template).agg(
        F.count("*").alias("n_items"),
        F.count_distinct("index_name", "doc_id").alias("n_docs"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.min(example).alias("example"),
    )
    return groups.select("*", "example.*").drop("example")
