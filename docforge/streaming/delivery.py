"""Streaming jobs that export incoming documents and monitor the responses of a running export.

Each job needs its own `output` directory. Rerunning with the same one resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.operators.batching import DEFAULT_BATCH_SIZE
from docforge.operators.delivery_history import document_states, response_health
from docforge.operators.responses import (
    deduplicate_responses,
    response_items,
    response_outcomes,
)
from docforge.operators.sequence import assign_sequence
from docforge.plans.staged_documents import DOCS_INDEX
from docforge.sinks import bulk
from docforge.sinks.endpoint import Endpoint
from docforge.sinks.tables import KeyedTable
from docforge.storage import join_path, output_folder, short_lived_scratch
from docforge.streaming import runner
from docforge.streaming.runner import AVAILABLE_NOW, Pace

__all__ = ["stream_bulk_export", "stream_response_health", "stream_delivery_state"]

# Each micro-batch gets its own range of bulk batch and response ids, so the logs of all
# micro-batches can be read together without id collisions.
IDS_PER_MICRO_BATCH = 2**32


def stream_bulk_export(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    endpoint: Endpoint | None = None,
    index: str = DOCS_INDEX,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Export the `docs` stream (a dry run by default) and return each document's item status.

    Each micro-batch is a separate export under `<output>/exports`, packed into full requests
    regardless of its document ids. A rejected request stops the stream. On restart, the
    micro-batch is packed into the same requests, and only those not logged as accepted are sent.
    """
    output, endpoint = output_folder(spark, output), endpoint or Endpoint.dry_run()
    exports_path = join_path(output, "exports")

    @short_lived_scratch()
    def export_micro_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        numbered_df = assign_sequence(
            batch_df.withColumnRenamed("id", "doc_id"), ["doc_id"], "id"
        )
        folder = runner.micro_batch_folder(exports_path, micro_batch_id)
        first_id = micro_batch_id * IDS_PER_MICRO_BATCH
        bulk.export_documents(
            numbered_df, endpoint, index, folder, batch_size, "doc_id", first_id
        )

    docs_df = runner.read_stream(spark, location, "docs", pace).where(
        F.col("jsn").isNotNull()
    )
    runner.run_stream(docs_df, export_micro_batch, output, pace)
    log_df = bulk.read_log(
        spark, join_path(runner.micro_batch_folder(exports_path, "*"), "responses")
    )
    return response_items(log_df).select(
        F.col("doc_id").try_cast("bigint").alias("id"),
        "item_status",
        F.col("batch_id").cast("string").alias("request_id"),
    )


def stream_response_health(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    window: str = "10 minutes",
) -> DataFrame:
    """Upsert response counts by outcome, per index and time window, into `<output>/health`."""
    output = output_folder(spark, output)
    table = KeyedTable(
        spark, join_path(output, "health"), ["index_name", "window_start"]
    )
    outcomes_df = response_outcomes(
        runner.read_stream(spark, location, "responses", pace)
    )
    return runner.upsert_stream(
        table, response_health(outcomes_df, window), output, pace
    )


def stream_delivery_state(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each document's `stored` flag and latest status into `<output>/delivery_state`."""
    output = output_folder(spark, output)
    table = KeyedTable(
        spark, join_path(output, "delivery_state"), ["index_name", "doc_id"]
    )
    responses_df = deduplicate_responses(
        runner.read_stream(spark, location, "responses", pace)
    )
    states_df = document_states(response_items(responses_df)).withColumns(
        {
            "last_status": F.col("latest.item_status"),
            "last_at": F.col("latest.received_at"),
        }
    )
    return runner.upsert_stream(table, states_df.drop("latest"), output, pace)
