"""Jobs that export documents to a search index.

Without an `endpoint`, a job is a dry run: documents are built, batched and logged, but no requests
leave the cluster. To resume an interrupted export, rerun it with the same `output`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.columns import zero_if_null
from docforge.operators.batching import DEFAULT_BATCH_SIZE, require_positive
from docforge.operators.changes import latest_per_key
from docforge.operators.responses import classify_responses, response_items
from docforge.plans.document_tables import TWEETS_TABLE, store_documents, store_parents
from docforge.plans.staged_documents import DOCS_INDEX
from docforge.plans.tweet_model import TWEET_INDEX
from docforge.session import run_concurrently
from docforge.sinks import bulk
from docforge.sinks.endpoint import Endpoint
from docforge.sources.schemas import SCHEMAS
from docforge.sources.tables import load_sources, read_table
from docforge.storage import output_folder

__all__ = ["export_tweets", "export_documents", "export_attempts"]


def has_content(document: bytes) -> bool:
    """Return whether a tweet document has searchable `content`, always first when present."""
    return document.startswith(b'{"content":')


def request_report(delivery: bulk.DeliveryResult) -> DataFrame:
    """Return one row per export request with its latest `status`, `outcome` and `n_failed`."""
    outcomes = classify_responses(delivery.responses).drop("content", "request")
    latest_responses = latest_per_key(outcomes, bulk.REQUEST_KEY, "response_id")
    failure_counts = delivery.refused.groupBy("response_id").agg(
        F.count("*").alias("n_failed")
    )
    # Responses also report errors for documents that already exist, which are not failures.
    has_only_conflicts = (F.col("outcome") == "item_errors") & F.col(
        "n_failed"
    ).isNull()
    outcome = F.when(has_only_conflicts, "ok").otherwise(F.col("outcome"))
    report = latest_responses.join(failure_counts, "response_id", "left")
    return report.withColumns(
        {"n_failed": zero_if_null("n_failed"), "outcome": outcome}
    )


def attempt_report(responses: DataFrame) -> DataFrame:
    """Summarize the attempts for each request in an export's response log, across all runs."""
    return responses.groupBy(*bulk.REQUEST_KEY, "n_docs").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(~F.col("accepted")).alias("n_refused"),
        F.count_if("accepted").alias("n_accepted"),
        F.min(F.when(F.col("accepted"), F.col("run"))).alias("accepted_in_run"),
        F.max_by("status", "response_id").alias("status"),
        F.bool_or("accepted").alias("accepted"),
    )


def export_tweets(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    endpoint: Endpoint | None = None,
    index: str = TWEET_INDEX,
    batch_size: int = DEFAULT_BATCH_SIZE,
    file_format: str = "parquet",
    all_roots: bool = False,
) -> DataFrame:
    """Export tweets end to end from the six source tables and return one report row per request.

    Rebuilds the five document tables in `output` and sends the documents in sequence id order,
    using the tweet id as the document id. Rejected documents are written to `refused` and do not
    fail the run; a rejected request does.
    """
    require_positive("batch_size", batch_size)
    output = output_folder(spark, output)
    endpoint = endpoint or Endpoint.dry_run(has_content)
    sources = load_sources(spark, location, file_format, check_ids=True)
    documents = store_documents(sources, output, all_roots, batch_size)[TWEETS_TABLE]
    send = partial(bulk.export_documents, id_col="tweet_id", ordered=True)
    # Sending is I/O-bound and does not need the parents table, so write that table concurrently.
    delivery, _ = run_concurrently(
        spark,
        partial(send, documents, endpoint, index, output, batch_size),
        partial(store_parents, documents, sources.tweets, output, all_roots),
    )
    return request_report(delivery).select(
        "batch_id",
        F.col("first_id").alias("first_tweet_id"),
        F.col("last_id").alias("last_tweet_id"),
        "n_docs",
        "n_bytes",
        "status",
        "n_failed",
        "outcome",
    )


def export_documents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    endpoint: Endpoint | None = None,
    index: str = DOCS_INDEX,
    batch_size: int = DEFAULT_BATCH_SIZE,
    table: str = "docs",
) -> DataFrame:
    """Export a staged table with `id` and `jsn` columns and return each row's bulk item status.

    Rows with a null document are skipped and have a null batch, position and status.
    """
    output = output_folder(spark, output)
    endpoint = endpoint or Endpoint.dry_run()
    docs = read_table(spark, location, table, schema=SCHEMAS["docs"])
    delivery = bulk.export_documents(docs, endpoint, index, output, batch_size)
    item_results = response_items(delivery.responses).select(
        F.col("doc_id").try_cast("bigint").alias("id"), "batch_id", "pos", "item_status"
    )
    return docs.select("id").join(item_results, "id", "left")


def export_attempts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    endpoint: Endpoint | None = None,
    index: str = DOCS_INDEX,
    batch_size: int = DEFAULT_BATCH_SIZE,
    table: str = "docs",
) -> DataFrame:
    """Export like `export_documents`, but report attempts per request across retries and reruns."""
    output = output_folder(spark, output)
    endpoint = endpoint or Endpoint.dry_run()
    docs = read_table(spark, location, table, schema=SCHEMAS["docs"])
    delivery = bulk.export_documents(docs, endpoint, index, output, batch_size)
    return attempt_report(delivery.responses)
