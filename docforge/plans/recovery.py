"""Jobs that reconcile the sources with a response log to resume or repair an earlier export.

The log is the `responses` table in `log_location`, for example that export's `output`.
`log_location` defaults to the source location.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docforge.functions import bulk
from docforge.functions.columns import is_true, zero_if_null
from docforge.operators import batching
from docforge.operators.balance import with_shuffle_hint, spread
from docforge.operators.delivery_history import batch_attempts, document_states
from docforge.operators.joins import lookup
from docforge.operators.responses import (
    deduplicate_responses,
    response_items,
    response_outcomes,
)
from docforge.operators.sequence import assign_group_sequence, assign_sequence
from docforge.operators.sets import union_with_label
from docforge.plans.staged_documents import DOCS_INDEX
from docforge.plans.tweet_model import (
    TWEET_INDEX,
    UNDATED,
    documents_for_ids,
    posting_day,
)
from docforge.sinks.tables import refresh_table
from docforge.sources.tables import load_sources, read_table
from docforge.storage import LARGE_ROW_OPTIONS, join_path, output_folder, stage

__all__ = [
    "resume_unsent_batches",
    "retry_rejected_documents",
    "dead_letter_tweets",
    "reconcile_delivery",
    "delivery_progress",
    "orphaned_documents",
]

# Batch size that the upstream producers used to export `docs`.
PRODUCER_BATCH_SIZE = 20
_DOCUMENT_KEY = ["index_name", "doc_id"]
# Matches the suffix that `daily_index_batches` appends to index names.
_DAY_SUFFIX = r"-(\d{4}-\d\d-\d\d|undated)"
TWEET_INDEXES = f"{TWEET_INDEX}({_DAY_SUFFIX})?"


def read_logged_items(
    spark: SparkSession, location: str, index: str | None = None
) -> DataFrame:
    """Read the items of the deduplicated response log, optionally filtered to one index."""
    log = read_table(spark, location, "responses")
    if index is not None:
        log = log.where(F.col("index_name") == index)
    return response_items(spread(deduplicate_responses(log)))


def read_sendable_docs(spark: SparkSession, location: str) -> DataFrame:
    """Read staged rows with a non-null document, adding `doc_id` as the join key to responses."""
    docs = read_table(spark, location, "docs").where(F.col("jsn").isNotNull())
    return docs.withColumn("doc_id", F.col("id").cast("string"))


def resume_unsent_batches(
    spark: SparkSession,
    location: str,
    index: str = DOCS_INDEX,
    batch_size: int = PRODUCER_BATCH_SIZE,
    log_location: str | None = None,
) -> DataFrame:
    """Rebuild the requests from an interrupted export that were never accepted.

    `batch_size` must match the logged export. Accepted batches are skipped.
    Intended for logs from other exporters; to resume an `exports` job, rerun it instead.
    """
    log = read_table(spark, log_location or location, "responses")
    outcomes = response_outcomes(log.where(F.col("index_name") == index))
    attempts = batch_attempts(outcomes).select("batch_id", "n_attempts", "n_accepted")
    docs = batching.assign_batches(read_table(spark, location, "docs"), batch_size)
    joined = docs.where(F.col("jsn").isNotNull()).join(attempts, "batch_id", "left")
    unsent = joined.where(zero_if_null("n_accepted") == 0).withColumn(
        "n_attempts", zero_if_null("n_attempts")
    )
    actions = batching.frame_actions(unsent, "jsn", index, "id")
    return batching.pack_requests(actions, ["batch_id", "n_attempts"]).drop(
        "first_id", "last_id"
    )


def retry_rejected_documents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    index: str = DOCS_INDEX,
    batch_size: int = batching.DEFAULT_BATCH_SIZE,
    log_location: str | None = None,
) -> DataFrame:
    """Rebatch documents rejected with transient errors into full bulk requests.

    The requests are written to `<output>/retry_requests` and can be sent with `send_archive`.
    """
    states = document_states(read_logged_items(spark, log_location or location, index))
    retryable = states.where(~F.col("stored") & bulk.is_transient("latest.item_status"))
    docs = with_shuffle_hint(read_sendable_docs(spark, location)).join(
        retryable, "doc_id"
    )
    retries = docs.select(
        "id", "jsn", "n_items", F.col("latest.item_status").alias("last_status")
    )
    batched = batching.assign_batches(
        assign_sequence(retries, ["id"]), batch_size, "seq", 1
    )
    actions = batching.frame_actions(batched, "jsn", index, "id")
    requests = batching.pack_requests(actions).withColumn("index_name", F.lit(index))
    refresh_table(
        requests,
        join_path(output_folder(spark, output), "retry_requests"),
        LARGE_ROW_OPTIONS,
    )
    return actions.select(
        "id",
        "n_items",
        "last_status",
        F.col("batch_id").alias("retry_batch_id"),
        "framed",
    )


def dead_letter_tweets(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    index: str = TWEET_INDEX,
    log_location: str | None = None,
) -> DataFrame:
    """Write permanently rejected tweets, with errors and documents, to `<output>/dead_letters`."""
    states = document_states(read_logged_items(spark, log_location or location, index))
    rejected = states.where(
        ~F.col("stored") & bulk.is_client_error("latest.item_status")
    )
    errors = rejected.select(F.col("doc_id").alias("tweet_id"), "latest.*")
    errors = stage(errors.drop("received_at", "pos"))
    documents = documents_for_ids(
        load_sources(spark, location), errors.select("tweet_id")
    )
    dead_letters = with_shuffle_hint(errors).join(documents, "tweet_id")
    return refresh_table(
        dead_letters, join_path(output_folder(spark, output), "dead_letters")
    )


def _expected_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return the `index_name` and `doc_id` of every source document that should be indexed."""
    ids_by_index = {
        TWEET_INDEX: read_table(spark, location, "tweets").select(
            F.col("id").alias("doc_id")
        ),
        DOCS_INDEX: read_sendable_docs(spark, location).select("doc_id"),
    }
    return union_with_label(ids_by_index, "index_name")


def reconcile_delivery(
    spark: SparkSession, location: str, log_location: str | None = None
) -> DataFrame:
    """Classify expected and logged documents as `stored`, `refused`, `unanswered` or `unknown`."""
    expected = _expected_documents(spark, location).withColumn("expected", F.lit(True))
    logged_states = document_states(read_logged_items(spark, log_location or location))
    state = (
        F.when(~is_true("expected"), "unknown")
        .when(F.col("n_items").isNull(), "unanswered")
        .when(F.col("stored"), "stored")
        .otherwise("refused")
    )
    return expected.join(logged_states, _DOCUMENT_KEY, "full").select(
        *_DOCUMENT_KEY, zero_if_null("n_items").alias("n_items"), state.alias("state")
    )


def _stored_documents(spark: SparkSession, log_location: str) -> DataFrame:
    """Return the documents currently in each index according to the response log.

    `stored_at` is the time of the first successful write after the latest delete, if any.
    """
    arrival = F.struct("received_at", "response_id", "pos").alias("arrival")
    items = read_logged_items(spark, log_location).where(
        bulk.is_action_applied("action", "item_status")
    )
    join_key = F.to_json(F.struct(*_DOCUMENT_KEY)).alias("document")
    applied = stage(
        items.dropna(subset="doc_id").select(
            *_DOCUMENT_KEY, join_key, "action", arrival
        )
    )
    is_delete = F.col("action") == "delete"
    deletions = (
        applied.where(is_delete)
        .groupBy("document")
        .agg(F.max("arrival").alias("deletion"))
    )
    writes = lookup(applied.where(~is_delete), deletions, "document")
    live_writes = writes.where(~is_true(F.col("arrival") < F.col("deletion")))
    return live_writes.groupBy(*_DOCUMENT_KEY).agg(
        F.min("arrival.received_at").alias("stored_at")
    )


def _source_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the `source`, `doc_id` and `day` of every exportable row."""
    tweets = read_table(spark, location, "tweets")
    docs = read_sendable_docs(spark, location)
    rows_by_source = {
        "tweets": tweets.select(
            F.col("id").alias("doc_id"), posting_day().alias("day")
        ),
        "docs": docs.select("doc_id", F.lit(UNDATED).alias("day")),
    }
    return union_with_label(rows_by_source, "source")


def _with_source(df: DataFrame, tweet_indexes: str, docs_indexes: str) -> DataFrame:
    """Add the `source` whose pattern fully matches `index_name`, or null if neither matches."""
    patterns = {"tweets": tweet_indexes, "docs": docs_indexes}
    source_matches = (
        F.when(F.col("index_name").rlike(rf"\A(?:{p})\z"), name)
        for name, p in patterns.items()
    )
    return df.withColumn("source", F.coalesce(*source_matches))


def delivery_progress(
    spark: SparkSession,
    location: str,
    window: str = "10 minutes",
    log_location: str | None = None,
    tweet_indexes: str = TWEET_INDEXES,
    docs_indexes: str = DOCS_INDEX,
) -> DataFrame:
    """Count the expected documents stored per index and time window, with a running total.

    Deleted documents are excluded. `tweet_indexes` and `docs_indexes` are regexes matching the
    target indexes for tweets and staged documents. An index with a date suffix expects only that
    day's documents. For unmatched indexes, all stored documents count and `n_expected` is null.
    """
    source_rows = _source_rows(spark, location)
    stored = _stored_documents(spark, log_location or location)
    stored = _with_source(stored, tweet_indexes, docs_indexes)
    joined = stored.join(with_shuffle_hint(source_rows), ["source", "doc_id"], "left")
    index_day = F.regexp_extract("index_name", rf"{_DAY_SUFFIX}\z", 1)
    is_expected = (index_day == F.col("day")) | (
        (index_day == "") & F.col("day").isNotNull()
    )
    window_counts = (
        joined.where(is_expected | F.col("source").isNull())
        .groupBy(
            "index_name",
            "source",
            index_day.alias("day"),
            F.window("stored_at", window),
        )
        .count()
    )
    source_days = source_rows.select(
        "source", F.explode(F.array("day", F.lit(""))).alias("day")
    )
    expected_counts = source_days.groupBy("source", "day").agg(
        F.count("*").alias("n_expected")
    )
    # Already aggregated to one row per index and window, regardless of document count.
    running_total = F.sum("count").over(
        Window.partitionBy("index_name").orderBy("window")
    )
    return window_counts.join(expected_counts, ["source", "day"], "left").select(
        "index_name",
        F.col("window.start").alias("window_start"),
        F.col("count").alias("n_stored"),
        running_total.alias("n_stored_so_far"),
        "n_expected",
    )


def orphaned_documents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batch_size: int = batching.DEFAULT_BATCH_SIZE,
    log_location: str | None = None,
    tweet_indexes: str = TWEET_INDEXES,
    docs_indexes: str = DOCS_INDEX,
) -> DataFrame:
    """Find documents that are still indexed but are missing from their source.

    Delete requests are written to `<output>/delete_requests` for review before being sent with
    `send_archive`. `tweet_indexes` and `docs_indexes` are regexes matching the target indexes for
    tweets and staged documents. Unmatched indexes cannot be checked and are listed in
    `<output>/unjudged_indexes`.
    """
    output = output_folder(spark, output)
    stored = _stored_documents(spark, log_location or location)
    stored = stage(_with_source(stored, tweet_indexes, docs_indexes))
    unmatched_indexes = (
        stored.where(F.col("source").isNull()).groupBy("index_name").count()
    )
    refresh_table(unmatched_indexes, join_path(output, "unjudged_indexes"))
    source_rows = with_shuffle_hint(_source_rows(spark, location).drop("day"))
    orphans = stored.dropna().join(source_rows, ["source", "doc_id"], "left_anti")
    numbered = assign_group_sequence(stage(orphans), "index_name", ["doc_id"], "id")
    batched = batching.assign_batches(numbered, batch_size, first_id=1)
    actions = batched.withColumn(
        "framed", bulk.build_action_line(F.col("index_name"), "doc_id", "delete")
    )
    requests = batching.pack_requests(
        actions, ["index_name", "batch_id"], id_col="doc_id"
    )
    refresh_table(requests, join_path(output, "delete_requests"), LARGE_ROW_OPTIONS)
    return batched.select(*_DOCUMENT_KEY, "stored_at", "batch_id")
