"""Jobs that archive the tweet export as bulk request files, and load or replay those archives."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.columns import zero_if_null
from docforge.functions.text import byte_length
from docforge.operators import batching
from docforge.operators.batching import DEFAULT_BATCH_SIZE
from docforge.operators.joins import semi_join
from docforge.operators.layout import balanced_layout
from docforge.operators.sequence import assign_group_sequence
from docforge.plans import tweet_model as model
from docforge.plans.exports import request_report
from docforge.plans.tweet_model import TWEET_INDEX
from docforge.sinks import bulk
from docforge.sinks.bulk_files import write_bulk_files, write_request_table
from docforge.sinks.endpoint import Endpoint
from docforge.sources.bulk_files import load_bulk_files, read_bodies, read_requests
from docforge.sources.tables import TweetSources, load_sources
from docforge.storage import join_path, output_folder

__all__ = [
    "tweet_bulk_files",
    "daily_index_batches",
    "read_tweet_archive",
    "send_archive",
]

# Approximate number of consecutive documents in an index that one task packs into one file.
DOCUMENTS_PER_BUNDLE = 50_000


def archive_tweets(
    sources: TweetSources,
    path: str,
    index: str = TWEET_INDEX,
    batch_size: int = DEFAULT_BATCH_SIZE,
    with_ids: bool = True,
    compression: str = "gzip",
) -> None:
    """Write the tweet export to `path`, one file per bulk request, without shuffling documents."""
    batching.require_positive("batch_size", batch_size)
    sequence = model.tweet_sequence(sources.tweets)
    layout = model.sequence_layout(sequence, batch_size)
    documents = model.tweet_documents(sources, labels=sequence, layout=layout)
    id_col = "tweet_id" if with_ids else None
    requests = batching.request_batches(
        documents, index, batch_size, id_col, first_id=1
    )
    write_bulk_files(requests, path, compression, ceil(sequence.count() / batch_size))


def _compute_checksums(bodies: DataFrame, batch_size: int) -> DataFrame:
    n_lines = byte_length("request") - byte_length(F.replace("request", F.lit("\n")))
    files = bodies.withColumn("n_docs", (n_lines / 2).cast("bigint"))
    batch_offset = F.col("batch_id") * batch_size
    return files.select(
        "batch_id",
        (batch_offset + 1).alias("first_id"),
        (batch_offset + F.col("n_docs")).alias("last_id"),
        "n_docs",
        byte_length("request").alias("n_bytes"),
        F.sha2("request", 256).alias("sha256"),
    )


def tweet_bulk_files(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    index: str = TWEET_INDEX,
    batch_size: int = DEFAULT_BATCH_SIZE,
    with_ids: bool = False,
    compression: str = "none",
) -> DataFrame:
    """Write the tweet export to `<output>/requests` and return a file manifest with checksums."""
    path = join_path(output_folder(spark, output), "requests")
    archive_tweets(
        load_sources(spark, location), path, index, batch_size, with_ids, compression
    )
    return read_bodies(spark, path, partial(_compute_checksums, batch_size=batch_size))


def daily_index_batches(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    index_prefix: str = TWEET_INDEX,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Write requests for one index per day to the table `<output>/daily_requests`, and list them.

    Tweets without a time go to the index `<index_prefix>-undated`. Each index has a folder of its
    own. A rerun replaces the folders of the days that it has tweets for, and leaves the others.
    """
    path = join_path(output_folder(spark, output), "daily_requests")
    sources = load_sources(spark, location)
    index = F.concat(F.lit(f"{index_prefix}-"), model.posting_day())
    routes = sources.tweets.select(
        F.col("id").alias("tweet_id"), index.alias("index_name")
    )
    numbered = assign_group_sequence(routes, "index_name", ["tweet_id"], "id")
    labels = batching.assign_batches(numbered, batch_size, first_id=1)
    documents = model.tweet_documents(
        sources, labels=labels, layout=balanced_layout(routes, "tweet_id")
    )
    actions = batching.frame_actions(documents, "jsn", F.col("index_name"), "tweet_id")
    bundle_id = F.expr(f"batch_id div {ceil(DOCUMENTS_PER_BUNDLE / batch_size)}")
    partitioned = actions.withColumn("bundle", bundle_id).repartition(
        "index_name", "bundle"
    )
    requests = batching.pack_requests(
        partitioned, ["index_name", "bundle", "batch_id"], "tweet_id"
    )
    stored = write_request_table(requests.drop("bundle"), path, lie_together=True)
    return semi_join(
        stored.drop("request"), "index_name", routes.select("index_name")
    ).select(
        "index_name",
        "batch_id",
        F.col("first_id").alias("first_tweet_id"),
        F.col("last_id").alias("last_tweet_id"),
        "n_docs",
        "n_bytes",
    )


def read_tweet_archive(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load a directory of archived tweet requests into a typed table and return its main fields."""
    target = join_path(output_folder(spark, output), "archived_tweets")
    loaded = load_bulk_files(spark, location, model.TWEET_DOCUMENT, target)
    return loaded.where(F.col("action") != "delete").select(
        F.col("doc_id").alias("tweet_id"),
        "index_name",
        "doc.content",
        F.col("doc.happended_at").try_cast("timestamp_ntz").alias("happended_at"),
        "doc.country_code",
        F.col("doc.author.screen_name").alias("author_name"),
        F.col("doc.parent.author.screen_name").alias("parent_author_name"),
        zero_if_null(F.array_size("doc.hashtags")).alias("n_hashtags"),
        zero_if_null(F.array_size("doc.mentions")).alias("n_mentions"),
    )


def send_archive(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    endpoint: Endpoint | None = None,
    from_table: bool = False,
) -> DataFrame:
    """Replay archived requests unchanged and report each outcome. A rerun resumes delivery.

    `location` holds bulk files or, with `from_table`, a table like `daily_requests` or `given_up`.
    """
    output = output_folder(spark, output)
    endpoint = endpoint or Endpoint.dry_run()
    requests = (
        spark.read.parquet(location) if from_table else read_requests(spark, location)
    )
    report = request_report(bulk.deliver(requests, endpoint, output))
    return report.select(
        "index_name", "batch_id", "n_docs", "n_bytes", "status", "n_failed", "outcome"
    )
