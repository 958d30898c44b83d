"""Jobs that profile tweet documents to help size and configure the target index.

By default, the documents (or just their outlines) are built from the source tables. With `stored`,
`location` points to the output of a previous build or export, which is read in a single scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.text import byte_length, clean_text
from docforge.operators import profiling, quality
from docforge.operators.joins import lookup
from docforge.plans.document_tables import TWEETS_TABLE
from docforge.plans.tweet_model import (
    TWEET_DOCUMENT,
    documents_for_ids,
    has_field,
    tweet_documents,
)
from docforge.plans.tweet_outlines import tweet_outlines
from docforge.sources.schemas import TEXT, columns
from docforge.sources.tables import load_sources, read_table
from docforge.storage import stage

__all__ = [
    "duplicate_documents",
    "field_coverage",
    "field_cardinality",
    "document_sizes",
]

SIZE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _duplicate_candidates(tweets: DataFrame) -> DataFrame:
    """Return the ids of tweets whose cleaned text, counts and timestamp match another tweet's."""
    row_hash = F.xxhash64(
        clean_text("content"), "retweet_count", "favorite_count", "happended_at"
    )
    hashes = tweets.select("id", row_hash.alias("hash"))
    duplicate_hashes = (
        hashes.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    return stage(
        lookup(hashes, stage(duplicate_hashes), "hash", "left_semi").select("id")
    )


def duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Find tweets that are indistinguishable in the index because documents contain no ids.

    Full documents are built only for the few candidates whose tweet-level fields match.
    """
    sources = load_sources(spark, location)
    documents = documents_for_ids(sources, _duplicate_candidates(sources.tweets))
    duplicates = quality.duplicate_documents(documents, "tweet_id")
    return duplicates.select(
        "tweet_id", F.col("first_key").alias("first_tweet_id"), "n_copies"
    )


def _load_documents(spark: SparkSession, location: str, stored: bool) -> DataFrame:
    if stored:
        documents = read_table(spark, location, TWEETS_TABLE, schema=columns(jsn=TEXT))
        return documents.withColumn("has_parent", has_field("parent"))
    return tweet_documents(load_sources(spark, location))


def _load_outlines(spark: SparkSession, location: str, stored: bool) -> DataFrame:
    if stored:
        return profiling.parse_documents(
            _load_documents(spark, location, stored), TWEET_DOCUMENT
        )
    return tweet_outlines(load_sources(spark, location))


def field_coverage(
    spark: SparkSession, location: str, stored: bool = False
) -> DataFrame:
    """Count the documents containing each field, at any depth. A location counts as one field."""
    return profiling.field_coverage(
        _load_outlines(spark, location, stored), TWEET_DOCUMENT
    )


def field_cardinality(
    spark: SparkSession, location: str, stored: bool = False
) -> DataFrame:
    """Estimate the number of distinct values in each string field."""
    return profiling.field_cardinality(
        _load_outlines(spark, location, stored), TWEET_DOCUMENT
    )


def document_sizes(
    spark: SparkSession, location: str, stored: bool = False, accuracy: int = 10_000
) -> DataFrame:
    """Report total, maximum and percentile byte sizes for documents with and without a parent."""
    sizes = _load_documents(spark, location, stored).withColumn(
        "size", byte_length("jsn")
    )
    summary = sizes.groupBy("has_parent").agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        F.percentile_approx("size", list(SIZE_PERCENTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    percentile_cols = {
        name: F.col("estimates")[i] for i, name in enumerate(SIZE_PERCENTILES)
    }
    return summary.withColumns(percentile_cols).drop("estimates")
