"""Jobs that write the tweet documents table and its four component tables.

Each table is fully overwritten, so jobs are idempotent and safe to rerun after an interruption.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docforge.functions.columns import zero_if_null
from docforge.functions.text import byte_length
from docforge.operators.batching import DEFAULT_BATCH_SIZE, require_positive
from docforge.operators.layout import PART, RangeLayout
from docforge.operators.sets import union_with_label
from docforge.plans import tweet_model as model
from docforge.plans.staged_documents import paginate_table
from docforge.session import run_concurrently
from docforge.sinks.tables import refresh_table
from docforge.sources.tables import (
    TweetSources,
    load_sources,
    read_table,
    read_tables,
    require_unique_ids,
)
from docforge.storage import DOCUMENT_WRITE_OPTIONS, join_path, output_folder

__all__ = [
    "account_documents",
    "mentions_by_tweet",
    "hashtags_by_tweet",
    "parent_documents",
    "tweet_documents",
    "rebuild_document_tables",
    "verify_rebuild",
    "paginate_tables",
]

# Output table names.
ACCOUNTS_TABLE = "accounts_json"
MENTIONS_TABLE = "accounts_by_mention_json"
HASHTAGS_TABLE = "hashtags_by_mention_json"
PARENTS_TABLE = "parentless_tweets_json"
TWEETS_TABLE = "tweets_json"


def _write_table(rows: DataFrame, output: str | None, table: str) -> DataFrame:
    table_path = join_path(output_folder(rows.sparkSession, output), table)
    return refresh_table(rows.drop(PART), table_path, DOCUMENT_WRITE_OPTIONS)


def account_documents(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write each account as a cleaned, sparse JSON document. Fails on null or duplicate ids."""
    accounts = read_table(spark, location, "accounts")
    require_unique_ids({"accounts": accounts})
    return _write_table(model.account_documents(accounts), output, ACCOUNTS_TABLE)


def mentions_by_tweet(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the distinct documents of the accounts mentioned in each tweet."""
    tweet_mentions, accounts = read_tables(
        spark, location, "tweet_mentions", "accounts"
    )
    return _write_table(
        model.mentions_by_tweet(tweet_mentions, accounts), output, MENTIONS_TABLE
    )


def hashtags_by_tweet(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the distinct hashtag values for each tweet."""
    tweet_hashtags, hashtags = read_tables(
        spark, location, "tweet_hashtags", "hashtags"
    )
    return _write_table(
        model.hashtags_by_tweet(tweet_hashtags, hashtags), output, HASHTAGS_TABLE
    )


def parent_documents(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the documents for the original tweets embedded in retweets."""
    sources = load_sources(spark, location)
    parents = model.parent_documents(sources.tweets, model.DocumentParts.of(sources))
    return _write_table(parents, output, PARENTS_TABLE)


def tweet_documents(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write one nested document per tweet, numbered from 1, without writing component tables."""
    sources = load_sources(spark, location)
    sequence = model.tweet_sequence(sources.tweets)
    parts = model.DocumentParts.of(sources, model.sequence_layout(sequence))
    documents = model.assemble_documents(sources.tweets, parts, labels=sequence)
    return _write_table(documents.drop("has_parent"), output, TWEETS_TABLE)


def store_parts(
    sources: TweetSources,
    output: str,
    ordered: bool = False,
    layout: RangeLayout | None = None,
) -> model.DocumentParts:
    """Overwrite the author, mention and hashtag tables and return the stored versions.

    With `ordered`, mentions and hashtags are sorted by tweet id to support selective reads.
    Otherwise they are sorted by JSON within each partition, as similar arrays compress better
    when adjacent.
    """

    def write_arrays(
        aggregate: Callable, bridge: DataFrame, dim: DataFrame, table: str
    ) -> DataFrame:
        rows = aggregate(bridge, dim, layout)
        sort = rows.orderBy if ordered and not layout else rows.sortWithinPartitions
        return _write_table(sort("tweet_id" if ordered else "jsn"), output, table)

    mention_args = (model.mentions_by_tweet, sources.tweet_mentions, sources.accounts)
    hashtag_args = (model.hashtags_by_tweet, sources.tweet_hashtags, sources.hashtags)
    stored_tables = run_concurrently(
        sources.tweets.sparkSession,
        partial(
            _write_table,
            model.account_documents(sources.accounts),
            output,
            ACCOUNTS_TABLE,
        ),
        partial(write_arrays, *mention_args, MENTIONS_TABLE),
        partial(write_arrays, *hashtag_args, HASHTAGS_TABLE),
    )
    return model.DocumentParts(*stored_tables, sources.countries, layout)


def store_documents(
    sources: TweetSources,
    output: str,
    all_roots: bool = False,
    batch_size: int | None = None,
) -> dict[str, DataFrame]:
    """Overwrite all document tables in `output` except the parents table and return them by name.

    Component tables are read back from storage to avoid recomputation. With `batch_size`, the
    documents are written ready for export: sorted by id, with no batch split across files.
    """
    sequence = model.tweet_sequence(sources.tweets)
    parts = store_parts(
        sources, output, layout=model.sequence_layout(sequence, batch_size or 1)
    )
    documents = model.assemble_documents(sources.tweets, parts, all_roots, sequence)
    if batch_size:
        documents = documents.sortWithinPartitions("id")
    return {
        ACCOUNTS_TABLE: parts.authors,
        MENTIONS_TABLE: parts.mentions,
        HASHTAGS_TABLE: parts.hashtags,
        TWEETS_TABLE: _write_table(documents.drop("has_parent"), output, TWEETS_TABLE),
    }


def store_parents(
    documents: DataFrame, tweets: DataFrame, output: str, all_roots: bool = False
) -> DataFrame:
    """Overwrite the parents table with parents selected from the stored `documents` of `tweets`."""
    return _write_table(
        model.select_parent_documents(documents, tweets, all_roots),
        output,
        PARENTS_TABLE,
    )


def build_tables(
    sources: TweetSources, output: str, all_roots: bool = False
) -> dict[str, DataFrame]:
    """Overwrite all five tables in `output` and return them by name."""
    tables = store_documents(sources, output, all_roots)
    parents = store_parents(tables[TWEETS_TABLE], sources.tweets, output, all_roots)
    return tables | {PARENTS_TABLE: parents}


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and the total and maximum JSON size in bytes for each table."""
    json_bytes = byte_length("jsn")
    metrics = (
        F.count("*").alias("n_rows"),
        zero_if_null(F.sum(json_bytes)).alias("n_bytes"),
        zero_if_null(F.max(json_bytes)).alias("max_bytes"),
    )
    return union_with_label(
        {name: df.agg(*metrics) for name, df in tables.items()}, "table_name"
    )


def rebuild_document_tables(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Validate the source keys, overwrite all five tables and report the stored tables' sizes."""
    sources = load_sources(spark, location, check_ids=True)
    return table_sizes(build_tables(sources, output_folder(spark, output)))


def _table_fingerprints(tables: dict[str, DataFrame]) -> set[Row]:
    """Return the row count and an order-independent checksum for each table."""
    checksums = {
        name: df.agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64(*df.columns)).alias("hash")
        )
        for name, df in tables.items()
    }
    return set(union_with_label(checksums, "table_name").collect())


def verify_rebuild(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Rebuild the tables twice in place and fail unless both builds produce the same rows.

    A mismatch means the sources changed between builds. Returns the table sizes on success.
    """
    sources = load_sources(spark, location, check_ids=True)
    output = output_folder(spark, output)
    baseline = _table_fingerprints(build_tables(sources, output))
    tables = build_tables(load_sources(spark, location), output)
    if mismatched := sorted(
        row.table_name for row in _table_fingerprints(tables) - baseline
    ):
        raise RuntimeError(f"A second build gave other rows in {', '.join(mismatched)}")
    return table_sizes(tables)


def paginate_tables(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    page_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Write the tweet and account documents, then list the full pages of both tables and `docs`."""
    require_positive("page_size", page_size)
    output = output_folder(spark, output)
    builders = {TWEETS_TABLE: tweet_documents, ACCOUNTS_TABLE: account_documents}

    def write_and_paginate(table: str) -> DataFrame:
        builders[table](spark, location, output)
        return paginate_table(spark, output, table, page_size)

    tasks = {table: partial(write_and_paginate, table) for table in builders}
    tasks["docs"] = partial(paginate_table, spark, location, "docs", page_size)
    return union_with_label(
        dict(zip(tasks, run_concurrently(spark, *tasks.values()), strict=True)),
        "table_name",
    )
