"""Streaming jobs that keep documents and their component tables up to date.

Each job needs its own `output` folder. Rerunning with the same folder resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.text import clean_text
from docforge.operators.changes import is_delete, latest_per_key
from docforge.operators.joins import semi_join, lookup, within_range
from docforge.operators.layout import balanced_layout
from docforge.operators.nesting import filter_root_rows
from docforge.plans import document_tables
from docforge.plans import tweet_model as model
from docforge.sinks.tables import KeyedTable, empty_table, read_or_empty, refresh_table
from docforge.sources.schemas import LONG, TEXT, TIME, columns
from docforge.sources.tables import load_sources, read_table
from docforge.storage import DOCUMENT_WRITE_OPTIONS, join_path, output_folder
from docforge.streaming import runner
from docforge.streaming.runner import AVAILABLE_NOW, Pace

__all__ = [
    "stream_tweet_documents",
    "stream_account_documents",
    "stream_hashtag_arrays",
    "stream_parent_match",
]

_DOCUMENTS = columns(tweet_id=TEXT, jsn=TEXT)
_HASHTAG_ARRAYS = columns(tweet_id=TEXT, n_hashtags=LONG, jsn=TEXT)
_PENDING_RETWEETS = columns(tweet_id=TEXT, parent_id=TEXT, portion=LONG)
_MATCHES = columns(
    tweet_id=TEXT,
    parent_id=TEXT,
    parent_content=TEXT,
    parent_author_id=LONG,
    parent_happended_at=TIME,
)


def stream_tweet_documents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    arrivals: str | None = None,
) -> DataFrame:
    """Append a document to `<output>/documents` for each incoming tweet.

    Tweets are streamed from `arrivals`, which defaults to `location`. Embedded data, including
    parent documents, is built from the tables in `location` once at startup and stored sorted by
    tweet ID, so each micro-batch reads only the ID range it covers.
    """
    output = output_folder(spark, output)
    documents_path = join_path(output, "documents")
    sources = load_sources(spark, location)
    layout = balanced_layout(
        sources.tweets.select(F.col("id").alias("tweet_id")), "tweet_id"
    )
    parts = document_tables.store_parts(sources, output, ordered=True, layout=layout)
    parents = model.parent_documents(sources.tweets, parts).sortWithinPartitions(
        "tweet_id"
    )
    parents = refresh_table(
        parents,
        join_path(output, document_tables.PARENTS_TABLE),
        DOCUMENT_WRITE_OPTIONS,
    )

    def append_batch(tweets: DataFrame, batch_id: int) -> None:
        documents = model.assemble_new_documents(tweets, parts, parents)
        refresh_table(
            documents,
            runner.micro_batch_folder(documents_path, batch_id),
            DOCUMENT_WRITE_OPTIONS,
        )

    tweets = runner.read_stream(spark, arrivals or location, "tweets", pace)
    runner.run_stream(tweets, append_batch, output, pace)
    return read_or_empty(spark, documents_path, _DOCUMENTS)


def stream_account_documents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply upserts and deletes from the `account_changes` stream to `<output>/accounts_json`.

    The state holds the latest change for each changed account, including deletes, so an older
    change that arrives out of order has no effect.
    """
    output = output_folder(spark, output)
    table = KeyedTable(spark, join_path(output, document_tables.ACCOUNTS_TABLE), ["id"])
    initial_snapshot = model.account_documents(read_table(spark, location, "accounts"))
    table.create_if_missing(
        initial_snapshot.withColumn("change_id", F.lit(None).cast("bigint"))
    )
    changes = runner.read_stream(spark, location, "account_changes", pace).drop(
        "changed_at"
    )
    latest_changes = latest_per_key(model.account_documents(changes), ["id"])
    return runner.upsert_stream(
        table, latest_changes, output, pace, delete_where=is_delete()
    )


def stream_hashtag_arrays(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each tweet's hashtag array from the `tweet_hashtags` stream.

    The state holds only hashtag IDs. Their values are looked up for the tweets updated in each
    micro-batch, using a batch join that handles skew from popular hashtags.
    """
    output = output_folder(spark, output)
    table = KeyedTable(
        spark, join_path(output, document_tables.HASHTAGS_TABLE), ["tweet_id"]
    )
    hashtags = read_table(spark, location, "hashtags")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        exploded_links = batch_df.select(
            "tweet_id", F.explode("hashtag_ids").alias("hashtag_id")
        )
        with runner.computed_once(exploded_links) as all_links:
            table.merge(model.hashtags_by_tweet(all_links, hashtags))

    links = runner.read_stream(spark, location, "tweet_hashtags", pace).dropna()
    hashtag_ids = links.groupBy("tweet_id").agg(
        F.collect_set("hashtag_id").alias("hashtag_ids")
    )
    runner.run_stream(hashtag_ids, upsert_batch, output, pace)
    return table.read() if table.version() else empty_table(spark, _HASHTAG_ARRAYS)


def _parent_state(tweets: DataFrame) -> DataFrame:
    """Build state keyed by `parent_id`, where `parent` is that tweet, or null until it arrives.

    Each tweet emits a row for its own ID and its parent's ID, so each micro-batch outputs the
    state of every parent its retweets reference. Rows with the same key are partially aggregated
    before the shuffle, and additional retweets of a parent do not grow that key's state.
    """
    is_root = F.col("parent_id").isNull()
    parent_fields = F.struct(
        clean_text("content").alias("parent_content"),
        F.col("author_id").alias("parent_author_id"),
        F.col("happended_at").alias("parent_happended_at"),
    )
    parent_struct = F.struct(F.when(is_root, parent_fields).alias("root"))
    keyed = tweets.select(
        "*", F.explode(F.array_compact(F.array("id", "parent_id"))).alias("key")
    )
    state_updates = keyed.select(
        F.col("key").alias("parent_id"),
        F.when(keyed.key == keyed.id, parent_struct).alias("parent"),
    )
    return state_updates.groupBy("parent_id").agg(F.max("parent").alias("parent"))


def stream_parent_match(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each retweet with its original to `<output>/matches`, regardless of arrival order.

    A stream-stream join would keep all retweets of a viral tweet under one state key. Instead,
    retweets whose parent has not arrived are buffered in the append-only `<output>/waiting` table.
    Each original arrives only once, so a micro-batch checks that table for pending retweets only
    within the ID range of its own originals.
    """
    output = output_folder(spark, output)
    matches_path = join_path(output, "matches")
    pending_path = join_path(output, "waiting")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with runner.computed_once(batch_df) as df:
            parents = df.select("parent_id", "parent").dropna()
            new_tweets = df.where(F.col("tweet_id").isNotNull()).select(
                "tweet_id", "parent_id"
            )
            originals = filter_root_rows(new_tweets).select("tweet_id")
            pending_retweets = read_or_empty(
                df.sparkSession, pending_path, _PENDING_RETWEETS
            ).where(
                (F.col("portion") < batch_id) & within_range("parent_id", originals)
            )
            resolved_retweets = semi_join(
                pending_retweets.drop("portion"), "parent_id", originals
            )
            joined = lookup(
                new_tweets.dropna().unionByName(resolved_retweets), parents, "parent_id"
            )
            matches = joined.where(F.col("parent.root").isNotNull())
            refresh_table(
                matches.select("tweet_id", "parent_id", "parent.root.*"),
                runner.micro_batch_folder(matches_path, batch_id),
            )
            unmatched = joined.where(F.col("parent").isNull()).drop("parent")
            refresh_table(
                unmatched.orderBy("parent_id"),
                runner.micro_batch_folder(pending_path, batch_id),
            )

    tweets = runner.read_stream(spark, location, "tweets", pace)
    links = tweets.select(F.col("id").alias("tweet_id"), "parent_id")
    state_and_links = _parent_state(tweets).unionByName(links, allowMissingColumns=True)
    runner.run_stream(state_and_links, match_batch, output, pace)
    return read_or_empty(spark, matches_path, _MATCHES)
