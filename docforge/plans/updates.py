"""Incremental jobs that apply change logs to keep an index current without a full export."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.operators import batching
from docforge.operators.balance import with_shuffle_hint
from docforge.operators.changes import (
    apply_changes,
    diff_documents,
    is_delete,
    latest_per_key,
    with_digest,
)
from docforge.operators.joins import semi_join
from docforge.operators.layout import (
    PART,
    RangeLayout,
    balanced_layout,
    batch_aligned_layout,
)
from docforge.operators.nesting import attach_required, filter_root_rows
from docforge.operators.sequence import assign_sequence
from docforge.operators.sets import union_with_label, union_all
from docforge.plans import tweet_model as model
from docforge.session import run_concurrently
from docforge.sinks.tables import KeyedTable, refresh_table
from docforge.sources.tables import TweetSources, load_sources, read_table, read_tables
from docforge.storage import (
    DOCUMENT_WRITE_OPTIONS,
    REQUEST_WRITE_OPTIONS,
    join_path,
    output_folder,
    stage,
)

__all__ = ["merge_tweet_changes", "stale_documents", "incremental_export"]


def _unapplied_changes(log: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the latest change per id in `log`, if newer than that id's `change_id` in `table`."""
    latest = latest_per_key(log, ["id"])
    if not table.version():
        return latest
    applied = (
        table.read_with_deleted()
        .select("id", F.col("change_id").alias("seen"))
        .dropna()
    )
    is_newer = F.col("seen").isNull() | (F.col("change_id") > F.col("seen"))
    return (
        latest.join(with_shuffle_hint(applied), "id", "left")
        .where(is_newer)
        .select(*log.columns)
    )


def merge_tweet_changes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge `tweet_changes` into `<output>/tweets`, which is initialized from `tweets`.

    A change applies only if it is newer than the tweet's last change, including deletes, so the
    merge is idempotent and logs can be applied out of order. Other jobs can read the table.
    """
    target = KeyedTable(
        spark, join_path(output_folder(spark, output), "tweets"), ["id"]
    )
    tweets, log = read_tables(spark, location, "tweets", "tweet_changes")
    target.create_if_missing(tweets.withColumn("change_id", F.lit(None).cast("bigint")))
    target.merge(_unapplied_changes(log, target), delete_where=is_delete())
    return target.read()


def _account_references(
    tweets: DataFrame, tweet_mentions: DataFrame, account_ids: DataFrame
) -> DataFrame:
    """Find tweets that may embed the accounts, one row per `tweet_id` and reference type (`way`)."""
    tweet_keys = tweets.select(F.col("id").alias("tweet_id"), "author_id", "parent_id")
    mentioning_ids = semi_join(tweet_mentions, "account_id", account_ids).select(
        "tweet_id"
    )
    refs_by_type = {
        "by_author": semi_join(tweet_keys, "author_id", account_ids),
        "by_mention": tweet_keys.join(
            mentioning_ids.distinct(), "tweet_id", "left_semi"
        ),
    }
    direct_refs = stage(union_with_label(refs_by_type, "way"))
    indirect_refs = semi_join(
        tweet_keys, "parent_id", filter_root_rows(direct_refs).select("tweet_id")
    )
    return direct_refs.unionByName(indirect_refs.withColumn("way", F.lit("by_parent")))


def stale_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return tweets whose documents may be stale due to `account_changes`, with reason flags."""
    tweets, tweet_mentions, changes = read_tables(
        spark, location, "tweets", "tweet_mentions", "account_changes"
    )
    ref_types = ("by_author", "by_mention", "by_parent")
    refs_by_tweet = _account_references(
        tweets, tweet_mentions, changes.select("id")
    ).groupBy("tweet_id")
    return refs_by_tweet.agg(
        *(F.bool_or(F.col("way") == ref_type).alias(ref_type) for ref_type in ref_types)
    )


def _affected_tweet_ids(
    sources: TweetSources, tweet_ids: DataFrame, account_ids: DataFrame
) -> DataFrame:
    """Return the ids of changed tweets, their retweets, and tweets that embed a changed account.

    Only the current sources are needed: a tweet whose references changed is itself a changed tweet.
    """
    retweets = semi_join(
        sources.tweets.select("id", "parent_id"), "parent_id", tweet_ids
    )
    account_refs = _account_references(
        sources.tweets, sources.tweet_mentions, account_ids
    )
    id_dfs = (tweet_ids, retweets.select("id"), account_refs.select("tweet_id"))
    return union_all(ids.toDF("tweet_id") for ids in id_dfs).distinct()


def _record_changes(
    spark: SparkSession, location: str, output: str, log: str, run: int
) -> DataFrame:
    """Upsert a log's new changes, tagged with `run`, into its state table and return all rows."""
    state_table = KeyedTable(spark, join_path(output, f"latest_{log}"), ["id"])
    state_table.merge(
        _unapplied_changes(read_table(spark, location, log), state_table).withColumn(
            "run", F.lit(run)
        )
    )
    return state_table.read()


def _rebuild_affected(
    sources: TweetSources, location: str, output: str, run: int, layout: RangeLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of tweets affected by the changes in `run`, and their rebuilt documents."""
    spark = sources.tweets.sparkSession
    logs = ("tweet_changes", "account_changes")
    latest = run_concurrently(
        spark,
        *(partial(_record_changes, spark, location, output, log, run) for log in logs),
    )
    tweets, accounts = map(apply_changes, (sources.tweets, sources.accounts), latest)
    tweet_keys = stage(
        tweets.select("id", "author_id", "parent_id"), options=DOCUMENT_WRITE_OPTIONS
    )
    changed_ids = (
        changes.where(F.col("run") == run).select("id") for changes in latest
    )
    affected_ids = stage(
        _affected_tweet_ids(replace(sources, tweets=tweet_keys), *changed_ids)
    )
    partitioned_tweets = apply_changes(sources.tweets, latest[0], layout=layout)
    current_sources = replace(sources, tweets=partitioned_tweets, accounts=accounts)
    return affected_ids, model.documents_for_ids(
        current_sources, affected_ids, layout, tweet_keys
    )


def _change_requests(actions: DataFrame, index: str, batch_size: int) -> DataFrame:
    batching.require_positive("batch_size", batch_size)
    sequence = assign_sequence(actions.select("tweet_id"), ["tweet_id"], "id")
    layout = batch_aligned_layout(sequence, "tweet_id", "id", batch_size)
    numbered = attach_required(
        layout.place(actions), layout.place(sequence), "tweet_id"
    )
    batched = batching.assign_batches(numbered, batch_size, first_id=1)
    bulk_entries = batching.frame_changes(batched, index, "tweet_id")
    requests = batching.pack_requests(bulk_entries, [PART, "batch_id"], "tweet_id")
    return requests.drop(PART).withColumn("index_name", F.lit(index))


def incremental_export(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    index: str = model.TWEET_INDEX,
    batch_size: int = batching.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Apply both change logs to the stored documents and return the diff.

    `<output>/documents` is initialized from the source tables. The latest change per id is stored
    alongside it, so the logs can safely be rotated or replayed; only documents that may be
    affected by an unprocessed change are rebuilt.

    Actions are written to the request table `<output>/change_requests/after=<table version>`; post
    these in order with `send_archive`. A run commits by recording its actions in `<output>/runs`.
    If it is interrupted before that, the next run reprocesses its changes, so none are lost.
    """
    output = output_folder(spark, output)
    sources = load_sources(spark, location)
    target = KeyedTable(
        spark,
        join_path(output, "documents"),
        ["tweet_id"],
        options=DOCUMENT_WRITE_OPTIONS,
    )
    runs = KeyedTable(spark, join_path(output, "runs"), ["tweet_id"])
    run = runs.version() + 1
    layout = balanced_layout(
        sources.tweets.select(F.col("id").alias("tweet_id")), "tweet_id"
    )

    def bootstrap_documents() -> None:
        if not target.version():
            documents = model.tweet_documents(sources, layout=layout)
            target.merge(with_digest(documents.select("tweet_id", "jsn")))

    rebuild = partial(_rebuild_affected, sources, location, output, run, layout)
    _, (affected_ids, rebuilt) = run_concurrently(spark, bootstrap_documents, rebuild)
    changes = diff_documents(
        target.read(), with_digest(rebuilt), "tweet_id", affected_ids, layout
    )
    # Sorting clusters retweets of the same tweet, improving compression in all downstream writes.
    actions = stage(
        changes.drop("digest").sortWithinPartitions("jsn"),
        options=DOCUMENT_WRITE_OPTIONS,
    )
    if not actions.isEmpty():
        requests_path = join_path(
            output, "change_requests", f"after={target.version()}"
        )
        refresh_table(
            _change_requests(actions, index, batch_size),
            requests_path,
            REQUEST_WRITE_OPTIONS,
        )
        target.merge(with_digest(actions), delete_where=F.col("action") == "delete")
    runs.merge(actions.select("tweet_id", "action", F.lit(run).alias("run")))
    return actions
