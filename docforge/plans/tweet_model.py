"""Tweet document schema and the transformations that build it from the six source tables.

A document contains the tweet's own fields, its author, its distinct mentioned accounts, its
distinct hashtags, its country and, for a retweet, the original tweet's document. It has no ids.
Each bridge table is aggregated to one row per tweet before it is joined to the tweets, which
avoids fan-out between mentions and hashtags. Originals and retweets are built in the same pass.

Jobs that store or send all documents partition by a `RangeLayout` of the tweet ids. Each tweet is
shuffled once and co-located with the data it embeds, so it is assembled in its target partition.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from docforge.functions.geometry import wkt_to_geojson
from docforge.functions.json_text import (
    json_object,
    json_string,
    json_time,
    to_sparse_json,
)
from docforge.functions.text import clean_text
from docforge.operators import nesting, shaping
from docforge.operators.balance import (
    fits_broadcast,
    with_shuffle_hint,
    broadcast_or_shuffle,
    spread,
)
from docforge.operators.joins import (
    replicate_to_ranges,
    semi_join,
    lookup_for_wide_rows,
    within_range,
)
from docforge.operators.layout import (
    PART,
    RangeLayout,
    balanced_layout,
    partition_columns,
    with_shuffle_reuse,
    batch_aligned_layout,
)
from docforge.operators.sequence import assign_sequence, filter_by_sequence_ids
from docforge.session import run_concurrently
from docforge.sources.schemas import ACCOUNTS, LONG, TEXT, TWEETS, columns
from docforge.sources.tables import TweetSources
from docforge.storage import stage

TWEET_INDEX = "tweets_raw"
UNDATED = "undated"
ACCOUNT_TEXTS = ("screen_name", "name", "description")
COUNTRY_FIELDS = {"country_code": "code", "country_name": "name"}

# Document schemas, with fields in serialization order. All fields are optional.
ACCOUNT_DOCUMENT = StructType([field for field in ACCOUNTS if field.name != "id"])
PARENT_DOCUMENT = columns(
    content=TEXT,
    author=ACCOUNT_DOCUMENT,
    hashtags=ArrayType(TEXT),
    mentions=ArrayType(ACCOUNT_DOCUMENT),
    location=VariantType(),
    retweet_count=LONG,
    favorite_count=LONG,
    happended_at=TEXT,
    country_code=TEXT,
    country_name=TEXT,
)
TWEET_DOCUMENT = StructType(
    [*PARENT_DOCUMENT[:2], StructField("parent", PARENT_DOCUMENT), *PARENT_DOCUMENT[2:]]
)


def posting_day() -> Column:
    """Return the tweet's date as a string, or `UNDATED` if it is null."""
    return F.coalesce(F.col("happended_at").cast("date").cast("string"), F.lit(UNDATED))


def account_profiles(accounts: DataFrame) -> DataFrame:
    """Add a `doc` struct column containing the normalized profile."""
    normalized = shaping.normalize_columns(accounts, ACCOUNT_TEXTS)
    return shaping.build_documents(
        normalized, {name: name for name in ACCOUNT_DOCUMENT.names}
    )


def account_documents(accounts: DataFrame) -> DataFrame:
    """Replace the profile columns with `jsn`. An all-null profile serializes to `{}`."""
    return shaping.serialize_documents(
        account_profiles(accounts).drop(*ACCOUNT_DOCUMENT.names)
    )


def mentioned_accounts(
    tweet_mentions: DataFrame, accounts: DataFrame, layout: RangeLayout | None = None
) -> DataFrame:
    """Join mentions to their account profiles (`doc`), dropping unmatched mentions."""
    profiles = account_profiles(accounts).select(
        *partition_columns(accounts), "id", "doc"
    )
    return nesting.join_bridge_table(
        tweet_mentions.dropna(), profiles, "account_id", layout=layout
    )


def linked_hashtags(
    tweet_hashtags: DataFrame, hashtags: DataFrame, layout: RangeLayout | None = None
) -> DataFrame:
    """Join `tweet_hashtags` rows to their hashtag `value`, dropping unmatched rows."""
    return nesting.join_bridge_table(
        tweet_hashtags.dropna(), hashtags, "hashtag_id", layout=layout
    )


def _rebalance_links(links: DataFrame, layout: RangeLayout | None) -> DataFrame:
    """Prepare a bridge table for aggregation. With a layout, deduplicate it to avoid skew."""
    if not layout:
        return spread(links, "tweet_id")
    # Apply the not-null filters the joins would infer, so all consumers reuse one shuffle.
    return links.where(
        reduce(and_, (F.col(name).isNotNull() for name in links.columns))
    ).distinct()


def _array_documents(df: DataFrame, array_col: str, size_col: str) -> DataFrame:
    size = F.size(array_col).cast("bigint").alias(size_col)
    return df.select(
        *partition_columns(df), "tweet_id", size, to_sparse_json(array_col).alias("jsn")
    )


def mentions_by_tweet(
    tweet_mentions: DataFrame, accounts: DataFrame, layout: RangeLayout | None = None
) -> DataFrame:
    """Aggregate each tweet's mentions into a JSON array, deduplicating identical profiles."""
    mentions = mentioned_accounts(
        _rebalance_links(tweet_mentions, layout), accounts, layout
    )
    nested = nesting.nest_objects(mentions, "tweet_id", "doc")
    return _array_documents(nested, "doc", "n_mentions")


def hashtags_by_tweet(
    tweet_hashtags: DataFrame, hashtags: DataFrame, layout: RangeLayout | None = None
) -> DataFrame:
    """Aggregate each tweet's distinct hashtags into a JSON array. Values are not normalized."""
    joined = linked_hashtags(_rebalance_links(tweet_hashtags, layout), hashtags, layout)
    nested = nesting.nest_values(joined, "tweet_id", "value")
    return _array_documents(nested, "value", "n_hashtags")


def _colocate_accounts(sources: TweetSources, layout: RangeLayout | None) -> DataFrame:
    """Replicate accounts to each range once, for both the author and mention joins."""
    if not layout or fits_broadcast(sources.accounts):
        return sources.accounts
    mentions = (
        _rebalance_links(sources.tweet_mentions, layout)
        .dropna()
        .select("tweet_id", "account_id")
    )
    references = sources.tweets.select("id", "author_id").union(mentions)
    return replicate_to_ranges(
        sources.accounts, "id", references.toDF("tweet_id", "id"), layout
    )


@dataclass(frozen=True)
class DocumentParts:
    """The data embedded in tweet documents, excluding parents, as lazy plans or stored tables.

    With a `layout`, documents are built per range and include their `partition_columns`.
    """

    authors: DataFrame
    mentions: DataFrame
    hashtags: DataFrame
    countries: DataFrame
    layout: RangeLayout | None = None

    @classmethod
    def of(
        cls, sources: TweetSources, layout: RangeLayout | None = None
    ) -> "DocumentParts":
        """Build the query plan for each part from the source tables."""
        accounts = _colocate_accounts(sources, layout)
        plans = run_concurrently(
            sources.tweets.sparkSession,
            partial(account_documents, accounts),
            partial(mentions_by_tweet, sources.tweet_mentions, accounts, layout),
            partial(
                hashtags_by_tweet, sources.tweet_hashtags, sources.hashtags, layout
            ),
        )
        return cls(*plans, sources.countries, layout)


def _document_fields(
    tweets: DataFrame,
    parts: DocumentParts,
    labels: DataFrame | None = None,
    links_required: bool = False,
) -> DataFrame:
    """Return one row per `tweet_id`, with every document field except `parent` as JSON text."""
    keyed_tweets = tweets.withColumnRenamed("id", "tweet_id")
    json_exprs = {
        "content": json_string(clean_text("content")),
        "happended_at": json_time("happended_at"),
    }
    layout = parts.layout
    apply_layout = layout.place if layout else lambda x: x
    df = (
        apply_layout(keyed_tweets) if layout else spread(keyed_tweets, "tweet_id")
    ).withColumns(json_exprs)
    # All joins of these wide rows use tweet_id as the join key, so they share one shuffle.
    join_fn = nesting.attach_required if links_required else nesting.attach_optional
    for name, arrays in (("hashtags", parts.hashtags), ("mentions", parts.mentions)):
        aliased = arrays.select(
            *partition_columns(arrays), "tweet_id", F.col("jsn").alias(name)
        )
        df = join_fn(df, apply_layout(aliased), "tweet_id")
    if labels is not None:
        df = nesting.attach_optional(df, apply_layout(labels), "tweet_id")
    country_exprs = (
        json_string(source).alias(name) for name, source in COUNTRY_FIELDS.items()
    )
    author_exprs = ("id AS author_id", "jsn AS author")
    dimensions = {
        "author_id": parts.authors.selectExpr(
            *partition_columns(parts.authors), *author_exprs
        ),
        "country_id": parts.countries.select(
            F.col("id").alias("country_id"), *country_exprs
        ),
    }
    for key, dimension in dimensions.items():
        df = lookup_for_wide_rows(
            df, dimension, key, keyed_tweets.select("tweet_id", key), layout
        )
    # This conversion does not support codegen, so it gets its own projection.
    return df.withColumn("location", wkt_to_geojson("location"))


def _document_json(schema: StructType) -> Column:
    return json_object({name: name for name in schema.names}).alias("jsn")


def parent_documents(
    tweets: DataFrame, parts: DocumentParts, all_roots: bool = False
) -> DataFrame:
    """Return `tweet_id` and `jsn` for the tweets that can be embedded in a retweet.

    These are the original tweets with at least one mention and one hashtag, or all original
    tweets if `all_roots` is set.
    """
    df = _document_fields(
        nesting.filter_root_rows(tweets), parts, links_required=not all_roots
    )
    return df.select("tweet_id", _document_json(PARENT_DOCUMENT))


def tweet_sequence(tweets: DataFrame) -> DataFrame:
    """Assign each `tweet_id` a sequential `id`, starting at 1, in lexicographic order."""
    return assign_sequence(
        tweets.select(F.col("id").alias("tweet_id")), ["tweet_id"], "id"
    )


def sequence_layout(sequence: DataFrame, batch_size: int = 1) -> RangeLayout:
    """Return tweet id ranges aligned to the batch boundaries of a `tweet_sequence`."""
    return batch_aligned_layout(sequence, "tweet_id", "id", batch_size)


def is_embeddable(all_roots: bool = False) -> Column:
    """Return whether a tweet can be embedded, based on `parent_id`, `mentions` and `hashtags`."""
    has_links = F.col("mentions").isNotNull() & F.col("hashtags").isNotNull()
    return F.col("parent_id").isNull() & (has_links | all_roots)


def assemble_documents(
    tweets: DataFrame,
    parts: DocumentParts,
    all_roots: bool = False,
    labels: DataFrame | None = None,
    parent_key: str = "parent_id",
) -> DataFrame:
    """Build one document per tweet, returning `tweet_id`, `has_parent` and `jsn`.

    Extra columns in `tweets` are passed through. `labels` adds columns keyed by `tweet_id`, such
    as sequence ids. It is joined while rows are already partitioned by tweet, to avoid shuffling
    the assembled documents. `parent_key`, a column of either input, identifies the parent to embed.
    """
    keyed_tweets = tweets.withColumnRenamed("id", "tweet_id")
    df = nesting.embed_own_parent(
        _document_fields(tweets, parts, labels),
        F.when(is_embeddable(all_roots), _document_json(PARENT_DOCUMENT)),
        parent_key,
        "tweet_id",
        keys_from=keyed_tweets if parent_key in tweets.columns else labels,
        layout=parts.layout,
    )
    return df.select(
        *partition_columns(df),
        *(["tweet_id"] if labels is None else labels.columns),
        *(name for name in tweets.columns if name not in (*TWEETS.names, PART)),
        F.col("parent").isNotNull().alias("has_parent"),
        _document_json(TWEET_DOCUMENT),
    )


def has_field(name: str) -> Column:
    """Return whether the tweet document in `jsn` contains the named field at any depth."""
    # Quotes inside string values are escaped, so only a JSON key can match.
    return F.col("jsn").contains(f'{{"{name}":') | F.col("jsn").contains(f',"{name}":')


def select_parent_documents(
    documents: DataFrame, tweets: DataFrame, all_roots: bool = False
) -> DataFrame:
    """Filter the sequence-numbered documents of `tweets` to the rows of `parent_documents`."""
    has_links = has_field("hashtags") & has_field("mentions")
    candidates = documents.where(~has_field("parent") & (has_links | all_roots))
    roots = nesting.filter_root_rows(tweets).select(F.col("id").alias("tweet_id"))
    sequence_ids = candidates.select("tweet_id", "id").join(
        broadcast_or_shuffle(roots), "tweet_id", "left_semi"
    )
    return filter_by_sequence_ids(candidates, "id", sequence_ids.select("id")).select(
        "tweet_id", "jsn"
    )


def assemble_new_documents(
    tweets: DataFrame, parts: DocumentParts, parents: DataFrame
) -> DataFrame:
    """Return `tweet_id` and `jsn` for new tweets, using stored parts and parent documents.

    If the stored tables are sorted by key, only the key ranges the tweets span are scanned.
    """
    ids = tweets.select(F.col("id").alias("tweet_id"))
    in_key_range = within_range("tweet_id", ids)
    can_broadcast = fits_broadcast(ids)
    layout = balanced_layout(ids, "tweet_id")

    def prune(arrays: DataFrame) -> DataFrame:
        pruned = arrays.where(in_key_range)
        return (
            pruned.join(F.broadcast(ids), "tweet_id", "left_semi")
            if can_broadcast
            else pruned
        )

    pruned_parts = replace(
        parts,
        mentions=prune(parts.mentions),
        hashtags=prune(parts.hashtags),
        layout=layout,
    )
    pruned_parents = parents.where(within_range("tweet_id", tweets.select("parent_id")))
    parent_links = tweets.select(F.col("id").alias("tweet_id"), "parent_id")
    df = nesting.embed_parent(
        _document_fields(tweets, pruned_parts),
        pruned_parents,
        pk="tweet_id",
        keys_from=parent_links,
        layout=layout,
    )
    return df.select("tweet_id", _document_json(TWEET_DOCUMENT))


def tweet_documents(
    sources: TweetSources,
    all_roots: bool = False,
    labels: DataFrame | None = None,
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Build all tweet documents directly from the source tables; see `assemble_documents`."""
    return assemble_documents(
        sources.tweets, DocumentParts.of(sources, layout), all_roots, labels
    )


def _with_parent_ids(selected: DataFrame) -> DataFrame:
    """Return the distinct ids of `selected` (flagged `is_chosen`) and their direct parents."""
    ids = selected.select(
        F.posexplode(F.array("id", "parent_id")).alias("steps_up", "id")
    ).dropna()
    return ids.groupBy("id").agg(F.bool_or(F.col("steps_up") == 0).alias("is_chosen"))


def filter_sources(
    sources: TweetSources, selected: DataFrame, layout: RangeLayout | None = None
) -> TweetSources:
    """Filter the sources to the selected tweets, their direct parents and the bridge rows of both.

    `selected` holds the `id` and `parent_id` of those tweets, which are flagged with `is_chosen`.
    Tweets already partitioned by `layout` keep their partitioning.
    """
    # Staging the ids gives Spark size statistics. A small id set avoids shuffling the tweets.
    required = stage(_with_parent_ids(selected))
    if partition_columns(sources.tweets):
        tweets = with_shuffle_reuse(
            nesting.attach_required(sources.tweets, layout.place(required, "id"), "id")
        )
    else:
        tweets = required = stage(
            with_shuffle_hint(sources.tweets).join(broadcast_or_shuffle(required), "id")
        )
    return replace(
        sources,
        tweets=tweets,
        tweet_mentions=semi_join(
            sources.tweet_mentions, "tweet_id", required.select("id")
        ),
        tweet_hashtags=semi_join(
            sources.tweet_hashtags, "tweet_id", required.select("id")
        ),
    )


def documents_for_ids(
    sources: TweetSources,
    tweet_ids: DataFrame,
    layout: RangeLayout | None = None,
    parent_links: DataFrame | None = None,
) -> DataFrame:
    """Return `tweet_id` and `jsn` only for `tweet_ids`, a single column of distinct ids.

    `parent_links` holds every tweet's `id` and `parent_id` and is cheaper to read than the tweets.
    """
    parent_links = sources.tweets if parent_links is None else parent_links
    filtered = filter_sources(
        sources, parent_links.join(tweet_ids.toDF("id"), "id", "left_semi"), layout
    )
    documents = tweet_documents(filtered, layout=layout).where("is_chosen")
    return documents.select(*partition_columns(documents), "tweet_id", "jsn")
