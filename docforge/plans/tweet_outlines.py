"""Tweet document outlines: structs with the same fields, but with strings replaced by hashes.

An outline preserves field presence and value equality. Strings are hashed on read, which keeps
them out of the joins, and using structs avoids a JSON serialization round trip.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions.geometry import wkt_to_geojson
from docforge.operators import nesting, shaping
from docforge.operators.balance import spread
from docforge.plans import tweet_model as model
from docforge.sources.tables import TweetSources


def _hash_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the given columns with their 64-bit hashes, preserving nulls."""
    return df.withColumns(
        {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns}
    )


def _hashed_profiles(accounts: DataFrame) -> DataFrame:
    hashed = _hash_columns(
        shaping.normalize_columns(accounts, model.ACCOUNT_TEXTS), model.ACCOUNT_TEXTS
    )
    return hashed.select("id", F.struct(*model.ACCOUNT_DOCUMENT.names).alias("profile"))


def _hashed_tweet_fields(tweets: DataFrame) -> DataFrame:
    normalized = shaping.normalize_columns(spread(tweets, "id"), ["content"])
    with_geojson = normalized.withColumn("location", wkt_to_geojson("location"))
    hashed = _hash_columns(with_geojson, ["content", "location", "happended_at"])
    return hashed.withColumnRenamed("id", "tweet_id")


def _with_arrays(df: DataFrame, sources: TweetSources) -> DataFrame:
    profiles = _hashed_profiles(sources.accounts).withColumnRenamed(
        "profile", "mentions"
    )
    hashtags = _hash_columns(sources.hashtags, ["value"]).withColumnRenamed(
        "value", "hashtags"
    )
    joined_mentions = nesting.join_bridge_table(
        sources.tweet_mentions.dropna(), profiles, "account_id"
    )
    joined_hashtags = model.linked_hashtags(sources.tweet_hashtags, hashtags)
    for arrays in (
        nesting.nest_objects(joined_mentions, "tweet_id", "mentions"),
        nesting.nest_values(joined_hashtags, "tweet_id", "hashtags"),
    ):
        df = nesting.attach_optional(df, arrays, "tweet_id")
    return df


def tweet_outlines(sources: TweetSources) -> DataFrame:
    """Return a `doc` struct per tweet with the `TWEET_DOCUMENT` fields. Missing fields are null."""
    df = _with_arrays(_hashed_tweet_fields(sources.tweets), sources)
    countries = _hash_columns(sources.countries, model.COUNTRY_FIELDS.values())
    for dimension, key, fields in (
        (_hashed_profiles(sources.accounts), "author_id", {"author": "profile"}),
        (countries, "country_id", model.COUNTRY_FIELDS),
    ):
        df = nesting.flatten_lookup(
            df, dimension, key, fields, keys_from=sources.tweets
        )
    parent_struct = F.when(
        model.is_embeddable(), F.struct(*model.PARENT_DOCUMENT.names)
    )
    df = nesting.embed_own_parent(
        df, parent_struct, pk="tweet_id", keys_from=sources.tweets
    )
    return df.select(F.struct(*model.TWEET_DOCUMENT.names).alias("doc"))
