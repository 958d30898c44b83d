"""Individual export steps exposed as standalone jobs for tracing field lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.text import single_line
from docforge.operators import batching, nesting, shaping
from docforge.plans import tweet_model as model
from docforge.plans.staged_documents import DOCS_INDEX, sparse_json
from docforge.sinks.bulk import send_bulk
from docforge.sinks.endpoint import Endpoint
from docforge.sinks.tables import refresh_table
from docforge.sources.tables import load_sources, read_table, read_tables
from docforge.storage import join_path, output_folder

__all__ = [
    "original_tweets",
    "resolved_hashtag_links",
    "tagged_tweets",
    "tweets_with_mentions",
    "tweets_with_authors",
    "tweets_with_countries",
    "tweets_with_parents",
    "countries_by_author",
    "mentioned_names",
    "full_profiles",
    "flat_tweet_documents",
    "json_line_pages",
    "store_sparse_documents",
    "post_staged_documents",
]


def _read_tweets(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    return read_table(spark, location, "tweets").select(
        F.col("id").alias("tweet_id"), *columns
    )


def original_tweets(spark: SparkSession, location: str) -> DataFrame:
    """Return tweets that are not retweets."""
    return nesting.filter_root_rows(read_table(spark, location, "tweets"))


def resolved_hashtag_links(spark: SparkSession, location: str) -> DataFrame:
    """Join tweet-hashtag links to hashtag values, dropping unmatched links but not duplicates."""
    links, hashtags = read_tables(spark, location, "tweet_hashtags", "hashtags")
    resolved = nesting.join_bridge_table(links, hashtags, "hashtag_id")
    return resolved.select("tweet_id", "hashtag_id", "value")


def tagged_tweets(spark: SparkSession, location: str) -> DataFrame:
    """Return only tweets that have hashtags, each with its hashtag array."""
    links, hashtags = read_tables(spark, location, "tweet_hashtags", "hashtags")
    tags = model.hashtags_by_tweet(links, hashtags).withColumnRenamed("jsn", "hashtags")
    return nesting.attach_required(
        _read_tweets(spark, location, "parent_id"), tags, "tweet_id"
    )


def tweets_with_mentions(spark: SparkSession, location: str) -> DataFrame:
    """Return every tweet with its mentions array, or null if it has no mentions."""
    links, accounts = read_tables(spark, location, "tweet_mentions", "accounts")
    mentions = model.mentions_by_tweet(links, accounts).withColumnRenamed(
        "jsn", "mentions"
    )
    return nesting.attach_optional(
        _read_tweets(spark, location, "parent_id"), mentions, "tweet_id"
    )


def tweets_with_authors(spark: SparkSession, location: str) -> DataFrame:
    """Return every tweet with its author's document."""
    authors = model.account_documents(read_table(spark, location, "accounts"))
    tweets = _read_tweets(spark, location, "author_id")
    return nesting.embed_lookup(tweets, authors, "author_id", "author").select(
        "tweet_id", "author"
    )


def tweets_with_countries(spark: SparkSession, location: str) -> DataFrame:
    """Return every tweet with its country code and name."""
    countries = read_table(spark, location, "countries")
    tweets = _read_tweets(spark, location, "country_id")
    flattened = nesting.flatten_lookup(
        tweets, countries, "country_id", model.COUNTRY_FIELDS
    )
    return flattened.drop("country_id")


def tweets_with_parents(spark: SparkSession, location: str) -> DataFrame:
    """Return every tweet with its embedded parent document, if any."""
    sources = load_sources(spark, location)
    parents = model.parent_documents(sources.tweets, model.DocumentParts.of(sources))
    tweets = sources.tweets.select(F.col("id").alias("tweet_id"), "parent_id")
    return nesting.embed_parent(tweets, parents, pk="tweet_id").select(
        "tweet_id", "parent"
    )


def countries_by_author(spark: SparkSession, location: str) -> DataFrame:
    """Collect the distinct countries each author tweeted from into a JSON array of objects."""
    countries = read_table(spark, location, "countries")
    country_docs = shaping.build_documents(countries, {"code": "code", "name": "name"})
    tweets = _read_tweets(spark, location, "author_id", "country_id")
    tweet_countries = nesting.join_bridge_table(tweets, country_docs, "country_id")
    return shaping.serialize_documents(
        nesting.nest_objects(tweet_countries, "author_id", "doc")
    )


def mentioned_names(spark: SparkSession, location: str) -> DataFrame:
    """Collect the distinct raw screen names mentioned in each tweet into a JSON array."""
    links, accounts = read_tables(spark, location, "tweet_mentions", "accounts")
    mentions = nesting.join_bridge_table(
        links, accounts.select("id", "screen_name"), "account_id"
    )
    names_by_tweet = nesting.nest_values(mentions, "tweet_id", "screen_name")
    return shaping.serialize_documents(names_by_tweet, "screen_name")


def full_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Serialize each account's cleaned profile to JSON, keeping null fields."""
    profiles = model.account_profiles(read_table(spark, location, "accounts"))
    return profiles.select(
        "id", F.to_json("doc", {"ignoreNullFields": "false"}).alias("jsn")
    )


def flat_tweet_documents(spark: SparkSession, location: str) -> DataFrame:
    """Serialize each tweet's text, counts and timestamp to JSON without cleaning or embedding."""
    fields = ("content", "retweet_count", "favorite_count", "happended_at")
    docs = shaping.build_documents(
        _read_tweets(spark, location, *fields), {name: name for name in fields}
    )
    return shaping.serialize_documents(docs).select("tweet_id", "jsn")


def json_line_pages(
    spark: SparkSession, location: str, page_size: int = batching.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Group the staged documents into NDJSON pages in id order, without bulk action lines."""
    docs = batching.assign_batches(read_table(spark, location, "docs"), page_size)
    lines = docs.withColumn("page", F.concat(single_line("jsn"), F.lit("\n")))
    return batching.concat_group(
        lines, ["batch_id"], "page", "id", F.count("page").alias("n_docs")
    )


def store_sparse_documents(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite `<output>/sparse_docs` with the staged documents, dropping null fields.

    Invalid documents are written as null so that exports of this table skip them.
    """
    docs = sparse_json(spark, location).select("id", F.col("stripped").alias("jsn"))
    return refresh_table(docs, join_path(output_folder(spark, output), "sparse_docs"))


def post_staged_documents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    endpoint: Endpoint | None = None,
    index: str = DOCS_INDEX,
) -> DataFrame:
    """Post the staged documents (dry run by default) and return the responses unvalidated."""
    requests = batching.request_batches(
        read_table(spark, location, "docs"), index, id_col="id"
    )
    result = send_bulk(
        requests.withColumn("index_name", F.lit(index)),
        endpoint or Endpoint.dry_run(),
        join_path(output_folder(spark, output), "responses"),
    )
    return result.responses.select("batch_id", "n_docs", "n_bytes", "status", "content")
