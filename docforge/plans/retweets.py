"""Jobs that traverse retweet chains and extend the default parent embedding of tweet documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.operators.chains import trace_chains
from docforge.plans import tweet_model as model
from docforge.sources.tables import load_sources, read_table
from docforge.storage import stage

__all__ = [
    "retweet_roots",
    "cascade_sizes",
    "tweet_documents_all_roots",
    "tweet_documents_with_origin",
]


def _descendants(tweets: DataFrame, *columns: str) -> DataFrame:
    """Return retweets that descend from an original tweet, with `columns`, `top_id` and `depth`."""
    chains = trace_chains(tweets.select("id", "parent_id", *columns))
    return chains.where((F.col("state") == "rooted") & F.col("parent_id").isNotNull())


def retweet_roots(spark: SparkSession, location: str) -> DataFrame:
    """Return each tweet's topmost ancestor, depth and chain state (rooted, dangling or cyclic)."""
    chains = trace_chains(
        read_table(spark, location, "tweets").select("id", "parent_id")
    )
    return chains.select(F.col("id").alias("tweet_id"), "state", "top_id", "depth")


def cascade_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Compute cascade size, depth and distinct author count for each retweeted original tweet."""
    descendants = _descendants(read_table(spark, location, "tweets"), "author_id")
    return descendants.groupBy(F.col("top_id").alias("root_id")).agg(
        F.count_if(F.col("depth") == 1).alias("n_direct"),
        F.count("*").alias("n_descendants"),
        F.max("depth").alias("max_depth"),
        F.count_distinct("author_id").alias("n_authors"),
    )


def tweet_documents_all_roots(spark: SparkSession, location: str) -> DataFrame:
    """Build tweet documents, embedding root parents even if they lack mentions or hashtags."""
    documents = model.tweet_documents(load_sources(spark, location), all_roots=True)
    return documents.select("tweet_id", "has_parent", "jsn")


def tweet_documents_with_origin(spark: SparkSession, location: str) -> DataFrame:
    """Build tweet documents whose `parent` is the root of the retweet chain, at any depth."""
    sources = load_sources(spark, location)
    origins = (
        _descendants(sources.tweets)
        .select("id", "top_id")
        .toDF("tweet_id", "origin_id")
    )
    parts = model.DocumentParts.of(sources)
    documents = model.assemble_documents(
        sources.tweets,
        parts,
        all_roots=True,
        labels=stage(origins),
        parent_key="origin_id",
    )
    return documents.select("tweet_id", "origin_id", "jsn")
