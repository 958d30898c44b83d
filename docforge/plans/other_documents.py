"""Jobs that reuse the shared operators to build documents for other indexes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docforge.functions import json_text
from docforge.functions.columns import zero_if_null
from docforge.functions.json_text import json_object, json_string, to_sparse_json
from docforge.functions.text import clean_text, iso_time
from docforge.operators import nesting, shaping
from docforge.operators.balance import spread
from docforge.operators.joins import lookup
from docforge.plans import tweet_model as model
from docforge.sources.tables import read_table, read_tables

__all__ = [
    "account_timeline_documents",
    "hashtag_documents",
    "order_documents",
    "event_documents",
]


def account_timeline_documents(
    spark: SparkSession, location: str, latest: int = 10
) -> DataFrame:
    """Build one document per account with its profile and up to `latest` most recent tweets.

    Spark applies the rank limit in each task before the shuffle, so even a heavily skewed author,
    such as a bot with a third of all tweets, shuffles only a few rows per task.
    """
    tweets = read_table(spark, location, "tweets").where(F.col("author_id").isNotNull())
    newest_first = Window.partitionBy("author_id").orderBy(
        F.desc_nulls_last("happended_at"), "id"
    )
    ranked = tweets.withColumn("rank", F.row_number().over(newest_first))
    fields = {
        "id": "id",
        "content": clean_text("content"),
        "happended_at": iso_time("happended_at"),
    }
    entries = shaping.build_documents(ranked.where(F.col("rank") <= latest), fields)
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", "doc")))["doc"]
    timelines = entries.groupBy("author_id").agg(
        to_sparse_json(sorted_entries).alias("tweets")
    )

    accounts = model.account_documents(read_table(spark, location, "accounts"))
    enriched = accounts.withColumnRenamed("id", "author_id")
    for children in (timelines, tweets.groupBy("author_id").count()):
        enriched = nesting.attach_optional(enriched, children, "author_id")
    return enriched.select(
        F.col("author_id").alias("id"),
        zero_if_null("count").alias("n_tweets"),
        json_object({"account": "jsn", "tweets": "tweets"}).alias("jsn"),
    )


def hashtag_documents(spark: SparkSession, location: str) -> DataFrame:
    """Build one document per used hashtag value with its tweet count, countries and last use."""
    hashtags, bridge, tweets, countries = read_tables(
        spark, location, "hashtags", "tweet_hashtags", "tweets", "countries"
    )
    occurrences = model.linked_hashtags(bridge, hashtags.dropna()).select(
        "tweet_id", "value"
    )
    tweet_attrs = tweets.select(
        F.col("id").alias("tweet_id"), "happended_at", "country_id"
    )
    tweet_attrs = nesting.flatten_lookup(
        tweet_attrs, countries, "country_id", {"code": "code"}
    )
    enriched = lookup(
        occurrences.distinct(), tweet_attrs, "tweet_id", "inner", keys_from=bridge
    )
    usage = enriched.groupBy("value").agg(
        F.count("*").alias("tweet_count"),
        F.nullif(F.sort_array(F.collect_set("code")), F.array()).alias("country_codes"),
        F.max("happended_at").alias("last_used_at"),
    )
    documents = shaping.build_documents(usage, {name: name for name in usage.columns})
    return shaping.serialize_documents(documents).select(
        F.col("value").alias("hashtag"), F.col("tweet_count").alias("n_tweets"), "jsn"
    )


def order_documents(spark: SparkSession, location: str) -> DataFrame:
    """Build one document per order with its customer and distinct line item parts and suppliers."""
    orders, customer, nation, lineitem, part, supplier = read_tables(
        spark, location, "orders", "customer", "nation", "lineitem", "part", "supplier"
    )
    customer_with_nation = nesting.flatten_lookup(
        customer, nation, "c_nationkey", {"nation": "n_name"}, pk="n_nationkey"
    )
    profile = {"name": "c_name", "segment": "c_mktsegment", "nation": "nation"}
    customers = shaping.serialize_documents(
        shaping.build_documents(customer_with_nation, profile)
    )
    suppliers = shaping.build_documents(
        supplier, {"name": "s_name", "nation_key": "s_nationkey"}
    )

    def join_line_items(dimension: DataFrame, fk: str, pk: str) -> DataFrame:
        line_items = spread(
            lineitem.select(F.col("l_orderkey").alias("o_orderkey"), fk)
        )
        return nesting.join_bridge_table(line_items, dimension, fk, pk)

    enriched = nesting.embed_lookup(
        orders, customers, "o_custkey", "customer", pk="c_custkey"
    )
    for children in (
        nesting.nest_values(
            join_line_items(part, "l_partkey", "p_partkey"), "o_orderkey", "p_name"
        ),
        nesting.nest_objects(
            join_line_items(suppliers, "l_suppkey", "s_suppkey"), "o_orderkey", "doc"
        ),
    ):
        enriched = nesting.attach_optional(enriched, children, "o_orderkey")
    fields = {
        "status": json_string("o_orderstatus"),
        "ordered_at": json_text.json_time("o_orderdate"),
        "customer": "customer",
        "parts": to_sparse_json("p_name"),
        "suppliers": to_sparse_json("doc"),
    }
    return enriched.select("o_orderkey", json_object(fields).alias("jsn"))


def event_documents(spark: SparkSession, location: str) -> DataFrame:
    """Build one JSON line per event with its exact timestamp and, if a valid object, its `props`."""
    valid_props = F.when(
        json_text.is_json_object("props"), json_text.strip_null_fields("props")
    )
    fields = {
        "at": json_text.json_time("ts"),
        "user": F.col("user_id"),
        "type": json_string("event_type"),
        "value": json_text.json_float("value"),
        "props": valid_props,
    }
    encoded = spread(read_table(spark, location, "events")).withColumns(fields)
    return encoded.select(
        "event_id",
        iso_time("ts").alias("ts_text"),
        json_object({name: name for name in fields}).alias("jsn"),
        sum(F.col(name).isNotNull().cast("int") for name in fields).alias("n_fields"),
    )
