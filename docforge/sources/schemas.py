"""Schemas of the input tables that jobs read. Extra columns are ignored."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


class SourceError(ValueError):
    """An input table is missing, or does not have the declared columns, types or keys."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def change_log_schema(table_schema: StructType) -> StructType:
    """Build the schema of a CDC log in which each change record contains the full new row."""
    return StructType(
        [*columns(change_id=LONG, changed_at=TIME, op=TEXT), *table_schema]
    )


# `happended_at` is misspelled in the source tables, and the documents preserve that spelling.
TWEETS = columns(
    id=TEXT,
    content=TEXT,
    location=TEXT,
    retweet_count=LONG,
    favorite_count=LONG,
    happended_at=TIME,
    author_id=LONG,
    country_id=LONG,
    parent_id=TEXT,
)
ACCOUNTS = columns(
    id=LONG,
    screen_name=TEXT,
    name=TEXT,
    description=TEXT,
    followers_count=LONG,
    friends_count=LONG,
    statuses_count=LONG,
)
RESPONSES = columns(
    response_id=LONG,
    index_name=TEXT,
    batch_id=LONG,
    received_at=TIME,
    status=INT,
    content=TEXT,
)

SCHEMAS = {
    "tweets": TWEETS,
    "accounts": ACCOUNTS,
    "tweet_mentions": columns(tweet_id=TEXT, account_id=LONG),
    "tweet_hashtags": columns(tweet_id=TEXT, hashtag_id=LONG),
    "hashtags": columns(id=LONG, value=TEXT),
    "countries": columns(id=LONG, code=TEXT, name=TEXT),
    "docs": columns(id=LONG, jsn=TEXT),
    "responses": RESPONSES,
    "bulk_files": columns(file_id=LONG, body=TEXT),
    "file_responses": RESPONSES,
    "tweet_changes": change_log_schema(TWEETS),
    "account_changes": change_log_schema(ACCOUNTS),
    "orders": columns(
        o_orderkey=LONG, o_custkey=LONG, o_orderstatus=TEXT, o_orderdate=TIME
    ),
    "lineitem": columns(l_orderkey=LONG, l_partkey=LONG, l_suppkey=LONG),
    "customer": columns(
        c_custkey=LONG, c_name=TEXT, c_nationkey=LONG, c_mktsegment=TEXT
    ),
    "nation": columns(n_nationkey=LONG, n_name=TEXT),
    "part": columns(p_partkey=LONG, p_name=TEXT),
    "supplier": columns(s_suppkey=LONG, s_name=TEXT, s_nationkey=LONG),
    "events": columns(
        event_id=LONG, ts=TIME, user_id=LONG, event_type=TEXT, value=DOUBLE, props=TEXT
    ),
}
