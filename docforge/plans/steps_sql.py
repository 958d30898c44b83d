"""DuckDB SQL equivalents of the `steps` jobs."""

from docforge.plans import tweet_model_sql as model
from docforge.plans.expressions_sql import (
    as_json,
    iso_time,
    json_array,
    json_object,
    single_line,
)
from docforge.plans.staged_documents_sql import batched_docs

ORIGINAL_TWEETS = "SELECT * FROM tweets WHERE parent_id IS NULL"

RESOLVED_HASHTAG_LINKS = """
SELECT tweet_id, hashtag_id, value FROM tweet_hashtags JOIN hashtags ON hashtags.id = hashtag_id"""

TAGGED_TWEETS = f"""
SELECT tweet_id, parent_id, n_hashtags, jsn AS hashtags
FROM tweets JOIN ({model.HASHTAGS_BY_TWEET}) ON tweet_id = id"""

TWEETS_WITH_MENTIONS = f"""
SELECT id AS tweet_id, parent_id, n_mentions, jsn AS mentions
FROM tweets LEFT JOIN ({model.MENTIONS_BY_TWEET}) nested ON nested.tweet_id = id"""

TWEETS_WITH_AUTHORS = f"""
SELECT tweets.id AS tweet_id, jsn AS author
FROM tweets LEFT JOIN ({model.ACCOUNT_DOCUMENTS}) profile ON profile.id = author_id"""

TWEETS_WITH_COUNTRIES = """
SELECT tweets.id AS tweet_id, code AS country_code, name AS country_name
FROM tweets LEFT JOIN countries ON countries.id = country_id"""

TWEETS_WITH_PARENTS = f"""
SELECT id AS tweet_id, jsn AS parent
FROM tweets LEFT JOIN ({model.PARENT_DOCUMENTS}) original ON original.tweet_id = parent_id"""

_COUNTRY = json_object(code=as_json("code"), name=as_json("name"))

COUNTRIES_BY_AUTHOR = f"""
SELECT author_id, {json_array(_COUNTRY, "code NULLS FIRST, name NULLS FIRST")} AS jsn
FROM (SELECT DISTINCT author_id, code, name FROM tweets JOIN countries ON countries.id = country_id)
WHERE author_id IS NOT NULL GROUP BY author_id"""

MENTIONED_NAMES = f"""
SELECT tweet_id, {as_json("list(screen_name ORDER BY screen_name NULLS LAST)")} AS jsn
FROM (SELECT DISTINCT tweet_id, screen_name FROM tweet_mentions JOIN accounts ON id = account_id)
WHERE tweet_id IS NOT NULL GROUP BY tweet_id"""

FULL_PROFILES = f"""
SELECT id, to_json(struct_pack(screen_name, name, description, followers_count, friends_count,
                               statuses_count))::VARCHAR AS jsn
FROM ({model.CLEANED_ACCOUNTS})"""

_FLAT_TWEET = json_object(
    content=as_json("content"),
    retweet_count="retweet_count",
    favorite_count="favorite_count",
    happended_at=as_json(iso_time("happended_at")),
)

FLAT_TWEET_DOCUMENTS = f"SELECT id AS tweet_id, {_FLAT_TWEET} AS jsn FROM tweets"

JSON_LINE_PAGES = f"""
SELECT batch_id, count(jsn) AS n_docs,
       coalesce(string_agg({single_line("jsn")} || chr(10), '' ORDER BY id), '') AS page
FROM ({batched_docs(1000)}) GROUP BY batch_id"""
