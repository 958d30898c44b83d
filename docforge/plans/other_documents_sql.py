"""DuckDB SQL equivalents of the `other_documents` jobs whose output has a fixed serialization."""

from docforge.plans.expressions_sql import (
    as_json,
    clean_text,
    iso_time,
    json_array,
    json_object,
)
from docforge.plans.tweet_model_sql import ACCOUNT_DOCUMENTS

_TIMELINE_ENTRY = json_object(
    id=as_json("id"),
    content=as_json(clean_text("content")),
    happended_at=as_json(iso_time("happended_at")),
)

ACCOUNT_TIMELINES = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY author_id) AS n_tweets,
           row_number() OVER (PARTITION BY author_id ORDER BY happended_at DESC NULLS LAST, id)
           AS place
    FROM tweets),
timelines AS (
    SELECT author_id, n_tweets, {json_array(_TIMELINE_ENTRY, "place")} AS entries
    FROM ranked WHERE place <= 10 GROUP BY author_id, n_tweets)
SELECT id, coalesce(n_tweets, 0) AS n_tweets, {json_object(account="jsn", tweets="entries")} AS jsn
FROM ({ACCOUNT_DOCUMENTS}) LEFT JOIN timelines ON author_id = id"""

_HASHTAG = json_object(
    value=as_json("hashtag"),
    tweet_count="n_tweets",
    country_codes=as_json("codes"),
    last_used_at=as_json(iso_time("last_used_at")),
)

HASHTAG_DOCUMENTS = f"""
SELECT hashtag, n_tweets, {_HASHTAG} AS jsn
FROM (SELECT value AS hashtag, count(DISTINCT tweet_id) AS n_tweets,
             list(DISTINCT code ORDER BY code) FILTER (code IS NOT NULL) AS codes,
             max(happended_at) AS last_used_at
      FROM tweet_hashtags
      JOIN hashtags ON hashtags.id = hashtag_id
      JOIN tweets ON tweets.id = tweet_id
      LEFT JOIN countries ON countries.id = country_id
      WHERE value IS NOT NULL GROUP BY value)"""

_CUSTOMER = json_object(
    name=as_json("c_name"), segment=as_json("c_mktsegment"), nation=as_json("n_name")
)
_SUPPLIER = json_object(name=as_json("s_name"), nation_key="s_nationkey")
_ORDER = json_object(
    status=as_json("o_orderstatus"),
    ordered_at=as_json(iso_time("o_orderdate")),
    customer="buyers.jsn",
    parts="goods.jsn",
    suppliers="sellers.jsn",
)

ORDER_DOCUMENTS = f"""
WITH buyers AS (
    SELECT c_custkey, {_CUSTOMER} AS jsn
    FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey),
goods AS (
    SELECT l_orderkey, {as_json("list(p_name ORDER BY p_name NULLS LAST)")} AS jsn
    FROM (SELECT DISTINCT l_orderkey, p_name FROM lineitem JOIN part ON p_partkey = l_partkey)
    GROUP BY l_orderkey),
sellers AS (
    SELECT l_orderkey, {json_array(_SUPPLIER, "s_name NULLS FIRST, s_nationkey NULLS FIRST")} AS jsn
    FROM (SELECT DISTINCT l_orderkey, s_name, s_nationkey
          FROM lineitem JOIN supplier ON s_suppkey = l_suppkey)
    GROUP BY l_orderkey)
SELECT o_orderkey, {_ORDER} AS jsn
FROM orders
LEFT JOIN buyers ON c_custkey = o_custkey
LEFT JOIN goods ON goods.l_orderkey = o_orderkey
LEFT JOIN sellers ON sellers.l_orderkey = o_orderkey"""
