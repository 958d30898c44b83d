"""DuckDB reference queries for the `archives` jobs."""

from docforge.plans.expressions_sql import framed
from docforge.plans.tweet_model_sql import TWEET_DOCUMENTS

TWEET_BULK_FILES = f"""
SELECT * EXCLUDE (body), strlen(body) AS n_bytes, sha256(body) AS sha256
FROM (SELECT (id - 1) // 1000 AS batch_id, min(id) AS first_id, max(id) AS last_id,
             count(*) AS n_docs, string_agg({framed("'tweets_raw'")}, '' ORDER BY id) AS body
      FROM ({TWEET_DOCUMENTS}) GROUP BY 1)"""

DAILY_INDEX_BATCHES = f"""
WITH routed AS (
    SELECT tweet_id, jsn,
           'tweets_raw-' || coalesce(strftime(happended_at, '%Y-%m-%d'), 'undated') AS index_name
    FROM ({TWEET_DOCUMENTS}) JOIN tweets ON tweets.id = tweet_id)
SELECT index_name, batch_id, min(tweet_id) AS first_tweet_id, max(tweet_id) AS last_tweet_id,
       count(*) AS n_docs, sum(strlen({framed("index_name", "tweet_id")}))::BIGINT AS n_bytes
FROM (SELECT *, (row_number() OVER (PARTITION BY index_name ORDER BY tweet_id) - 1) // 1000
             AS batch_id FROM routed)
GROUP BY index_name, batch_id"""
