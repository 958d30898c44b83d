"""DuckDB reference queries for the `document_reports` jobs that can be expressed in SQL."""

from docforge.plans.tweet_model_sql import TWEET_DOCUMENTS

DUPLICATE_DOCUMENTS = f"""
SELECT tweet_id, min(tweet_id) OVER copies AS first_tweet_id, count(*) OVER copies AS n_copies
FROM ({TWEET_DOCUMENTS}) WINDOW copies AS (PARTITION BY jsn) QUALIFY n_copies > 1"""

FIELD_COVERAGE = rf"""
SELECT regexp_replace(replace(node.fullkey, '"', ''), '\[\d+\]', '[]', 'g') AS path,
       count(DISTINCT tweet_id) AS n_docs, count(*) AS n_values
FROM ({TWEET_DOCUMENTS}), LATERAL json_tree(jsn) node
WHERE NOT regexp_matches(node.fullkey, '^\$$|\]$|\.location\.')
GROUP BY 1"""
