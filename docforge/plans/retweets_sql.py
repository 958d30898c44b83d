"""DuckDB SQL equivalents of the `retweets` jobs."""

from docforge.plans.tweet_model_sql import documents_with_parents

# Recursing down from root and orphaned tweets never enters a cycle, so unreached tweets are cyclic.
RETWEET_ROOTS = """
WITH RECURSIVE reached AS (
    SELECT id, if(parent_id IS NULL, 'rooted', 'dangling') AS state, id AS top_id,
           0::BIGINT AS depth
    FROM tweets WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM tweets)
    UNION ALL
    SELECT tweets.id, state, top_id, depth + 1
    FROM reached JOIN tweets ON tweets.parent_id = reached.id)
SELECT id AS tweet_id, coalesce(state, 'cyclic') AS state, top_id, depth
FROM tweets LEFT JOIN reached USING (id)"""

_DESCENDANTS = f"SELECT * FROM ({RETWEET_ROOTS}) WHERE state = 'rooted' AND depth > 0"

CASCADE_SIZES = f"""
SELECT top_id AS root_id, count(*) FILTER (depth = 1) AS n_direct, count(*) AS n_descendants,
       max(depth) AS max_depth, count(DISTINCT author_id) AS n_authors
FROM ({_DESCENDANTS}) JOIN tweets ON tweets.id = tweet_id GROUP BY top_id"""

DOCUMENTS_WITH_ANY_ROOT = f"""
SELECT tweet_id, parent IS NOT NULL AS has_parent, jsn
FROM ({documents_with_parents("parent_id IS NULL")})"""

_ORIGINS = f"SELECT tweet_id AS id, top_id AS embeds FROM ({_DESCENDANTS})"

DOCUMENTS_WITH_ORIGIN = f"""
SELECT tweet_id, embeds AS origin_id, jsn
FROM ({documents_with_parents("parent_id IS NULL", _ORIGINS)})"""
