"""DuckDB SQL equivalents of the `updates` jobs."""

from docforge.plans.tweet_model_sql import TWEET_DOCUMENTS


def _merge_changes(table: str, log: str) -> str:
    return f"""
SELECT *, NULL::BIGINT AS change_id FROM {table} WHERE id NOT IN (SELECT id FROM {log})
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at)
FROM (SELECT * FROM {log} QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1)
WHERE op <> 'delete'"""


MERGED_TWEETS = _merge_changes("tweets", "tweet_changes")
MERGED_ACCOUNTS = _merge_changes("accounts", "account_changes")

STALE_DOCUMENTS = """
WITH direct AS (
    SELECT id, parent_id,
           coalesce(author_id IN (SELECT id FROM account_changes), false) AS by_author,
           coalesce(id IN (SELECT tweet_id FROM tweet_mentions
                           WHERE account_id IN (SELECT id FROM account_changes)),
                    false) AS by_mention
    FROM tweets)
SELECT tweet.id AS tweet_id, tweet.by_author, tweet.by_mention, parent.id IS NOT NULL AS by_parent
FROM direct tweet
LEFT JOIN (SELECT id FROM direct WHERE parent_id IS NULL AND (by_author OR by_mention)) parent
       ON parent.id = tweet.parent_id
WHERE tweet.by_author OR tweet.by_mention OR parent.id IS NOT NULL"""

# Unlike the incremental job, this builds every document twice: before and after the changes.
CHANGED_DOCUMENTS = f"""
WITH new_tweets AS ({MERGED_TWEETS}), new_accounts AS ({MERGED_ACCOUNTS})
SELECT tweet_id,
       CASE WHEN earlier.jsn IS NULL THEN 'create' WHEN later.jsn IS NULL THEN 'delete'
            ELSE 'index' END AS action,
       later.jsn
FROM ({TWEET_DOCUMENTS}) earlier
FULL JOIN (WITH tweets AS (SELECT * FROM new_tweets), accounts AS (SELECT * FROM new_accounts)
           SELECT * FROM ({TWEET_DOCUMENTS})) later USING (tweet_id)
WHERE earlier.jsn IS DISTINCT FROM later.jsn"""
