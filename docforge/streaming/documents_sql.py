"""DuckDB SQL for the expected final output of the streams in `documents`.

Tweet documents and hashtag arrays match the queries in `docforge.plans.tweet_model_sql`.
"""

from docforge.plans.expressions_sql import clean_text
from docforge.plans.tweet_model_sql import ACCOUNT_DOCUMENTS, TWEET_DOCUMENTS
from docforge.plans.updates_sql import MERGED_ACCOUNTS

UNNUMBERED_TWEET_DOCUMENTS = f"SELECT tweet_id, jsn FROM ({TWEET_DOCUMENTS})"

CURRENT_ACCOUNT_DOCUMENTS = f"""
WITH merged AS ({MERGED_ACCOUNTS})
SELECT id, jsn, change_id
FROM (WITH accounts AS (SELECT * FROM merged) {ACCOUNT_DOCUMENTS}) JOIN merged USING (id)"""

PARENT_MATCHES = f"""
SELECT retweet.id AS tweet_id, retweet.parent_id, {clean_text("root.content")} AS parent_content,
       root.author_id AS parent_author_id, root.happended_at AS parent_happended_at
FROM tweets retweet JOIN tweets root ON root.id = retweet.parent_id AND root.parent_id IS NULL"""
