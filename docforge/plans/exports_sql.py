"""DuckDB SQL equivalents of the `exports` jobs in dry-run mode."""

from docforge.plans.expressions_sql import framed
from docforge.plans.staged_documents_sql import batched_docs
from docforge.plans.tweet_model_sql import TWEET_DOCUMENTS

TWEET_REQUEST_REPORT = f"""
SELECT (id - 1) // 1000 AS batch_id, min(tweet_id) AS first_tweet_id,
       max(tweet_id) AS last_tweet_id, count(*) AS n_docs,
       sum(strlen({framed("'tweets_raw'", "tweet_id")}))::BIGINT AS n_bytes, 200 AS status,
       count(*) FILTER (NOT json_exists(jsn, '$.content')) AS n_failed,
       if(n_failed > 0, 'item_errors', 'ok') AS outcome
FROM ({TWEET_DOCUMENTS}) GROUP BY 1"""

DOCUMENT_ANSWERS = f"""
SELECT id, batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY id) - 1)::INT AS pos,
       if(starts_with(jsn, '{{') AND ends_with(jsn, '}}'), 201, 400) AS item_status
FROM ({batched_docs(1000)}) WHERE jsn IS NOT NULL
UNION ALL
SELECT id, NULL, NULL, NULL FROM docs WHERE jsn IS NULL"""
