"""DuckDB SQL equivalents of the `recovery` jobs."""

from docforge.plans.expressions_sql import framed
from docforge.plans.response_reports_sql import BATCH_ATTEMPTS, RESPONSE_ITEMS
from docforge.plans.staged_documents_sql import batched_docs
from docforge.plans.tweet_model_sql import TWEET_DOCUMENTS

LATEST_ITEMS = f"""
SELECT *, count(*) OVER document AS n_items,
       bool_or(item_status IN (200, 201, 409)) OVER document AS stored
FROM ({RESPONSE_ITEMS}) WHERE doc_id IS NOT NULL
WINDOW document AS (PARTITION BY index_name, doc_id)
QUALIFY row_number() OVER (document ORDER BY received_at DESC, response_id DESC, pos DESC) = 1"""

UNSENT_BATCHES = f"""
SELECT batch_id, coalesce(min(n_attempts), 0) AS n_attempts, count(*) AS n_docs,
       string_agg({framed("'docs_raw'", "id")}, '' ORDER BY id) AS request
FROM ({batched_docs(20)})
LEFT JOIN (SELECT * FROM ({BATCH_ATTEMPTS}) WHERE index_name = 'docs_raw') USING (batch_id)
WHERE jsn IS NOT NULL AND coalesce(n_accepted, 0) = 0
GROUP BY batch_id"""

DOCUMENTS_TO_RETRY = f"""
SELECT id, n_items, item_status AS last_status,
       (row_number() OVER (ORDER BY id) - 1) // 1000 AS retry_batch_id,
       {framed("'docs_raw'", "id")} AS framed
FROM docs JOIN ({LATEST_ITEMS}) ON index_name = 'docs_raw' AND doc_id = id::VARCHAR
WHERE jsn IS NOT NULL AND NOT stored AND (item_status = 429 OR item_status >= 500)"""

DEAD_LETTER_TWEETS = f"""
SELECT tweet_id, response_id, item_status, error_type, error_reason, jsn
FROM ({TWEET_DOCUMENTS}) JOIN ({LATEST_ITEMS}) ON index_name = 'tweets_raw' AND doc_id = tweet_id
WHERE NOT stored AND item_status BETWEEN 400 AND 499 AND item_status <> 429"""

RECONCILED_DELIVERY = f"""
SELECT index_name, doc_id, coalesce(n_items, 0) AS n_items,
       CASE WHEN expected IS NULL THEN 'unknown' WHEN stored IS NULL THEN 'unanswered'
            WHEN stored THEN 'stored' ELSE 'refused' END AS state
FROM (SELECT 'tweets_raw' AS index_name, id AS doc_id, true AS expected FROM tweets
      UNION ALL
      SELECT 'docs_raw', id::VARCHAR, true FROM docs WHERE jsn IS NOT NULL)
FULL JOIN ({LATEST_ITEMS}) USING (index_name, doc_id)"""

_STORED_SINCE = f"""
WITH items AS (SELECT *, row_number() OVER (ORDER BY received_at, response_id, pos) AS arrival
               FROM ({RESPONSE_ITEMS}) WHERE doc_id IS NOT NULL)
SELECT index_name, doc_id, min(received_at) AS stored_at,
       CASE WHEN index_name SIMILAR TO 'tweets_raw(-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|undated))?'
            THEN 'tweets_raw' WHEN index_name = 'docs_raw' THEN 'docs_raw' END AS main_index
FROM items AS store
WHERE action <> 'delete' AND item_status IN (200, 201, 409) AND NOT EXISTS (
    FROM items WHERE action = 'delete' AND item_status IN (200, 404) AND arrival > store.arrival
    AND index_name = store.index_name AND doc_id = store.doc_id)
GROUP BY index_name, doc_id"""

_EXPECTED = """
SELECT unnest(['tweets_raw', 'tweets_raw-' || coalesce(happended_at::DATE::VARCHAR, 'undated')])
       AS index_name, id AS doc_id FROM tweets
UNION ALL
SELECT 'docs_raw', id::VARCHAR FROM docs WHERE jsn IS NOT NULL"""

DELIVERY_PROGRESS = f"""
SELECT index_name, window_start, n_stored,
       sum(n_stored) OVER (PARTITION BY index_name ORDER BY window_start)::BIGINT
       AS n_stored_so_far, n_expected
FROM (SELECT index_name, time_bucket(INTERVAL 10 MINUTE, stored_at) AS window_start,
             count(*) AS n_stored
      FROM ({_STORED_SINCE})
      LEFT JOIN (SELECT *, true AS is_expected FROM ({_EXPECTED})) USING (index_name, doc_id)
      WHERE is_expected OR main_index IS NULL GROUP BY ALL)
LEFT JOIN (SELECT index_name, count(*) AS n_expected FROM ({_EXPECTED}) GROUP BY ALL)
USING (index_name)"""

ORPHANED_DOCUMENTS = f"""
SELECT index_name, doc_id, stored_at,
       (row_number() OVER (PARTITION BY index_name ORDER BY doc_id) - 1) // 1000 AS batch_id
FROM ({_STORED_SINCE})
ANTI JOIN (SELECT index_name AS main_index, doc_id FROM ({_EXPECTED})) USING (main_index, doc_id)
WHERE main_index IS NOT NULL"""
