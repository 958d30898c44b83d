"""DuckDB SQL equivalents of the `response_reports` jobs. JSON columns match after parsing."""

from docforge.plans.expressions_sql import is_json

RESPONSE_OUTCOMES = f"""
SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
               WHEN content IS NOT NULL AND body IS NULL THEN 'unparseable'
               WHEN (body -> '$.errors')::VARCHAR = 'true' THEN 'item_errors'
               ELSE 'ok' END AS outcome,
       outcome IN ('http_error', 'unparseable') AS fatal
FROM (SELECT DISTINCT *, if({is_json("content")}, content, NULL) AS body FROM responses)"""


def _json_string_at(path: str) -> str:
    return f"if(json_type(result, '{path}') = 'VARCHAR', result ->> '{path}', NULL)"


_ITEMS = f"""
WITH elements AS (
    SELECT response_id, index_name, batch_id, received_at, outcome,
           (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
    FROM (SELECT *, body -> '$.items[*]' AS items FROM ({RESPONSE_OUTCOMES}) WHERE status = 200))
SELECT *, try_cast(result ->> 'status' AS INT) AS item_status, {_json_string_at("$._id")} AS doc_id,
       {_json_string_at("$.error.type")} AS error_type, {_json_string_at("$.error.reason")} AS error_reason,
       nullif((result -> 'error')::VARCHAR, 'null') AS error
FROM (SELECT *, json_keys(item)[1] AS action, (item -> '$.*')[1] AS result
      FROM elements WHERE len(json_keys(item)) = 1)
WHERE json_type(result, '$.status') IN ('BIGINT', 'UBIGINT')"""

_FAILED_ITEMS = (
    f"SELECT * FROM ({_ITEMS}) WHERE outcome = 'item_errors' AND item_status <> 201"
)

BAD_STATUS_FLAGS = "SELECT DISTINCT response_id, status, status IS DISTINCT FROM 200 AS is_bad FROM responses"

ITEM_ERROR_FLAGS = f"""
SELECT response_id, coalesce((body -> '$.errors')::VARCHAR = 'true', false) AS has_item_errors
FROM ({RESPONSE_OUTCOMES})"""

CLASSIFIED_RESPONSES = f"""
SELECT response_id, index_name, batch_id, status, outcome FROM ({RESPONSE_OUTCOMES})"""

FATAL_RESPONSE_REPORT = f"""
SELECT index_name, count(*) OVER by_index AS n_responses,
       count(*) FILTER (fatal) OVER by_index AS n_fatal, NOT fatal AS passed,
       if(fatal, log.batch_id, NULL) AS batch_id, if(fatal, log.response_id, NULL) AS response_id,
       if(fatal, status, NULL) AS status, if(fatal, content, NULL) AS content
FROM ({RESPONSE_OUTCOMES}) log
WINDOW by_index AS (PARTITION BY index_name)
QUALIFY row_number() OVER (by_index ORDER BY fatal DESC, log.batch_id, log.response_id) = 1"""

RESPONSE_ITEMS = f"""
SELECT response_id, pos, index_name, batch_id, received_at, action, doc_id, item_status,
       error_type, error_reason
FROM ({_ITEMS})"""

FAILED_INDEX_ITEMS = f"""
SELECT response_id, pos, item_status, item::VARCHAR AS item FROM ({_FAILED_ITEMS}) WHERE action = 'index'
"""

ITEM_ERROR_REPORT = f"""
SELECT response_id, pos, index_name, batch_id, action, doc_id, item_status, error_type,
       error_reason, error
FROM ({_FAILED_ITEMS})"""

ERROR_SUMMARY = f"""
SELECT index_name, item_status, coalesce(error_type, 'unknown') AS error_type,
       count(*) AS n_items, count(DISTINCT doc_id) AS n_docs, count(DISTINCT batch_id) AS n_batches,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM ({_FAILED_ITEMS}) GROUP BY 1, 2, 3"""

BATCH_ATTEMPTS = f"""
SELECT index_name, batch_id, count(*) AS n_attempts, count(*) FILTER (NOT fatal) AS n_accepted,
       min(received_at) AS first_at, min(received_at) FILTER (NOT fatal) AS accepted_at,
       last(outcome ORDER BY received_at, response_id) AS last_outcome
FROM ({RESPONSE_OUTCOMES}) GROUP BY index_name, batch_id"""

OUTAGE_PERIODS = f"""
SELECT index_name, first(response_id ORDER BY received_at, response_id) AS first_response_id,
       min(received_at) AS started_at, max(received_at) AS last_at, count(*) AS n_responses,
       count(DISTINCT batch_id) AS n_batches,
       last(next_at ORDER BY received_at, response_id) AS recovered_at
FROM (SELECT *, lead(received_at) OVER in_time AS next_at,
             row_number() OVER in_time - row_number() OVER (
                 PARTITION BY index_name, fatal ORDER BY received_at, response_id) AS island
      FROM ({RESPONSE_OUTCOMES})
      WINDOW in_time AS (PARTITION BY index_name ORDER BY received_at, response_id))
WHERE fatal GROUP BY index_name, island"""
