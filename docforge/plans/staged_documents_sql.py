"""DuckDB SQL equivalents of the `staged_documents` jobs."""

from docforge.plans.expressions_sql import framed, is_json


def batched_docs(batch_size: int) -> str:
    """Build a query that assigns a `batch_id` to every staged row."""
    return f"SELECT *, (id - min(id) OVER ()) // {batch_size} AS batch_id FROM docs"


KEY_BOUNDS = "SELECT min(id) AS min_id, max(id) AS max_id, count(*) AS n_rows FROM docs"

MIDDLE_PAGE = """
SELECT id, row_number() OVER (ORDER BY id)::INT AS pos, jsn
FROM docs WHERE id >= (SELECT min(id) + (max(id) - min(id)) // 2 FROM docs)
QUALIFY pos <= 1000"""

BATCH_PROGRESS = f"""
SELECT batch_id, min_id + 1000 * batch_id AS first_id, least(first_id + 999, max_id) AS last_id,
       min_id, max_id, n_rows,
       batch_id - lag(batch_id, 1, -1) OVER (ORDER BY batch_id) - 1 AS n_empty_before
FROM (SELECT batch_id, count(*) AS n_rows,
             min(min(id)) OVER () AS min_id, max(max(id)) OVER () AS max_id
      FROM ({batched_docs(1000)}) GROUP BY batch_id)"""

ID_GAPS = """
SELECT id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - id - 1 AS n_missing
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM docs)
WHERE next_id - 1 > id"""

FRAMED_ACTIONS = f"""SELECT id, {framed("'docs_raw'", "id")} AS framed FROM docs"""

_VERBATIM = f"""
SELECT batch_id, id, {framed("'docs_raw'")} AS lines
FROM ({batched_docs(1000)}) WHERE jsn IS NOT NULL"""

REQUEST_BATCHES = f"""
SELECT batch_id, min(id) AS first_id, max(id) AS last_id, count(*) AS n_docs,
       string_agg(lines, '' ORDER BY id) AS request
FROM ({_VERBATIM}) GROUP BY batch_id"""

BYTE_LIMITED_BATCHES = f"""
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT *, strlen(lines) AS size, row_number() OVER (PARTITION BY batch_id ORDER BY id) AS place
    FROM ({_VERBATIM})),
packed AS (
    SELECT batch_id, place, 0 AS piece, size AS used FROM placed WHERE place = 1
    UNION ALL
    SELECT placed.batch_id, placed.place, piece + (used + size > 65536)::INT,
           if(used + size > 65536, size, used + size)
    FROM packed
    JOIN placed ON placed.batch_id = packed.batch_id AND placed.place = packed.place + 1)
SELECT batch_id, piece, min(id) AS first_id, max(id) AS last_id, count(*) AS n_docs,
       sum(size)::BIGINT AS n_bytes, string_agg(lines, '' ORDER BY id) AS request
FROM placed JOIN packed USING (batch_id, place) GROUP BY batch_id, piece"""

DOCUMENT_VALIDATION = rf"""
SELECT id, strlen(jsn) AS n_bytes,
       CASE WHEN jsn IS NULL THEN 'missing'
            WHEN NOT {is_json("jsn")} THEN 'invalid_json'
            WHEN json_type(jsn) <> 'OBJECT' THEN 'not_object'
            WHEN regexp_matches(jsn, '[\r\n]') THEN 'multi_line'
            WHEN strlen(jsn) > 65536 THEN 'too_large'
            ELSE 'ok' END AS verdict
FROM docs"""
