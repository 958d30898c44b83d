"""DuckDB SQL for the expected final output of the monitoring streams in `delivery`."""

from docforge.plans.recovery_sql import LATEST_ITEMS
from docforge.plans.response_reports_sql import RESPONSE_OUTCOMES

RESPONSE_HEALTH = f"""
SELECT index_name, time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start,
       count(*) AS n_responses,
       count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (outcome = 'item_errors') AS n_item_errors,
       count(*) FILTER (outcome = 'unparseable') AS n_unparseable,
       count(*) FILTER (outcome = 'http_error') AS n_http_error
FROM ({RESPONSE_OUTCOMES}) GROUP BY 1, 2"""

DELIVERY_STATE = f"""
SELECT index_name, doc_id, n_items, stored, item_status AS last_status, received_at AS last_at
FROM ({LATEST_ITEMS})"""
