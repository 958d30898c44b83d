"""DuckDB SQL equivalents of the `source_reports` jobs."""

from docforge.plans import tweet_model_sql as model
from docforge.plans.expressions_sql import clean_text
from docforge.plans.source_reports import CLEANED_COLUMNS, FAN_OUT_LINKS, LINKS
from docforge.sources.schemas import SCHEMAS
from docforge.sources.tables import SOURCE_TABLES

_UNION = "\nUNION ALL\n"


def _duplicate_id_count(table: str, column: str) -> str:
    count_query = (
        f"SELECT count(*) FROM (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)"
    )
    return f"({count_query})" if column == "id" else "NULL::BIGINT"


SOURCE_PROFILE = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null,
               {_duplicate_id_count(table, column)} AS n_repeated_ids
        FROM {table}""" for table in SOURCE_TABLES for column in SCHEMAS[table].names
)

REFERENTIAL_INTEGRITY = _UNION.join(
    f"""SELECT '{table}.{column}' AS link, count(*) AS n_rows,
               count(*) - count(origin.{column}) AS n_null, count(target.id) AS n_resolved,
               count(origin.{column}) - count(target.id) AS n_dangling,
               count(DISTINCT origin.{column}) FILTER (target.id IS NULL) AS n_missing_ids
        FROM {table} origin LEFT JOIN {target} target ON target.id = origin.{column}"""
    for (table, column), target in LINKS.items()
)

HOT_KEYS = _UNION.join(
    f"""SELECT '{table}.{column}' AS link, {column}::VARCHAR AS hot_id, count(*) AS approx_count,
               sum(count(*)) OVER ()::BIGINT AS n_values
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
        QUALIFY 100 * approx_count >= n_values"""
    for table, column in FAN_OUT_LINKS
)

PARENT_LINK_REASONS = f"""
SELECT retweet.id AS tweet_id, retweet.parent_id,
       CASE WHEN parent.id IS NULL THEN 'missing'
            WHEN parent.parent_id IS NOT NULL THEN 'not_root'
            WHEN parent.mentions IS NULL AND parent.tags IS NULL THEN 'no_links'
            WHEN parent.mentions IS NULL THEN 'no_mentions'
            WHEN parent.tags IS NULL THEN 'no_hashtags'
            ELSE 'embedded' END AS reason
FROM tweets retweet LEFT JOIN ({model.TWEETS_WITH_PARTS}) parent ON parent.id = retweet.parent_id
WHERE retweet.parent_id IS NOT NULL"""

COLLAPSED_MENTIONS = f"""
SELECT tweet_id, count(DISTINCT account_id) AS n_accounts, min(n_mentions) AS n_documents
FROM tweet_mentions JOIN ({model.MENTIONS_BY_TWEET}) USING (tweet_id)
WHERE account_id IN (SELECT id FROM accounts)
GROUP BY tweet_id HAVING n_accounts > n_documents"""

CLEANED_TEXTS = _UNION.join(
    f"""SELECT '{table}.{column}' AS field, id::VARCHAR AS row_id, {clean_text(column)} AS cleaned,
               cleaned IS DISTINCT FROM {column} AS changed
        FROM {table}"""
    for table, columns in CLEANED_COLUMNS.items()
    for column in columns
)

TWEET_LOCATIONS = f"""
SELECT id AS tweet_id, geojson ->> 'type' AS geometry_type, geojson
FROM tweets LEFT JOIN ({model.CONVERTED_LOCATIONS}) USING (id)"""

TWEETS_IN_TIME_ORDER = """
SELECT id AS tweet_id, happended_at, row_number() OVER (ORDER BY happended_at NULLS LAST, id) AS seq
FROM tweets"""
