"""DuckDB SQL for reports on the five document tables. See `tweet_model_sql` for their contents."""

from docforge.plans import document_tables as tables
from docforge.plans import tweet_model_sql as model

TABLE_SIZES = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows,
               coalesce(sum(strlen(jsn)), 0)::BIGINT AS n_bytes,
               coalesce(max(strlen(jsn)), 0) AS max_bytes
        FROM ({query})"""
    for name, query in {
        tables.ACCOUNTS_TABLE: model.ACCOUNT_DOCUMENTS,
        tables.MENTIONS_TABLE: model.MENTIONS_BY_TWEET,
        tables.HASHTAGS_TABLE: model.HASHTAGS_BY_TWEET,
        tables.PARENTS_TABLE: model.PARENT_DOCUMENTS,
        tables.TWEETS_TABLE: model.TWEET_DOCUMENTS,
    }.items()
)

FULL_PAGES = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, page, min(id) AS first_id, max(id) AS last_id,
               count(*) AS n_rows, coalesce(sum(strlen(jsn)), 0)::BIGINT AS n_bytes,
               min(min(id)) OVER () AS min_id, max(max(id)) OVER () AS max_id
        FROM (SELECT id, jsn, (row_number() OVER (ORDER BY id) - 1) // 1000 AS page FROM ({query}))
        GROUP BY page"""
    for name, query in {
        "docs": "FROM docs",
        tables.TWEETS_TABLE: model.TWEET_DOCUMENTS,
        tables.ACCOUNTS_TABLE: model.ACCOUNT_DOCUMENTS,
    }.items()
)
