"""Brute-force DuckDB reference queries for the `jobs` that can be expressed in SQL."""


def _shingles_sql(table: str, id_col: str) -> str:
    return rf"""
    SELECT *, count(*) OVER (PARTITION BY id) AS n
    FROM (SELECT DISTINCT id, array_to_string(words[place : place + 4], ' ') AS shingle
          FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place
                FROM (SELECT {id_col} AS id,
                             regexp_extract_all({_lower_ascii_sql("text")}, '[^ \t-\r]+') AS words
                      FROM {table}))
          WHERE len(words) > 0)"""


def _lower_ascii_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE shingles AS ({_shingles_sql("documents", "doc_id")}),
links AS (SELECT a.id, b.id AS other FROM shingles a JOIN shingles b USING (shingle)
          WHERE a.id <> b.id GROUP BY a.id, b.id, a.n, b.n
          HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached AS (SELECT doc_id, doc_id AS id FROM documents
            UNION SELECT doc_id, other FROM reached JOIN links USING (id))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.id = doc_id) AS n_shingles,
       min(reached.id) AS component_id,
       (SELECT count(*) FROM links WHERE links.id = doc_id) AS n_links
FROM reached GROUP BY doc_id"""

URL_VERDICTS = f"""
SELECT page_id, host, path, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict
FROM (SELECT page_id, {_lower_ascii_sql("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
             coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path FROM pages)
LEFT JOIN (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                  ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
          AS rules(domain, prefix, ruling)
       ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_copy, 'revisit', 'response') AS record_type, if(is_copy, last_id, NULL) AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id,
             strlen(payload) >= 1000 AND page_id < last_id AS is_copy
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""
