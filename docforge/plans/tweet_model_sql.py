"""DuckDB SQL implementation of the tweet document and its parts."""

from docforge.plans.expressions_sql import (
    as_json,
    clean_text,
    iso_time,
    json_array,
    json_object,
)

CLEANED_ACCOUNTS = f"""
SELECT id, {clean_text("screen_name")} AS screen_name, {clean_text("name")} AS name,
       {clean_text("description")} AS description, followers_count, friends_count, statuses_count
FROM accounts"""

_ACCOUNT = json_object(
    screen_name=as_json("screen_name"),
    name=as_json("name"),
    description=as_json("description"),
    followers_count="followers_count",
    friends_count="friends_count",
    statuses_count="statuses_count",
)
_ACCOUNT_ORDER = """screen_name NULLS FIRST, name NULLS FIRST, description NULLS FIRST,
    followers_count NULLS FIRST, friends_count NULLS FIRST, statuses_count NULLS FIRST"""

ACCOUNT_DOCUMENTS = f"SELECT id, {_ACCOUNT} AS jsn FROM ({CLEANED_ACCOUNTS})"

MENTIONS_BY_TWEET = f"""
SELECT tweet_id, count(*) AS n_mentions, {json_array(_ACCOUNT, _ACCOUNT_ORDER)} AS jsn
FROM (SELECT DISTINCT link.tweet_id, profile.* EXCLUDE (id)
      FROM tweet_mentions link JOIN ({CLEANED_ACCOUNTS}) profile ON profile.id = link.account_id
      WHERE link.tweet_id IS NOT NULL)
GROUP BY tweet_id"""

HASHTAGS_BY_TWEET = f"""
SELECT tweet_id, count(*) AS n_hashtags, {as_json("list(value ORDER BY value NULLS LAST)")} AS jsn
FROM (SELECT DISTINCT tweet_id, value
      FROM tweet_hashtags JOIN hashtags ON hashtags.id = hashtag_id
      WHERE tweet_id IS NOT NULL)
GROUP BY tweet_id"""

_NUMBER = r"[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?"
_LINE = r"\(p(,p)*\)"
_POLYGON = rf"\({_LINE}(,{_LINE})*\)"

CONVERTED_LOCATIONS = rf"""
WITH tidy AS (
    SELECT id, regexp_replace(trim(regexp_replace(upper(location), '\s+', ' ', 'g')),
                              ' ?([(),]) ?', '\1', 'g') AS wkt,
           wkt LIKE 'GEOMETRYCOLLECTION(%)' AS is_collection
    FROM tweets WHERE location IS NOT NULL),
listed AS (
    SELECT *, if(is_collection,
                 string_split(regexp_replace(wkt[20:-2], ',([A-DF-Z])', ';\1', 'g'), ';'),
                 [wkt]) AS texts
    FROM tidy),
members AS (
    SELECT id, is_collection, generate_subscripts(texts, 1) AS place,
           regexp_extract(unnest(texts), '^([A-Z]+?) ?(ZM|Z|M)? ?(\(.*|EMPTY)$',
                          ['keyword', 'marker', 'body']) AS m
    FROM listed),
shapes(name, shape) AS (VALUES
    ('Point', '\(p\)'), ('LineString', '{_LINE}'), ('Polygon', '{_POLYGON}'),
    ('MultiPoint', '\((p|\(p\))(,(p|\(p\)))*\)'), ('MultiLineString', '{_POLYGON}'),
    ('MultiPolygon', '\({_POLYGON}(,{_POLYGON})*\)')),
tokenized AS (
    SELECT members.*, name, if(
        regexp_full_match(regexp_replace(m.body, '{_NUMBER}( {_NUMBER}){{1,3}}', 'p', 'g'),
                          'EMPTY|' || shape),
        regexp_extract_all(
            CASE WHEN m.body = 'EMPTY' THEN '()'
                 WHEN name = 'Point' THEN translate(m.body, '()', '')
                 WHEN name = 'MultiPoint' THEN '(' || translate(m.body, '()', '') || ')'
                 ELSE m.body END, '[(),]|[^(),]+'),
        NULL) AS tokens
    FROM members LEFT JOIN shapes ON upper(name) = m.keyword),
converted AS (
    SELECT id, is_collection, place,
           '{{"type":"' || name || '","coordinates":' || array_to_string([
               if(token IN ('(', ')', ','), translate(token, '()', '[]'),
                  '[' || array_to_string([
                      regexp_replace(try_cast(n AS DECIMAL(38, 9))::VARCHAR, '\.?0+$', '')
                      FOR n IN string_split(token, ' ')[1:if(m.marker = 'M', 2, 3)]], ',') || ']')
               FOR token IN tokens], '') || '}}' AS member
    FROM tokenized)
SELECT id, if(is_collection,
              '{{"type":"GeometryCollection","geometries":'
              || {json_array("member", "place")} || '}}',
              min(member)) AS geojson
FROM converted GROUP BY id, is_collection HAVING count(member) = count(*)
UNION ALL
SELECT id, '{{"type":"GeometryCollection","geometries":[]}}'
FROM tidy WHERE wkt = 'GEOMETRYCOLLECTION EMPTY'"""

TWEETS_WITH_PARTS = f"""
SELECT tweets.*, author.jsn AS author, mentioned.jsn AS mentions, tagged.jsn AS tags, geojson,
       countries.code AS country_code, countries.name AS country_name
FROM tweets
LEFT JOIN ({CONVERTED_LOCATIONS}) located ON located.id = tweets.id
LEFT JOIN countries ON countries.id = tweets.country_id
LEFT JOIN ({ACCOUNT_DOCUMENTS}) author ON author.id = tweets.author_id
LEFT JOIN ({MENTIONS_BY_TWEET}) mentioned ON mentioned.tweet_id = tweets.id
LEFT JOIN ({HASHTAGS_BY_TWEET}) tagged ON tagged.tweet_id = tweets.id"""

_LINKED_ROOT = "parent_id IS NULL AND mentions IS NOT NULL AND tags IS NOT NULL"


def _document_json(parent_expr: str) -> str:
    return json_object(
        content=as_json(clean_text("content")),
        author="author",
        parent=parent_expr,
        hashtags="tags",
        mentions="mentions",
        location="geojson",
        retweet_count="retweet_count",
        favorite_count="favorite_count",
        happended_at=as_json(iso_time("happended_at")),
        country_code=as_json("country_code"),
        country_name=as_json("country_name"),
    )


def documents_with_parents(
    parent_filter: str, parent_links: str = "SELECT id, parent_id AS embeds FROM tweets"
) -> str:
    """Build the document query from a parent filter and an `id` to parent (`embeds`) mapping."""
    return f"""
WITH wide AS ({TWEETS_WITH_PARTS}),
parents AS (SELECT id AS embeds, {_document_json("NULL")} AS parent FROM wide WHERE {parent_filter})
SELECT id AS tweet_id, embeds, parent, {_document_json("parent")} AS jsn
FROM wide LEFT JOIN ({parent_links}) USING (id) LEFT JOIN parents USING (embeds)"""


PARENT_DOCUMENTS = f"""
SELECT id AS tweet_id, {_document_json("NULL")} AS jsn FROM ({TWEETS_WITH_PARTS}) WHERE {_LINKED_ROOT}"""

TWEET_DOCUMENTS = f"""
SELECT tweet_id, row_number() OVER (ORDER BY tweet_id) AS id, jsn
FROM ({documents_with_parents(_LINKED_ROOT)})"""
