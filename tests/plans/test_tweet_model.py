import json

import pytest

from docforge.plans import document_tables, tweet_model_sql
from docforge.plans import tweet_model as model
from docforge.sources.tables import load_sources
from tests.support import assert_matches_sql, collect_as_dict, create_df

BOB_JSON = '{"screen_name":"bob","name":"Bob","followers_count":0,"statuses_count":5}'
T1_JSON = (
    '{"content":"hello world","author":{"screen_name":"alice","name":"Alice",'
    '"description":"hi there","followers_count":10,"friends_count":2,"statuses_count":30},'
    f'"hashtags":["data","spark"],"mentions":[{BOB_JSON}],'
    '"location":{"type":"Point","coordinates":[17.1,48.15]},"retweet_count":2,"favorite_count":7,'
    '"happended_at":"2024-03-02T12:00:00","country_code":"SK","country_name":"Slovakia"}'
)
T2_JSON = (
    f'{{"content":"tags only","author":{BOB_JSON},"hashtags":["spark",null],'
    '"retweet_count":1,"favorite_count":0,"happended_at":"2024-03-02T12:00:01.12"}'
)
# Handwritten expected documents for the first few edge-case tweets.
EXPECTED_JSON_BY_ID = {
    "t1": T1_JSON,
    "t2": T2_JSON,
    "t3": f'{{"content":"RT1","parent":{T1_JSON},"hashtags":["data"],"mentions":[{{}}]}}',
    "t4": '{"content":"RT2","author":{}}',
    "t5": '{"content":"RT3"}',
    "t6": '{"content":""}',
    "t7": "{}",
    "t8": '{"content":"a\\nb"}',
}


def test_documents_match_expected_json(spark, awkward):
    json_by_id = collect_as_dict(
        model.tweet_documents(load_sources(spark, awkward)), "tweet_id", "jsn"
    )
    assert {key: json_by_id[key] for key in EXPECTED_JSON_BY_ID} == EXPECTED_JSON_BY_ID


def test_all_roots_embeds_parents_without_hashtags_or_mentions(spark, awkward):
    docs_df = model.tweet_documents(load_sources(spark, awkward), all_roots=True)
    docs_by_id = {
        key: json.loads(jsn)
        for key, jsn in collect_as_dict(docs_df, "tweet_id", "jsn").items()
    }
    assert docs_by_id["t4"]["parent"] == json.loads(T2_JSON)
    assert docs_by_id["of t7"]["parent"] == {}
    assert "parent" not in docs_by_id["t5"]


def test_documents_for_ids_match_full_build(spark, awkward):
    ids_df = create_df(spark, zip(["t3", "t5", "t6", "unknown"]), "id string")
    docs_df = model.documents_for_ids(load_sources(spark, awkward), ids_df)
    assert collect_as_dict(docs_df, "tweet_id", "jsn") == {
        key: EXPECTED_JSON_BY_ID[key] for key in ("t3", "t5", "t6")
    }


def test_rebuild_overwrites_all_five_tables(spark, small, awkward, output):
    document_tables.rebuild_document_tables(spark, small, output)
    document_tables.rebuild_document_tables(spark, awkward, output)
    for table, sql in {
        document_tables.ACCOUNTS_TABLE: tweet_model_sql.ACCOUNT_DOCUMENTS,
        document_tables.MENTIONS_TABLE: tweet_model_sql.MENTIONS_BY_TWEET,
        document_tables.HASHTAGS_TABLE: tweet_model_sql.HASHTAGS_BY_TWEET,
        document_tables.PARENTS_TABLE: tweet_model_sql.PARENT_DOCUMENTS,
        document_tables.TWEETS_TABLE: tweet_model_sql.TWEET_DOCUMENTS,
    }.items():
        stored_df = spark.read.parquet(f"{output}/{table}")
        assert_matches_sql(stored_df, sql, awkward)
