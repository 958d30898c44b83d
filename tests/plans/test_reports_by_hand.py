"""Tests for reports and documents against hand-computed expected rows. All input is synthetic."""

import json
from collections import Counter

import pytest

from docforge.plans import (
    document_reports,
    other_documents,
    recovery,
    response_reports,
    retweets,
    staged_documents,
    updates,
)
from docforge.sources.schemas import SCHEMAS
from tests.awkward_tables import account, at, item, reply, tweet
from tests.support import collect_row_counts, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return its rows as a set. Omitted tables are empty."""

    def run_job(job, options=None, **tables):
        input_dir = write_tables(
            tmp_path / "tables", **dict.fromkeys(SCHEMAS, ()) | tables
        )
        row_counts = collect_row_counts(job(spark, input_dir, **options or {}))
        assert set(row_counts.values()) <= {1}
        return set(row_counts)

    return run_job


def make_response_row(response_id, index_name, seconds, *items):
    return response_id, index_name, 0, at(seconds), 200, reply(*items)


RESPONSE_LOG = [
    (1, "cards", 0, at(0), 503, None),
    (1, "cards", 0, at(0), 503, None),
    (2, "cards", 0, at(900), 200, "<html>"),
    (3, "cards", 0, at(900), 200, reply(item("1", 400))),
    (4, "cards", 0, at(950), 200, None),
    (5, "cards", 1, at(999), None, None),
    (6, "other", 0, at(10), 200, None),
    (7, "other", 0, at(10), 429, None),
]


def test_outages_group_consecutive_fatal_responses_per_index(run):
    assert run(response_reports.outage_periods, responses=RESPONSE_LOG) == {
        ("cards", 1, at(0), at(900), 2, 1, at(900)),
        ("cards", 5, at(999), at(999), 1, 1, None),
        ("other", 7, at(10), at(10), 1, 1, None),
    }


def test_attempts_deduplicate_responses_and_break_ties_by_highest_id(run):
    assert run(response_reports.batch_attempts, responses=RESPONSE_LOG) == {
        ("cards", 0, 4, 2, at(0), at(900), "ok"),
        ("cards", 1, 1, 0, at(999), None, "http_error"),
        ("other", 0, 2, 1, at(10), at(10), "http_error"),
    }


def test_staleness_propagates_through_author_mention_and_parent(run):
    tweets = [
        tweet("written", author=1),
        tweet("both", author=1, parent="written"),
        tweet("mentioning", author=3),
        tweet("retweet", parent="mentioning"),
        tweet("of a retweet", parent="both"),
    ]
    changes = [(1, at(0), "delete", *account(1)), (2, at(0), "upsert", *account(2))] * 2
    mentions = [("mentioning", 2), ("mentioning", 2), ("absent", 2)]
    actual = run(
        updates.stale_documents,
        tweets=tweets,
        tweet_mentions=mentions,
        account_changes=changes,
    )
    assert actual == {
        ("written", True, False, False),
        ("both", True, False, True),
        ("mentioning", False, True, False),
        ("retweet", False, False, True),
    }


def test_cascade_size_counts_all_descendants_and_excludes_root(run):
    tweets = [
        tweet("root", author=1),
        tweet("a", parent="root", author=2),
        tweet("b", parent="root"),
        tweet("c", parent="a", author=2),
        tweet("d", parent="c", author=3),
        tweet("alone"),
        tweet("loop", parent="loop"),
        tweet("broken", parent="root "),
    ]
    assert run(retweets.cascade_sizes, tweets=tweets) == {("root", 2, 4, 3, 2)}


def test_hashtags_with_equal_values_share_a_document(run):
    actual = run(
        other_documents.hashtag_documents,
        tweets=[
            tweet("a", country=1, time=at(0.5)),
            tweet("b", country=2, time=at(0)),
            tweet("c"),
        ],
        countries=[(1, "SK", None), (2, "AT", None)],
        hashtags=[(1, "x"), (2, "x"), (3, '"X"'), (4, None), (5, "unused")],
        tweet_hashtags=[
            ("a", 1),
            ("a", 2),
            ("b", 2),
            ("c", 3),
            ("c", 4),
            ("absent", 5),
        ],
    )
    usage_fields = '"country_codes":["AT","SK"],"last_used_at":"2024-03-02T12:00:00.5"'
    assert actual == {
        ("x", 2, '{"value":"x","tweet_count":2,%s}' % usage_fields),
        ('"X"', 1, '{"value":"\\"X\\"","tweet_count":1}'),
    }


def test_orders_nest_their_customer_parts_and_suppliers(spark, awkward):
    first_order = (
        '{"status":"O","ordered_at":"2024-03-02T12:00:00.5",'
        '"customer":{"name":"Ann","segment":"TOYS","nation":"PERU"},"parts":["Axle","bolt",null],'
        '"suppliers":[{},{"name":"Acme","nation_key":9},{"name":"Acme","nation_key":10}]}'
    )
    other_orders = [
        '{"customer":{}}',
        '{"status":"\\"F\\"","ordered_at":"2024-03-02T12:00:00"}',
        '{"status":""}',
    ]
    assert collect_row_counts(
        other_documents.order_documents(spark, awkward)
    ) == Counter(enumerate([first_order, *other_orders], 1))


def test_timeline_keeps_latest_ten_tweets_with_null_timestamps_last(run):
    tweets = [tweet(str(key), author=1) for key in range(11)]
    tweets += [tweet("new", '"hi"', author=1, time=at(0)), tweet("lost", author=9)]
    latest_tweets = [
        {"id": "new", "content": "hi", "happended_at": "2024-03-02T12:00:00"}
    ]
    latest_tweets += [{"id": key} for key in "0 1 10 2 3 4 5 6 7".split()]
    expected_json = json.dumps(
        {"account": {"screen_name": "al"}, "tweets": latest_tweets},
        separators=(",", ":"),
    )
    accounts = [account(1, "al"), account(2)]
    actual = run(
        other_documents.account_timeline_documents, tweets=tweets, accounts=accounts
    )
    assert actual == {(1, 12, expected_json), (2, 0, '{"account":{}}')}


def test_duplicate_detection_compares_cleaned_documents_including_nested_fields(run):
    tweets = [
        tweet("9", "same"),
        tweet("10", '"same"', author=9),
        tweet("case", "Same"),
        tweet("signed", "same", author=1),
        tweet("blank"),
        tweet("also blank", parent="absent"),
    ]
    assert run(
        document_reports.duplicate_documents, tweets=tweets, accounts=[account(1)]
    ) == {
        ("9", "10", 2),
        ("10", "10", 2),
        ("blank", "also blank", 2),
        ("also blank", "also blank", 2),
    }


def test_reconciliation_covers_documents_in_source_or_response_log(run):
    items = map(item, ["1", "1", "2", "4", "01", None], [409, 400, 429, 201, 201, 201])
    actual = run(
        recovery.reconcile_delivery,
        tweets=[tweet("1")],
        docs=[(1, "{}"), (2, "{}"), (3, "{}"), (4, None)],
        responses=[make_response_row(1, "docs_raw", 0, *items)] * 2,
    )
    assert actual == {
        ("docs_raw", "1", 2, "stored"),
        ("docs_raw", "2", 1, "refused"),
        ("docs_raw", "3", 0, "unanswered"),
        ("docs_raw", "4", 1, "unknown"),
        ("docs_raw", "01", 1, "unknown"),
        ("tweets_raw", "1", 0, "unanswered"),
    }


def test_resumes_only_non_empty_unaccepted_batches(run):
    def make_request_body(*doc_ids):
        return "".join(
            '{ "create": { "_index": "docs_raw", "_id": "%d" } }\n{}\n' % doc_id
            for doc_id in doc_ids
        )

    responses = [
        (1, "docs_raw", 0, at(0), 200, None),
        (2, "docs_raw", 0, at(1), 503, None),
        *[(3, "docs_raw", 1, at(0), 200, "cut {")] * 2,
        (4, "tweets_raw", 2, at(0), 200, None),
        (5, "docs_raw", 3, at(0), 503, None),
    ]
    docs = [(1, None), (20, "{}"), (40, "{}"), (21, "{}"), (41, "{}"), (61, None)]
    actual = run(recovery.resume_unsent_batches, docs=docs, responses=responses)
    assert actual == {
        (1, 1, 2, make_request_body(21, 40)),
        (2, 0, 1, make_request_body(41)),
    }


DAILY_INDEX = "tweets_raw-2024-03-02"
DELIVERY_TABLES = {
    "tweets": [tweet("a", time=at(0)), tweet("b", time=at(0)), tweet("c")],
    "responses": [
        make_response_row(
            1,
            "tweets_raw",
            0,
            *(item(key, 201) for key in ("a", "b", "orphan", "removed")),
        ),
        make_response_row(
            2,
            "tweets_raw",
            60,
            *(item(key, 200, None, "delete") for key in ("b", "c", "removed")),
        ),
        make_response_row(
            3,
            "tweets_raw",
            700,
            item("b", 201),
            item("a", 409),
            item("orphan", 409, None, "delete"),
        ),
        make_response_row(
            4,
            DAILY_INDEX,
            0,
            item("a", 201),
            item("daily orphan", 201),
            item("refused", 400),
        ),
        make_response_row(5, "posts", 0, item("a", 201), item("stray", 201)),
    ],
}


def test_progress_covers_every_index_and_ignores_deletes(run):
    assert run(recovery.delivery_progress, **DELIVERY_TABLES) == {
        ("tweets_raw", at(0), 1, 1, 3),
        ("tweets_raw", at(600), 1, 2, 3),
        (DAILY_INDEX, at(0), 1, 1, 2),
        ("posts", at(0), 2, 2, None),
    }


def test_finds_undeleted_orphans_in_daily_and_configured_indexes(spark, run, output):
    assert run(recovery.orphaned_documents, {"output": output}, **DELIVERY_TABLES) == {
        ("tweets_raw", "orphan", at(0), 0),
        (DAILY_INDEX, "daily orphan", at(0), 0),
    }
    assert collect_row_counts(spark.read.parquet(f"{output}/unjudged_indexes")) == {
        ("posts", 2): 1
    }
    actual = run(
        recovery.orphaned_documents, {"tweet_indexes": "posts"}, **DELIVERY_TABLES
    )
    assert actual == {("posts", "stray", at(0), 0)}


def test_pagination_fills_pages_when_ids_are_sparse(run):
    docs = [(2**62, "é"), (-5, None), (7, "{"), (8, "{"), (1000, "")]
    assert run(staged_documents.paginate_table, {"page_size": 2}, docs=docs) == {
        (0, -5, 7, 2, 1, -5, 2**62),
        (1, 8, 1000, 2, 1, -5, 2**62),
        (2, 2**62, 2**62, 1, 2, -5, 2**62),
    }
    with pytest.raises(ValueError, match="page_size"):
        run(staged_documents.paginate_table, {"page_size": 0})
