import json
import re

import pytest

from docforge.plans import tweet_model_sql, updates, updates_sql
from docforge.sinks.tables import KeyedTable
from docforge.sources.tables import read_table
from tests.awkward_tables import TABLES, TWEET_CHANGES, at, tweet
from tests.support import (
    assert_matches_sql,
    collect_as_dict,
    run_sql,
    collect_row_counts,
    write_tables,
)


def test_merge_is_idempotent_and_handles_out_of_order_changes(
    spark, tmp_path, awkward, output
):
    late_changes = [
        (0, at(0), "upsert", *tweet("", "from before its deletion")),
        TWEET_CHANGES[1],
    ]
    late_dir = write_tables(
        tmp_path / "late", tweets=TABLES["tweets"], tweet_changes=late_changes
    )
    for input_dir in (awkward, late_dir, awkward):
        merged_df = updates.merge_tweet_changes(spark, input_dir, output)
        assert_matches_sql(merged_df, updates_sql.MERGED_TWEETS, awkward)


def test_incremental_export_updates_table_and_requests_idempotently(
    spark, awkward, output
):
    actions = updates.incremental_export(spark, awkward, output, batch_size=4).collect()
    assert {row.action for row in actions} == {"create", "index", "delete"}
    assert updates.incremental_export(spark, awkward, output, batch_size=4).isEmpty()

    initial_rows = run_sql(tweet_model_sql.TWEET_DOCUMENTS, awkward).to_pylist()
    latest_docs = {row["tweet_id"]: row["jsn"] for row in [*initial_rows, *actions]}
    stored_df = KeyedTable(spark, f"{output}/documents", ["tweet_id"]).read()
    assert collect_as_dict(stored_df, "tweet_id", "jsn") == {
        key: jsn for key, jsn in latest_docs.items() if jsn
    }

    bodies = [
        row.request for row in spark.read.parquet(f"{output}/change_requests").collect()
    ]
    assert len(bodies) == -(-len(actions) // 4)
    archived_actions = re.findall(
        r'^{ "(\w+)": {.* "_id": (".*") } }$', "".join(bodies), re.MULTILINE
    )
    assert sorted(
        (json.loads(key), action) for action, key in archived_actions
    ) == sorted(row[:2] for row in actions)


def test_rotated_change_logs_are_all_applied_despite_a_failed_run(
    spark, tmp_path, awkward, output, monkeypatch
):
    first_dir, second_dir = (
        write_tables(tmp_path / empty_table, **TABLES | {empty_table: []})
        for empty_table in ("account_changes", "tweet_changes")
    )
    t1_author_changes = [(9, at(0), "upsert", *TABLES["accounts"][0])]
    third_dir = write_tables(
        tmp_path / "third",
        **TABLES | {"tweet_changes": [], "account_changes": t1_author_changes},
    )
    updates.incremental_export(spark, first_dir, output)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(updates, "refresh_table", lambda *_: 1 / 0)
        updates.incremental_export(spark, second_dir, output)
    updates.incremental_export(spark, third_dir, output)

    queries = tweet_model_sql.TWEET_DOCUMENTS, updates_sql.CHANGED_DOCUMENTS
    latest_docs = {
        row["tweet_id"]: row["jsn"]
        for sql in queries
        for row in run_sql(sql, awkward).to_pylist()
    }
    stored_df = KeyedTable(spark, f"{output}/documents", ["tweet_id"]).read()
    assert collect_as_dict(stored_df, "tweet_id", "jsn") == {
        key: jsn for key, jsn in latest_docs.items() if jsn
    }


def test_merged_table_is_readable_as_a_source_table(spark, awkward, output):
    merged_df = updates.merge_tweet_changes(spark, awkward, output)
    assert collect_row_counts(
        read_table(spark, output, "tweets")
    ) == collect_row_counts(merged_df.drop("change_id"))
