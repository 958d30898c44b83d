"""Tests for the shuffle volume and storage format of jobs that process every document."""

import base64
import gzip
import random
from pathlib import Path

import pytest

from docforge.plans import (
    archives,
    archives_sql,
    document_tables,
    document_tables_sql,
    exports,
    exports_sql,
    updates,
    updates_sql,
)
from docforge.sinks import bulk_files
from docforge.sources.tables import load_sources
from docforge.streaming import documents, documents_sql
from tests.awkward_tables import TABLES, account, at, tweet
from tests.endpoints import ScriptedIndex
from tests.support import (
    assert_matches_sql,
    get_parquet_codecs,
    get_shuffle_write_bytes,
    read_table_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

N_TWEETS, TEXT_BYTES = 200, 20_000


def make_incompressible_tweet(tweet_no):
    """Build a synthetic tweet with random text that shuffle compression cannot shrink."""
    random_bytes = random.Random(tweet_no).randbytes(TEXT_BYTES * 3 // 4)
    text = base64.b64encode(random_bytes).decode()
    return tweet(
        f"long {tweet_no}", text, parent="t1", author=1, time=at(tweet_no * 3600)
    )


@pytest.fixture(scope="module")
def wordy(tmp_path_factory):
    """Edge-case tables plus long tweets that dominate the data size and an update to their author."""
    extra_rows = {
        "tweets": [make_incompressible_tweet(i) for i in range(N_TWEETS)],
        "account_changes": [(100, at(0), "upsert", *account(1, "renamed"))],
    }
    tables = {name: [*rows, *extra_rows.get(name, ())] for name, rows in TABLES.items()}
    return write_tables(tmp_path_factory.mktemp("wordy"), **tables)


@pytest.fixture
def times_shuffled(spark):
    """Return a function estimating how many times the test has shuffled the long tweet text."""
    baseline_bytes = get_shuffle_write_bytes(spark)
    return lambda: round(
        (get_shuffle_write_bytes(spark) - baseline_bytes) / (N_TWEETS * TEXT_BYTES)
    )


def test_archive_shuffles_once_and_is_sent_decompressed(
    spark, tmp_path, wordy, output, times_shuffled
):
    archives.archive_tweets(load_sources(spark, wordy), output, batch_size=7)
    index = ScriptedIndex(tmp_path / "received")
    archives.send_archive(spark, output, endpoint=index.endpoint())
    assert times_shuffled() == 1
    bodies = [
        gzip.decompress(path.read_bytes()) for path in Path(output).rglob("part-*.gz")
    ]
    assert sorted(request["body"].encode() for request in index.requests()) == sorted(
        bodies
    )
    assert b"".join(bodies).count(b"\n") == 2 * (N_TWEETS + len(TABLES["tweets"]))


def test_incremental_export_shuffles_once_per_build_and_once_to_batch(
    spark, wordy, output, times_shuffled
):
    actions_df = updates.incremental_export(spark, wordy, output, batch_size=7)
    assert times_shuffled() == 3
    assert (
        get_parquet_codecs(f"{output}/documents")
        == get_parquet_codecs(f"{output}/change_requests")
        == {"ZSTD"}
    )
    assert_matches_sql(actions_df, updates_sql.CHANGED_DOCUMENTS, wordy)


def test_rebuilding_all_five_tables_shuffles_once(spark, wordy, output, times_shuffled):
    sizes_df = document_tables.rebuild_document_tables(spark, wordy, output)
    assert times_shuffled() == 1
    assert get_parquet_codecs(output) == {"ZSTD"}
    assert_matches_sql(sizes_df, document_tables_sql.TABLE_SIZES, wordy)


def test_single_file_range_skips_staging(spark, wordy, times_shuffled, monkeypatch):
    monkeypatch.delattr(bulk_files, "staged_groups")
    manifest_df = archives.tweet_bulk_files(spark, wordy)
    assert times_shuffled() == 1
    assert_matches_sql(manifest_df, archives_sql.TWEET_BULK_FILES, wordy)


def test_multi_range_manifest_does_not_copy_request_bodies(spark, awkward, monkeypatch):
    monkeypatch.setattr(bulk_files, "BATCHES_PER_RANGE", 2)
    manifest_df = archives.tweet_bulk_files(spark, awkward, batch_size=5)
    assert spark.read.parquet(*manifest_df.inputFiles()).columns == manifest_df.columns


def test_export_sends_each_tweet_once_and_compresses_response_log(
    spark, tmp_path, awkward, output
):
    index = ScriptedIndex(tmp_path / "received")
    exports.export_tweets(spark, awkward, output, index.endpoint(), batch_size=3)
    assert sorted(index.doc_ids()) == sorted(row[0] for row in TABLES["tweets"])
    assert get_parquet_codecs(f"{output}/responses") == {"ZSTD"}


def test_export_shuffles_once_to_build_and_once_to_batch(spark, wordy, times_shuffled):
    report_df = exports.export_tweets(spark, wordy)
    assert times_shuffled() == 2
    assert_matches_sql(report_df, exports_sql.TWEET_REQUEST_REPORT, wordy)


def test_export_builds_full_batches_without_extra_shuffle(
    spark, tmp_path, wordy, output, times_shuffled
):
    index = ScriptedIndex(tmp_path / "received")
    exports.export_tweets(
        spark, wordy, output, index.endpoint(max_in_flight=1), batch_size=7
    )
    assert times_shuffled() == 1
    assert index.doc_ids() == sorted(
        row["id"] for row in read_table_rows(wordy, "tweets")
    )
    assert {request["body"].count("\n") for request in index.requests()[:-1]} == {2 * 7}


def test_streamed_tweets_are_shuffled_once(spark, wordy, output, times_shuffled):
    stored_df = documents.stream_tweet_documents(spark, wordy, output)
    assert times_shuffled() == 1
    assert get_parquet_codecs(output) == {"ZSTD"}
    assert_matches_sql(stored_df, documents_sql.UNNUMBERED_TWEET_DOCUMENTS, wordy)


def test_daily_requests_are_written_without_extra_shuffle(
    spark, wordy, output, times_shuffled
):
    manifest_df = archives.daily_index_batches(spark, wordy, output)
    assert times_shuffled() == 2
    assert get_parquet_codecs(output) == {"ZSTD"}
    partition_dirs = Path(output, "daily_requests").glob("index_name=*")
    assert {len(list(path.glob("part-*"))) for path in partition_dirs} == {1}
    assert_matches_sql(manifest_df, archives_sql.DAILY_INDEX_BATCHES, wordy)
