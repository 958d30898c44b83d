import hashlib
import re
from pathlib import Path

from docforge.plans import archives, recovery
from docforge.sinks import bulk_files
from tests.awkward_tables import TABLES, TWEETS, at, tweet
from tests.endpoints import ScriptedIndex
from tests.support import collect_as_dict, collect_row_counts, write_tables


def read_batch_bodies(directory):
    files = list(Path(directory).rglob("part-*.txt"))
    path_by_batch = {
        int(path.parent.name.removeprefix("batch_id=")): path for path in files
    }
    assert len(path_by_batch) == len(files)
    return {batch_id: path.read_bytes() for batch_id, path in path_by_batch.items()}


def test_files_match_manifest_and_rerun_removes_stale_files(spark, awkward, output):
    archives.tweet_bulk_files(spark, awkward, output, batch_size=3)
    manifest_df = archives.tweet_bulk_files(spark, awkward, output, batch_size=15)
    written_bodies = read_batch_bodies(f"{output}/requests")
    assert collect_as_dict(manifest_df, "batch_id", "n_docs") == {
        0: 15,
        1: len(TWEETS) - 15,
    }
    assert collect_as_dict(manifest_df, "batch_id", "sha256") == {
        batch_id: hashlib.sha256(body).hexdigest()
        for batch_id, body in written_bodies.items()
    }


def test_archive_can_be_read_and_replayed_unchanged(spark, tmp_path, awkward, output):
    archives.tweet_bulk_files(spark, awkward, output, batch_size=7, with_ids=True)
    archive_df = archives.read_tweet_archive(spark, f"{output}/requests")
    assert collect_as_dict(archive_df, "tweet_id", "happended_at") == {
        row[0]: row[5] for row in TWEETS
    }
    retweet_df = archive_df.where("tweet_id = 't3'")
    assert collect_row_counts(retweet_df) == {
        ("t3", "tweets_raw", "RT1", None, None, None, "alice", 1, 1): 1
    }

    index = ScriptedIndex(tmp_path / "received")
    report_df = archives.send_archive(
        spark, f"{output}/requests", endpoint=index.endpoint()
    )
    received_bodies = {
        request["batch_id"]: request["body"].encode() for request in index.requests()
    }
    assert received_bodies == read_batch_bodies(f"{output}/requests")
    assert collect_as_dict(report_df, "batch_id", "outcome") == dict.fromkeys(
        received_bodies, "ok"
    )


def test_daily_rerun_overwrites_only_affected_partitions(
    spark, tmp_path, awkward, output
):
    archives.daily_index_batches(spark, awkward, output, "day", batch_size=2)
    single_day_dir = write_tables(
        tmp_path / "later", **TABLES | {"tweets": [tweet("only", time=at(0))]}
    )
    manifest_df = archives.daily_index_batches(
        spark, single_day_dir, output, "day", batch_size=2
    )
    assert collect_row_counts(manifest_df, "index_name", "first_tweet_id") == {
        ("day-2024-03-02", "only"): 1
    }
    counts_by_index = collect_row_counts(
        spark.read.parquet(f"{output}/daily_requests"), "index_name"
    )
    assert counts_by_index[("day-2024-03-02",)] == 1
    assert counts_by_index[("day-undated",)] > 1


def test_retry_documents_are_packed_into_full_batches(spark, medium, output):
    retry_df = recovery.retry_rejected_documents(
        spark, medium, output, batch_size=10
    ).orderBy("id")
    framed = [row.framed for row in retry_df.collect()]
    assert len(framed) > 10
    assert collect_as_dict(
        spark.read.parquet(f"{output}/retry_requests"), "batch_id", "request"
    ) == {
        start // 10: "".join(framed[start : start + 10])
        for start in range(0, len(framed), 10)
    }


def test_archive_is_written_and_read_per_batch_range(
    spark, awkward, output, monkeypatch
):
    monkeypatch.setattr(bulk_files, "BATCHES_PER_RANGE", 4)
    manifest_df = archives.tweet_bulk_files(spark, awkward, output, batch_size=2)
    range_dirs = sorted(Path(output, "requests").glob("range=*"))
    assert [len(read_batch_bodies(range_dir)) for range_dir in range_dirs] == [4, 4, 2]
    write_job_ids = {
        re.search(r"part-\d+-([^.]+)", path.name)[1]
        for path in Path(output).rglob("part-*.txt")
    }
    assert len(write_job_ids) == 3
    assert collect_as_dict(manifest_df, "batch_id", "n_docs") == dict.fromkeys(
        range(10), 2
    )
