import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from docforge.streaming.delivery import stream_response_health
from docforge.streaming.runner import ROCKSDB_STATE_CONF, Pace
from tests.awkward_tables import at
from tests.support import append_parquet_file, collect_row_counts


def wait_for_micro_batch(output, batch_id):
    deadline = time.monotonic() + 120
    while not Path(output, "checkpoint", "commits", str(batch_id)).exists():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, output):
    ok_response = (1, "cards", 0, at(0), 200, None)
    error_response = (2, "cards", 1, at(1), 503, None)
    append_parquet_file(tmp_path, "responses", [ok_response])
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="200 milliseconds")
        future = pool.submit(
            stream_response_health, spark, str(tmp_path), output, trigger
        )
        try:
            wait_for_micro_batch(output, 0)
            append_parquet_file(tmp_path, "responses", [error_response, ok_response])
            wait_for_micro_batch(output, 1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_row_counts(future.result(), "n_ok", "n_http_error") == {(1, 1): 1}


def test_uses_rocksdb_state_store_and_restores_session_conf(spark, awkward, output):
    stream_response_health(spark, awkward, output)
    assert "RocksDB" in Path(output, "checkpoint", "offsets", "0").read_text()
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_CONF] == [None, None]
