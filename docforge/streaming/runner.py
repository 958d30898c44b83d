"""Read tables as file streams and write micro-batch results idempotently.

Offsets and state are stored in `<output>/checkpoint`. On restart, Spark replays the uncommitted
micro-batch, and every sink here produces the same result on replay.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from docforge.session import unless_configured
from docforge.sinks.tables import KeyedTable, empty_table, drop_quarantined
from docforge.sources.schemas import SCHEMAS, SourceError
from docforge.sources.tables import find_table
from docforge.storage import join_path, resolve_hadoop_path

# These jobs accept arbitrarily late data, so state is never evicted and must be kept off-heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Each micro-batch reads up to `max_files` new files, or all if unset.

    Without `interval`, the stream processes the available data and stops. With an interval such
    as "1 minute", it polls for new files at that interval until it is stopped.
    """

    max_files: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, location: str, table: str, pace: Pace
) -> DataFrame:
    """Read the declared columns of a Parquet table as a stream, excluding quarantined rows.

    The table must exist as a single file or as a directory, which may be empty or partitioned.
    """
    path = find_table(spark, location, table)
    schema = SCHEMAS[table]
    if KeyedTable(spark, path, []).version():
        raise SourceError(
            f"Table {table} takes upserts, so its files are not a stream of new rows"
        )
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        # Spark's file stream source requires a directory or a glob pattern.
        path = join_path(location, f"{{{hadoop_path.getName()}}}")
    reader = spark.readStream.schema(schema)
    if pace.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    return drop_quarantined(reader.parquet(path)).select(*schema.names)


def micro_batch_folder(path: str, micro_batch_id: int | str) -> str:
    """Return a micro-batch's partition path in an append-only table. A replay overwrites it."""
    return join_path(path, f"portion={micro_batch_id}")


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch for reuse, which also gives Spark its size statistics."""
    rows.persist().count()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_stream(
    rows: DataFrame, handle: Callable[[DataFrame, int], None], output: str, pace: Pace
) -> None:
    """Run the stream, calling `handle` with each micro-batch's new or updated rows and its id."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update").trigger(**trigger).foreachBatch(handle)
    )
    with unless_configured(rows.sparkSession, ROCKSDB_STATE_CONF):
        query = writer.start(checkpointLocation=join_path(output, "checkpoint"))
    query.awaitTermination()


def upsert_stream(
    table: KeyedTable,
    rows: DataFrame,
    output: str,
    pace: Pace,
    delete_where: Column | None = None,
) -> DataFrame:
    """Upsert updates from a streaming aggregation into `table` and return the table's contents."""
    run_stream(
        rows, lambda batch_df, _: table.merge(batch_df, delete_where), output, pace
    )
    return (
        table.read() if table.version() else empty_table(rows.sparkSession, rows.schema)
    )
