"""Path utilities for the shared file system, and scratch tables that survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Write options for tables that store full request or response bodies. Spark reads thousands of
# rows per batch, but never across row groups, so small row groups bound memory usage.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
# Write options for documents. Large pages let the codec compress the profiles and parents that
# repeat across documents.
DOCUMENT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.page.size": str(16 * 2**20),
}
# Combined options for requests and responses. A row group is flushed before its first page fills,
# so its size limit applies to the uncompressed rows, regardless of compression ratio.
REQUEST_WRITE_OPTIONS = LARGE_ROW_OPTIONS | DOCUMENT_WRITE_OPTIONS

_scoped_scratch_paths: ContextVar[list | None] = ContextVar("short_lived", default=None)


def join_path(folder: str, *segments: str) -> str:
    """Join path segments, preserving any URI scheme."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches `path`, which may be a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark `path` as safe to overwrite and return it. Raise if it exists without a marker.

    This lets a rerun replace its own output without overwriting unrelated data. The ownership
    marker is a hidden file next to the directory, so it survives an interrupted write.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    file_system, marker = resolve_hadoop_path(
        spark, posixpath.join(parent, f".{name}.docforge")
    )
    if not file_system.exists(marker):
        if file_system.exists(resolve_hadoop_path(spark, path)[1]):
            raise FileExistsError(
                f"{path} was not written by docforge, so it is not replaced"
            )
        file_system.createNewFile(marker)
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories matching `pattern`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_committed_folders(
    spark: SparkSession, parent: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted names of the directories in `parent` that have a `_SUCCESS` marker."""
    markers = glob_paths(spark, join_path(parent, pattern, "_SUCCESS"))
    return [marker.split("/")[-2] for marker in markers]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docforge-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under `spark.checkpoint.dir` that is removed when the application ends."""
    folder = join_path(_scratch_root(spark), f"docforge-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if (scratch_paths := _scoped_scratch_paths.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append((file_system, hadoop_path))
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Use this for work that repeats for the lifetime of the application, such as micro-batches.
    """
    scratch_paths = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for file_system, hadoop_path in scratch_paths:
            file_system.delete(hadoop_path, True)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new scratch directory."""
    return str(output) if output else scratch_folder(spark)


def stage(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize `df` to a scratch table and return a DataFrame that reads it.

    This truncates lineage and fixes the result, so executor loss causes a re-read rather than a
    recomputation. It also gives Spark accurate size statistics for planning downstream joins.
    """
    spark = df.sparkSession
    path = join_path(scratch_folder(spark), "rows")
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_groups(
    df: DataFrame, group_col: str, colocated: bool = False, **options
) -> Iterator[DataFrame]:
    """Stage `df` partitioned by `group_col` and yield one DataFrame per value, in ascending order.

    Each DataFrame scans only its own partition. The distinct values are collected to the driver,
    so cardinality must be low. Set `colocated` to skip the shuffle if `df` is already clustered
    by `group_col`.
    """
    # Without rebalancing, every task would write a small file to every partition directory.
    staged_df = stage(
        df if colocated else df.hint("rebalance", group_col), [group_col], **options
    )
    for (value,) in sorted(staged_df.select(group_col).distinct().collect()):
        yield staged_df.where(staged_df[group_col] == value)
