"""Parquet table sinks that support full refreshes and upserts by key."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docforge.operators.balance import broadcast_or_shuffle
from docforge.operators.changes import latest_per_key
from docforge.operators.sets import union_with_label, union_all
from docforge.storage import (
    join_path,
    claim_output_path,
    list_committed_folders,
    exists,
    stored_bytes,
)

DELETED_COLUMN = "is_deleted"
# The partition column and values that separate a validated table's clean and quarantined rows.
SORTED_INTO = "sorted_into"
CLEAN = "clean"
QUARANTINE = "quarantine"
# Compact into a new snapshot once the change sets reach this fraction of the current one's size.
COMPACTION_RATIO = 0.25
_SNAPSHOT = "snapshot"
_FOLDED = "folded"
_CHANGES = "changes"
_VERSION_FOLDER_GLOB = "[0-9]" * 10 + "-*"


def refresh_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `df`, so that reruns never append, and read it back."""
    spark = df.sparkSession
    df.write.options(**options or {}).parquet(
        claim_output_path(spark, path), mode="overwrite"
    )
    return spark.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of `schema`."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it has not been written yet."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class QuarantineResult(NamedTuple):
    """The rows that passed validation and the rows that were quarantined."""

    clean: DataFrame
    quarantine: DataFrame


def write_with_quarantine(
    df: DataFrame,
    is_invalid: Column,
    path: str,
    options: Mapping[str, str] | None = None,
    append: bool = False,
) -> QuarantineResult:
    """Replace the folders `sorted_into=clean` and `sorted_into=quarantine` of `target` in one pass.

    A job that takes `target` as an input table sees only the clean rows. With `append`, the rows
    are added to those that are there.
    """
    labeled = df.withColumn(
        SORTED_INTO, F.when(is_invalid, QUARANTINE).otherwise(CLEAN)
    )
    writer = labeled.write.partitionBy(SORTED_INTO).option(
        "partitionOverwriteMode", "static"
    )
    writer = writer.options(**options or {}).mode("append" if append else "overwrite")
    writer.parquet(claim_output_path(df.sparkSession, path))
    table = read_or_empty(df.sparkSession, path, labeled.schema)
    partitions = (
        table.where(F.col(SORTED_INTO) == label) for label in (CLEAN, QUARANTINE)
    )
    return QuarantineResult(*(partition.drop(SORTED_INTO) for partition in partitions))


def drop_quarantined(df: DataFrame) -> DataFrame:
    """Keep only the clean rows of a `write_with_quarantine` table or stream. Others pass through."""
    return df.where(F.col(SORTED_INTO) == CLEAN) if SORTED_INTO in df.columns else df


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    It is stored as a snapshot followed by change sets, each in a versioned folder that becomes
    visible once committed. Merges are therefore atomic and idempotent, and their cost scales with
    the changes rather than the table. After `max_change_sets` merges, the change sets are compacted
    into one, or into a new snapshot if they have reached `COMPACTION_RATIO` of the current
    snapshot's size. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_change_sets: int = 32,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_change_sets = max_change_sets
        self.options = options or {}

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist yet."""
        folders = self._folders()
        return int(folders[-1].partition("-")[0]) if folders else 0

    def create_if_missing(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not already exist."""
        if not self.version():
            self._write(df.withColumn(DELETED_COLUMN, F.lit(False)), _SNAPSHOT)

    def merge(self, changes: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert `changes` (one row per key), treating rows that match `delete_where` as deletes.

        The condition may reference columns that are not in the table. These are not stored.
        """
        is_deleted = F.lit(False) if delete_where is None else delete_where
        flagged = changes.withColumn(DELETED_COLUMN, is_deleted)
        current_folders = self._current_folders()
        if not current_folders:
            self._write(flagged, _SNAPSHOT)
            return
        self._write(flagged.select(*self._scan(current_folders[0]).columns), _CHANGES)
        if len(current_folders) >= self.max_change_sets:
            self._fold()

    def read(self) -> DataFrame:
        """Return the current rows, excluding deleted keys."""
        return (
            self.read_with_deleted().where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        )

    def read_with_deleted(self) -> DataFrame:
        """Return the latest row for each key, including tombstones flagged by `is_deleted`."""
        current_folders = self._current_folders()
        if not current_folders:
            raise FileNotFoundError(f"There is no table at {self.path}")
        snapshot = self._scan(current_folders[0])
        if len(current_folders) == 1:
            return snapshot
        changed_keys = union_all(
            self._scan(folder).select(*self.key) for folder in current_folders[1:]
        )
        unchanged = snapshot.join(
            broadcast_or_shuffle(changed_keys), self.key, "left_anti"
        )
        return unchanged.unionByName(self._latest(current_folders[1:])).select(
            *snapshot.columns
        )

    def compact(self) -> None:
        """Compact the change sets into a new snapshot, so that reads need no join."""
        self._write(self.read_with_deleted(), _SNAPSHOT)

    def superseded_folders(self) -> list[str]:
        """Return the folders made obsolete by compaction. Deleting them is left to a retention job."""
        folders = self._folders()
        current_folders = self._current_folders()
        return [
            join_path(self.path, name)
            for name in folders
            if name not in current_folders
        ]

    def _fold(self) -> None:
        current_folders = self._current_folders()
        snapshot_size, *change_set_sizes = (
            stored_bytes(self.spark, join_path(self.path, name))
            for name in current_folders
        )
        if sum(change_set_sizes) >= COMPACTION_RATIO * snapshot_size:
            self.compact()
        else:
            self._write(self._latest(current_folders[1:]), _FOLDED)

    def _latest(self, folders: list[str]) -> DataFrame:
        changes = union_with_label(
            {folder: self._scan(folder) for folder in folders}, "_folder"
        )
        latest = (
            latest_per_key(changes, self.key, "_folder")
            if len(folders) > 1
            else changes
        )
        return latest.drop("_folder")

    def _folders(self) -> list[str]:
        return list_committed_folders(self.spark, self.path, _VERSION_FOLDER_GLOB)

    def _current_folders(self) -> list[str]:
        current_folders = []
        for name in self._folders():
            n_retained = {_SNAPSHOT: 0, _FOLDED: 1}.get(
                name.partition("-")[2], len(current_folders)
            )
            current_folders[n_retained:] = [name]
        return current_folders

    def _scan(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.path, folder))

    def _write(self, df: DataFrame, commit_type: str) -> None:
        folder = join_path(
            claim_output_path(self.spark, self.path),
            f"{self.version() + 1:010d}-{commit_type}",
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**self.options).parquet(folder, mode="overwrite")
