"""Read archived bulk requests. Each file holds one request, so it fits in a single row."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docforge.functions.columns import is_true, let
from docforge.functions.json_text import STRICT_JSON_OPTIONS, is_json_object
from docforge.sinks.tables import write_with_quarantine
from docforge.storage import (
    DOCUMENT_WRITE_OPTIONS,
    REQUEST_WRITE_OPTIONS,
    join_path,
    glob_paths,
    scratch_folder,
)

_ACTION_LINE = r'\A\s*\{\s*"(?:create|index|delete)"\s*:\s*\{.*"_index"\s*:'
_DELETE_LINE = r'\A\s*\{\s*"delete"'
_CORRUPT_RECORD = "_unfit"
_DIAGNOSTIC_COLUMNS = ("file", "line_number", "action_line", "jsn")


def _split_lines(request: str) -> Column:
    """Split a request body into lines, dropping the empty element after a trailing newline."""
    n_trailing = F.col(request).endswith("\n").cast("int")
    return let(
        F.split(request, "\n"),
        lambda lines: F.slice(lines, 1, F.size(lines) - n_trailing),
    )


def _parse_action(line: Column) -> Column:
    """Parse an action line into a struct of `key` (the action) and `value` (`_index` and `_id`)."""
    parsed = F.from_json(
        line, "map<string,struct<_index:string,_id:string>>", STRICT_JSON_OPTIONS
    )
    return F.get(F.map_entries(parsed), 0)


def _scan_bodies(spark: SparkSession, path: str) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        file_path.alias("file"),
        F.regexp_extract(file_path, r"batch_id=(\d+)/[^/]*$", 1)
        .try_cast("bigint")
        .alias("batch_id"),
        F.col("value").alias("request"),
    )


def _has_multiple_ranges(spark: SparkSession, path: str) -> bool:
    return len(glob_paths(spark, join_path(path, "range=*"))) > 1


def _scan_ranges(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    range_paths = (
        glob_paths(spark, join_path(path, "[^._]*"))
        if _has_multiple_ranges(spark, path)
        else [path]
    )
    return (_scan_bodies(spark, range_path) for range_path in range_paths)


def read_bodies(
    spark: SparkSession,
    path: str,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read each file under `path` as a row of `file`, `batch_id` (from its folder) and `request`.

    Spark holds a scan's file listing in memory, so an archive with multiple ranges is copied to a
    scratch table one range at a time. Only the output of the `derive` transform is kept.
    """
    if not _has_multiple_ranges(spark, path):
        return derive(_scan_bodies(spark, path))
    scratch_path = join_path(scratch_folder(spark), "bodies")
    for bodies in _scan_ranges(spark, path):
        derive(bodies).write.options(**REQUEST_WRITE_OPTIONS).parquet(
            scratch_path, mode="append"
        )
    return spark.read.parquet(scratch_path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_bulk_files` back as requests that can be passed to `deliver`."""
    actions = F.filter(_split_lines("request"), lambda line: line.rlike(_ACTION_LINE))
    first_action, last_action = (
        _parse_action(F.try_element_at("actions", F.lit(n)))["value"] for n in (1, -1)
    )
    error_message = F.concat(
        "file", F.lit(" is not in a folder named batch_id=<number>")
    )
    bodies = read_bodies(spark, path).withColumn("actions", actions)
    return bodies.select(
        first_action["_index"].alias("index_name"),
        F.coalesce("batch_id", F.raise_error(error_message)).alias("batch_id"),
        first_action["_id"].alias("first_id"),
        last_action["_id"].alias("last_id"),
        F.size("actions").cast("bigint").alias("n_docs"),
        "request",
    )


def _pair_lines(bodies: DataFrame) -> DataFrame:
    """Pair each `action_line` with its document, `jsn`. Unpaired lines get null for the other."""
    actions = F.transform("line", lambda line: F.when(line.rlike(_ACTION_LINE), line))
    with_actions = bodies.withColumn("line", _split_lines("request")).withColumn(
        "action", actions
    )
    n_lines = F.size("line")
    null_string = F.lit(None).cast("string")
    lines_with_context = F.arrays_zip(
        "line",
        "action",
        F.slice(F.array_prepend("action", null_string), 1, n_lines).alias(
            "action_before"
        ),
        F.transform(F.slice("action", 2, n_lines), lambda a: a.isNull()).alias(
            "document_follows"
        ),
    )
    lines = with_actions.select(
        "file", F.posexplode(lines_with_context).alias("place", "at")
    )
    lines = lines.select("file", (F.col("place") + 1).alias("line_number"), "at.*")

    def requires_document(action_col: str) -> Column:
        return is_true(~F.col(action_col).rlike(_DELETE_LINE))

    preceding_action = F.when(
        requires_document("action_before"), F.col("action_before")
    )
    return lines.where(
        ~(requires_document("action") & is_true("document_follows"))
    ).select(
        "file",
        "line_number",
        F.coalesce("action", preceding_action).alias("action_line"),
        F.when(F.col("action").isNull(), F.col("line")).alias("jsn"),
    )


def _parse_records(bodies: DataFrame, schema: StructType) -> DataFrame:
    """Parse bodies into one row per action or unpaired line, with any error code in `problem`."""
    parse_schema = StructType([*schema, StructField(_CORRUPT_RECORD, StringType())])
    pairs = _pair_lines(bodies).withColumns(
        {
            "target": _parse_action(F.col("action_line")),
            "doc": F.from_json(
                "jsn",
                parse_schema,
                {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD},
            ),
        }
    )
    error_code = (
        F.when(F.col("action_line").isNull(), "unpaired_document")
        .when(F.col("target.value._index").isNull(), "unreadable_action")
        .when(F.col("target.key") == "delete", None)
        .when(F.col("jsn").isNull(), "unpaired_action")
        .when(
            F.col("doc")[_CORRUPT_RECORD].isNotNull() | ~is_json_object("jsn"),
            "unreadable_document",
        )
    )
    is_invalid = F.col("problem").isNotNull()
    return pairs.withColumn("problem", error_code).select(
        F.col("target.key").alias("action"),
        F.col("target.value._index").alias("index_name"),
        F.col("target.value._id").alias("doc_id"),
        F.col("doc").dropFields(_CORRUPT_RECORD).alias("doc"),
        "problem",
        *(F.when(is_invalid, F.col(name)).alias(name) for name in _DIAGNOSTIC_COLUMNS),
    )


def load_bulk_files(
    spark: SparkSession, path: str, schema: StructType, output: str
) -> DataFrame:
    """Load bulk files into a table of `action`, `index_name`, `doc_id` and the typed `doc`.

    Unpaired lines, and pairs that are malformed JSON or do not match `schema`, are written to the
    quarantine partition with their file, line number, raw text and `problem`. Ranges are loaded
    sequentially, so if the job is interrupted, the later ranges are missing until it is rerun.
    """
    is_invalid = F.col("problem").isNotNull()
    for i, bodies in enumerate(_scan_ranges(spark, path)):
        records = _parse_records(bodies, schema)
        result = write_with_quarantine(
            records, is_invalid, output, DOCUMENT_WRITE_OPTIONS, append=i > 0
        )
    return result.clean.drop("problem", *_DIAGNOSTIC_COLUMNS)
