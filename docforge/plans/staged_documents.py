"""Jobs that read `docs`, an (`id`, `jsn`) staging table of arbitrary JSON from other producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.text import byte_length
from docforge.operators import batching, profiling, sequence, shaping
from docforge.operators.balance import broadcast_or_shuffle, spread
from docforge.operators.batching import DEFAULT_BATCH_SIZE
from docforge.operators.quality import DEFAULT_MAX_BYTES, document_verdict
from docforge.sinks.tables import refresh_table
from docforge.sources.schemas import SCHEMAS
from docforge.sources.tables import read_table
from docforge.storage import join_path, output_folder

__all__ = [
    "key_bounds",
    "keyset_page",
    "paginate_table",
    "batch_progress",
    "id_gaps",
    "frame_actions",
    "request_batches",
    "byte_limited_batches",
    "sparse_json",
    "mapping_profile",
    "type_conflicts",
    "validate_documents",
]

DOCS_INDEX = "docs_raw"


def _read_docs(spark: SparkSession, location: str) -> DataFrame:
    return spread(read_table(spark, location, "docs"), "id")


def _read_docs_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    return read_table(spark, location, table, schema=SCHEMAS["docs"])


def key_bounds(spark: SparkSession, location: str, table: str = "docs") -> DataFrame:
    """Return the minimum id, maximum id and row count of any (`id`, `jsn`) table."""
    return batching.key_bounds(_read_docs_table(spark, location, table))


def keyset_page(
    spark: SparkSession,
    location: str,
    start: int | None = None,
    count: int = DEFAULT_BATCH_SIZE,
    table: str = "docs",
) -> DataFrame:
    """Return a page of documents starting at id `start` (default: the midpoint of the id range)."""
    docs = _read_docs_table(spark, location, table)
    midpoint = F.min("id") + batching.steps_between(F.min("id"), F.max("id"), 2)
    start_id = docs.agg(midpoint).scalar() if start is None else start
    return batching.keyset_page(docs, ["id", "pos", "jsn"], start_id, count)


def paginate_table(
    spark: SparkSession,
    location: str,
    table: str = "docs",
    page_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Split any (`id`, `jsn`) table into full pages by ascending id and summarize each page."""
    return batching.full_pages(_read_docs_table(spark, location, table), page_size)


def batch_progress(
    spark: SparkSession,
    location: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    table: str = "docs",
) -> DataFrame:
    """Report export progress through the id range after each batch."""
    return batching.batch_progress(_read_docs_table(spark, location, table), batch_size)


def id_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find gaps in the id sequence, which cause partial or empty batches."""
    return sequence.id_gaps(read_table(spark, location, "docs"))


def frame_actions(
    spark: SparkSession, location: str, index: str = DOCS_INDEX
) -> DataFrame:
    """Format each document as a two-line bulk create action with an explicit id."""
    docs = read_table(spark, location, "docs")
    return batching.frame_actions(docs, "jsn", index, id_col="id").select(
        "id", "framed"
    )


def request_batches(
    spark: SparkSession,
    location: str,
    index: str = DOCS_INDEX,
    batch_size: int = DEFAULT_BATCH_SIZE,
    table: str = "docs",
) -> DataFrame:
    """Build bulk request bodies from any (`id`, `jsn`) table, keeping the documents verbatim."""
    return batching.request_batches(
        _read_docs_table(spark, location, table), index, batch_size
    )


def byte_limited_batches(
    spark: SparkSession,
    location: str,
    index: str = DOCS_INDEX,
    max_bytes: int = DEFAULT_MAX_BYTES,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Build bulk request bodies, splitting batches to fit the endpoint's payload size limit."""
    docs = read_table(spark, location, "docs")
    return batching.byte_limited_batches(docs, index, max_bytes, batch_size)


def sparse_json(spark: SparkSession, location: str) -> DataFrame:
    """Drop null fields from each document and count the fields removed."""
    return shaping.sparse_json(_read_docs(spark, location)).drop("jsn")


def mapping_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile document fields and types, including type conflicts that an index would reject."""
    return profiling.mapping_profile(_read_docs(spark, location))


def type_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find documents and fields that an index mapped to the most common types would reject."""
    return profiling.type_conflicts(_read_docs(spark, location))


def validate_documents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> DataFrame:
    """Split documents into validated and quarantine tables and return each validation result.

    Valid rows are written unchanged to `<output>/validated_docs`, ready for export. Invalid rows
    are written to `<output>/quarantined_docs` with their `verdict`. Each document is parsed once.
    """
    output = output_folder(spark, output)
    docs = read_table(spark, location, "docs")
    # Use explode: a filter would be pushed into the scan, before the repartition, and re-evaluated.
    errors = F.array_remove(F.array(document_verdict("jsn", max_bytes)), "ok")
    invalid_docs = spread(docs, "id").withColumn("verdict", F.explode(errors))
    quarantined = refresh_table(invalid_docs, join_path(output, "quarantined_docs"))
    valid_docs = docs.join(
        broadcast_or_shuffle(quarantined.select("id")), "id", "left_anti"
    )
    validated = refresh_table(valid_docs, join_path(output, "validated_docs"))
    results = validated.withColumn("verdict", F.lit("ok")).unionByName(quarantined)
    return results.select("id", byte_length("jsn").alias("n_bytes"), "verdict")
