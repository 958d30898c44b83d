"""Batch a table of `id` and `jsn` into bulk requests.

A batch is a fixed range of ids. Each row's batch is derived from its id, so all requests are built
in one shuffle. Because ids are unique, no batch has more rows than the batch size.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.functions.bulk import build_action_line
from docforge.functions.columns import zero_if_null
from docforge.functions.text import byte_length, single_line
from docforge.operators.balance import with_shuffle_hint
from docforge.operators.layout import partition_columns
from docforge.operators.sequence import assign_sequence, id_gaps

DEFAULT_BATCH_SIZE = 1000
# Wide enough for the difference between any two 64-bit ids.
_WIDE_INTEGER = "decimal(20,0)"


def require_positive(name: str, value: int) -> None:
    """Raise `ValueError` if a size or count is below 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")


def key_bounds(df: DataFrame, key: str = "id") -> DataFrame:
    """Return one row with `min_id`, `max_id` and `n_rows`. An empty table has null bounds."""
    return df.agg(
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        F.count("*").alias("n_rows"),
    )


def steps_between(start: Column, end: Column, step: int) -> Column:
    """Compute `(end - start) div step` without overflowing on ids that are far apart."""
    distances = (F.try_subtract(end, start), end.cast(_WIDE_INTEGER) - start)
    return F.coalesce(
        *(F.call_function("div", distance, F.lit(step)) for distance in distances)
    )


def keyset_page(
    df: DataFrame,
    columns: Sequence[str],
    start: int | Column,
    count: int,
    key: str = "id",
) -> DataFrame:
    """Return the first `count` rows with `key >= start`. `columns` may include their rank, `pos`.

    Each task emits only its own first `count` rows, so the window ranks just one page.
    """
    page = df.where(F.col(key) >= start).orderBy(key).limit(count)
    return page.withColumn("pos", F.row_number().over(Window.orderBy(key))).select(
        *columns
    )


def full_pages(docs: DataFrame, page_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Return each `page` of consecutive documents with its id range, size and the table's bounds.

    Pages are sized by row count, so id gaps never shorten them. Document bodies are not shuffled.
    """
    require_positive("page_size", page_size)
    sizes = assign_sequence(
        docs.select("id", zero_if_null(byte_length("jsn")).alias("size")), ["id"]
    )
    pages = sizes.groupBy(F.expr(f"(seq - 1) div {page_size}").alias("page")).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
    )
    bounds = key_bounds(sizes).select(F.struct("min_id", "max_id")).scalar()
    return pages.withColumn("bounds", bounds).select(*pages.columns, "bounds.*")


def assign_batches(
    df: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    key: str = "id",
    first_id: int | None = None,
) -> DataFrame:
    """Add a zero-based `batch_id` starting at `first_id`, which defaults to the minimum key.

    Gaps in the ids produce smaller batches, never overlapping ones.
    """
    require_positive("batch_size", batch_size)
    start = df.agg(F.min(key)).scalar() if first_id is None else F.lit(first_id)
    return df.withColumn("batch_id", steps_between(start, F.col(key), batch_size))


def batch_progress(df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Return each non-empty batch's id range and the number of empty batches just before it."""
    counts = (
        assign_batches(df, batch_size)
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_rows"))
    )
    gaps = id_gaps(counts, "batch_id").withColumn("batch_id", F.col("last_missing") + 1)
    bounds = key_bounds(df).select(F.struct("min_id", "max_id")).scalar()
    batches = counts.join(gaps, "batch_id", "left").withColumn("bounds", bounds)
    first_id = (
        F.col("bounds.min_id") + F.col("batch_id").cast(_WIDE_INTEGER) * batch_size
    )
    return batches.select(
        "batch_id",
        first_id.cast("bigint").alias("first_id"),
        F.least(first_id + (batch_size - 1), "bounds.max_id")
        .cast("bigint")
        .alias("last_id"),
        "bounds.*",
        "n_rows",
        zero_if_null("n_missing").alias("n_empty_before"),
    )


def frame_actions(
    df: DataFrame,
    json_col: str,
    index: str | Column,
    id_col: str | None = None,
    verbatim: bool = False,
) -> DataFrame:
    """Add `framed`: a create action line plus the document line, or null for a null document.

    With `id_col`, the action includes the document id, which makes resending idempotent. Line
    breaks in a document would corrupt the request and are replaced by spaces unless `verbatim`.
    """
    document = F.col(json_col) if verbatim else single_line(json_col)
    return df.withColumn(
        "framed", F.concat(build_action_line(index, id_col), document, F.lit("\n"))
    )


def frame_changes(changes: DataFrame, index: str, id_col: str) -> DataFrame:
    """Add `framed`, built from `action` and `jsn`. A delete has no document line."""
    document_line = F.when(F.col("action") == "delete", "").otherwise(
        F.concat(single_line("jsn"), F.lit("\n"))
    )
    return changes.withColumn(
        "framed",
        F.concat(build_action_line(index, id_col, F.col("action")), document_line),
    )


def concat_group(
    df: DataFrame, keys: Sequence[str], text_col: str, order_by: str, *agg_exprs: Column
) -> DataFrame:
    """Concatenate `text_col` in order within each group and compute any additional aggregates.

    Nulls are skipped. Each group becomes one value, so groups must be bounded, as batches are.
    """
    sorted_structs = F.sort_array(F.collect_list(F.struct(order_by, text_col)))
    return df.groupBy(*keys).agg(
        *agg_exprs, F.concat_ws("", sorted_structs[text_col]).alias(text_col)
    )


def _iter_run_slices(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split record batches at run boundaries. Slices of the same run share a grouping key."""
    row_offset = 0
    for chunk in filter(len, chunks):
        batch_ids = chunk["batch_id"].to_numpy()
        # Gaps and islands: id minus row position is constant across consecutive ids.
        island_ids = chunk["id"].to_numpy() - np.arange(
            row_offset, row_offset + len(chunk)
        )
        boundaries = np.flatnonzero(np.diff(batch_ids) | np.diff(island_ids)) + 1
        for start, end in pairwise([0, *boundaries, len(chunk)]):
            yield (batch_ids[start], island_ids[start]), chunk[start:end]
        row_offset += len(chunk)


def _concat_runs(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, slices in groupby(_iter_run_slices(chunks), itemgetter(0)):
        run = pa.Table.from_batches([chunk for _, chunk in slices])
        id_bounds = pc.min_max(run["name"])
        texts = run["framed"].combine_chunks()
        text_list = pa.ListArray.from_arrays([0, len(run)], texts)
        record = {
            "batch_id": run["batch_id"][0],
            "id": run["id"][0],
            "first_id": id_bounds["min"],
            "last_id": id_bounds["max"],
            "n_docs": len(run),
            "request": pc.binary_join(text_list, pa.scalar("", texts.type))[0],
        }
        yield pa.record_batch(
            {name: pa.repeat(value, 1) for name, value in record.items()}
        )


def pack_runs(framed_df: DataFrame, id_col: str = "id") -> DataFrame:
    """Pre-aggregate for `pack_requests` without a shuffle: one row per run, keyed by first `id`.

    A run is a sequence of adjacent rows in the same batch with consecutive ids. Ids must be
    unique and non-null, so a run as long as the batch size is a complete request. Each task
    buffers one run at a time.
    """
    input_df = framed_df.select("batch_id", "id", F.col(id_col).alias("name"), "framed")
    output_exprs = (
        "name AS first_id",
        "name AS last_id",
        "0L AS n_docs",
        "framed AS request",
    )
    return input_df.mapInArrow(
        _concat_runs, input_df.selectExpr("batch_id", "id", *output_exprs).schema
    )


def pack_requests(
    framed_df: DataFrame,
    keys: Sequence[str] = ("batch_id",),
    id_col: str = "id",
    from_runs: bool = False,
) -> DataFrame:
    """Aggregate framed rows per batch into `first_id`, `last_id`, `n_docs` and the `request` body.

    With `from_runs`, the input is the output of `pack_runs` rather than individual documents.
    """
    agg_exprs = (
        F.min("first_id" if from_runs else id_col).alias("first_id"),
        F.max("last_id" if from_runs else id_col).alias("last_id"),
        (F.sum("n_docs") if from_runs else F.count("*")).alias("n_docs"),
    )
    text_col = "request" if from_runs else "framed"
    return concat_group(framed_df, keys, text_col, "id", *agg_exprs).withColumnRenamed(
        text_col, "request"
    )


def _build_framed_batches(
    docs: DataFrame,
    index: str,
    batch_size: int,
    id_col: str | None,
    first_id: int | None = None,
) -> DataFrame:
    batched_df = assign_batches(docs, batch_size, first_id=first_id).where(
        F.col("jsn").isNotNull()
    )
    return frame_actions(batched_df, "jsn", index, id_col, verbatim=id_col is None)


def request_batches(
    docs: DataFrame,
    index: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    id_col: str | None = None,
    first_id: int | None = None,
) -> DataFrame:
    """Build request bodies from a table of `id` and `jsn`, skipping null documents.

    Without `id_col`, documents are copied verbatim and the index generates their ids. With it,
    documents are put on one line and that column supplies their ids, `first_id` and `last_id`.
    Range-partitioned input must use `batch_aligned_layout` and is packed without a shuffle.
    """
    framed_df = _build_framed_batches(docs, index, batch_size, id_col, first_id)
    return pack_requests(
        framed_df, [*partition_columns(docs), "batch_id"], id_col or "id"
    )


def _split_start_ids(sizes: Column, max_bytes: int) -> Column:
    """Greedily pack a sorted array of (id, size) and return the first id of each sub-batch."""

    def make_state(start_ids: Column, used_bytes: Column) -> Column:
        return F.struct(
            start_ids.alias("starts"), used_bytes.cast("bigint").alias("used")
        )

    def add_document(acc: Column, doc: Column) -> Column:
        new_size = acc["used"] + doc["size"]
        return F.when(
            new_size <= max_bytes, make_state(acc["starts"], new_size)
        ).otherwise(make_state(F.array_append(acc["starts"], doc["id"]), doc["size"]))

    initial_state = make_state(F.array().cast("array<bigint>"), F.lit(max_bytes))
    return F.aggregate(sizes, initial_state, add_document)["starts"]


def byte_limited_batches(
    docs: DataFrame,
    index: str,
    max_bytes: int,
    batch_size: int = DEFAULT_BATCH_SIZE,
    id_col: str | None = None,
) -> DataFrame:
    """Build requests like `request_batches`, split into sub-batches of at most `max_bytes`.

    A document over the limit gets its own sub-batch. Split points are computed from sizes alone,
    so an oversized batch is never materialized as one value.
    """
    require_positive("max_bytes", max_bytes)
    framed_df = _build_framed_batches(docs, index, batch_size, id_col)
    id_and_size = F.struct(
        F.col("id").cast("bigint").alias("id"), byte_length("framed").alias("size")
    )
    split_points = framed_df.groupBy("batch_id").agg(
        _split_start_ids(F.sort_array(F.collect_list(id_and_size)), max_bytes).alias(
            "starts"
        )
    )
    sub_batch_id = F.size(F.filter("starts", lambda start: start <= F.col("id"))) - 1
    split_df = (
        with_shuffle_hint(framed_df)
        .join(split_points, "batch_id")
        .withColumn("piece", sub_batch_id)
    )
    requests = pack_requests(split_df, ["batch_id", "piece"], id_col=id_col or "id")
    return requests.select(
        *requests.columns[:-1], byte_length("request").alias("n_bytes"), "request"
    )
