"""Read and write web pages as dictionary-compressed WARC files (`.warc.zst`).

Records are compressed individually to allow random access. A Zstandard dictionary, trained on a
sample of records and embedded in every archive, exploits the redundancy between them.
Archives are saved with Spark's built-in writer, so any supported file system works and task
retries do not leave duplicate files.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from docforge.llm import warc_format
from docforge.llm.corpus import bounded_sample
from docforge.operators.joins import semi_join, salted_join
from docforge.sources.schemas import LONG, TEXT, columns
from docforge.storage import LARGE_ROW_OPTIONS, resolve_hadoop_path, stage

SUFFIX = ".warc.zst"
RECORD_SCHEMA = columns(
    page_id=LONG,
    url=TEXT,
    record_type=TEXT,
    payload=BinaryType(),
    payload_bytes=LONG,
    payload_digest=TEXT,
    refers_to=LONG,
    archive=TEXT,
    offset=LONG,
    stored_bytes=LONG,
)

_DICTIONARY_BYTES = 110 * 2**10
# For long pages, train the dictionary on this many bytes from each end, where the boilerplate is.
_TEMPLATE_BYTES = 8 * 2**10
_READ_BATCH_BYTES = 8 * 2**20
# Spark's text writer ends each file with a newline. This header wraps it in a skippable frame.
_TRAILER_FRAME = warc_format.skippable_frame(b"\n").removesuffix(b"\n")


def _train_dictionary(pages: DataFrame, date: str, sample_size: int) -> bytes:
    """Train a compression dictionary on `pages`. Return empty bytes if there are too few."""
    head_tail = (
        F.substring("payload", start, _TEMPLATE_BYTES)
        for start in (1, -_TEMPLATE_BYTES)
    )
    is_long = F.length("payload") > 2 * _TEMPLATE_BYTES
    template = F.when(is_long, F.concat(*head_tail)).otherwise(F.col("payload"))
    templates = pages.withColumn("payload", template)
    sample = bounded_sample(templates, F.struct("page_id", "url"), sample_size)
    records = [
        warc_format.format_record(page, date) for page in sample.toArrow().to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the canonical page that a duplicate refers to, or null for other pages."""
    is_large = F.length("payload") >= min_revisit_bytes
    hashed = pages.withColumn("content", F.when(is_large, F.sha2("payload", 256)))
    canonical_page = F.when(F.count("*") > 1, F.max(F.struct("page_id", "url")))
    originals = hashed.groupBy("content").agg(canonical_page.alias("original")).dropna()
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    joined = salted_join(hashed, originals.hint("shuffle_hash"), "content").drop(
        "content"
    )
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _batch_by_size(items: Iterable, size_fn, target_bytes: int) -> Iterator[list]:
    """Group items into batches, flushing each one as soon as it reaches `target_bytes`."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _rename_archives(spark: SparkSession, directory: str) -> None:
    """Rename `.txt` part files to end in `SUFFIX`, skipping any empty file left by a task."""
    file_system, hadoop_dir = resolve_hadoop_path(spark, directory)
    for status in file_system.listStatus(hadoop_dir):
        source_path = status.getPath().toString()
        if source_path.endswith(".txt") and status.getLen():
            _, target_path = resolve_hadoop_path(
                spark, source_path.removesuffix(".txt") + SUFFIX
            )
            if not file_system.rename(status.getPath(), target_path):
                raise OSError(f"Could not give {source_path} the suffix {SUFFIX}")


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    sample_size: int = 2000,
    archive_bytes: int = 32 * 2**20,
    compression_level: int = 3,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to archives in a new `directory`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is
    stored, and the others become revisit records that refer to it. The dictionary is trained on at
    most `sample_size` records, and omitted if there are too few. The writer rolls over to a new
    archive after `archive_bytes`. All records are dated `captured_at`, which defaults to now.

    A null `html` becomes an empty payload, and payloads are never truncated. A null or empty URL is
    read back as null; spaces and control characters in a URL are percent-encoded. Null ids sort
    lowest. Rows that tie on the highest id are all stored, and duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces a directory with no archives.
    """
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", payload
    )
    dictionary = _train_dictionary(pages, date, sample_size)
    dictionary_frame = dictionary and warc_format.skippable_frame(
        dictionary, warc_format.DICTIONARY_MAGIC
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True
        )
        frames = (
            compressor.compress(warc_format.format_record(page, date, page["original"]))
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive_frames in _batch_by_size(frames, len, archive_bytes):
            archive = b"".join([dictionary_frame, *archive_frames, _TRAILER_FRAME])
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    archives = _mark_revisits(pages, min_revisit_bytes).mapInArrow(
        compress, "archive binary"
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(directory, compression="none", lineSep="\n")
    _rename_archives(pages.sparkSession, directory)


def _parse_archive_batch(batch: pa.RecordBatch) -> Iterator[dict]:
    for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
        archive = memoryview(content.as_buffer())
        try:
            for offset, size, record in warc_format.iter_archive_records(archive):
                location = {"archive": path, "offset": offset, "stored_bytes": size}
                yield warc_format.parse_record(record) | location
        except (ValueError, zstandard.ZstdError) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read the archives in `directory` as one row per record, with schema `RECORD_SCHEMA`.

    A revisit has a null `payload`, but carries the size and SHA-1 of the one it `refers_to`.
    Checksums and digests are verified, and a corrupt archive fails the job. Each archive is loaded
    fully into memory.
    """
    schema = to_arrow_schema(RECORD_SCHEMA)

    def estimate_size(record: dict) -> int:
        return record["stored_bytes"] + len(record["payload"] or b"")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(map(_parse_archive_batch, batches))
        for batch in _batch_by_size(records, estimate_size, _READ_BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(batch, schema)

    files = spark.read.load(directory, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def read_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Read the `page_id`, `url` and `html` of every page in `directory`, resolving revisits.

    Each archive is decompressed once, and a salted join handles skew from frequently revisited
    payloads. A null `html` is read back as empty, and duplicate records produce duplicate rows. A
    revisit whose response is not in `directory` fails the job. If there are no archives, the result
    is empty.
    """
    original_id = F.coalesce("refers_to", "page_id")
    join_key = F.concat_ws(" ", "payload_digest", original_id).alias("content")
    html = F.col("payload").cast("string").alias("html")
    records = read_archives(spark, directory).select(
        "page_id", "url", html, join_key, "record_type"
    )
    records = stage(records, options=LARGE_ROW_OPTIONS)
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop("html")
    revisit_keys = stage(revisits.select("content").distinct())
    originals = semi_join(
        responses.select("content", "html"), "content", revisit_keys
    ).distinct()
    missing_error = F.raise_error(
        F.format_string("Page %s revisits a missing response", "page_id")
    )
    joined = salted_join(revisits, originals, "content")
    resolved = joined.withColumn("html", F.coalesce("html", missing_error))
    return responses.unionByName(resolved).select("page_id", "url", "html")
