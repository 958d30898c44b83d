"""Reduce each document to the shingles it shares with other documents, rarest first.

The corpus is hash-partitioned into chunks of bounded size. Each chunk pre-aggregates its shingle
counts and emits one packed row per hash bucket. Each bucket sums these partial counts and returns
the frequency ranks for every packed row. A shingle is therefore shuffled once per chunk, however
many documents contain it. That costs about four bytes when rows are densely packed, and at worst,
with hundreds of thousands of chunks, a whole row per shingle.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import (
    DOC_KEY_TYPE,
    doc_key,
    get_shuffle_partitions,
    total_text_bytes,
)
from docforge.llm.shingles import Ragged, min_required_counts, shingle_sets
from docforge.storage import LARGE_ROW_OPTIONS, stage

CHUNK_BYTES = 4 * 2**20

_COUNTS_SCHEMA = "chunk bigint, bucket bigint, shingles binary, counts binary"
_RANKS_SCHEMA = "chunk bigint, bucket bigint, ranks binary"
_PROFILES_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, node bigint, n_shingles bigint, n_shared bigint, digest string,"
    " shared binary, prefix array<bigint>, n_leading bigint"
)


def _chunk_shingle_sets(chunk: pa.Table, width: int) -> Ragged:
    return shingle_sets(chunk["text"].combine_chunks(), width)


def _unpack_arrays(binary_column: pa.ChunkedArray, dtype: type) -> Ragged:
    buffers = binary_column.to_pylist()
    sizes = (
        np.array([len(buffer) for buffer in buffers], np.int64)
        // np.dtype(dtype).itemsize
    )
    return Ragged.of(np.frombuffer(b"".join(buffers), dtype), sizes)


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[a:b].tobytes() for a, b in pairwise(offsets.tolist())], pa.binary()
    )


def _count_shingles_by_bucket(chunk: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count a chunk's shingles and pack the counts into one row per hash bucket.

    The high 32 bits of a hash select its bucket, so only the low 32 bits need to be shuffled.
    """
    shingles, counts = np.unique(
        _chunk_shingle_sets(chunk, width).values, return_counts=True
    )
    buckets, sizes = np.unique((shingles >> 32) * n_buckets >> 32, return_counts=True)
    offsets = np.cumulative_sum(sizes, include_initial=True)
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "shingles": _pack_arrays(shingles.astype(np.uint32), offsets),
            "counts": _pack_arrays(
                np.minimum(counts, 2**16 - 1).astype(np.uint16), offsets
            ),
        }
    )


def _rank_shingles(bucket: pa.Table) -> pa.Table:
    """Rank each shingle by floor(log2(document frequency)), so unshared shingles have rank 0.

    Shingles that collide on bucket and low 32 bits are counted together. This can only make an
    unshared shingle appear shared, which adds a little work but does not affect the results.
    """
    shingles, offsets = _unpack_arrays(bucket["shingles"], np.uint32)
    _, inverse = np.unique(shingles, return_inverse=True)
    doc_frequencies = np.bincount(
        inverse, _unpack_arrays(bucket["counts"], np.uint16).values
    )
    ranks = np.log2(doc_frequencies).astype(np.uint8)[inverse]
    return bucket.select(["chunk", "bucket"]).append_column(
        "ranks", _pack_arrays(ranks, offsets)
    )


def _profile_chunk(
    chunk: pa.Table, bucket_ranks: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    # Sort so that node ids do not depend on the row order after the shuffle.
    chunk = chunk.sort_by("doc")
    sets = _chunk_shingle_sets(chunk, width)
    distinct_shingles, inverse = np.unique(sets.values, return_inverse=True)
    shingle_ranks = _unpack_arrays(
        bucket_ranks.sort_by("bucket")["ranks"], np.uint8
    ).values
    if len(shingle_ranks) != len(distinct_shingles):
        raise RuntimeError(
            "The documents changed between two readings; store them first."
        )
    ranks = shingle_ranks[inverse]
    shared = sets.where(ranks > 0)
    ranks = Ragged(ranks, sets.offsets).where(ranks > 0)
    # Unshared shingles sort first by frequency, so they count towards each prefix length.
    n_prefix = shared.sizes - min_required_counts(sets.sizes, threshold) + 1
    n_leading = (
        shared.sizes
        - min_required_counts(sets.sizes, 2 * threshold / (1 + threshold))
        + 1
    )
    digests, packed, prefixes = ([None] * len(chunk) for _ in range(3))
    seen = set()
    for row in np.flatnonzero((n_prefix > 0) & (shared.sizes > 0)).tolist():
        size = str(len(sets.row(row))).encode()
        digests[row] = hashlib.blake2b(
            shared.row(row), digest_size=16, salt=size
        ).hexdigest()
        if digests[row] not in seen:
            seen.add(digests[row])
            prefix_indices = np.argsort(ranks.row(row), kind="stable")[: n_prefix[row]]
            packed[row] = shared.row(row).tobytes()
            prefixes[row] = shared.row(row)[prefix_indices].view(np.int64)
    return pa.table(
        {
            "doc": chunk["doc"],
            "node": (chunk["chunk"].to_numpy() << 32) + np.arange(len(chunk)),
            "n_shingles": sets.sizes,
            "n_shared": shared.sizes,
            "digest": pa.array(digests, pa.string()),
            "shared": pa.array(packed, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "n_leading": n_leading,
        }
    )


def assign_chunks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Assign documents to chunks of about `CHUNK_BYTES`.

    Returns a DataFrame of `doc`, `text` and `chunk`, and the number of chunks. If the duplicates of
    a row would overflow one chunk, they are spread across all chunks to avoid skew.
    """
    keyed_docs = docs.select(doc_key(), "text")
    doc_sizes = keyed_docs.groupBy("doc").agg(
        total_text_bytes().alias("load"), F.count("*").alias("n_rows")
    )
    duplicate_bytes = F.when(F.col("n_rows") > 1, F.col("load"))
    total_bytes, max_duplicate_bytes = doc_sizes.agg(
        F.sum("load"), F.max(duplicate_bytes)
    ).first()
    n_chunks = max(
        (total_bytes or 0) // CHUNK_BYTES + 1, get_shuffle_partitions(docs.sparkSession)
    )

    def chunk_by(key: Column) -> DataFrame:
        return keyed_docs.withColumn("chunk", F.pmod(F.xxhash64(key), F.lit(n_chunks)))

    if (max_duplicate_bytes or 0) <= CHUNK_BYTES:
        return chunk_by(F.col("doc")), n_chunks
    # Duplicates differ only by row position, which is non-deterministic until materialised.
    return (
        stage(chunk_by(F.monotonically_increasing_id()), options=LARGE_ROW_OPTIONS),
        n_chunks,
    )


def shingle_profiles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one profile per input row, with `doc`, a unique `node`, `n_shingles` and `n_shared`.

    A document whose fraction of shared shingles is below `threshold` cannot match any other. The
    rest get a `digest`, which is equal for documents with the same shared shingles and the same
    total count. The first row per digest in each chunk also has the `shared` hashes, with the
    rarest of them in `prefix` for prefix filtering: the prefixes of two similar sets overlap within
    the first `n_leading` entries of the smaller set.
    """
    chunked_docs, n_chunks = assign_chunks(docs)
    # Both passes reuse this shuffle, provided that they select the same columns.
    chunks = chunked_docs.groupBy("chunk")
    partial_counts = chunks.applyInArrow(
        lambda chunk: _count_shingles_by_bucket(chunk, width, n_chunks), _COUNTS_SCHEMA
    )
    bucket_ranks = partial_counts.groupBy("bucket").applyInArrow(
        _rank_shingles, _RANKS_SCHEMA
    )
    return chunks.cogroup(bucket_ranks.groupBy("chunk")).applyInArrow(
        lambda chunk, ranks: _profile_chunk(chunk, ranks, width, threshold),
        _PROFILES_SCHEMA,
    )
