"""Detect short benchmark items in long documents using size-partitioned MinHash search.

MinHash estimates Jaccard similarity, which is tiny for a short item inside a long document. So, as
in LSH Ensemble (Zhu et al., 2016), documents and items are partitioned by size, and each pair of
partitions uses the shortest signature that supports the containment threshold. A signature stores
the minimum hash in each bin (one-permutation hashing), so longer signatures need no extra hashing.
Candidate pairs, which collide in at least one bin, are verified against their full shingle sets.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import join_doc_attributes, doc_key, estimate_text_partitions
from docforge.llm.shingles import (
    Ragged,
    threshold_to_fraction,
    min_required_counts,
    shingle_sets,
    iter_slices,
    span_indices,
)
from docforge.storage import stage

_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)
_MATCHES_DDL_TYPE = "array<struct<item_id: bigint, containment: double>>"
_SEARCH_SLICE_BYTES = 2 * 2**20


def signature_bits(union_size: float, overlap: int, miss_rate: float) -> int:
    """Return log2 of the bin count needed for two sets to collide in at least one bin.

    A collision occurs when a shared shingle has the union's minimum hash in its bin.
    """
    for bits in range(1, 64):
        load_factor = union_size / 2**bits
        shingle_miss_prob = 1 + math.expm1(-load_factor) / load_factor
        if shingle_miss_prob**overlap <= miss_rate:
            return bits
    return 64


def _gaps(sets: Ragged) -> np.ndarray:
    """XOR each hash with its predecessor. A set high bit marks the start of a new bin."""
    gaps = sets.values ^ np.roll(sets.values, 1)
    gaps[sets.offsets[:-1][sets.sizes > 0]] = np.iinfo(np.uint64).max
    return gaps


def _is_bin_start(gaps: np.ndarray, bits: int) -> np.ndarray:
    return gaps >= np.uint64(2 ** (64 - bits))


class _ItemPartition:
    """Signature index, for all signature lengths, of items with a similar required overlap."""

    def __init__(self, sets: Ragged, items: np.ndarray, min_overlap: int):
        item_sets = sets.take(items)
        order = np.argsort(item_sets.values)
        self.least_overlap = min_overlap
        self._hashes = item_sets.values[order]
        self._gaps = _gaps(item_sets)[order]
        self._items = items.astype(np.int32)[item_sets.owners()[order]]

    def collisions(
        self, signatures: Ragged, bits: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each matching signature and the items it collides with in any bin."""
        nearest = self._hashes.take(
            np.searchsorted(self._hashes, signatures.values), mode="clip"
        )
        matched = signatures.where(nearest == signatures.values)
        for row in np.flatnonzero(matched.sizes).tolist():
            starts = np.searchsorted(self._hashes, matched.row(row))
            entries = span_indices(
                starts,
                np.searchsorted(self._hashes, matched.row(row), "right") - starts,
            )
            yield row, np.unique(
                self._items[entries[_is_bin_start(self._gaps[entries], bits)]]
            )


class ContainmentIndex:
    """Containment search index over a block of benchmark items with `item_id` and `text`."""

    def __init__(self, items: pa.Table, threshold: float, width: int, miss_rate: float):
        self._threshold = threshold
        self._width = width
        self._miss_rate = miss_rate
        self._ids = items["item_id"].to_pylist()
        self._sets = shingle_sets(items["text"].combine_chunks(), width)
        self._needed = min_required_counts(
            self._sets.sizes, threshold_to_fraction(threshold)
        )
        self._partitions = [
            _ItemPartition(
                self._sets, item_indices, int(self._needed[item_indices].min())
            )
            for _, item_indices in self._by_size(self._needed)
        ]

    @staticmethod
    def _by_size(sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Bucket nonzero sizes by power of two, yielding (exclusive upper bound, indices)."""
        _, exponents = np.frexp(sizes)
        for exponent in np.unique(exponents[sizes > 0]).tolist():
            yield 2**exponent, np.flatnonzero(exponents == exponent)

    def _candidates(self, docs: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        for size_bound, doc_indices in self._by_size(docs.sizes):
            sets = docs.take(doc_indices)
            gaps = _gaps(sets)
            for partition in self._partitions:
                if partition.least_overlap < size_bound:
                    max_union_size = size_bound / self._threshold
                    bits = signature_bits(
                        max_union_size, partition.least_overlap, self._miss_rate
                    )
                    signatures = sets.where(_is_bin_start(gaps, bits))
                    for row, items in partition.collisions(signatures, bits):
                        yield doc_indices[row], items

    def _verified(
        self, doc: np.ndarray, items: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        sets = self._sets.take(items)
        is_in_doc = (
            doc.take(np.searchsorted(doc, sets.values), mode="clip") == sets.values
        )
        overlaps = sets.where(is_in_doc).sizes
        containment = overlaps / sets.sizes
        for idx in np.flatnonzero(overlaps >= self._needed[items]):
            yield self._ids[items[idx]], float(containment[idx])

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the `item_id` and `containment` of the items found in each text."""
        matches = []
        for chunk in iter_slices(texts, _SEARCH_SLICE_BYTES):
            docs = shingle_sets(chunk, self._width)
            offset = len(matches)
            matches += [[] for _ in range(len(chunk))]
            for row, items in self._candidates(docs):
                matches[offset + row] += self._verified(docs.row(row), items)
        return pa.array(matches, _MATCHES_ARROW_TYPE)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    miss_rate: float = 1e-9,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add `benchmark_items`: the `item_id` and `containment` of each match, in ascending order.

    Containment is the fraction of an item's distinct `width`-word shingles that appear anywhere in
    the document, and must be at least `threshold`. There are no false positives, and the false
    negative probability for a pair is at most about `miss_rate`.

    The benchmark is split into blocks of about `block_bytes` of text to cap the broadcast size.
    Each block requires one scan of `docs`. A single block requires no shuffle.

    Documents and items whose text is null or has no words never match. An item with fewer than
    `width` words only matches a text consisting of exactly those words. Ids may be null or
    duplicated: each row of `docs` is evaluated on its own text, and duplicate items are listed
    once. Either table may be empty.
    """
    if width < 1 or not 0 < miss_rate < 1:
        raise ValueError("width must be at least 1, and miss_rate between 0 and 1")
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").toDF(
        "item_id", "text"
    )
    n_blocks = estimate_text_partitions(items, block_bytes)

    def search_block(block: int) -> Column:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        index = ContainmentIndex(
            block_items.distinct().toArrow(), threshold, width, miss_rate
        )

        @F.arrow_udf(_MATCHES_DDL_TYPE)
        def contained_items(texts: pa.Array) -> pa.Array:
            return index.search(texts)

        return contained_items("text")

    output_col = "benchmark_items"
    matches = search_block(0)
    if n_blocks > 1:
        block_matches = (
            stage(docs.select(doc_key(), F.explode(search_block(block)).alias("item")))
            for block in range(1, n_blocks)
        )
        other_matches = (
            reduce(DataFrame.union, block_matches)
            .groupBy("doc")
            .agg(F.collect_set("item").alias(output_col))
        )
        docs = join_doc_attributes(
            docs,
            other_matches,
            lambda attrs: {output_col: F.coalesce(attrs[output_col], F.array())},
        )
        matches = F.concat(matches, F.col(output_col))
    return docs.withColumn(output_col, F.sort_array(F.array_distinct(matches)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which `find_benchmark_items` finds a match, preserving the input columns."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    with_matches = find_benchmark_items(packed, benchmark, **options)
    return with_matches.where(F.size("benchmark_items") == 0).select("row.*")
