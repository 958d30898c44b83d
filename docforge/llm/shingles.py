"""Vectorized word and shingle hashing for Arrow batches, run with NumPy on executors.

Text is split into words on ASCII whitespace (space and tab through carriage return), and ASCII
letters are lowercased. Words and shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array. Row `i` starts at `offsets[i]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array from flat `values` and row sizes."""
        return cls(
            values, np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the row at `index`."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged.of(self.values[span_indices(self.offsets[indices], sizes)], sizes)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_new = np.ones(len(self.values) + 1, bool)
        is_new[1:-1] = self.values[1:] != self.values[:-1]
        is_new[self.offsets] = True
        return is_new[:-1]

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for start, end in pairwise(self.offsets.tolist()):
            sorted_rows.values[start:end].sort()
        return sorted_rows.where(sorted_rows.changes())


def span_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the spans with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction to avoid rounding errors in comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


def min_required_counts(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Compute `ceil(sizes * ratio)` using exact integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def text_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about `slice_bytes`, never splitting a text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty spans in 8-byte blocks. `data` must end with 8 bytes of padding."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = ends - starts
        block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(block + remaining.view(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_block(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    block_starts = starts[span_ids] + 8 * span_indices(
        np.ones_like(long_spans), n_extra_blocks
    )
    np.add.at(hashes, span_ids, hash_block(block_starts, ends[span_ids]))
    return mix64(hashes)


def word_hashes(texts: pa.Array) -> Ragged:
    """Hash the words of each text, preserving word order."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    prefixed = text_bytes(pc.binary_join_element_wise("", lowercased, " "))
    data = np.pad(prefixed.values, (0, 8), constant_values=ord(" "))
    is_whitespace = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = np.ascontiguousarray(boundaries.reshape(-1, 2).T)
    return Ragged(
        _hash_spans(data, starts, ends), np.searchsorted(starts, prefixed.offsets)
    )


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each text's `width`-word shingles. Shorter texts yield one shingle, or none if empty."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    words = Ragged.of(padded, words.sizes + pad_sizes)
    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    sizes = np.maximum(words.sizes - width + 1, 0)
    return Ragged.of(
        mix64(rolling_hashes[span_indices(words.offsets[:-1], sizes)]), sizes
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    parts = [
        shingle_hashes(word_hashes(part), width).distinct()
        for part in iter_slices(texts)
    ]
    values, sizes = zip(*((part.values, part.sizes) for part in parts), strict=True)
    return Ragged.of(np.concatenate(values), np.concatenate(sizes))
