"""An R-tree over the count vectors of sets, used to find candidate pairs for a similarity join.

Each set becomes a point by hashing its elements into buckets and counting each bucket. Two sets
share at most the smaller count per bucket, so the sum of element-wise minima is an upper bound on
their overlap. The same sum over two bounding boxes' upper corners bounds it for all points inside.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from docforge.llm.shingles import Ragged

FANOUT = 8
# Number of node pairs expanded at a time, which bounds memory use during a search.
_NODE_BATCH_SIZE = 128

Pairs = tuple[np.ndarray, np.ndarray]


class _Level(NamedTuple):
    """One tree level: each node's bounding box and the minimum `private` count in its subtree."""

    low: np.ndarray
    high: np.ndarray
    private: np.ndarray

    def parents(self) -> "_Level":
        offsets = np.arange(0, len(self.private), FANOUT)
        return _Level(
            np.minimum.reduceat(self.low, offsets),
            np.maximum.reduceat(self.high, offsets),
            np.minimum.reduceat(self.private, offsets),
        )


def count_vectors(sets: Ragged, num_buckets: int) -> np.ndarray:
    """Count how many of each set's hashes fall into each of `num_buckets` buckets."""
    flat_indices = sets.owners() * num_buckets + (sets.values % num_buckets).astype(
        np.int64
    )
    counts = np.bincount(flat_indices, minlength=len(sets.sizes) * num_buckets)
    return counts.astype(np.int32).reshape(-1, num_buckets)


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order `indices` for bulk loading by recursively splitting along the widest axis."""
    if len(indices) <= FANOUT:
        return indices
    widest_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_axis], kind="stable")]
    slab_size = FANOUT
    while slab_size * FANOUT < len(indices):
        slab_size *= FANOUT
    slabs = np.split(indices, range(slab_size, len(indices), slab_size))
    return np.concatenate([_bulk_load_order(points, slab) for slab in slabs])


class CountTree:
    """A bulk-loaded R-tree over one or more count vectors.

    `private` holds the number of elements unique to each set. These are excluded from `points`
    because they only contribute to the union, never the intersection.
    """

    def __init__(self, points: np.ndarray, private: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        self._levels = [
            _Level(points[self._order], points[self._order], private[self._order])
        ]
        while len(self._levels[-1].private) > 1:
            self._levels.append(self._levels[-1].parents())

    def _level(self, height: int) -> _Level:
        return self._levels[min(height, len(self._levels) - 1)]

    def candidates(self, other: "CountTree", threshold: Fraction) -> Iterator[Pairs]:
        """Yield batches of point index pairs whose Jaccard upper bound is at least `threshold`.

        In a self-join (`other` is this tree), each pair of distinct points is yielded once.
        """
        root = np.zeros(1, np.int64)
        height = max(len(self._levels), len(other._levels), 2) - 1
        return self._open(other, threshold, height, root, root)

    def _open(
        self,
        other: "CountTree",
        threshold: Fraction,
        height: int,
        a: np.ndarray,
        b: np.ndarray,
    ) -> Iterator[Pairs]:
        """Recursively expand node pairs at `height`: `a` from this tree and `b` from `other`."""
        left = self._level(height - 1)
        right = other._level(height - 1)
        offset_a, offset_b = np.divmod(np.arange(FANOUT**2), FANOUT)
        a = (a[:, None] * FANOUT + offset_a).ravel()
        b = (b[:, None] * FANOUT + offset_b).ravel()
        is_valid = (a < len(left.private)) & (b < len(right.private))
        if other is self:
            is_valid &= a < b if height == 1 else a <= b
        a, b = a[is_valid], b[is_valid]
        overlap = np.minimum(left.high[a], right.high[b])
        # Per bucket, the union is at least the overlap and at least either side's lower bound.
        union_counts = np.maximum(overlap, np.maximum(left.low[a], right.low[b]))
        union = union_counts.sum(axis=1) + left.private[a] + right.private[b]
        is_candidate = (
            overlap.sum(axis=1) * threshold.denominator >= union * threshold.numerator
        )
        a, b = a[is_candidate], b[is_candidate]
        if height == 1:
            yield self._order[a], other._order[b]
            return
        for start in range(0, len(a), _NODE_BATCH_SIZE):
            batch = slice(start, start + _NODE_BATCH_SIZE)
            yield from self._open(other, threshold, height - 1, a[batch], b[batch])
