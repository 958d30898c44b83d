"""Homomorphic fingerprints of texts as paragraph multisets, based on LtHash (Lewi et al., 2019).

Each paragraph is hashed to a wide vector, and the fingerprint is their sum modulo 2**32. It ignores
paragraph order but counts duplicates, and can be updated incrementally without rereading the rest
of the text. Paragraphs are the non-empty segments between line feeds.

A paragraph contributes to all of the first `DENSE_LANES` coordinates, which determine equality, and
to one of the following `SPARSE_LANES`. Matching sparse lanes are used to estimate similarity.

A null or empty text has an all-zero fingerprint, and a null fingerprint is treated as all zeros.
Texts are never truncated. The column functions depend only on their arguments in the current row.
"""

import hashlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions.columns import ColumnOrName
from docforge.llm.shingles import Ragged, iter_slices

DENSE_LANES, SPARSE_LANES = 32, 64
LANES = DENSE_LANES + SPARSE_LANES

_LANE = np.dtype(">u4")
FINGERPRINT_BYTES = LANES * _LANE.itemsize


def _slice_lane_sums(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    multisets = [Counter(filter(None, text.split(b"\n"))) for text in encoded]
    # Two extra lanes in each hash determine the sparse lane and its value.
    n_digest_lanes = DENSE_LANES + 2
    hashes = (
        hashlib.shake_128(paragraph) for multiset in multisets for paragraph in multiset
    )
    digests = np.frombuffer(
        b"".join(h.digest(n_digest_lanes * _LANE.itemsize) for h in hashes), _LANE
    )
    dense, lane, value = np.hsplit(
        digests.reshape(-1, n_digest_lanes), [DENSE_LANES, DENSE_LANES + 1]
    )
    counts = np.array(
        [n for multiset in multisets for n in multiset.values()], np.uint32
    )[:, None]
    vectors = Ragged.of(
        dense * counts, np.array([len(multiset) for multiset in multisets], np.int64)
    )
    prefix_sums = np.cumulative_sum(
        vectors.values, axis=0, dtype=np.uint32, include_initial=True
    )
    sparse = np.zeros((len(multisets), SPARSE_LANES), np.uint32)
    np.add.at(
        sparse, (vectors.owners()[:, None], lane % SPARSE_LANES), (value | 1) * counts
    )
    return np.hstack([np.diff(prefix_sums[vectors.offsets], axis=0), sparse])


def _compute_lane_sums(texts: pa.Array) -> np.ndarray:
    return np.concatenate([_slice_lane_sums(chunk) for chunk in iter_slices(texts)])


def _encode_fingerprints(sums: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in sums.astype(_LANE)], pa.binary())


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    fixed_width = fingerprints.fill_null(bytes(FINGERPRINT_BYTES)).cast(
        pa.binary(FINGERPRINT_BYTES)
    )
    return np.frombuffer(b"".join(fixed_width.to_pylist()), _LANE).reshape(-1, LANES)


def fingerprint(text: ColumnOrName) -> Column:
    """Hash the paragraphs of `text` to `FINGERPRINT_BYTES` bytes, ignoring their order."""

    @F.arrow_udf("binary")
    def paragraph_sum(texts: pa.Array) -> pa.Array:
        return _encode_fingerprints(_compute_lane_sums(texts))

    return paragraph_sum(text)


def update(
    previous: ColumnOrName, inserted: ColumnOrName, deleted: ColumnOrName
) -> Column:
    """Add the paragraphs of `inserted` to a fingerprint and subtract those of `deleted`."""

    @F.arrow_udf("binary")
    def updated_sum(sums: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
        return _encode_fingerprints(
            _decode_fingerprints(sums)
            + _compute_lane_sums(added)
            - _compute_lane_sums(removed)
        )

    return updated_sum(previous, inserted, deleted)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of nonzero sparse lanes that match, or 1 for equal fingerprints.

    This estimates the Jaccard similarity of the paragraphs. It underestimates when the paragraph
    count approaches or exceeds the number of lanes.
    """

    @F.arrow_udf("double")
    def lane_agreement(left_sums: pa.Array, right_sums: pa.Array) -> pa.Array:
        a, b = (
            _decode_fingerprints(sums)[:, DENSE_LANES:]
            for sums in (left_sums, right_sums)
        )
        n_nonzero = np.count_nonzero(a | b, axis=1)
        return pa.array(1 - np.count_nonzero(a != b, axis=1) / np.maximum(n_nonzero, 1))

    return lane_agreement(left, right)


def aggregate_fingerprints(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate the `fingerprint` column into one combined `fingerprint` per group.

    This allows copies of a corpus or shard to be compared regardless of row order or partitioning.
    Partial sums are computed before the shuffle. Empty input returns an all-zero fingerprint, or
    no rows if `group_cols` is given.
    """

    def lane_sum_sql(lane: int) -> str:
        lane_bytes = (
            f"substring(fingerprint, {lane * _LANE.itemsize + 1}, {_LANE.itemsize})"
        )
        total = (
            f"coalesce(sum(cast(conv(hex({lane_bytes}), 16, 10) AS decimal(18))), 0)"
        )
        return (
            f"lpad(hex(cast({total} % {2**32} AS bigint)), {2 * _LANE.itemsize}, '0')"
        )

    total = F.expr(f"unhex(concat({', '.join(map(lane_sum_sql, range(LANES)))}))")
    return df.groupBy(*group_cols).agg(total.alias("fingerprint"))
