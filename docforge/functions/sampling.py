"""Deterministic hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docforge.functions.columns import ColumnOrName

_SAMPLE_HASH_BITS = 32


def is_sampled(key: ColumnOrName, fraction: float, seed: int) -> Column:
    """Return true for approximately `fraction` of all keys.

    The result depends only on the key and seed, not on row order, partitioning or retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    key_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), key), 64 - _SAMPLE_HASH_BITS
    )
    return key_hash < int(fraction * 2**_SAMPLE_HASH_BITS)
