"""Deterministic hash-based sampling, independent of row order and file layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAMPLE_HASH_BITS = 53


def is_sampled(key: Column, share: float, seed: int) -> Column:
    """Return a predicate that is true for approximately the fraction `share` of keys.

    With the same seed, a larger fraction selects a superset.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    key_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), key), 64 - _SAMPLE_HASH_BITS
    )
    return key_hash < int(share * 2**_SAMPLE_HASH_BITS)
