"""Deterministic pseudorandom numbers derived from a row's key columns.

`rand()` and `sample()` depend on partitioning and row order, so a task retry or a repartitioned input would
select different rows. A seeded hash gives the same result regardless of where or when it is evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def seeded_hash(seed: int, salt: str, *keys: Column) -> Column:
    """Return a uniformly distributed 64-bit hash of `keys`. Different salts or seeds give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def chance(seed: int, salt: str, *keys: Column) -> Column:
    """Return a deterministic, uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(
        seeded_hash(seed, salt, *keys), 64 - _FRACTION_BITS
    ) / float(1 << _FRACTION_BITS)
