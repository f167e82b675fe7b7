"""Deterministic random draws based on seeded hashes of a row's key.

Unlike ``rand``, they do not depend on partitioning or row order, so task retries and reruns produce
the same result. ``purpose`` salts the hash to keep different draws for the same key independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lot(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed 64-bit integer. Sorting by it gives a pseudorandom order."""
    return F.xxhash64(F.lit(f"{seed}/{purpose}"), *keys)


def uniform_integer(min_value: int, max_value: int, hash_value: Column) -> Column:
    """Map a hash from ``lot`` to an integer between ``min_value`` and ``max_value``, inclusive."""
    return F.pmod(hash_value, F.lit(max_value - min_value + 1)) + min_value


def bernoulli_trial(probability: float | Column, hash_value: Column) -> Column:
    """Map a hash from ``lot`` to a boolean that is true with the given probability."""
    return F.shiftrightunsigned(hash_value, 11) < probability * 2.0**53
