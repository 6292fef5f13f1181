"""Deterministic random values derived from a seed and each row's key columns.

``rand`` and ``randn`` depend on partitioning, so a retried task could produce different values.
Hashing the key gives the same value on every run, regardless of row order or cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


def random_int64(seed: int, salt: str, key_columns: Sequence[str]) -> Column:
    """Return a uniform 64-bit integer per key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *key_columns)


def random_int_between(
    seed: int, salt: str, key_columns: Sequence[str], low: int, high: int
) -> Column:
    """Return a uniform integer between ``low`` and ``high``, inclusive."""
    return (F.pmod(random_int64(seed, salt, key_columns), high - low + 1) + low).cast(
        "int"
    )


def uniform(seed: int, salt: str, key_columns: Sequence[str]) -> Column:
    """Return a uniform double in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(
        random_int64(seed, salt, key_columns), 64 - _MANTISSA_BITS
    )
    return (bits + 0.5) / 2.0**_MANTISSA_BITS


def normal(
    seed: int, salt: str, key_columns: Sequence[str], mean: float, spread: float
) -> Column:
    """Sample a normal distribution with standard deviation ``spread`` (Box-Muller transform)."""
    radius = F.sqrt(F.log(uniform(seed, f"{salt}/radius", key_columns)) * -2)
    angle = uniform(seed, f"{salt}/angle", key_columns) * math.tau
    return radius * F.cos(angle) * spread + mean
