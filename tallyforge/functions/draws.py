"""Deterministic random values derived from a seed and a row's key columns.

Unlike `rand()`, they are stable across repartitioning and task retries. Draws with different
`stream` names are independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)


def random_bits(seed: int, stream: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed signed 64-bit integer."""
    return xxhash64(xxhash64(lit(f"{seed}:{stream}")), *key_cols)


def uniform(seed: int, stream: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in the open interval (0, 1)."""
    return (
        shiftrightunsigned(random_bits(seed, stream, *key_cols), 12) + 0.5
    ) / 2.0**52


def uniform_integer(
    low: int, high: int, seed: int, stream: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer from `low` to `high`, inclusive."""
    return pmod(random_bits(seed, stream, *key_cols), lit(high - low + 1)) + low


def standard_normal(seed: int, stream: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(seed, f"{stream}:radius", *key_cols)))
    return radius * cos(2 * math.pi * uniform(seed, f"{stream}:angle", *key_cols))
