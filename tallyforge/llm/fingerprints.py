"""Polynomial sequence fingerprints that can be combined without rescanning the elements.

An element with hash t is represented by the matrix [[r, t], [0, 1]] modulo a prime, and a sequence
by the product of its elements' matrices. That product is [[r^n, f], [0, 1]], where f is the sum of
t * r^i, so only f and the length n need to be stored. Each *lane* uses its own base r and hashes.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, shiftright, struct, xxhash64

# The product of two residues modulo this prime fits in a signed 64-bit integer.
PRIME = 2**31 - 1
LENGTH_BYTES = 4


@dataclass(frozen=True)
class Fingerprints:
    """The fingerprint monoid as Column expressions, over structs with one field per lane."""

    lanes: int = 3
    prime: int = PRIME

    @property
    def names(self) -> list[str]:
        return [f"lane_{lane}" for lane in range(self.lanes)]

    def build(self, lane_fn: Callable[[str], Column]) -> Column:
        """Build a fingerprint with `lane_fn(lane)` modulo the prime in each lane."""
        modulus = lit(self.prime).cast("long")
        return struct([pmod(lane_fn(lane), modulus).alias(lane) for lane in self.names])

    def empty(self) -> Column:
        return self.build(lambda _: lit(0))

    def single(self, digest: Column) -> Column:
        """Return the fingerprint of a single element."""
        return self.build(lambda lane: xxhash64(lit(lane), digest))

    def concat(self, prefix: Column, prefix_length: Column, suffix: Column) -> Column:
        """Return the fingerprint of two concatenated sequences."""
        return self.build(
            lambda lane: prefix[lane] + self.shifted(suffix, prefix_length, lane)
        )

    def strip(self, combined: Column, prefix_length: Column, suffix: Column) -> Column:
        """Invert `concat`: remove `suffix` from `combined` to recover the prefix fingerprint."""
        return self.build(
            lambda lane: combined[lane] - self.shifted(suffix, prefix_length, lane)
        )

    def shifted(self, suffix: Column, offset: Column, lane: str) -> Column:
        """Return the contribution of `suffix` to `lane` when preceded by `offset` elements."""
        base = random.Random(lane).randrange(2, self.prime)
        product = suffix[lane]
        for byte in range(LENGTH_BYTES):
            powers = (
                f"{pow(base, digit << 8 * byte, self.prime)}L" for digit in range(256)
            )
            digit = shiftright(offset, 8 * byte).bitwiseAND(255).cast("int")
            product = product * expr(f"array({', '.join(powers)})")[digit] % self.prime
        return product
