"""HyperMinHash sketches (Yu and Weber, 2017): MinHash values in a compact floating-point encoding.

The top bits of a hash select a bucket. Each bucket's 16-bit register encodes its minimum hash as
the number of leading zeros and the bits after the first set bit. A value of 0 marks an empty bucket.
"""

import numpy as np

from tallyforge.llm.arrays import RaggedArray, mix_hash, run_start_mask

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
DOUBLE_BITS = 53


def build_sketches(hash_sets: RaggedArray) -> np.ndarray:
    """Build one row of registers per set of hashes. Each set must be sorted."""
    set_idx = hash_sets.owners()
    buckets = hash_sets.values >> (64 - BUCKET_BITS)
    is_min = run_start_mask(set_idx, buckets)
    value_bits = (hash_sets.values[is_min] << BUCKET_BITS) >> (64 - DOUBLE_BITS) | 1
    fraction, exponent = np.frexp(value_bits.astype(np.float64))
    leading_zeros = DOUBLE_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(hash_sets.bounds) - 1, BUCKETS), np.uint16)
    registers[set_idx[is_min], buckets[is_min]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band whose false negative rate at `threshold` is at most `miss_rate`."""
    widths = range(1, BUCKETS + 1)
    return max(
        (r for r in widths if (1 - threshold**r) ** (BUCKETS // r) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute an LSH key for each band of `width` registers in each sketch."""
    num_bands = BUCKETS // width
    densified = _densify(registers)[:, : num_bands * width].reshape(
        -1, num_bands, width
    )
    keys = mix_hash(np.arange(num_bands, dtype=np.uint64))
    for column in range(width):
        keys = mix_hash(keys + densified[:, :, column])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and occupied bucket count."""
    occupied = np.count_nonzero(left | right, axis=1)
    matches = occupied - np.count_nonzero(left != right, axis=1)
    return (matches - expected_collisions(left_size, right_size)) / occupied, occupied


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Estimate how many registers of two disjoint sets collide due to limited precision.

    A bucket's minimum is exponentially distributed with the set's load factor as its rate, and a
    register covers an interval proportional to that minimum. The formula integrates over both.
    """
    load = (left_size + right_size) / BUCKETS
    left_fraction = left_size / (left_size + right_size)
    relative_width = 2.0**-MANTISSA_BITS / (2 * np.log(2))
    return (
        BUCKETS
        * relative_width
        * left_fraction
        * (1 - left_fraction)
        * (1 - np.exp(-load) * (1 + load))
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own pseudorandom probe sequence.

    Without densification, short texts would match on their empty bands (Shrivastava, 2017).
    """
    probe_hashes = mix_hash(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    densified = registers + (np.arange(BUCKETS, dtype=np.uint64) << 16)
    row, bucket = np.nonzero(registers == 0)
    for probes in np.argsort(probe_hashes, axis=1).T:
        source_bucket = probes[bucket]
        found = registers[row, source_bucket] != 0
        densified[row[found], bucket[found]] = densified[
            row[found], source_bucket[found]
        ]
        row, bucket = row[~found], bucket[~found]
    return densified
