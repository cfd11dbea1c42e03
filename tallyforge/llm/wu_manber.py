"""Multi-pattern search in sequences of integer symbols (Wu and Manber, 1994).

A cursor reads only the last block of its current window. The shift table gives the distance it can
advance without missing a match. A zero shift means the block may be a pattern's suffix: the suffix
hash selects a bucket, the window's prefix hash filters it, and the remaining candidate patterns
are verified against the window symbol by symbol.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyforge.llm.arrays import GOLDEN, ragged_ranges, run_start_mask

MAX_BLOCK_SIZE = 3
SLOTS_PER_BLOCK = 8
# Text is split into lanes of this many positions, whose cursors advance in one vectorized step.
LANE_SIZE = 128
COMPARED_AT_ONCE = 2**16


class CompiledPatterns(NamedTuple):
    """Search tables for patterns of equal `length`. Pattern `i` begins at `symbols[starts[i]]`.

    `keys` holds the sorted suffix/prefix block hashes, and `numbers` the corresponding pattern ids.
    """

    symbols: np.ndarray
    starts: np.ndarray
    length: int
    shifts: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return all matches as a two-row array of positions in `text` and pattern ids."""
        matches = [np.empty((2, 0), np.int64)]
        for positions, pattern_ids in self._suspects(text):
            windows = sliding_window_view(text, self.length)[positions]
            patterns = sliding_window_view(self.symbols, self.length)[
                self.starts[pattern_ids]
            ]
            matches.append(
                np.stack([positions, pattern_ids])[:, (windows == patterns).all(axis=1)]
            )
        return np.hstack(matches)

    def stops(self, text: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the candidate (zero-shift) positions and the number of positions visited."""
        window_count = max(0, len(text) - self.length + 1)
        block_size = _block(self.length)
        cursors = np.arange(0, window_count, LANE_SIZE)
        ends = np.minimum(cursors + LANE_SIZE, window_count)
        candidates, visit_count = [cursors[:0]], 0
        while len(cursors):
            suffix_hashes = _hash_blocks(
                text, cursors + self.length - block_size, block_size
            )
            shifts = self.shifts[suffix_hashes % len(self.shifts)]
            candidates.append(cursors[shifts == 0])
            visit_count += len(cursors)
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates), visit_count

    def _suspects(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each candidate position with every pattern in its bucket, in bounded batches."""
        positions, _ = self.stops(text)
        keys = _bucket_keys(text, positions, self.length)
        bucket_starts = self.keys.searchsorted(keys)
        bucket_sizes = self.keys.searchsorted(keys, side="right") - bucket_starts
        non_empty = np.flatnonzero(bucket_sizes)
        is_batch_start = run_start_mask(
            bucket_sizes[non_empty].cumsum() // COMPARED_AT_ONCE
        )
        for batch in np.split(non_empty, np.flatnonzero(is_batch_start))[1:]:
            slots = ragged_ranges(bucket_starts[batch], bucket_sizes[batch])
            yield positions[batch][slots.owners()], self.numbers[slots.values]


def compile_patterns(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> CompiledPatterns:
    """Build the shift and hash tables for the patterns of `length` symbols at offsets `starts`."""
    block_size = _block(length)
    block_count = min(len(symbols), len(starts) * length)
    shifts = np.full(
        SLOTS_PER_BLOCK * block_count + 1,
        length - block_size + 1,
        np.min_scalar_type(length),
    )
    # Blocks closer to a pattern's end are written later and overwrite the longer shifts.
    for offset in range(length - block_size + 1):
        slots = _hash_blocks(symbols, starts + offset, block_size) % len(shifts)
        shifts[slots] = length - block_size - offset
    keys = _bucket_keys(symbols, starts, length)
    pattern_ids = np.argsort(keys).astype(np.int32)
    return CompiledPatterns(
        symbols, starts.astype(np.int32), length, shifts, keys[pattern_ids], pattern_ids
    )


def _block(length: int) -> int:
    return min(MAX_BLOCK_SIZE, (length + 1) // 2)


def _hash_blocks(symbols: np.ndarray, starts: np.ndarray, block: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(block):
        hashes = (hashes + symbols[starts + offset].astype(np.uint64)) * GOLDEN
    return hashes >> 32


def _bucket_keys(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    block_size = _block(length)
    suffix_hashes = _hash_blocks(symbols, starts + length - block_size, block_size)
    return suffix_hashes << 32 | _hash_blocks(symbols, starts, block_size)
