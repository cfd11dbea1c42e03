"""Compact windows: runs of subsequences that share a min-hash (Peng, Wang and Deng, 2023)."""

from typing import NamedTuple

import numpy as np

from tallyforge.llm.arrays import RaggedArray, ragged_ranges, run_start_mask

# One eighth of all hashes fall below this. It only prunes candidates and does not affect results.
LOW_HASH_THRESHOLD = 2**61


class Windows(NamedTuple):
    """Windows in which spans of sequence `owner` starting in [`start`, `stop`) have min `value`."""

    owner: np.ndarray
    value: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def compact_windows(hashes: RaggedArray, width: int) -> Windows:
    """Group all spans of `width` hashes by their min-hash, ordered by position.

    A span's min-hash comes from the Cartesian tree node that lies within the span and whose subtree
    covers it. A sequence of n hashes has about 2n / `width` windows. Adjacent windows with the same
    min-hash are merged, so a word repeated a million times produces a single window.
    """
    left, centre, right = cartesian_nodes(hashes, width)
    start = np.maximum(left, centre - width + 1)
    stop = np.minimum(centre, right - width) + 1
    seq_idx = np.searchsorted(hashes.bounds, centre, side="right") - 1
    min_hash = hashes.values[centre]
    offset = hashes.bounds[seq_idx]
    is_first = run_start_mask(seq_idx, min_hash)
    is_last = np.roll(is_first, -1)
    return Windows(
        seq_idx[is_first],
        min_hash[is_first],
        (start - offset)[is_first],
        (stop - offset)[is_last],
    )


def find_overlaps(
    is_group_start: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    min_depth: int,
    margin: int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ranges covered by at least `min_depth` intervals of one group (an interval join).

    `is_group_start` marks the first row of each group. Returns that row's index, the start and the
    stop of each range, after extending stops by `margin` and merging overlapping or adjacent ranges.
    """
    group_prefix = np.flatnonzero(is_group_start)[is_group_start.cumsum() - 1] << 32
    starts = np.sort(group_prefix + start)[min_depth - 1 :]
    stops = np.sort(group_prefix + stop)[: len(starts)]
    starts, stops = starts[starts < stops], stops[starts < stops] + margin
    is_new_range = starts > np.append(-1, stops)[:-1]
    return (
        *np.divmod(starts[is_new_range], 2**32),
        stops[np.roll(is_new_range, -1)] % 2**32,
    )


def cartesian_nodes(hashes: RaggedArray, width: int) -> np.ndarray:
    """Find the Cartesian tree nodes of each sequence whose subtrees hold at least `width` hashes.

    Returns the rows left, centre and right, sorted by centre: `centre` is the leftmost minimum of
    [`left`, `right`). All trees are built together, level by level. A range is split at all of its
    tied minima at once, which keeps the trees shallow for repetitive text.
    """
    candidates = _find_candidate_positions(hashes, width)
    values = hashes.values[candidates]
    left = hashes.bounds[:-1]
    right = hashes.bounds[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := right - left >= width).any():
        left, right = left[is_wide], right[is_wide]
        first_idx = candidates.searchsorted(left)
        range_indices = ragged_ranges(
            first_idx, candidates.searchsorted(right) - first_idx
        )
        range_values = values[range_indices.values]
        minima = np.minimum.reduceat(range_values, range_indices.bounds[:-1])
        minima_idx = np.flatnonzero(
            range_values == np.repeat(minima, range_indices.sizes())
        )
        centre = candidates[range_indices.values[minima_idx]]
        parent = np.searchsorted(range_indices.bounds, minima_idx, side="right") - 1
        is_first = run_start_mask(parent)
        is_last = np.roll(is_first, -1)
        start = np.where(is_first, left[parent], np.roll(centre, 1) + 1)
        levels.append(
            np.stack([start, centre, right[parent]])[:, right[parent] - start >= width]
        )
        left = np.sort(np.append(start, centre[is_last] + 1))
        right = np.sort(np.append(centre, right))
    nodes = np.hstack(levels)
    return nodes[:, np.argsort(nodes[1])]


def _find_candidate_positions(hashes: RaggedArray, width: int) -> np.ndarray:
    """Return candidate subtree roots: low hashes, plus all positions in gaps of `width` or more."""
    is_candidate = hashes.values < LOW_HASH_THRESHOLD
    bounds = np.concatenate([[-1], np.flatnonzero(is_candidate), [len(is_candidate)]])
    gaps = np.flatnonzero(np.diff(bounds) > width)
    is_candidate[
        ragged_ranges(bounds[gaps] + 1, bounds[gaps + 1] - bounds[gaps] - 1).values
    ] = True
    return np.flatnonzero(is_candidate)
