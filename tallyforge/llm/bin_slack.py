"""Minimum bin slack packing (Gupta and Ho, 1999) on a histogram of lengths.

Runtime depends on the bin capacity, not on the number of items: each pattern is computed once and
reused as often as the counts allow.
"""

from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern shared by `bins` bins, each with `items[length]` items of each length."""

    items: dict[int, int]
    bins: int


def minimum_slack_patterns(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Start each bin with the longest remaining item and fill it to minimise slack.

    Returns the patterns and the counts of items that could not be packed with at most `max_slack`
    unused capacity.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    patterns, unpacked = [], {}
    while remaining:
        longest = next(iter(remaining))
        items = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        items[longest] = items.get(longest, 0) + 1
        if (
            capacity - sum(length * count for length, count in items.items())
            > max_slack
        ):
            unpacked[longest] = remaining.pop(longest)
            continue
        n_bins = min(remaining[length] // count for length, count in items.items())
        patterns.append(BinPattern(dict(sorted(items.items(), reverse=True)), n_bins))
        for length, count in items.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                del remaining[length]
    return patterns, unpacked


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return the multiset of lengths from `counts` with the largest sum not exceeding `capacity`.

    Bit s of `reachable` is set if the sum s is reachable. Later lengths in `counts` are used only
    as needed, so listing long items first saves the short ones for bins that are harder to fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in counts.items():
        if reachable >> capacity:
            break
        if length > capacity:
            continue
        history.append((length, reachable))
        remaining = min(count, capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            reachable |= (reachable << batch_size * length) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size

    target, selected = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> target & 1:
            target -= length
            selected[length] = selected.get(length, 0) + 1
    return selected
