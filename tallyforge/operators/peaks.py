"""Peak detection with a minimum peak distance, for series of any length.

A candidate is a local maximum; a plateau counts once, at its midpoint. Greedy non-maximum
suppression visits candidates from highest to lowest, the later one first on ties, and each retained
candidate suppresses those closer than the distance. A suppressed candidate does not suppress
others, so a rolling maximum would give different results.

Each chunk resolves the candidates that adjacent chunks cannot affect, which is nearly all of them.
The rest, and the constant runs at its boundaries, are resolved across chunks afterwards. A chunk
emits only its *summary*, which holds these rows and the peaks, rather than the whole signal.

A chain of increasingly high candidates can leave all of them unresolved, so they are processed in
tiles of bounded size. Each tile maps every candidate that might be retained just before it to its
own last retained candidate. Chaining these small lookup tables gives every tile its one competing
peak on each side.
"""

from collections.abc import Callable, Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    shiftright,
    size,
    struct,
    when,
)

from tallyforge.functions.numeric import integer_divide
from tallyforge.operators import lowpass
from tallyforge.operators.series import (
    Chunk,
    StatePropagator,
    SeriesSpec,
    get_max_chunk_rows,
    map_chunks,
)
from tallyforge.workspace import materialize_with_metrics

CHUNK_SUMMARY_SCHEMA = "_role bigint, peak_height double, _first bigint, _last bigint, _before double, _after double"
NO_COMPETING_PEAK = -1


class SummaryRole(IntEnum):
    """The role of a row in a chunk summary."""

    REMOVED = 0
    PEAK = 1
    CONTESTED = 2
    EDGE = 3
    TOTAL = 4


class Runs(NamedTuple):
    """Run-length encoding of a signal: the first index, last index and value of each run."""

    first: np.ndarray
    last: np.ndarray
    level: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Runs":
        """Run-length encode a non-empty signal."""
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        return cls(first, np.append(first[1:], len(values)) - 1, values[first])

    def candidates(self) -> np.ndarray:
        """Return the midpoints of the runs that are local maxima."""
        inner = self.level[1:-1]
        maxima = (
            np.flatnonzero((inner > self.level[:-2]) & (inner > self.level[2:])) + 1
        )
        return (self.first[maxima] + self.last[maxima]) // 2


class PeakResult(NamedTuple):
    """Peak `rows` (with `idx` and `peak_height`) and all `series` (with `samples` and `fs`)."""

    rows: DataFrame
    series: DataFrame


def detect_peaks(
    df: DataFrame,
    series: SeriesSpec,
    value: str,
    distance: Column,
    height: Column | None = None,
) -> PeakResult:
    """Find peaks of at least `height` (default: the series mean) in the double column `value`.

    `distance` is in rows and may depend on the keys and the rate `fs`. If null, there are no peaks.
    """

    def get_raw_signal(chunk: Chunk) -> dict[float, np.ndarray]:
        return {np.inf: chunk.rows[value].to_numpy()[chunk.owned]}

    result = _detect_signal_peaks(df, series, get_raw_signal, lit(1), distance, height)
    return result._replace(rows=result.rows.drop("cutoff_hz"))


def detect_smoothed_peaks(
    df: DataFrame,
    series: SeriesSpec,
    value: str,
    distance: Column,
    cutoffs: Sequence[float] = (lowpass.CUTOFF_HZ,),
    order: int = lowpass.ORDER,
) -> PeakResult:
    """Apply `lowpass_filter` and `detect_peaks` for each `cutoff_hz`, fused into a single pass."""

    def smooth(chunk: Chunk) -> dict[float, np.ndarray | None]:
        return lowpass.smooth_chunk(chunk, value, cutoffs, order)

    overlap = array_max(
        array([lowpass.settling_rows(cutoff, order) for cutoff in cutoffs])
    )
    propagator = lowpass.build_state_propagator(value, cutoffs, order)
    return _detect_signal_peaks(df, series, smooth, overlap, distance, None, propagator)


def keep_apart(
    positions: np.ndarray,
    heights: np.ndarray,
    distance: float,
    near_boundary: np.ndarray | None = None,
) -> np.ndarray:
    """Apply non-maximum suppression to candidates sorted by position.

    Returns each candidate's `SummaryRole`: `PEAK`, `REMOVED` or `CONTESTED`. A candidate is
    contested if it is `near_boundary`, where one in another chunk could suppress it, or if its
    outcome depends on a higher contested candidate.
    """
    window_start = positions.searchsorted(positions - distance, side="right")
    window_end = positions.searchsorted(positions + distance, side="left")
    roles = np.full(len(positions), SummaryRole.PEAK)
    if near_boundary is not None:
        roles[near_boundary] = SummaryRole.CONTESTED
    highest_first = np.argsort(heights, kind="stable")[::-1]
    for candidate in highest_first[(window_end - window_start > 1)[highest_first]]:
        role = roles[candidate]
        window_roles = roles[window_start[candidate] : window_end[candidate]]
        if role == SummaryRole.PEAK:
            window_roles[:] = SummaryRole.REMOVED
            roles[candidate] = SummaryRole.PEAK
        elif role == SummaryRole.CONTESTED:
            window_roles[window_roles == SummaryRole.PEAK] = SummaryRole.CONTESTED
    return roles


def distance_in_rows(distance: Column) -> Column:
    """Round a distance up to whole rows, as stored in the `_distance` column of chunk summaries."""
    return ceil(distance).cast("double")


def summarize_chunk(
    rows: pa.Table,
    values: np.ndarray,
    distance: float,
    has_previous: bool,
    has_next: bool,
) -> pa.Table:
    """Return a chunk's candidates, its rows in runs bordering other chunks, and a row with its sum.

    Each row includes the bounds of its run and the adjacent run levels. A level is null if it lies
    in another chunk, and infinite beyond the ends of the series, where there can be no peak.
    """
    runs = Runs.of(values)
    left_edge = runs.last[0] if has_previous else -np.inf
    right_edge = runs.first[-1] if has_next else np.inf

    candidates = runs.candidates()
    roles = np.full(len(values), SummaryRole.REMOVED)
    near_boundary = (candidates - left_edge < distance) | (
        right_edge - candidates < distance
    )
    roles[candidates] = keep_apart(
        candidates, values[candidates], distance, near_boundary
    )
    positions = np.arange(len(values))
    roles[(positions <= left_edge) | (positions >= right_edge)] = SummaryRole.EDGE

    retained_idx = np.flatnonzero(roles)
    summary_idx = np.append(retained_idx, positions[-1])
    run_idx = runs.last.searchsorted(summary_idx)
    levels = np.concatenate([[np.inf], runs.level, [np.inf]])
    chunk_offset = rows["idx"][0].as_py()
    summary_cols = {
        "_role": np.append(roles[retained_idx], SummaryRole.TOTAL),
        "peak_height": np.append(values[retained_idx], values.sum()),
        "_first": chunk_offset + runs.first[run_idx],
        "_last": chunk_offset + runs.last[run_idx],
        "_before": pa.array(levels[run_idx], mask=summary_idx <= left_edge),
        "_after": pa.array(levels[run_idx + 2], mask=summary_idx >= right_edge),
    }
    source = rows.take(summary_idx)
    return pa.table(
        [*source.columns, *summary_cols.values()], [*source.column_names, *summary_cols]
    )


def find_peaks_from_summaries(
    summaries: DataFrame, signal_keys: Sequence[str], height: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Merge each signal's `_chunk` summaries; return its peaks and one totals row per chunk."""

    def has_role(*roles: SummaryRole) -> Column:
        return col("_role").isin([role.value for role in roles])

    summaries, (unresolved_count,) = materialize_with_metrics(
        summaries, count_if(has_role(SummaryRole.CONTESTED, SummaryRole.EDGE))
    )
    peaks = summaries.filter(has_role(SummaryRole.PEAK))
    totals = summaries.filter(has_role(SummaryRole.TOTAL))
    if unresolved_count:
        boundary_candidates = _find_boundary_candidates(
            summaries.filter(has_role(SummaryRole.EDGE)), signal_keys
        )
        contested = summaries.filter(has_role(SummaryRole.CONTESTED)).unionByName(
            boundary_candidates
        )
        peaks = peaks.unionByName(_resolve_peak_conflicts(contested, signal_keys))
    # A candidate never suppresses a higher one, so the height threshold can be applied last.
    if height is None:
        signal_window = Window.partitionBy(*signal_keys)
        mean = F.sum("peak_height").over(signal_window) / (
            F.max("_last").over(signal_window) + 1
        )
        means = totals.select(*signal_keys, "_chunk", mean.alias("_mean"))
        peaks = peaks.join(means, [*signal_keys, "_chunk"])
        height = col("_mean")
    return peaks.filter(col("peak_height") >= height), totals


def _detect_signal_peaks(
    df: DataFrame,
    series: SeriesSpec,
    get_signals: Callable[[Chunk], dict[float, np.ndarray | None]],
    overlap: Column,
    distance: Column,
    height: Column | None,
    relay: StatePropagator | None = None,
) -> PeakResult:
    def summarize_signals(chunk: Chunk) -> pa.Table:
        rows = chunk.rows[chunk.owned]
        min_distance = chunk.rows["_distance"][0].as_py()
        has_adjacent = chunk.owned.start > 0, chunk.owned.stop < len(chunk.rows)
        cutoff_summaries = {
            cutoff: summarize_chunk(rows, values, min_distance or 1, *has_adjacent)
            for cutoff, values in get_signals(chunk).items()
            if values is not None and min_distance is not None
        }
        # A series without a usable signal still emits a totals row to record its size and rate.
        cutoff_summaries = cutoff_summaries or {
            0.0: summarize_chunk(rows[:1], np.zeros(1), 1, False, False)
        }
        return pa.concat_tables(
            summary.append_column("cutoff_hz", pa.repeat(cutoff, len(summary)))
            for cutoff, summary in cutoff_summaries.items()
        )

    added_schema = f"{CHUNK_SUMMARY_SCHEMA}, cutoff_hz double"
    extra_cols = {"_distance": distance_in_rows(distance)}
    summaries = map_chunks(
        df, series, overlap, summarize_signals, added_schema, extra_cols, relay=relay
    )
    peaks, totals = find_peaks_from_summaries(
        summaries, [*series.keys, "cutoff_hz"], height
    )
    return PeakResult(
        peaks.select(*df.columns, "cutoff_hz", "idx", "peak_height"),
        totals.select(*series.keys, "samples", "fs").distinct(),
    )


def _find_boundary_candidates(
    edge_rows: DataFrame, signal_keys: Sequence[str]
) -> DataFrame:
    """Find the local maxima, including plateaus, that touch a chunk boundary."""
    run_window = Window.partitionBy(*signal_keys).orderBy("_first")
    level = col("peak_height")
    previous_level = col("_before")
    run_start = when(
        previous_level != level,
        struct("_first", (previous_level < level).alias("rises")),
    )
    maxima = (
        edge_rows.filter(col("idx") == col("_first"))
        .withColumn("_before", coalesce("_before", lag(level).over(run_window)))
        .withColumn("_after", coalesce("_after", lead(level).over(run_window)))
        .withColumn("_opening", F.last(run_start, ignorenulls=True).over(run_window))
        .filter(col("_opening.rises") & (col("_after") < level))
        .select(
            *signal_keys,
            shiftright(col("_opening._first") + col("_last"), 1).alias("idx"),
        )
    )
    return edge_rows.join(maxima, [*signal_keys, "idx"], "left_semi")


def _resolve_peak_conflicts(
    contested: DataFrame, signal_keys: Sequence[str]
) -> DataFrame:
    """Resolve contested candidates in tiles of max(chunk size, peak distance) rows."""

    def select_peaks(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("idx")
        positions = candidates["idx"].to_numpy()
        heights = candidates["peak_height"].to_numpy()
        roles = keep_apart(positions, heights, candidates["_distance"][0].as_py())
        return candidates.filter(
            (roles == SummaryRole.PEAK) & candidates["_role"].is_valid().to_numpy()
        )

    chunk_size = get_max_chunk_rows(contested.sparkSession)
    distance = col("_distance")
    tile_size = least(greatest(distance, lit(chunk_size)), lit(2.0**62)).cast("long")
    # Conflicts cluster at chunk boundaries, so tiles offset by half a chunk rarely split one.
    position = col("idx") + chunk_size // 2
    adjacent_offsets = when(position % tile_size < distance, -1), when(
        tile_size - position % tile_size < distance, 1
    )
    tiled = contested.withColumns(
        {
            "_tile": integer_divide(position, tile_size),
            "_reach": array_compact(array(*adjacent_offsets)),
        }
    )
    tiled, (cross_tile_count,) = materialize_with_metrics(
        tiled, count_if(size("_reach") > 0)
    )
    owned = tiled.drop("_reach")
    tile_inputs = (
        owned.unionByName(
            _find_competing_peaks(tiled, signal_keys), allowMissingColumns=True
        )
        if cross_tile_count
        else owned
    )
    return (
        tile_inputs.groupBy(*signal_keys, "_tile")
        .applyInArrow(select_peaks, owned.schema)
        .drop("_tile")
    )


def _find_competing_peaks(tiled: DataFrame, signal_keys: Sequence[str]) -> DataFrame:
    """Find the nearest retained peak on each side of a tile, using only that side's candidates.

    The two sides of a boundary are independent until a candidate near it is retained, and that
    candidate suppresses all others there. Resolving a tile with its two competing peaks therefore
    gives the same result as resolving the whole series.
    """

    def build_transitions(rows: pa.Table) -> pa.Table:
        """Map each incoming `_rival` to the tile's last retained peak in scan direction `_way`."""
        rows, direction = rows.sort_by("idx"), rows["_way"][0].as_py()
        positions, heights, is_owned = (
            rows[name].to_numpy() for name in (*candidate_cols, "_is_own")
        )
        last_peaks = {}
        for competitor in [NO_COMPETING_PEAK, *positions[~is_owned]]:
            candidate_idx = np.flatnonzero(is_owned | (positions == competitor))
            roles = keep_apart(
                positions[candidate_idx],
                heights[candidate_idx],
                rows["_distance"][0].as_py(),
            )
            if len(
                retained_idx := candidate_idx[
                    (roles == SummaryRole.PEAK) & is_owned[candidate_idx]
                ]
            ):
                last_peaks[competitor] = retained_idx[::direction][-1]
        peak_rows = rows.take(pa.array(last_peaks.values(), pa.int64())).select(
            transition_cols
        )
        return peak_rows.append_column("_rival", pa.array(last_peaks, pa.int64()))

    def chain_transitions(table: pa.Table) -> pa.Table:
        direction = table["_way"][0].as_py()
        tiles = table["_tile"].to_pylist()
        row_lookup = {
            key: row_idx
            for row_idx, key in enumerate(zip(tiles, table["_rival"].to_pylist()))
        }
        positions = table["idx"].to_pylist()
        affects_next_tile = table["_reaches_on"].to_pylist()
        competitors, propagated_idx = {}, []
        for tile in sorted(set(tiles))[::direction]:
            row_idx = row_lookup.get((tile, competitors.get(tile, NO_COMPETING_PEAK)))
            if row_idx is not None and affects_next_tile[row_idx]:
                competitors[tile + direction] = positions[row_idx]
                propagated_idx.append(row_idx)
        return table.take(pa.array(propagated_idx, pa.int64()))

    candidate_cols = ["idx", "peak_height"]
    next_tile = col("_tile") + col("_way")
    transition_cols = [
        *signal_keys,
        "_way",
        "_tile",
        "_distance",
        "_reaches_on",
        *candidate_cols,
    ]
    candidates = (
        tiled.withColumn("_way", explode(lit([-1, 1])))
        .withColumn("_reaches_on", array_contains("_reach", col("_way")))
        .select(*transition_cols, explode(lit([True, False])).alias("_is_own"))
        .filter(col("_is_own") | col("_reaches_on"))
        .withColumn("_tile", when(col("_is_own"), col("_tile")).otherwise(next_tile))
    )
    schema = f"{candidates.select(transition_cols).schema.toNullable().toDDL()}, _rival bigint"
    transitions = candidates.groupBy(*signal_keys, "_way", "_tile").applyInArrow(
        build_transitions, schema
    )
    competing_peaks = transitions.groupBy(*signal_keys, "_way").applyInArrow(
        chain_transitions, schema
    )
    return competing_peaks.select(
        *signal_keys, next_tile.alias("_tile"), "_distance", *candidate_cols
    )
