"""Distributed, order-dependent operations on time series of any length, such as recordings.

The rows of a series are packed into blocks of bounded size before the shuffle, which also
deduplicates them. Cross-block metadata, such as a block's row offset, is computed on a summary
table with one narrow row per block. A sparse counter produces many small blocks, so the summaries
are aggregated again per section, and only a series' section summaries end up in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    first,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tallyforge.functions.numeric import integer_divide, rate
from tallyforge.operators.columns import compute_once, filter_not_null, other_columns
from tallyforge.operators.ordering import sum_before

BLOCK_ROWS_SETTING = "spark.tallyforge.blockRows"
DEFAULT_BLOCK_ROWS = 8_192
BLOCKS_PER_CHUNK = 4
# Blocks per section, as a multiple of the number of rows per block.
SECTION_FACTOR = 16


class SeriesSpec(NamedTuple):
    """The columns that identify and order the series in a table.

    The integer `counter` orders the rows that share `keys`. It may have gaps, and rows with the
    same counter value are exact duplicates. `time` is in seconds.
    """

    keys: Sequence[str]
    counter: str
    time: str


class Chunk(NamedTuple):
    """Consecutive, deduplicated `rows` of a series: the `owned` slice plus overlap on each side."""

    rows: pa.Table
    owned: slice
    relayed: np.ndarray | None = None


class StatePropagator(NamedTuple):
    """Propagates state between chunks, so a short `overlap` can replace one that is too long.

    `summarise` reduces a chunk to a small summary vector. `scan` takes the summaries of a series,
    one row per chunk, and returns the state that each chunk receives as `relayed`.
    """

    overlap: int
    summarise: Callable[[Chunk], np.ndarray]
    scan: Callable[[np.ndarray], np.ndarray]


def number_rows(
    df: DataFrame, series: SeriesSpec, output_col: str, start: int = 0
) -> DataFrame:
    """Deduplicate each series and assign consecutive row numbers."""
    block_keys = [*series.keys, "_block"]
    return (
        _build_blocks_with_offsets(df, series)
        .select(
            *block_keys,
            "_offset",
            posexplode(sort_array("_rows")).alias("_place", "_row"),
        )
        .select(
            *block_keys,
            "_row.*",
            (col("_offset") + col("_place") + start).alias(output_col),
        )
        .select(*df.columns, output_col)
    )


def compute_sampling_rate(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Compute each series' `samples`, first-interval rate `fs`, `mean_rate` and `max_gap_s`.

    A rate is null unless its time interval is positive.
    """
    keys, counter_col, time_col = series
    times = col("_times")
    intervals = zip_with(
        times, F.slice(times, 2, size(times)), lambda t, t_next: t_next - t
    )
    blocks = (
        _group_into_blocks(df.select(*keys, counter_col, time_col), series)
        .withColumn("_times", sort_array("_rows")[time_col])
        .withColumns({"_end": element_at(times, -1), "_step": array_max(intervals)})
    )
    extra_aggs = max_by("_end", "_block").alias("_end"), F.max("_step").alias("_step")

    def merge_with_gaps(summaries: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        prev_end = lag("_end").over(Window.partitionBy(*group_keys).orderBy("_block"))
        with_gaps = summaries.withColumn(
            "_step", greatest("_step", col("_start") - prev_end)
        )
        return _merge_summaries(with_gaps, group_keys, ["samples"], *extra_aggs)

    return merge_with_gaps(
        merge_with_gaps(_summarize_blocks(blocks, series), [*keys, "_section"]), keys
    ).select(
        *keys,
        "samples",
        _initial_sampling_rate().alias("fs"),
        rate(col("samples") - 1, col("_end") - col("_start")).alias("mean_rate"),
        col("_step").alias("max_gap_s"),
    )


def map_chunks(
    df: DataFrame,
    series: SeriesSpec,
    overlap: Column,
    transform: Callable[[Chunk], pa.Table],
    added_schema: str,
    constants: Mapping[str, Column] | None = None,
    subset: Column | None = None,
    relay: StatePropagator | None = None,
) -> DataFrame:
    """Apply `transform` to consecutive chunks of every series. All chunks have the same size limit.

    Each chunk includes `overlap` rows on either side. If that exceeds the chunk size, `relay`
    propagates state instead. In addition to the columns of `df`, a chunk's rows have:

    - `idx`, the zero-based row index within the series, and the chunk index `_chunk`;
    - the series' `samples` and sampling rate `fs`, as in `compute_sampling_rate`;
    - `constants`, which like `overlap` are expressions over those two columns and the keys;
    - if `subset` is given, the `subset_idx` of matching rows and their count, `subset_samples`.

    `transform` returns rows with these columns plus those in the DDL string `added_schema`.
    """
    flagged_df = (
        df if subset is None else df.withColumn("_in_subset", subset.eqNullSafe(True))
    )
    blocks = _build_blocks_with_offsets(flagged_df, series).withColumns(
        {**(constants or {})}
    )
    blocks = blocks.withColumn("_overlap", overlap)
    chunk_size = get_max_chunk_rows(df.sparkSession)
    chunk_keys = [*series.keys, "_chunk"]

    shared_cols = [*chunk_keys, "samples", "fs", *(constants or ())]
    index_schema = "idx bigint"
    if subset is not None:
        shared_cols, index_schema = [
            *shared_cols,
            "subset_samples",
        ], f"{index_schema}, subset_idx bigint"
    row_fields = [df.schema[name] for name in other_columns(df, *series.keys)]

    def unpack(chunk_blocks: pa.Table) -> Chunk:
        return _unpack_chunk(chunk_blocks, series.counter, shared_cols, chunk_size)

    if relay is None:
        routed_blocks = _route_blocks_to_chunks(blocks, chunk_size)
    else:
        blocks = blocks.withColumn("_far", col("_overlap") > chunk_size)
        effective_overlap = when(col("_far"), relay.overlap).otherwise(col("_overlap"))
        routed_blocks = _route_blocks_to_chunks(
            blocks.withColumn("_overlap", effective_overlap), chunk_size
        )
        blocks_needing_state = routed_blocks.filter(
            col("_far") & (col("samples") > chunk_size)
        )
        states = _propagate_states(blocks_needing_state, chunk_keys, unpack, relay)
        routed_blocks = routed_blocks.unionByName(states, allowMissingColumns=True)
    fields = [
        *routed_blocks.select(shared_cols).schema,
        *row_fields,
        *StructType.fromDDL(f"{index_schema}, {added_schema}"),
    ]
    return routed_blocks.groupBy(chunk_keys).applyInArrow(
        lambda chunk_blocks: transform(unpack(chunk_blocks)),
        StructType(fields).toNullable(),
    )


def get_max_chunk_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per chunk, excluding overlap."""
    return BLOCKS_PER_CHUNK * _get_block_rows(spark)


def _route_blocks_to_chunks(blocks: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate each block to every `_chunk` that needs any of its rows."""
    first_idx = greatest(col("_offset") - col("_overlap"), lit(0))
    last_idx = least(col("_offset") + size("_rows") + col("_overlap"), "samples") - 1
    chunk_ids = sequence(
        integer_divide(first_idx, chunk_size), integer_divide(last_idx, chunk_size)
    )
    return blocks.withColumn("_chunk", explode(chunk_ids))


def _propagate_states(
    routed_blocks: DataFrame,
    chunk_keys: Sequence[str],
    unpack: Callable[[pa.Table], Chunk],
    relay: StatePropagator,
) -> DataFrame:
    """Return one row per chunk, with its propagated state in `_relayed`."""

    def summarize_chunk(blocks: pa.Table) -> pa.Table:
        summary = pa.array([relay.summarise(unpack(blocks))])
        return blocks.select(chunk_keys)[:1].append_column("_relayed", summary)

    def scan_summaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("_chunk")
        states = relay.scan(np.stack(summaries["_relayed"].to_numpy()))
        return summaries.select(chunk_keys).append_column(
            "_relayed", pa.array(list(states))
        )

    schema = routed_blocks.select(
        *chunk_keys, lit(None).cast("array<double>").alias("_relayed")
    ).schema
    summaries = routed_blocks.groupBy(*chunk_keys).applyInArrow(summarize_chunk, schema)
    return summaries.groupBy(*chunk_keys[:-1]).applyInArrow(scan_summaries, schema)


def _get_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def _group_into_blocks(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Collect the distinct `_rows` of each `_block` as structs that sort by the counter."""
    keys, counter_col, _ = series
    row = struct(counter_col, *other_columns(df, *keys, counter_col))
    rows = df.withColumn(
        "_block", integer_divide(counter_col, _get_block_rows(df.sparkSession))
    )
    # A join with the block summaries would infer this not-null filter on one side only. Applying it
    # to both keeps their plans identical, so they reuse one shuffle.
    rows = compute_once(filter_not_null(rows, [*keys, "_block"]), "_row", row)
    return rows.groupBy(*keys, "_block").agg(collect_set("_row").alias("_rows"))


def _summarize_blocks(blocks: DataFrame, series: SeriesSpec) -> DataFrame:
    """Replace each block's rows with its `_section`, `samples` and first two timestamps."""
    counters = col("_rows")[series.counter]

    def time_at(counter: Column) -> Column:
        return get("_rows", array_position(counters, counter).cast("int") - 1)[
            series.time
        ]

    min_counter = array_min(counters)
    section = integer_divide(
        "_block", SECTION_FACTOR * _get_block_rows(blocks.sparkSession)
    )
    summary_cols = {
        # A nullable join key would push a filter below the blocks' shuffle and prevent its reuse.
        "_section": coalesce(section, lit(0)),
        "samples": size("_rows"),
        "_start": time_at(min_counter),
        "_next": time_at(array_min(array_remove(counters, min_counter))),
    }
    return blocks.withColumns(summary_cols).drop("_rows")


def _merge_summaries(
    summaries: DataFrame,
    group_keys: Sequence[str],
    count_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate block or section summaries into one summary per group."""
    next_start = lead("_start").over(Window.partitionBy(*group_keys).orderBy("_block"))
    return (
        summaries.withColumn("_next", coalesce("_next", next_start))
        .groupBy(*group_keys)
        .agg(
            F.min("_block").alias("_block"),
            *(min_by(name, "_block").alias(name) for name in ("_start", "_next")),
            *(F.sum(name).alias(name) for name in count_cols),
            *extra_aggs,
        )
    )


def _initial_sampling_rate() -> Column:
    return rate(1, col("_next") - col("_start"))


def _build_blocks_with_offsets(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Build blocks with their row `_offset` and the series' sample count and sampling rate.

    If `df` has an `_in_subset` column, also add the subset's offset and sample count.
    """
    blocks = blocks_with_counts = _group_into_blocks(df, series)
    offset_cols = {"samples": "_offset"}
    if "_in_subset" in df.columns:
        subset_count = size(array_remove("_rows._in_subset", False))
        blocks_with_counts = blocks.withColumn("subset_samples", subset_count)
        offset_cols["subset_samples"] = "_subset_offset"

    def compute_offset(count_col: str, group_keys: Sequence[str]) -> Column:
        return sum_before(count_col, group_keys, ["_block"])

    section_keys = [*series.keys, "_section"]
    series_window = Window.partitionBy(*series.keys)
    ordered_window = series_window.orderBy("_block")
    block_summaries = _summarize_blocks(blocks_with_counts, series)
    sections = (
        _merge_summaries(block_summaries, section_keys, list(offset_cols))
        .withColumn("_next", coalesce("_next", lead("_start").over(ordered_window)))
        .select(
            *section_keys,
            first(_initial_sampling_rate()).over(ordered_window).alias("fs"),
            *(
                F.sum(count).over(series_window).alias(f"_all_{count}")
                for count in offset_cols
            ),
            *(
                compute_offset(count, series.keys).alias(name)
                for count, name in offset_cols.items()
            ),
        )
    )
    block_metadata = block_summaries.join(
        sections.hint("shuffle_hash"), section_keys
    ).select(
        *series.keys,
        "_block",
        "fs",
        *(col(f"_all_{count}").alias(count) for count in offset_cols),
        *(
            (col(name) + compute_offset(count, section_keys)).alias(name)
            for count, name in offset_cols.items()
        ),
    )
    # Shuffling the blocks to match the metadata's partitioning would put each series in one task.
    return blocks.join(block_metadata.hint("shuffle_hash"), [*series.keys, "_block"])


def _unpack_chunk(
    blocks: pa.Table, counter_col: str, shared_cols: Sequence[str], chunk_size: int
) -> Chunk:
    """Flatten blocks into a `Chunk` of indexed rows, trimmed to its owned range plus overlap."""
    state = None
    if blocks["_rows"].null_count:
        state = pc.list_flatten(blocks["_relayed"]).to_numpy()
        blocks = blocks.filter(blocks["_rows"].is_valid())
    rows = pa.Table.from_struct_array(pc.list_flatten(blocks["_rows"])).sort_by(
        counter_col
    )
    idx = pc.min(blocks["_offset"]).as_py() + np.arange(len(rows))
    columns = dict(zip(rows.column_names, rows.columns), idx=idx)
    columns |= {name: pa.repeat(blocks[name][0], len(rows)) for name in shared_cols}
    if "_in_subset" in columns:
        in_subset = columns.pop("_in_subset").to_numpy()
        subset_offset = pc.min(blocks["_subset_offset"]).as_py()
        columns["subset_idx"] = pa.array(
            subset_offset + in_subset.cumsum() - 1, mask=~in_subset
        )

    chunk_id, overlap = (blocks[name][0].as_py() for name in ("_chunk", "_overlap"))
    bounds = chunk_id * chunk_size + np.array(
        [-overlap, 0, chunk_size, chunk_size + overlap]
    )
    start, owned_start, owned_stop, stop = idx.searchsorted(bounds).tolist()
    owned = slice(owned_start - start, owned_stop - start)
    return Chunk(pa.table(columns)[start:stop], owned, state)
