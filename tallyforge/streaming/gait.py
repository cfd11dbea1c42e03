"""Incremental gait metrics over a packet stream, without reprocessing whole recordings.

Recordings are chunked by sample number, so a late packet changes one chunk without shifting the
others. For each chunk the job stores its size and a summary (the `outline` column): the candidate
peaks, with chunk-relative positions, and the sum of the smoothed signal. The filter settles within
seconds, so a batch refilters only the changed chunks and their neighbours, unless it changes the
recording's sampling rate. The step threshold, steps and metrics are computed from the summaries
alone.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    equal_null,
    first,
    get,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from tallyforge.functions.numeric import rate
from tallyforge.operators import lowpass
from tallyforge.operators.joins import join_materialized, restrict_to_keys
from tallyforge.operators.ordering import sum_before
from tallyforge.operators.peaks import (
    CHUNK_SUMMARY_SCHEMA,
    summarize_chunk,
    find_peaks_from_summaries,
    distance_in_rows,
)
from tallyforge.operators.series import SeriesSpec
from tallyforge.plans.motion import gait
from tallyforge.plans.motion.samples import (
    RECORDING_KEY,
    magnitudes,
    clean_uploaded_samples,
)
from tallyforge.sources.stored import AppendTable
from tallyforge.streaming.base import ResultTable, TableSinkJob
from tallyforge.workspace import materialize

CHUNK_BITS = 12
CHUNK_KEY = [*RECORDING_KEY, "_chunk"]
POSITION_COLUMNS = ("idx", "_first", "_last")


class GaitMetrics(TableSinkJob):
    """Maintains each recording's step count, cadence and step length.

    Each batch rewrites its changed chunks in full. The chunk metadata records that batch ID in
    `stored_in`, so samples can be read without scanning the table's history.
    """

    source_table = "accel_samples"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._samples = AppendTable(spark, f"{path}/chunk_samples")
        self._chunks = ResultTable(spark, f"{path}/chunks", CHUNK_KEY)
        self._metrics = ResultTable(spark, f"{path}/metrics", RECORDING_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return magnitudes(clean_uploaded_samples(stream)).withColumn(
            "_chunk", _chunk_number()
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        samples, existing_chunks = materialize(rows), None
        if self._chunks.exists():
            existing_chunks = materialize(
                self._chunks.read(only=samples.select(*RECORDING_KEY))
            )
            affected_chunks = existing_chunks.join(
                samples.select(CHUNK_KEY).distinct(), CHUNK_KEY
            )
            samples = samples.unionByName(self._samples_of(affected_chunks))
        deduplicated = samples.distinct().withColumn(
            "stored_in", lit(batch).cast("long")
        )
        self._samples.append(
            deduplicated.sortWithinPartitions(*CHUNK_KEY, "sample_no"), batch
        )

        update_plan = materialize(
            _plan_chunk_updates(self._written_by({batch}), existing_chunks)
        )
        summaries = _summarize_stale_chunks(
            self._samples_of(update_plan.filter("is_needed")), update_plan
        )
        stale_chunks = update_plan.filter("is_stale").drop("outline")
        updated_chunks = materialize(stale_chunks.join(summaries, CHUNK_KEY, "left"))
        current_chunks = update_plan.filter(~col("is_stale")).unionByName(
            updated_chunks, allowMissingColumns=True
        )
        self._metrics.replace(_metrics(current_chunks), batch)
        # Write chunk metadata last: a retried batch must see the same metadata as its first attempt.
        metadata_columns = [
            "size",
            "opening",
            "stored_in",
            col("gap").alias("outlined_gap"),
            "outline",
        ]
        self._chunks.replace(
            updated_chunks.select(*CHUNK_KEY, *metadata_columns), batch
        )

    def result(self) -> DataFrame:
        return self._metrics.read()

    def _samples_of(self, chunks: DataFrame) -> DataFrame:
        batch_ids = {row[0] for row in chunks.select("stored_in").distinct().collect()}
        chunk_keys = chunks.select(*CHUNK_KEY, "stored_in")
        return restrict_to_keys(self._written_by(batch_ids), chunk_keys).drop(
            "stored_in"
        )

    def _written_by(self, batch_ids: set[int]) -> DataFrame:
        commits = self._samples.commits()
        matching = [commit for commit in commits if int(commit.batch) in batch_ids]
        return (
            self._samples.scan(matching)
            if matching
            else self._samples.scan(commits[-1:]).limit(0)
        )


def _chunk_number() -> Column:
    return shiftright("sample_no", CHUNK_BITS)


def _plan_chunk_updates(
    changed_samples: DataFrame, existing_chunks: DataFrame | None
) -> DataFrame:
    """Return all chunks of the affected recordings with their `offset` and reprocessing flags.

    A chunk `is_stale` if a change can affect its smoothed signal, and `is_needed` if its samples
    can affect that of a stale chunk. Consecutive needed chunks share a `stretch` ID.
    """
    first_samples = F.slice(
        sort_array(collect_list(struct("sample_no", "time_s"))), 1, 2
    )
    chunks = changed_samples.groupBy(*CHUNK_KEY, "stored_in").agg(
        count("*").alias("size"),
        first_samples.alias("opening"),
        lit(True).alias("is_changed"),
    )
    rate_changed = lit(False)
    if existing_chunks is not None:
        unchanged_chunks = existing_chunks.join(chunks, CHUNK_KEY, "left_anti")
        chunks = chunks.unionByName(unchanged_chunks, allowMissingColumns=True)
        rate_changed = ~equal_null("gap", "outlined_gap")

    recording_window = Window.partitionBy(*RECORDING_KEY)
    asc_window = recording_window.orderBy("_chunk")
    desc_window = recording_window.orderBy(desc("_chunk"))
    start = col("offset")
    stop = col("offset") + col("size")

    def is_within_settling_distance(flag: str) -> Column:
        distance_to_previous = start - F.max(when(col(flag), stop)).over(asc_window)
        distance_to_next = F.min(when(col(flag), start)).over(desc_window) - stop
        settling_distance = lowpass.settling_rows(lowpass.CUTOFF_HZ, lowpass.ORDER)
        return coalesce(
            least(distance_to_previous, distance_to_next) < settling_distance,
            lit(False),
        )

    times = col("opening.time_s")
    second_sample_time = coalesce(get(times, 1), lead(times[0]).over(asc_window))
    return (
        chunks.withColumn("offset", sum_before("size", RECORDING_KEY, ["_chunk"]))
        .withColumn("gap", second_sample_time - times[0])
        .withColumn("gap", first("gap").over(asc_window))
        .withColumn("fs", rate(1, col("gap")))
        .withColumn("_distance", distance_in_rows(gait.min_step_distance()))
        .withColumn("is_last", lead("_chunk").over(asc_window).isNull())
        .withColumn(
            "is_stale", is_within_settling_distance("is_changed") | rate_changed
        )
        .withColumn("is_needed", is_within_settling_distance("is_stale"))
        .withColumn("stretch", count_if(~col("is_needed")).over(asc_window))
    )


def _summarize_stale_chunks(samples: DataFrame, update_plan: DataFrame) -> DataFrame:
    """Low-pass filter each `stretch` as a separate series and summarize its stale chunks."""
    series_key = [*RECORDING_KEY, "stretch"]
    first_sample_no = F.min(col("opening")[0]["sample_no"]).over(
        Window.partitionBy(series_key)
    )
    chunk_metadata = update_plan.filter("is_needed").select(
        *CHUNK_KEY, "stretch", "gap", first_sample_no.alias("first_no")
    )
    # The sampling rate is inferred from a series' first two timestamps, so space them by the
    # recording's first sampling interval.
    synthetic_time = when(col("sample_no") > col("first_no"), col("gap")).otherwise(0.0)
    filter_input = join_materialized(
        samples, chunk_metadata, CHUNK_KEY, "inner"
    ).select(
        *series_key, "sample_no", "time_s", "magnitude", synthetic_time.alias("clock")
    )
    smoothed = lowpass.lowpass_filter(
        filter_input, SeriesSpec(series_key, "sample_no", "clock"), "magnitude"
    )
    signal = smoothed.filter(isnotnull("filtered")).select(
        *RECORDING_KEY, _chunk_number().alias("_chunk"), "idx", "time_s", "filtered"
    )

    def build_summary(rows: pa.Table, chunk: pa.Table) -> pa.Table:
        if not len(rows) or not len(chunk):
            return pa.table({})
        rows = rows.sort_by("idx")
        metadata = chunk.to_pylist()[0]
        indexed = pa.table({"time_s": rows["time_s"], "idx": range(len(rows))})
        has_neighbours = metadata["offset"] > 0, not metadata["is_last"]
        summary = summarize_chunk(
            indexed, rows["filtered"].to_numpy(), metadata["_distance"], *has_neighbours
        )
        summary_array = pa.ListArray.from_arrays(
            [0, len(summary)], summary.to_struct_array().combine_chunks()
        )
        return chunk.select(CHUNK_KEY).append_column("outline", summary_array)

    stale_chunks = update_plan.filter(col("is_stale") & isnotnull("_distance"))
    chunks = stale_chunks.select(*CHUNK_KEY, "offset", "is_last", "_distance")
    key_ddl = update_plan.select(CHUNK_KEY).schema.toDDL()
    schema = f"{key_ddl}, outline array<struct<time_s double, idx bigint, {CHUNK_SUMMARY_SCHEMA}>>"
    cogrouped = signal.groupBy(CHUNK_KEY).cogroup(
        chunks.toDF(*chunks.columns).groupBy(CHUNK_KEY)
    )
    return cogrouped.applyInArrow(build_summary, schema)


def _metrics(chunks: DataFrame) -> DataFrame:
    summaries = chunks.select(*CHUNK_KEY, "offset", "_distance", inline("outline"))
    reindexed = summaries.withColumns(
        {name: col(name) + col("offset") for name in POSITION_COLUMNS}
    )
    steps, _ = find_peaks_from_summaries(reindexed, RECORDING_KEY)
    recordings = chunks.groupBy(*RECORDING_KEY).agg(F.sum("size").alias("samples"))
    step_totals = gait.add_tallies(gait.with_step_aggregates(steps), RECORDING_KEY)
    return gait.with_gait_metrics(recordings, step_totals, RECORDING_KEY)
