"""Step detection, cadence and step length estimation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from tallyforge.functions.motion import step_length_sqrt, step_length_weinberg
from tallyforge.functions.numeric import rate
from tallyforge.operators import lowpass
from tallyforge.operators.intervals import aggregate_over_intervals
from tallyforge.operators.peaks import PeakResult, detect_smoothed_peaks
from tallyforge.operators.series import number_rows
from tallyforge.operators.summaries import count_distinct_bitmap
from tallyforge.plans.motion.samples import (
    RECORDING_KEY,
    SERIES,
    parse_exported_samples,
    magnitudes,
    with_empty_recordings,
)
from tallyforge.reporting import report
from tallyforge.workspace import materialize

# Consecutive peaks that exceed this rate count as a single step.
MAX_STEPS_PER_SECOND = 3
SWEEP_CUTOFFS_HZ = (2, 3, 4, 5)
# A cutoff is evaluated only if the sampling rate exceeds twice the cutoff plus this margin.
SWEEP_RATE_MARGIN_HZ = 0.1


def min_step_distance() -> Column:
    """Return the minimum distance between steps, in samples, at sampling rate `fs`."""
    return col("fs") / MAX_STEPS_PER_SECOND


def find_steps(
    samples: DataFrame, cutoffs: Sequence[float] = (lowpass.CUTOFF_HZ,)
) -> PeakResult:
    """Detect steps as peaks of the smoothed magnitude at or above its mean, per `cutoff_hz`."""
    return detect_smoothed_peaks(
        magnitudes(samples), SERIES, "magnitude", min_step_distance(), cutoffs
    )


def detect_numbered_steps(samples: DataFrame) -> DataFrame:
    """Detect steps and assign each a 1-based `step_no` within its recording."""
    step_cols = ["sample_no", "idx", "time_s", "peak_height"]
    steps = find_steps(samples).rows.select(*RECORDING_KEY, *step_cols)
    return number_rows(steps, SERIES, "step_no", start=1).select(
        *RECORDING_KEY, "step_no", *step_cols
    )


def with_step_aggregates(steps: DataFrame) -> DataFrame:
    """Add partial aggregate columns to each step, to be merged by `add_tallies`."""
    return steps.withColumns(
        {
            "steps": lit(1).cast("long"),
            "total_height": col("peak_height"),
            "first_idx": col("idx"),
            "first_s": col("time_s"),
            "last_idx": col("idx"),
            "last_s": col("time_s"),
        }
    )


def add_tallies(step_aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates per key: step count, total peak height, and first and last step."""
    return step_aggregates.groupBy(*keys).agg(
        F.sum("steps").alias("steps"),
        F.sum("total_height").alias("total_height"),
        F.min("first_idx").alias("first_idx"),
        min_by("first_s", "first_idx").alias("first_s"),
        F.max("last_idx").alias("last_idx"),
        max_by("last_s", "last_idx").alias("last_s"),
    )


def with_gait_metrics(
    df: DataFrame, step_aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add step count, cadence and step lengths to each row of `df` from its step aggregates.

    Cadence and step lengths are null unless the duration from first to last step is positive.
    """
    duration = col("last_s") - col("first_s")
    cadence = rate(col("steps") - 1, duration)
    mean_height = col("total_height") / col("steps")
    return df.join(step_aggregates, list(keys), "left").select(
        *df.columns,
        zeroifnull("steps").alias("steps"),
        duration.alias("duration_s"),
        cadence.alias("cadence_hz"),
        (60 * cadence).alias("cadence_spm"),
        mean_height.alias("mean_peak_height"),
        when(duration > 0, step_length_sqrt(mean_height)).alias("step_length_sqrt"),
        when(duration > 0, step_length_weinberg(mean_height)).alias(
            "step_length_weinberg"
        ),
    )


def compute_recording_gait(samples: DataFrame) -> DataFrame:
    """Compute `samples`, `fs` and gait metrics per recording, including time spent standing."""
    steps, recordings = find_steps(samples)
    return with_gait_metrics(
        recordings,
        add_tallies(with_step_aggregates(steps), RECORDING_KEY),
        RECORDING_KEY,
    )


def build_gait_report(lines: DataFrame) -> DataFrame:
    """Compute gait metrics per CSV file, reporting files that cannot be parsed or smoothed."""
    metrics = with_empty_recordings(
        compute_recording_gait(parse_exported_samples(lines)), lines
    )
    gait = materialize(metrics.fillna(0, ["steps"]))
    unsmoothed = gait.filter(~lowpass.can_filter()).select(
        *RECORDING_KEY, "samples", "fs"
    )
    report(
        unsmoothed,
        "unsmoothed_recordings",
        "Recordings too short or too slow to smooth",
    )
    return gait


def aggregate_steps_by_minute(samples: DataFrame) -> DataFrame:
    """Compute sample count, step count and mean peak height per recording minute with samples."""
    minute_key = [*RECORDING_KEY, "minute_no"]
    minute_cols = {"minute_no": floor(col("time_s") / 60)}
    sample_counts = count_distinct_bitmap(
        samples.withColumns(minute_cols), minute_key, "sample_no", "samples"
    )
    step_stats = (
        find_steps(samples)
        .rows.withColumns(minute_cols)
        .groupBy(minute_key)
        .agg(count("*").alias("steps"), avg("peak_height").alias("mean_peak_height"))
    )
    return sample_counts.join(step_stats, minute_key, "left").fillna(0, ["steps"])


def compute_walking_gait(
    recordings: DataFrame, samples: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Compute gait metrics from the steps within each walking interval of `recordings`."""
    walking_intervals = intervals.filter(col("activity") == "walking").dropna(
        subset=["start_s", "end_s"]
    )
    matched = walking_intervals.join(
        recordings.select(*RECORDING_KEY).distinct(), list(RECORDING_KEY), "left_semi"
    )
    steps = with_step_aggregates(materialize(find_steps(samples).rows))
    step_aggregates = aggregate_over_intervals(
        steps,
        walking_intervals,
        RECORDING_KEY,
        "time_s",
        "interval_id",
        combine=add_tallies,
    )
    return with_gait_metrics(
        matched.select("interval_id", *RECORDING_KEY), step_aggregates, ["interval_id"]
    )


def run_cutoff_sweep(
    samples: DataFrame, cutoffs: Sequence[int] = SWEEP_CUTOFFS_HZ
) -> DataFrame:
    """Compute steps, mean peak height and cadence per recording at each cutoff its `fs` allows."""
    trial_key = [*RECORDING_KEY, "cutoff_hz"]
    steps, recordings = find_steps(samples, cutoffs)
    trials = (
        recordings.withColumn("cutoff_hz", explode(lit(list(cutoffs))))
        .filter(col("samples") > lowpass.pad_length())
        .filter(col("fs") > 2 * col("cutoff_hz") + SWEEP_RATE_MARGIN_HZ)
        .select(trial_key)
    )
    step_aggregates = add_tallies(with_step_aggregates(steps), trial_key)
    return with_gait_metrics(trials, step_aggregates, trial_key).select(
        *trial_key, "steps", "mean_peak_height", "cadence_spm"
    )
