"""Queries over the `accel_csv_lines`, `accel_samples` and `activity_intervals` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.motion import gait, samples
from tallyforge.sources.accel_csv import extract_extra_cells, profile_files
from tallyforge.sources.tables import read_table
from tallyforge.workspace import materialize, create_scratch_folder


def accel_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports with any header into a table of clean, typed samples and return it."""
    path = f"{create_scratch_folder(spark, 'ingest')}/samples"
    return samples.ingest_exports(_lines(spark, data_dir), path)


def accel_csv_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the values of extra CSV columns, such as temperature, for each clean sample."""
    return extract_extra_cells(_lines(spark, data_dir))


def accel_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, non-missing cells and numeric cells per export column to detect bad exports."""
    return profile_files(_lines(spark, data_dir))


def accel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five clean samples of each recording."""
    return samples.preview_samples(_samples(spark, data_dir))


def accel_sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each recording's sampling rate from its first two samples and report its regularity."""
    return samples.build_sampling_rate_report(_read_accel_samples(spark, data_dir))


def accel_lowpass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean sample's acceleration magnitude, raw and zero-phase low-pass filtered."""
    return samples.smooth_magnitudes(_samples(spark, data_dir))


def accel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the steps in each recording as peaks of the smoothed magnitude."""
    return gait.detect_numbered_steps(_samples(spark, data_dir))


def steps_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count steps per minute for each recording, including idle minutes."""
    return gait.aggregate_steps_by_minute(_samples(spark, data_dir))


def gait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step count, cadence and step length for each CSV export."""
    return gait.build_gait_report(_lines(spark, data_dir))


def gait_by_walking_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cadence and step length per labelled walking interval, excluding standing time."""
    return gait.compute_walking_gait(
        _read_accel_samples(spark, data_dir),
        _samples(spark, data_dir),
        _read_activity_intervals(spark, data_dir),
    )


def gait_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step count and cadence per recording at cutoffs of 2 to 5 Hz, for filter tuning."""
    return gait.run_cutoff_sweep(_samples(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accel_csv_lines")


def _read_accel_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accel_samples")


def _read_activity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_intervals")


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.clean_uploaded_samples(_read_accel_samples(spark, data_dir))
