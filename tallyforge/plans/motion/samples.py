"""Clean accelerometer samples from device uploads and from CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyforge.functions.motion import magnitude
from tallyforge.functions.numeric import integer_divide
from tallyforge.operators.columns import keep_finite
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.lowpass import lowpass_filter
from tallyforge.operators.ordering import first_per_key
from tallyforge.operators.series import SeriesSpec, number_rows, compute_sampling_rate
from tallyforge.reporting import report
from tallyforge.sources import accel_csv
from tallyforge.sources.accel_csv import SAMPLE_COLUMNS
from tallyforge.workspace import materialize, write_table

RECORDING_KEY = ("recording_id",)
SERIES = SeriesSpec(RECORDING_KEY, "sample_no", "time_s")
AXES = ("acc_x", "acc_y", "acc_z")
PREVIEW_BUCKET_SIZE = 32


def clean_uploaded_samples(uploads: DataFrame) -> DataFrame:
    """Keep uploaded samples with finite time and axis values. Deduplication happens downstream."""
    return keep_finite(uploads, SAMPLE_COLUMNS).select(
        *RECORDING_KEY, "sample_no", *SAMPLE_COLUMNS
    )


def parse_exported_samples(
    lines: DataFrame, value_cols: Sequence[str] = SAMPLE_COLUMNS
) -> DataFrame:
    """Parse CSV lines into samples, with the line number as `sample_no`. Report rejected files."""
    layouts = materialize(accel_csv.detect_file_layouts(lines))
    rejected_files = layouts.filter(accel_csv.has_too_few_fields()).select(
        *RECORDING_KEY, "field_count"
    )
    report(rejected_files, "refused_files", "Files refused for having too few columns")
    samples = accel_csv.parse_samples(lines, layouts)
    return samples.select(
        *RECORDING_KEY, col("line_no").alias("sample_no"), *value_cols
    )


def with_magnitude(samples: DataFrame) -> DataFrame:
    """Add the acceleration `magnitude`, which is independent of device orientation."""
    return samples.withColumn("magnitude", magnitude(*AXES))


def magnitudes(samples: DataFrame) -> DataFrame:
    """Replace the axis columns with the acceleration `magnitude`."""
    return with_magnitude(samples).drop(*AXES)


def ingest_exports(lines: DataFrame, path: str, with_extras: bool = False) -> DataFrame:
    """Parse CSV lines into typed, indexed samples, write them to a new table and return it.

    If `with_extras` is set, values from any extra columns are kept in the `extras` array.
    """
    value_cols = [*SAMPLE_COLUMNS, "extras"] if with_extras else SAMPLE_COLUMNS
    samples = number_rows(parse_exported_samples(lines, value_cols), SERIES, "idx")
    line_no = col("sample_no").alias("line_no")
    return write_table(
        samples.select(*RECORDING_KEY, line_no, "idx", *value_cols), path
    )


def preview_samples(samples: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` distinct samples of each recording, indexed from 0.

    These fall in the first `n` non-empty `sample_no` buckets, so only those are deduplicated.
    """
    bucket_key = [*RECORDING_KEY, "range_no"]
    bucketed = samples.withColumn(
        "range_no", integer_divide("sample_no", PREVIEW_BUCKET_SIZE)
    )
    first_buckets = first_per_key(
        bucketed.select(bucket_key).distinct(), RECORDING_KEY, ["range_no"], n, "place"
    )
    candidates = lookup_join(
        bucketed, first_buckets.select(bucket_key), bucket_key, "inner"
    ).distinct()
    first_samples = first_per_key(candidates, RECORDING_KEY, ["sample_no"], n, "place")
    idx = (col("place") - 1).cast("long").alias("idx")
    return first_samples.select(*RECORDING_KEY, idx, "sample_no", *SAMPLE_COLUMNS)


def with_empty_recordings(recording_stats: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add a row with `samples` set to 0 for each recording in `raw_df` without clean samples."""
    recording_ids = raw_df.select(*RECORDING_KEY).distinct()
    return recording_ids.join(recording_stats, list(RECORDING_KEY), "left").fillna(
        0, ["samples"]
    )


def build_sampling_rate_report(uploads: DataFrame) -> DataFrame:
    """Compute each uploaded recording's clean sample count, sampling rates and largest time gap."""
    return with_empty_recordings(
        compute_sampling_rate(clean_uploaded_samples(uploads), SERIES), uploads
    )


def smooth_magnitudes(samples: DataFrame) -> DataFrame:
    """Return the raw `magnitude` and its low-pass `filtered` value for each distinct sample."""
    raw_magnitudes = magnitudes(samples)
    return lowpass_filter(raw_magnitudes, SERIES, "magnitude").select(
        *raw_magnitudes.columns, "filtered"
    )
