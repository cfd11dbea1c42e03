"""Input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "item_lists": "list_id bigint, elements array<bigint>",
    "bulk_csv_lines": "file_id bigint, line_no bigint, line string",
    "int_records": (
        "column_0 bigint, column_1 bigint, column_2 bigint, column_3 bigint, column_4 bigint"
    ),
    "lookup_requests": "request_id bigint, target_column string, lookup_value bigint",
    "meter_readings": (
        "reading_id bigint, customer_id bigint, product_id bigint, energy_consumption double, "
        "received_at timestamp_ntz"
    ),
    "hourly_load": (
        "forecast_id bigint, site_id bigint, ts timestamp_ntz, load_forecast double, "
        "energy_price double, issued_at timestamp_ntz"
    ),
    "shift_plans": "plan_id bigint, site_id bigint, plan_date date, shifts array<double>",
    "comment_pages": (
        "page_id bigint, video_id string, page_token string, fetched_at timestamp_ntz, body string"
    ),
    "sentiment_lexicon": "word string, polarity double, intensity double",
    "accel_csv_lines": "recording_id bigint, line_no bigint, line string",
    "accel_samples": (
        "recording_id bigint, sample_no bigint, time_s double, acc_x double, acc_y double, "
        "acc_z double, sent_at timestamp_ntz"
    ),
    "activity_intervals": (
        "interval_id bigint, recording_id bigint, start_s double, end_s double, activity string"
    ),
}
SCHEMAS["english_pages"] = SCHEMAS["comment_pages"]
SCHEMAS["english_lexicon"] = SCHEMAS["sentiment_lexicon"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, with the declared schema if `name` has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer partitions than there are cores.

    This parallelizes expensive per-row work. Large tables already have enough partitions and are
    not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores, key)
