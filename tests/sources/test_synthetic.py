"""Tests that synthetic tables match the source schemas and their documented distributions."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, expr, stddev

from tallyforge.sources import synthetic
from tallyforge.sources.tables import SCHEMAS
from tests.support.frames import assert_rows


def schema_ddl(df):
    return ", ".join(map(" ".join, df.dtypes))


def test_integers_do_not_depend_on_partitioning(spark):
    single_partition_df, multi_partition_df = (
        synthetic.gen_random_integers(spark.range(0, 500, 1, n), 5, 42) for n in (1, 8)
    )
    assert_rows(single_partition_df, multi_partition_df.collect())


def test_integer_columns_are_uniform_and_independent(spark):
    df = synthetic.gen_int_table(spark, 200_000)
    counts = dict(df.groupBy("column_3").count().collect())
    assert sorted(counts) == list(range(1, 101))
    assert all(abs(count - 2000) < 200 for count in counts.values())
    assert df.select("column_0", "column_1").distinct().count() == 100 * 100


def test_meter_readings_follow_linear_model_with_noise(spark):
    readings = synthetic.gen_meter_readings(spark)
    assert schema_ddl(readings) == SCHEMAS["meter_readings"]
    assert_rows(
        readings.groupBy("customer_id").count(), [(n, 1000) for n in range(1, 101)]
    )
    noise = expr("energy_consumption - (100 + 10 * product_id + 0.5 * customer_id)")
    stats = readings.agg(
        F.min("product_id"), F.max("product_id"), avg(noise), stddev(noise)
    )
    assert stats.first() == pytest.approx((1, 5, 0, 20), abs=0.2)


def test_hourly_load_covers_one_month_and_is_non_negative(spark):
    load = synthetic.gen_hourly_load(spark, n_sites=2, base=5)
    assert schema_ddl(load) == SCHEMAS["hourly_load"]
    expected = (
        720,
        datetime.datetime(2024, 1, 1),
        datetime.datetime(2024, 1, 30, 23),
        0.0,
    )
    site_stats = load.groupBy("site_id").agg(
        count_distinct("ts"), F.min("ts"), F.max("ts"), F.min("load_forecast")
    )
    assert_rows(site_stats, [(1, *expected), (2, *expected)])
