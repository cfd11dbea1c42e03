"""Synthetic tables of any size. The same seed produces the same rows on every cluster."""

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sin, timestamp_add

from tallyforge.functions import draws
from tallyforge.functions.numeric import integer_divide
from tallyforge.functions.tariff import tariff_price

# Inclusive bounds for generated integer values.
INTEGER_RANGE = (1, 100)

# Consumption is normally distributed, with a mean that is linear in the product and customer IDs.
BASE_CONSUMPTION = 100
CONSUMPTION_PER_PRODUCT_ID = 10
CONSUMPTION_PER_CUSTOMER_ID = 0.5
CONSUMPTION_NOISE = 20

# Load follows one sine cycle from hour 0 to hour 23, with an amplitude of half the base load.
FIRST_HOUR = datetime.datetime(2024, 1, 1)
BASE_LOAD = 200.0
LOAD_NOISE = 10.0
LOAD_AMPLITUDE = 0.5
LOAD_PERIOD_HOURS = 23


def integer_columns(n_cols: int) -> list[str]:
    """Return the column names of an integer table."""
    return [f"column_{position}" for position in range(n_cols)]


def gen_random_integers(row_ids: DataFrame, n_cols: int, seed: int) -> DataFrame:
    """Generate one row of independent integers in `INTEGER_RANGE` for each `id` in `row_ids`."""
    return row_ids.select(
        [
            draws.uniform_integer(*INTEGER_RANGE, seed, name, "id").alias(name)
            for name in integer_columns(n_cols)
        ]
    )


def gen_int_table(
    spark: SparkSession, n_rows: int, n_cols: int = 5, seed: int = 42
) -> DataFrame:
    """Generate a table of uniformly distributed random integers."""
    return gen_random_integers(spark.range(n_rows), n_cols, seed)


def modelled_consumption(seed: int) -> Column:
    """Return a random consumption value based on `reading_id`, `customer_id` and `product_id`."""
    return (
        BASE_CONSUMPTION
        + CONSUMPTION_PER_PRODUCT_ID * col("product_id").cast("double")
        + CONSUMPTION_PER_CUSTOMER_ID * col("customer_id")
        + CONSUMPTION_NOISE * draws.standard_normal(seed, "consumption", "reading_id")
    )


def gen_meter_readings(
    spark: SparkSession,
    n_customers: int = 100,
    n_readings: int = 1000,
    n_products: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Generate a `meter_readings` table with `n_readings` hourly readings per customer."""
    readings = spark.range(n_customers * n_readings).select(
        col("id").alias("reading_id"),
        (integer_divide("id", n_readings) + 1).alias("customer_id"),
        draws.uniform_integer(1, n_products, seed, "product", "id").alias("product_id"),
    )
    return readings.withColumns(
        {
            "energy_consumption": modelled_consumption(seed),
            "received_at": _timestamp_at_hour(col("reading_id") % n_readings),
        }
    )


def modelled_load(base: Column | float, sd: Column | float, seed: int) -> Column:
    """Return the load for `site_id` and `ts`: a daily sine wave plus noise, clipped at zero."""
    daily_factor = 1 + LOAD_AMPLITUDE * sin(
        2 * math.pi * F.hour("ts") / LOAD_PERIOD_HOURS
    )
    noise = draws.standard_normal(seed, "load", "site_id", "ts")
    return greatest(daily_factor * base + noise * sd, lit(0.0))


def gen_hourly_load(
    spark: SparkSession,
    n_sites: int = 1,
    days: int = 30,
    base: float = BASE_LOAD,
    sd: float = LOAD_NOISE,
    seed: int = 42,
) -> DataFrame:
    """Generate an `hourly_load` table of day-ahead forecasts priced at the standard tariff."""
    hour = col("id") % (24 * days)
    site_hours = spark.range(n_sites * 24 * days).withColumns(
        {"site_id": integer_divide("id", 24 * days) + 1, "ts": _timestamp_at_hour(hour)}
    )
    return site_hours.select(
        col("id").alias("forecast_id"),
        "site_id",
        "ts",
        modelled_load(base, sd, seed).alias("load_forecast"),
        tariff_price("ts").alias("energy_price"),
        _timestamp_at_hour(hour - 24).alias("issued_at"),
    )


def _timestamp_at_hour(hours: Column) -> Column:
    return timestamp_add(
        "HOUR", hours, lit(FIRST_HOUR.isoformat()).cast("timestamp_ntz")
    )
