"""Clean and deduplicate forecast revisions to one load and price per site and hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dayofyear,
    greatest,
    hour,
    lit,
    stddev_pop,
)

from tallyforge.functions.draws import standard_normal
from tallyforge.functions.numeric import finite_or_null, is_finite
from tallyforge.functions.tariff import tariff_price
from tallyforge.operators.joins import join_with_suffixes, lookup_join
from tallyforge.operators.ordering import earliest_per_key, latest_per_key
from tallyforge.sources.stored import AppendTable, PartitionedTable

DAY_KEY = ("site_id", "load_date")
HOUR_KEY = ("load_date", "site_id", "ts")
REVISION_ORDER = ("issued_at", "forecast_id")
# Minimum standard deviation as a fraction of the mean, so synthetic loads never copy real ones.
MIN_SPREAD = 0.05


def clean_revisions(forecasts: DataFrame) -> DataFrame:
    """Keep finite loads, floor them at 0 and fill missing prices with the standard tariff."""
    return forecasts.filter(is_finite("load_forecast")).select(
        "site_id",
        col("ts").cast("date").alias("load_date"),
        "ts",
        "issued_at",
        "forecast_id",
        greatest("load_forecast", lit(0.0)).alias("hour_load"),
        coalesce(finite_or_null("energy_price"), tariff_price("ts")).alias("price"),
        (~is_finite("energy_price")).alias("price_filled"),
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid revision per site and hour, breaking ties by highest forecast ID."""
    return _get_latest_revisions(clean_revisions(forecasts), HOUR_KEY)


def compare_revisions(forecasts: DataFrame) -> DataFrame:
    """Join each hour's first and latest valid forecasts and compute the load and cost changes."""
    revisions = clean_revisions(forecasts)
    first, latest = (
        deduplicate(revisions, HOUR_KEY, REVISION_ORDER).select(
            *HOUR_KEY, "forecast_id", "hour_load", "price"
        )
        for deduplicate in (earliest_per_key, latest_per_key)
    )

    def compute_cost(suffix: str) -> Column:
        return col(f"hour_load{suffix}") * col(f"price{suffix}")

    return (
        join_with_suffixes(first, latest, HOUR_KEY, ("_first", "_latest"))
        .drop("load_date")
        .withColumn("load_change", col("hour_load_latest") - col("hour_load_first"))
        .withColumn("cost_change", compute_cost("_latest") - compute_cost("_first"))
    )


def generate_synthetic_forecasts(forecasts: DataFrame, seed: int = 42) -> DataFrame:
    """Sample a load for each forecast hour from its site's profile, priced at the standard tariff.

    A profile is the mean and standard deviation of the site's valid forecasts by hour of day.
    """
    revisions = clean_revisions(forecasts).withColumn("hour", hour("ts"))
    profile_keys = ["site_id", "hour"]
    mean = avg("hour_load")
    stddev = greatest(stddev_pop("hour_load"), MIN_SPREAD * mean)
    profiles = revisions.groupBy(profile_keys).agg(
        mean.alias("mean"), stddev.alias("spread")
    )
    sampled_load = col("mean") + col("spread") * standard_normal(
        seed, "load", "site_id", "ts"
    )
    return lookup_join(
        revisions.select(*profile_keys, "ts").distinct(), profiles, profile_keys
    ).select(
        "site_id",
        "ts",
        greatest(sampled_load, lit(0.0)).alias("load_forecast"),
        tariff_price("ts").alias("energy_price"),
    )


class ForecastStore:
    """Store the latest valid forecast per site and hour, regardless of batch merge order."""

    def __init__(self, spark: SparkSession, path: str):
        partition_expr = dayofyear("load_date")
        self.hours = PartitionedTable(
            spark, f"{path}/hours", HOUR_KEY, _get_latest_revisions, partition_expr
        )
        self.rejected = AppendTable(spark, f"{path}/rejected")

    def merge(self, forecasts: DataFrame, batch_id: str | int) -> None:
        """Upsert hourly forecasts and quarantine rows with a null or non-finite load."""
        self.rejected.append(forecasts.filter(~is_finite("load_forecast")), batch_id)
        self.hours.merge(clean_revisions(forecasts), batch_id)


def _get_latest_revisions(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(revisions, keys, REVISION_ORDER)
