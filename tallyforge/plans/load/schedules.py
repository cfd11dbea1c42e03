"""Bills, schedules and savings for the hourly forecasts from `forecasts.get_latest_forecasts`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, trunc

from tallyforge.functions.numeric import is_finite
from tallyforge.functions.tariff import tariff_price
from tallyforge.operators import load_shifting
from tallyforge.operators.load_shifting import SHIFTABLE_LOAD, energy_cost
from tallyforge.operators.ordering import filter_first_period
from tallyforge.plans.load.forecasts import DAY_KEY, get_latest_forecasts
from tallyforge.reporting import require_no_violations
from tallyforge.workspace import write_table

# Absolute tolerance for comparing loads and costs.
TOLERANCE = 1e-6
SWEEP_AMOUNTS = (0, 5, 10, 20, 40, 80)


def compute_daily_bills(forecasts: DataFrame) -> DataFrame:
    """Compute each site's daily load and cost, at its own prices and at the standard tariff."""
    return forecasts.groupBy(*DAY_KEY).agg(
        count("*").alias("hour_count"),
        F.sum("hour_load").alias("total_load"),
        energy_cost().alias("energy_cost"),
        energy_cost(price=tariff_price("ts")).alias("standard_cost"),
    )


def compute_daily_costs(
    forecasts: DataFrame, shiftable: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Compute each site's daily cost under the original, optimal and heuristic schedules."""
    return load_shifting.period_costs(forecasts, DAY_KEY, [shiftable]).drop("shiftable")


def build_first_period_schedules(
    forecasts: DataFrame, period_hours: int = 24, shiftable: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Build the optimal and heuristic hourly schedules for each site's first period."""
    site_key = ["site_id"]
    valid_forecasts = forecasts.filter(is_finite("load_forecast"))
    first_period = get_latest_forecasts(
        filter_first_period(valid_forecasts, site_key, "ts", period_hours)
    )
    return (
        first_period.select("site_id", "ts", "price", "hour_load")
        .transform(load_shifting.shift_load_optimal, site_key, shiftable)
        .transform(load_shifting.shift_load_heuristic, site_key, shiftable)
        .withColumns(
            {
                "optimal_load": col("hour_load") + col("optimal_shift"),
                "heuristic_load": col("hour_load") + col("heuristic_shift"),
            }
        )
    )


def compare_first_period(
    forecasts: DataFrame,
    schedules_path: str,
    period_hours: int = 24,
    shiftable: float = SHIFTABLE_LOAD,
) -> DataFrame:
    """Write the first-period schedules to a new table and compare their costs per site.

    Raises `DataError` if a schedule does not preserve its site's total load.
    """
    schedules = build_first_period_schedules(forecasts, period_hours, shiftable)
    comparison = load_shifting.compare_schedules(
        write_table(schedules, schedules_path), ["site_id"]
    )
    imbalance = greatest(F.abs("optimal_net_shift"), F.abs("heuristic_net_shift"))
    max_imbalance = TOLERANCE * max(shiftable / SHIFTABLE_LOAD, 1)
    require_no_violations(
        comparison.filter(imbalance > max_imbalance),
        "Schedules that change the total load",
    )
    return comparison


def compute_monthly_savings(
    forecasts: DataFrame, shiftable: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Sum daily costs per site and month, and count the days the optimum beats the heuristic."""
    is_optimal_cheaper = col("heuristic_cost") - col("optimal_cost") > TOLERANCE
    return (
        compute_daily_costs(forecasts, shiftable)
        .groupBy("site_id", trunc("load_date", "month").alias("month_start"))
        .agg(
            count("*").alias("day_count"),
            F.sum("original_cost").alias("original_cost"),
            F.sum("optimal_cost").alias("optimal_cost"),
            F.sum("heuristic_cost").alias("heuristic_cost"),
            count_if(is_optimal_cheaper).alias("days_optimum_better"),
        )
    )


def run_flexibility_sweep(
    forecasts: DataFrame, amounts: Sequence[float] = SWEEP_AMOUNTS
) -> DataFrame:
    """Compute total optimal and heuristic costs per site and shiftable amount in a single pass."""
    return (
        load_shifting.period_costs(forecasts, DAY_KEY, amounts)
        .groupBy("site_id", "shiftable")
        .agg(
            F.sum("optimal_cost").alias("optimal_cost"),
            F.sum("heuristic_cost").alias("heuristic_cost"),
        )
    )


def compute_heuristic_schedules(
    forecasts: DataFrame, shiftable: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Apply the load-shifting heuristic per site and day, returning each hour's `new_load`."""
    new_load = (col("hour_load") + col("heuristic_shift")).alias("new_load")
    shifted = load_shifting.shift_load_heuristic(forecasts, DAY_KEY, shiftable)
    return shifted.select("site_id", "ts", "hour_load", "price", new_load)


def compute_optimal_schedules(
    forecasts: DataFrame, shiftable: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Return each hour's `load_shift` in a minimum-cost daily schedule, with the `day_cost`."""
    new_load = col("hour_load") + col("optimal_shift")
    day_cost = energy_cost(new_load).over(Window.partitionBy(*DAY_KEY))
    return load_shifting.shift_load_optimal(forecasts, DAY_KEY, shiftable).select(
        "site_id",
        "ts",
        "hour_load",
        "price",
        col("optimal_shift").alias("load_shift"),
        day_cost.alias("day_cost"),
    )


def compute_fleet_profile(schedules: DataFrame) -> DataFrame:
    """Aggregate hourly load and cost across all sites, before and after shifting to `new_load`."""
    return schedules.groupBy("ts").agg(
        count("*").alias("site_count"),
        F.sum("hour_load").alias("original_load"),
        F.sum("new_load").alias("shifted_load"),
        energy_cost().alias("original_cost"),
        energy_cost("new_load").alias("shifted_cost"),
    )
