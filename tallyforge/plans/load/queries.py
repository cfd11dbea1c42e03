"""Queries over the `hourly_load` and `shift_plans` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyforge.operators import load_shifting
from tallyforge.operators.ordering import split_by_range
from tallyforge.plans.load import forecasts, proposals, schedules
from tallyforge.plans.load.forecasts import DAY_KEY
from tallyforge.sources.tables import read_table
from tallyforge.workspace import create_scratch_folder


def load_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecasts in two batches and return the stored load and price per site and hour."""
    store = forecasts.ForecastStore(spark, create_scratch_folder(spark, "forecasts"))
    for batch_id, batch_df in enumerate(
        split_by_range(_read_forecasts(spark, data_dir), ["forecast_id"], 2)
    ):
        store.merge(batch_df, batch_id)
    return store.hours.read().drop("load_date", "issued_at")


def load_forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's load and cost changes between its first and latest forecasts."""
    return forecasts.compare_revisions(_read_forecasts(spark, data_dir))


def load_synthetic_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample test loads from each site's real daily profile. The profiles are not anonymized."""
    return forecasts.generate_synthetic_forecasts(_read_forecasts(spark, data_dir))


def load_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily bill at its own prices and at the standard tariff."""
    return schedules.compute_daily_bills(_read_latest_forecasts(spark, data_dir))


def load_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the peak and off-peak hours by price for each site and day."""
    flagged = load_shifting.flag_price_extremes(
        _read_latest_forecasts(spark, data_dir), DAY_KEY
    )
    return flagged.select("site_id", "ts", "price", "is_peak", "is_offpeak")


def load_shift_heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly loads after shifting a daily load budget from peak to off-peak hours."""
    return schedules.compute_heuristic_schedules(
        _read_latest_forecasts(spark, data_dir)
    )


def load_shift_optimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimum-cost hourly schedule for each site and day."""
    return schedules.compute_optimal_schedules(_read_latest_forecasts(spark, data_dir))


def load_shift_flattest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's flattest minimum-cost schedule to avoid unnecessary load peaks."""
    flattest = load_shifting.shift_load_flattest(
        _read_latest_forecasts(spark, data_dir), DAY_KEY
    )
    return flattest.select(
        "site_id", "ts", "hour_load", col("flattest_load").alias("new_load")
    )


def load_first_day_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build original, optimal and heuristic load curves to chart each site's first 24 hours."""
    return schedules.build_first_period_schedules(_read_forecasts(spark, data_dir))


def load_first_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the original, optimal and heuristic costs of each site's first 24 hours."""
    schedules_path = f"{create_scratch_folder(spark, 'first-day')}/schedules"
    return schedules.compare_first_period(
        _read_forecasts(spark, data_dir), schedules_path
    )


def load_monthly_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cost per site under each shifting method, applied daily."""
    return schedules.compute_monthly_savings(_read_latest_forecasts(spark, data_dir))


def load_flexibility_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's cost under both methods at increasing levels of shiftable load."""
    return schedules.run_flexibility_sweep(_read_latest_forecasts(spark, data_dir))


def fleet_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly load and cost across all sites, before and after heuristic shifting."""
    return schedules.compute_fleet_profile(load_shift_heuristic(spark, data_dir))


def shift_plan_penalized_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proposed plan's feasibility and cost, including a penalty for negative load."""
    plans = read_table(spark, data_dir, "shift_plans")
    hourly_df = proposals.get_planned_hours(plans, _read_forecasts(spark, data_dir))
    return proposals.price_plans(plans, hourly_df).select(
        "plan_id", "status", "penalized_cost"
    )


def shift_plan_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest feasible plan per site and day, with the optimal cost for comparison."""
    plans = read_table(spark, data_dir, "shift_plans")
    return proposals.select_best_plans(
        plans, proposals.get_planned_hours(plans, _read_forecasts(spark, data_dir))
    )


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_load")


def _read_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.get_latest_forecasts(_read_forecasts(spark, data_dir))
