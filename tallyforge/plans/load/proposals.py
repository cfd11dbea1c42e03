"""Validate and price the load shift plans proposed by site operators."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    date_part,
    forall,
    lit,
    min_by,
    minute,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallyforge.functions.numeric import is_finite
from tallyforge.operators.joins import lookup_join, restrict_to_keys
from tallyforge.operators.load_shifting import SHIFTABLE_LOAD, penalized_cost
from tallyforge.plans.load.forecasts import DAY_KEY, get_latest_forecasts
from tallyforge.plans.load.schedules import TOLERANCE, compute_daily_costs
from tallyforge.workspace import materialize

HOURS_PER_DAY = 24


def get_planned_hours(plans: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the latest on-the-hour forecasts for planned days, filtering before the shuffle."""
    is_on_the_hour = (minute("ts") == 0) & (date_part(lit("SECOND"), "ts") == 0)
    hourly_df = forecasts.filter(is_on_the_hour).withColumn(
        "load_date", col("ts").cast("date")
    )
    return get_latest_forecasts(
        restrict_to_keys(hourly_df, plans.select("site_id", "plan_date").toDF(*DAY_KEY))
    )


def price_plans(
    plans: DataFrame, hourly_df: DataFrame, shiftable_load: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Return each plan's `status` and, if it can be priced, its `penalized_cost`.

    The status is `malformed` unless the plan has exactly 24 finite shifts, `no_forecast` if the
    day's forecast is incomplete, and `infeasible` if the plan changes the total load, adds more
    than `shiftable_load` to an hour or makes a load negative.
    """
    daily_forecasts = (
        hourly_df.groupBy("site_id", col("load_date").alias("plan_date"))
        .agg(sort_array(collect_list(struct("ts", "hour_load", "price"))).alias("day"))
        .filter(size("day") == HOURS_PER_DAY)
        .select("site_id", "plan_date", "day.hour_load", "day.price")
    )
    is_well_formed = (size("shifts") == HOURS_PER_DAY) & forall("shifts", is_finite)
    shifted_loads = zip_with("hour_load", "shifts", lambda load, shift: load + shift)
    violates_constraints = (
        (F.abs(_array_sum(col("shifts"))) > TOLERANCE)
        | (array_max("shifts") > shiftable_load)
        | (array_min(shifted_loads) < 0)
    )
    status = (
        when(col("shifts").isNull() | ~is_well_formed, "malformed")
        .when(col("price").isNull(), "no_forecast")
        .when(violates_constraints, "infeasible")
        .otherwise("feasible")
    )
    cost = _array_sum(
        zip_with(
            shifted_loads, "price", lambda load, price: penalized_cost(load, price)
        )
    )
    return lookup_join(plans, daily_forecasts, ["site_id", "plan_date"]).select(
        "plan_id",
        "site_id",
        "plan_date",
        status.alias("status"),
        when(is_well_formed, cost).alias("penalized_cost"),
    )


def select_best_plans(
    plans: DataFrame, hourly_df: DataFrame, shiftable_load: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Return the cheapest feasible plan per site and day, with the original and optimal costs.

    Costs within `TOLERANCE` of the minimum are treated as ties, broken by lowest plan ID.
    """
    day_keys = ["site_id", "plan_date"]
    hourly_df = materialize(hourly_df)
    priced_plans = price_plans(plans, hourly_df, shiftable_load)
    feasible_plans = materialize(priced_plans.filter(col("status") == "feasible"))
    min_costs = feasible_plans.groupBy(day_keys).agg(
        F.min("penalized_cost").alias("lowest")
    )
    candidate_id = when(
        col("penalized_cost") - col("lowest") <= TOLERANCE, col("plan_id")
    )
    best_plans = (
        lookup_join(feasible_plans, min_costs, day_keys)
        .groupBy(day_keys)
        .agg(
            count("*").alias("feasible_plans"),
            F.min(candidate_id).alias("plan_id"),
            min_by("penalized_cost", candidate_id).alias("plan_cost"),
        )
    )
    daily_costs = compute_daily_costs(hourly_df, shiftable_load).withColumnRenamed(
        "load_date", "plan_date"
    )
    return best_plans.join(
        daily_costs.select(*day_keys, "original_cost", "optimal_cost"), day_keys
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), operator.add)
