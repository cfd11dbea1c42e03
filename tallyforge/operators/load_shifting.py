"""Load shifting between the hours of a period to minimize energy cost.

A period is the group of rows that share `keys`, each with a non-negative `hour_load` and a
`price`. Periods are small (e.g. one day), so they use window functions that share one shuffle.

There are two methods, which interpret `shiftable` differently:

- The heuristic moves that amount *in total* from the highest-priced hours to the cheapest.
- The optimal method lets *every hour* gain up to that amount, or shed all its load, preserving the
  total. This is a continuous knapsack problem (Dantzig, 1957): greedily filling the cheapest hours
  first solves it exactly, so no solver is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    rank,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tallyforge.functions.numeric import as_column, ratio_or_zero
from tallyforge.operators.ordering import sum_before

# Default shiftable load, and the cost penalty per unit of negative load.
SHIFTABLE_LOAD = 20.0
NEGATIVE_LOAD_PENALTY = 1000.0
COST_ROUNDING = 1e-13


def energy_cost(
    load: Column | str = "hour_load", price: Column | str = "price"
) -> Column:
    """Return an aggregate expression for the sum of load times price."""
    return F.sum(as_column(load) * as_column(price))


def penalized_cost(
    load: Column, price: Column, penalty: float = NEGATIVE_LOAD_PENALTY
) -> Column:
    """Return the hourly cost plus `penalty` per unit of negative load."""
    return load * price + penalty * greatest(-load, lit(0.0))


def flag_price_extremes(hours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `is_peak` and `is_offpeak` for each period's highest and lowest price, including ties."""
    period_window = Window.partitionBy(*keys)
    price = col("price")
    return hours.withColumns(
        {
            "is_peak": price == F.max(price).over(period_window),
            "is_offpeak": price == F.min(price).over(period_window),
        }
    )


def shift_load_heuristic(
    hours: DataFrame, keys: Sequence[str], shiftable: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Add `heuristic_shift`: peak hours shed in proportion to load, off-peak hours gain evenly.

    With a constant price every hour does both, which flattens the load without changing the cost.
    """
    period_window = Window.partitionBy(*keys)
    load = col("hour_load")
    peak_load = F.sum(when(col("is_peak"), load)).over(period_window)
    shifted_load = least(peak_load, _shiftable_literal(shiftable))
    decrease = when(col("is_peak"), load * ratio_or_zero(shifted_load, peak_load))
    increase = when(
        col("is_offpeak"), shifted_load / count_if("is_offpeak").over(period_window)
    )
    shift = zeroifnull(increase) - zeroifnull(decrease)
    return flag_price_extremes(hours, keys).select(
        *hours.columns, shift.alias("heuristic_shift")
    )


def shift_load_optimal(
    hours: DataFrame, keys: Sequence[str], shiftable: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Add `optimal_shift`, a minimum-cost schedule with no shifts between equally priced hours.

    Hours in a price tier share an increase evenly and a decrease in proportion to their load.
    """
    tier_change = col("_tier_change")
    shift = when(
        tier_change >= 0,
        least(tier_change / col("_tier_hours"), _shiftable_literal(shiftable)),
    )
    shift = shift.otherwise(col("hour_load") * (tier_change / col("_tier_load")))
    return _with_price_tiers(hours, keys, shiftable).select(
        *hours.columns, shift.alias("optimal_shift")
    )


def shift_load_flattest(
    hours: DataFrame, keys: Sequence[str], shiftable: float = SHIFTABLE_LOAD
) -> DataFrame:
    """Add `flattest_load`, the minimum-cost schedule with the smallest sum of squared loads.

    Minimizing cost fixes the total of each price tier. Within a tier, water-filling brings each
    hour to a common level, capped at its capacity. Assuming the i lowest capacities are saturated
    gives a candidate level for the remaining hours, and the highest candidate is the solution.
    """
    tier_keys = [*keys, "price"]
    capacity = col("hour_load") + _shiftable_literal(shiftable)
    capacity_window = Window.partitionBy(*tier_keys).orderBy("hour_load")
    remaining_load = (
        col("_tier_load")
        + col("_tier_change")
        - sum_before(capacity, tier_keys, ["hour_load"])
    )
    remaining_hours = col("_tier_hours") - row_number().over(capacity_window) + 1
    level = greatest(F.max("_candidate").over(Window.partitionBy(*tier_keys)), lit(0.0))
    return (
        _with_price_tiers(hours, keys, shiftable)
        .withColumn("_candidate", remaining_load / remaining_hours)
        .select(*hours.columns, least(capacity, level).alias("flattest_load"))
    )


def compare_schedules(schedules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the costs and net shifts of `optimal_shift` and `heuristic_shift` per period."""
    # Shifts sum to zero, so pricing them relative to the minimum price is equivalent, and it
    # gives exactly equal costs when the price is constant.
    premium = col("price") - F.min("price").over(Window.partitionBy(*keys))
    heuristic_change = energy_cost("heuristic_shift", "_premium")
    optimal_change = _snap_if_close(
        energy_cost("optimal_shift", "_premium"), heuristic_change
    )
    return (
        schedules.withColumn("_premium", premium)
        .groupBy(*keys)
        .agg(
            count("*").alias("hour_count"),
            energy_cost().alias("original_cost"),
            (energy_cost() + optimal_change).alias("optimal_cost"),
            (energy_cost() + heuristic_change).alias("heuristic_cost"),
            F.min("optimal_shift").alias("shift_min"),
            F.max("optimal_shift").alias("shift_max"),
            F.sum("optimal_shift").alias("optimal_net_shift"),
            F.sum("heuristic_shift").alias("heuristic_net_shift"),
        )
    )


def period_costs(
    hours: DataFrame,
    keys: Sequence[str],
    shiftable: Sequence[float] = (SHIFTABLE_LOAD,),
) -> DataFrame:
    """Return the original, optimal and heuristic cost per period and `shiftable` amount.

    No schedule is built. At each step in descending price order, the optimum shifts all the load
    above the step, capped by the capacity of the hours below, and saves the price gap per unit.
    """
    price_desc_window = Window.partitionBy(*keys).orderBy(desc("price"))
    price_steps = hours.withColumns(
        {
            "_load_above": F.sum("hour_load").over(price_desc_window),
            "_hours_below": count("*").over(Window.partitionBy(*keys))
            - count("*").over(price_desc_window),
            "_step": zeroifnull(col("price") - lead("price").over(price_desc_window)),
        }
    )

    def build_cost_struct(amount: float) -> Column:
        step_transfer = least(
            "_load_above", col("_hours_below") * _shiftable_literal(amount)
        )
        peak_transfer = least(F.min("_load_above"), _shiftable_literal(amount))
        heuristic_saving = peak_transfer * (F.max("price") - F.min("price"))
        optimal_saving = _snap_if_close(
            F.sum(step_transfer * col("_step")), heuristic_saving
        )
        return struct(
            lit(amount).alias("shiftable"),
            count("*").alias("hour_count"),
            energy_cost().alias("original_cost"),
            (energy_cost() - optimal_saving).alias("optimal_cost"),
            (energy_cost() - heuristic_saving).alias("heuristic_cost"),
        )

    cost_structs = array([build_cost_struct(amount) for amount in shiftable])
    return (
        price_steps.groupBy(*keys)
        .agg(cost_structs.alias("_costs"))
        .select(*keys, inline("_costs"))
    )


def _snap_if_close(optimal: Column, heuristic: Column) -> Column:
    """Return `heuristic` if the two are within rounding tolerance, otherwise `optimal`.

    This keeps rounding error from making the optimum look worse than an equally good heuristic.
    """
    tolerance = COST_ROUNDING * F.sum("hour_load") * F.max(F.abs("price"))
    return when(F.abs(optimal - heuristic) <= tolerance, heuristic).otherwise(optimal)


def _shiftable_literal(shiftable: float) -> Column:
    if not shiftable >= 0:
        raise ValueError("The shiftable load cannot be negative.")
    return lit(float(shiftable))


def _with_price_tiers(
    hours: DataFrame, keys: Sequence[str], shiftable: float
) -> DataFrame:
    """Add each price tier's hour count, total load and load change in a minimum-cost schedule.

    A tier either absorbs higher-priced load that exceeds the capacity of cheaper hours, or sheds
    its own load to fill their remaining capacity.
    """
    tier_window = Window.partitionBy(*keys, "price")
    cheaper_hours = rank().over(Window.partitionBy(*keys).orderBy("price")) - 1
    tier_totals = {
        "_tier_hours": count("*").over(tier_window),
        "_tier_load": F.sum("hour_load").over(tier_window),
        "_excess": F.min("_above").over(tier_window)
        - cheaper_hours * _shiftable_literal(shiftable),
    }
    spare_capacity = col("_tier_hours") * _shiftable_literal(shiftable)
    return (
        hours.withColumn("_above", sum_before("hour_load", keys, [desc("price")]))
        .withColumns(tier_totals)
        .withColumn(
            "_tier_change",
            greatest(least("_excess", spare_capacity), -col("_tier_load")),
        )
    )
