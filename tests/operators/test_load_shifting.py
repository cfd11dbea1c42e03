"""Check closed-form load schedules against worked examples and exhaustive search."""

import itertools
import random
from collections import defaultdict

import pytest

from tallyforge.operators import load_shifting

DAY = ["day"]


def create_hourly_df(spark, days):
    rows = [
        (day, hour, float(load), float(price))
        for day, (loads, prices) in enumerate(days)
        for hour, (load, price) in enumerate(zip(loads, prices))
    ]
    return spark.createDataFrame(
        rows, "day int, hour int, hour_load double, price double"
    )


def last_column_by_day(df):
    values_by_day = defaultdict(list)
    for row in sorted(df.collect()):
        values_by_day[row.day].append(row[-1])
    return list(values_by_day.values())


def total_cost(loads, prices):
    return sum(load * price for load, price in zip(loads, prices))


def feasible_schedules(loads, shiftable_load, step):
    ranges = [range(0, load + shiftable_load + 1, step) for load in loads]
    return [
        schedule
        for schedule in itertools.product(*ranges)
        if sum(schedule) == sum(loads)
    ]


def test_schedules_match_worked_examples(spark):
    hourly_df = create_hourly_df(
        spark, [([10, 30], [1, 1]), ([10, 10, 30], [1, 2, 3]), ([10, 90], [1, 1])]
    )
    heuristic = last_column_by_day(load_shifting.shift_load_heuristic(hourly_df, DAY))
    optimal = last_column_by_day(load_shifting.shift_load_optimal(hourly_df, DAY))
    flattest = last_column_by_day(load_shifting.shift_load_flattest(hourly_df, DAY))
    assert heuristic == [[5, -5], [20, 0, -20], [8, -8]]
    assert optimal == [[0, 0], [20, 10, -30], [0, 0]]
    assert flattest == [[20, 20], [30, 20, 0], [30, 70]]


def test_closed_form_schedules_match_exhaustive_search(spark):
    # With three hours and loads in multiples of 12, every optimum lies on the search grid.
    rng = random.Random(3)
    days = [
        (rng.choices([0, 12, 24, 60], k=3), rng.choices([-1, 0, 2], k=3))
        for _ in range(60)
    ]
    best_schedules = [
        min(
            feasible_schedules(loads, 12, 2),
            key=lambda schedule: (
                total_cost(schedule, prices),
                total_cost(schedule, schedule),
            ),
        )
        for loads, prices in days
    ]
    min_costs = [
        total_cost(schedule, prices)
        for schedule, (_, prices) in zip(best_schedules, days)
    ]

    hourly_df = create_hourly_df(spark, days)
    flattest = last_column_by_day(load_shifting.shift_load_flattest(hourly_df, DAY, 12))
    assert flattest == [pytest.approx(schedule) for schedule in best_schedules]
    shifts = last_column_by_day(load_shifting.shift_load_optimal(hourly_df, DAY, 12))
    shifted_costs = [
        total_cost(*day) + total_cost(shift, day[1]) for day, shift in zip(days, shifts)
    ]
    assert shifted_costs == pytest.approx(min_costs)
    costs = sorted(load_shifting.period_costs(hourly_df, DAY, [12]).collect())
    assert [day.optimal_cost for day in costs] == pytest.approx(min_costs)


def test_negative_load_is_penalized(spark):
    hourly_df = create_hourly_df(spark, [([-2, 22], [0.2, 0.1])])
    costs = hourly_df.select(
        load_shifting.penalized_cost(hourly_df.hour_load, hourly_df.price)
    ).collect()
    assert sum(row[0] for row in costs) == pytest.approx(2001.8)


def test_rejects_negative_shiftable_load(spark):
    with pytest.raises(ValueError, match="negative"):
        load_shifting.shift_load_optimal(create_hourly_df(spark, []), DAY, -1)
