"""Test the forecast store and load schedules, whose costs are unique but whose shifts are not."""

import math
import statistics
from collections import defaultdict

import pytest

from tallyforge.plans.load import queries, schedules, sql
from tallyforge.plans.load.forecasts import ForecastStore
from tallyforge.sources.synthetic import gen_hourly_load
from tallyforge.sources.tables import read_table
from tests.support.frames import assert_matches_sql, run_sql


def test_optimal_schedules_are_feasible_and_minimize_cost(spark, data_dir):
    rows_by_site_day = defaultdict(list)
    for row in queries.load_shift_optimal(spark, data_dir).collect():
        rows_by_site_day[row.site_id, row.ts.date()].append(row)
    _, expected_costs = run_sql(data_dir, f"WITH {sql.DAILY_SCHEDULE_CTES} FROM costs")
    assert len(rows_by_site_day) == len(expected_costs)
    for site_id, date, hour_count, _, optimal_cost, _ in expected_costs:
        rows = rows_by_site_day[site_id, date]
        assert len(rows) == hour_count
        assert all(-row.hour_load <= row.load_shift <= 20 for row in rows)
        assert sum(row.load_shift for row in rows) == pytest.approx(0, abs=1e-9)
        cost = sum((row.hour_load + row.load_shift) * row.price for row in rows)
        reported_costs = {row.day_cost for row in rows}
        assert [cost, *reported_costs] == pytest.approx([optimal_cost] * 2, abs=1e-9)


def test_first_day_comparison(spark, data_dir):
    comparison_df = queries.load_first_day_comparison(spark, data_dir)
    assert_matches_sql(
        comparison_df.select(comparison_df.columns[:5]), data_dir, sql.FIRST_DAY_COSTS
    )
    for row in comparison_df.collect():
        assert row.optimal_cost <= row.heuristic_cost <= row.original_cost
        assert row.shift_min <= 0 <= row.shift_max <= 20
        assert (row.optimal_net_shift, row.heuristic_net_shift) == pytest.approx(
            (0, 0), abs=1e-9
        )


def test_first_day_schedules_reconcile_with_first_day_costs(spark, odd_dir):
    schedules_df = queries.load_first_day_schedules(spark, odd_dir)
    costs_df = spark.sql(
        """
        SELECT site_id, count(*) AS hour_count, sum(hour_load * price) AS original_cost,
               sum(optimal_load * price) AS optimal_cost,
               sum(heuristic_load * price) AS heuristic_cost
        FROM {curves} GROUP BY site_id
        """,
        curves=schedules_df,
    )
    assert_matches_sql(costs_df, odd_dir, sql.FIRST_DAY_COSTS)


def test_noise_free_day_matches_known_costs(spark, tmp_path):
    path = f"{tmp_path}/schedules"
    day_summary = schedules.compare_first_period(
        gen_hourly_load(spark, sd=0), path
    ).first()
    assert day_summary[1:5] == pytest.approx((24, 524.045260, 484.045260, 522.045260))
    offpeak_rows = spark.read.parquet(path).filter("price = 0.1").collect()
    assert [(row.optimal_shift, row.heuristic_shift) for row in offpeak_rows] == [
        (20, 1)
    ] * 20


def test_period_and_shiftable_load_are_configurable(spark, tmp_path):
    load_df = gen_hourly_load(spark)
    week_summary = schedules.compare_first_period(
        load_df, f"{tmp_path}/week", 168, shiftable=0
    ).first()
    assert week_summary.hour_count == 168
    assert (
        week_summary.optimal_cost
        == week_summary.heuristic_cost
        == week_summary.original_cost
    )


def test_forecast_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    forecasts_df = read_table(spark, odd_dir, "hourly_load")
    store = ForecastStore(spark, str(tmp_path))
    for batch_id in (2, 0, 2, 1):
        store.merge(forecasts_df.filter(f"forecast_id % 3 = {batch_id}"), batch_id)
    assert store.rejected.read().count() == 3
    store.merge(forecasts_df, "everything-again")
    hourly_df = store.hours.read().drop("load_date", "issued_at")
    assert_matches_sql(hourly_df, odd_dir, sql.LOAD_FORECAST_UPSERT)


def test_synthetic_copy_matches_hourly_profile_per_site(spark, sample_dir):
    _, forecasts = run_sql(sample_dir, sql.LOAD_FORECAST_UPSERT)
    rows = queries.load_synthetic_copy(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        forecast[:2] for forecast in forecasts
    )
    _, profiles = run_sql(
        sample_dir,
        "SELECT site_id, hour(ts), avg(greatest(load_forecast, 0)), "
        "stddev_pop(greatest(load_forecast, 0)) "
        "FROM hourly_load WHERE isfinite(load_forecast) GROUP BY ALL",
    )
    hourly_stats = {
        (site, hour): (mean, max(sd, 0.05 * mean)) for site, hour, mean, sd in profiles
    }
    samples = [
        (row.load_forecast, *hourly_stats[row.site_id, row.ts.hour]) for row in rows
    ]
    # Clipping at zero distorts the lower tail, so measure the spread on values above the mean.
    upper_z_scores = [(load - mean) / sd for load, mean, sd in samples if load > mean]
    assert len(upper_z_scores) / len(samples) == pytest.approx(0.5, abs=0.016)
    assert math.sqrt(statistics.fmean(z**2 for z in upper_z_scores)) == pytest.approx(
        1, abs=0.04
    )


def test_synthetic_copy_of_edge_case_forecasts_keeps_valid_hours(spark, odd_dir):
    _, forecasts = run_sql(odd_dir, sql.LOAD_FORECAST_UPSERT)
    rows = queries.load_synthetic_copy(spark, odd_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        forecast[:2] for forecast in forecasts
    )
    assert all(0 <= row.load_forecast < math.inf for row in rows)
    assert {row.load_forecast for row in rows if row.site_id == 3} == {0}
