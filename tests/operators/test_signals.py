"""Test that filtering, peak detection and windowing are independent of block boundaries."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyforge.operators import lowpass, peaks, series
from tallyforge.operators.series import SeriesSpec
from tallyforge.session import configured
from tests.support import brute_force
from tests.support.frames import assert_rows, physical_plan

SERIES = SeriesSpec(["key"], counter="n", time="n")


def create_series_df(spark, signals):
    rows = [
        (key, idx, float(x))
        for key, xs in enumerate(signals)
        for idx, x in enumerate(xs)
    ]
    return spark.createDataFrame(rows, "key int, n bigint, x double")


def test_filter_matches_reference_coefficients():
    b = [0.00018321602337 * weight for weight in (1, 4, 6, 4, 1)]
    a = [1, -3.34406783771, 4.23886395088, -2.40934285659, 0.517478199788]
    noise = np.random.default_rng(0).normal(size=300)
    expected = brute_force.forward_backward_filter(list(noise), [(b, a)])
    assert lowpass.zero_phase_filter(noise, 2 / 50, 4) == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4, 7])
def test_filter_preserves_phase_and_halves_amplitude_at_cutoff(order):
    sine = np.sin(2 * math.pi * 2 * np.arange(3000) / 50)
    middle = slice(1000, 2000)
    assert lowpass.zero_phase_filter(sine, 2 / 50, order)[middle] == pytest.approx(
        sine[middle] / 2
    )


@given(st.lists(st.floats(0, 100), min_size=16, max_size=80), st.floats(4.5, 400))
def test_filter_matches_difference_equation(values, fs):
    expected = brute_force.lowpass(values, fs)
    assert lowpass.zero_phase_filter(np.array(values), 2 / fs, 4) == pytest.approx(
        expected, abs=1e-9
    )


def test_filter_preserves_constant_signal_exactly():
    assert set(lowpass.zero_phase_filter(np.full(100, 9.81), 2 / 50, 4)) == {9.81}


def test_detect_peaks_on_known_examples(spark):
    df = create_series_df(spark, [[0, 1, 0, 2, 2, 2, 0, 3, 0, 1]] * 2)
    peaks_df = peaks.detect_peaks(df, SERIES, "x", col("key") + 3, height=lit(0)).rows
    assert_rows(peaks_df.select("key", "idx"), [(0, 1), (0, 4), (0, 7), (1, 1), (1, 7)])
    above_mean_df = peaks.detect_peaks(df.filter("key = 0"), SERIES, "x", lit(1)).rows
    assert_rows(above_mean_df.select("idx", "peak_height"), [(4, 2.0), (7, 3.0)])


@pytest.mark.parametrize("block_rows", [1, 2, 8])
def test_plateaus_ties_and_ramps_are_resolved_across_chunks(spark, block_rows):
    rng = random.Random(block_rows)

    def generate_signal(num_levels, max_run_length):
        runs = (
            [rng.randrange(num_levels)] * rng.randint(1, max_run_length)
            for _ in range(40)
        )
        return sum(runs, [])[: rng.randint(1, 90)]

    signals = [
        generate_signal(rng.choice([2, 4, 50]), rng.choice([1, 3, 15]))
        for _ in range(120)
    ]
    rising_peaks = [n * (n % 2) for n in range(120)]
    signals += [[0, 1] * 60, rising_peaks, [0] + [5] * 100 + [0], [5] * 100] * 3
    with configured(spark, {series.BLOCK_ROWS_SETTING: block_rows}):
        result = peaks.detect_peaks(
            create_series_df(spark, signals), SERIES, "x", col("key") % 13 + 1
        )
    expected = [
        (key, idx)
        for key, xs in enumerate(signals)
        for idx in brute_force.find_peaks(xs, key % 13 + 1)
    ]
    assert_rows(result.rows.select("key", "idx"), expected)


def test_cross_chunk_peak_chains_are_resolved_in_bounded_tiles(spark, monkeypatch):
    def bounded_keep_apart(positions, *args, original=peaks.keep_apart):
        if len(positions) > 25:
            raise MemoryError("Too many candidates in one place.")
        return original(positions, *args)

    rng = np.random.default_rng(0)
    slopes = [np.ones(1500), -np.ones(1500), np.zeros(1500), rng.normal(0.7, 1, 1500)]
    slopes += [
        rng.choice([-1, 1], 1500 // length).repeat(length)
        for length in (10, 25, 100, 250)
    ]
    pulse_trains = [
        ((5000 + slope.cumsum()) * (np.arange(1500) % 2)).tolist() for slope in slopes
    ]
    signals = [signal for signal in pulse_trains for _ in range(4)]
    distances = [3, 8, 19, 45]
    monkeypatch.setattr(peaks, "keep_apart", bounded_keep_apart)
    with configured(spark, {series.BLOCK_ROWS_SETTING: 5}):
        distance = lit(distances)[col("key") % 4]
        result = peaks.detect_peaks(
            create_series_df(spark, signals), SERIES, "x", distance
        )
    expected = [
        (key, idx)
        for key, xs in enumerate(signals)
        for idx in brute_force.find_peaks(xs, distances[key % 4])
    ]
    assert_rows(result.rows.select("key", "idx"), expected)


def test_long_series_is_filtered_in_parallel_with_single_scan(spark):
    samples_df = spark.range(20_000).selectExpr(
        "id % 1 AS key", "3 * id AS n", "id / 8 AS t", "id"
    )
    duplicates_df = spark.range(10_000).selectExpr(
        "0 AS key", "9 AS n", "3 / 8 AS t", "3 AS id"
    )
    conf = {
        series.BLOCK_ROWS_SETTING: 50,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, conf):
        filtered_df = lowpass.lowpass_filter(
            samples_df.union(duplicates_df), SeriesSpec(["key"], "n", "t"), "t"
        )
        with_partition_df = filtered_df.withColumn("task", spark_partition_id())
        rows = with_partition_df.collect()
    assert sorted(row.id for row in rows) == list(range(20_000))
    assert {(row.idx - row.id, row.samples, row.fs) for row in rows} == {(0, 20_000, 8)}
    assert np.bincount([row.task for row in rows]).max() < len(rows) / 4
    assert (
        physical_plan(with_partition_df)
        .partition("Initial Plan")[0]
        .count("Range (0, 20000")
        == 1
    )


@pytest.mark.parametrize(("first_gap", "jump"), [(1e-5, 1), (2e-3, 3), (0.02, 100_000)])
def test_chunk_size_is_bounded_for_extreme_rates_and_sparse_counters(
    spark, first_gap, jump
):
    values = np.random.default_rng(0).normal(size=8003).cumsum()
    times = np.append(0, first_gap + np.arange(len(values) - 1) / 50)
    rows = [
        (0, n * jump, *sample)
        for n, sample in enumerate(zip(times.tolist(), values.tolist()))
    ]
    samples_df = spark.createDataFrame(rows, "key int, n bigint, t double, x double")
    conf = {
        series.BLOCK_ROWS_SETTING: 50,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, conf):
        filtered_df = lowpass.lowpass_filter(
            samples_df, SeriesSpec(["key"], "n", "t"), "x"
        )
        actual = sorted(
            filtered_df.select("idx", "filtered", spark_partition_id()).collect()
        )
    indices, filtered, partition_ids = zip(*actual)
    assert list(indices) == list(range(len(values)))
    assert filtered == pytest.approx(
        lowpass.zero_phase_filter(values, 2 * first_gap, 4), abs=1e-9
    )
    assert np.bincount(partition_ids).max() < len(values) / 3
