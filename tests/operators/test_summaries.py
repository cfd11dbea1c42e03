"""Test frequency tables, column profiling and merging of partial moments."""

import statistics

import pytest

from tallyforge.operators import summaries
from tests.support.frames import assert_rows


def test_value_counts_breaks_ties_by_value(spark):
    df = spark.createDataFrame([(label,) for label in [*"bbaac", None]], "label string")
    expected = [("a", 2, 0.4, 1), ("b", 2, 0.4, 2), ("c", 1, 0.2, 3)]
    assert_rows(summaries.value_counts(df, "label"), expected)


def test_profile_columns_handles_mixed_types_and_empty_tables(spark):
    df = spark.createDataFrame(
        [(9, "x"), (10, None), (10, "x")], "`n.o` int, text string"
    )
    assert_rows(
        summaries.profile_columns(df),
        [("n.o", "int", 3, 3, "9", "10", 2), ("text", "string", 3, 2, "x", "x", 1)],
    )
    assert_rows(
        summaries.profile_columns(spark.range(0)),
        [("id", "bigint", 0, 0, None, None, 0)],
    )


def test_merged_variance_is_numerically_stable_with_large_mean(spark):
    values = [1e9 + step / 8 for step in range(20)]
    df = spark.createDataFrame(
        [(1, n % 3, x) for n, x in enumerate(values)], ["key", "part", "x"]
    )
    partials_df = df.groupBy("key", "part").agg(*summaries.partial_moments(["x"]))
    merged_df = summaries.merge_moments(partials_df, ["key"], ["x"])
    row = merged_df.withColumn("variance", summaries.sample_variance("x")).first()
    assert (row.samples, row.x_min, row.x_max) == (20, values[0], values[-1])
    assert row.variance == pytest.approx(statistics.variance(values), rel=1e-6)


def test_count_distinct_bitmap_handles_full_bigint_range(spark):
    counters = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    df = spark.createDataFrame(
        [(1, n) for n in counters * 2] + [(2, 63)], "key int, n bigint"
    )
    assert_rows(
        summaries.count_distinct_bitmap(df, ["key"], "n", "count"), [(1, 10), (2, 1)]
    )
