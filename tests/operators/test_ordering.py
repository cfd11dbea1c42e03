"""Test row numbering and per-key limits against standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tallyforge.operators import ordering
from tallyforge.session import configured
from tests.support.frames import assert_rows, physical_plan


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 7 END AS key"
    return spark.range(3000).selectExpr("id", key_expr, "id % 3 AS tied")


def add_row_number(df, keys, order_by):
    return df.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_index_matches_row_number_across_partitions(spark, rows, keys):
    order_by = [desc("tied"), "id"]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = ordering.add_row_index(rows, order_by, keys, start=1, name="n")
    assert_rows(indexed_df, add_row_number(rows, keys, order_by).collect())


@pytest.mark.parametrize("n", [3, 1200])
def test_first_per_key_below_and_above_window_group_limit_threshold(rows, n):
    top_n_df = ordering.first_per_key(rows, ["key"], ["tied", "id"], n, "n")
    assert_rows(
        top_n_df,
        add_row_number(rows, ["key"], ["tied", "id"]).filter(f"n <= {n}").collect(),
    )


def test_small_limit_is_applied_before_shuffle(rows):
    plan = physical_plan(ordering.first_per_key(rows, ["key"], ["id"], 3, "n"))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_latest_per_key_preserves_nulls(spark):
    versions = [
        (1, 1, 9, "old"),
        (1, 2, 1, "newer"),
        (1, 2, 2, None),
        (2, 0, 0, "only"),
    ]
    df = spark.createDataFrame(versions, "key int, major int, minor int, text string")
    latest_df = ordering.latest_per_key(df, ["key"], ["major", "minor"])
    assert_rows(latest_df, versions[2:])


def test_range_splits_are_contiguous_complete_and_balanced(rows):
    df = rows.select("tied", "id")
    splits = [
        sorted(split.collect()) for split in ordering.split_by_range(df, df.columns, 4)
    ]
    assert sum(splits, []) == sorted(df.collect())
    assert all(500 < len(split) < 1000 for split in splits)
    assert [
        split.count() for split in ordering.split_by_range(df.limit(0), ["id"], 4)
    ] == [0]


def test_running_sums_accumulate_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SCAN_BLOCK_BITS", 2)
    df = spark.range(-40, 60).selectExpr("pmod(id * id, 3) AS key", "id")
    window_sum = F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    actual_df = ordering.running_sums(df, ["key"], col("id"), {"total": col("id")})
    assert_rows(actual_df, df.withColumn("total", window_sum).collect())
