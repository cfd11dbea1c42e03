"""Tests for selecting, renaming and cleaning columns."""

import math

import pytest

from tallyforge.operators import columns
from tests.support.frames import assert_rows, physical_plan


def test_rename_by_position_ignores_old_names_and_keeps_remaining_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "y int, y int, note int")
    assert columns.rename_by_position(df, ["x", "y"]).first().asDict() == dict(
        x=1, y=2, note=3
    )
    with pytest.raises(ValueError, match="at least 4"):
        columns.rename_by_position(df, ["t", "x", "y", "z"])


def test_dedupe_columns_keeps_first_occurrence(spark):
    deduped = columns.dedupe_columns(
        spark.createDataFrame([(1, 2, 3, 1)], ["a", "b.c", "a", "d"])
    )
    assert deduped.columns == ["a", "b.c", "d"]
    assert_rows(deduped, [(1, 2, 1)])


def test_select_features_skips_missing_features_and_requires_label(spark):
    df = spark.createDataFrame([], "id int, x int, y int")
    selected = columns.select_features(df, ["id", "absent", "x"], "y", drop=["id"])
    assert selected.columns == ["x", "y"]
    with pytest.raises(ValueError, match="label"):
        columns.select_features(df, ["x"], "absent")
    with pytest.raises(ValueError, match="None of the features"):
        columns.select_features(df, ["absent"], "y")


def test_coerce_numeric_and_drop_incomplete_keep_complete_numeric_rows(spark):
    rows = [("1e3", 0.0), ("1,5", 0.0), (None, 0.0), ("2", None), ("3", math.nan)]
    df = spark.createDataFrame(rows, "x string, unused double")
    assert_rows(
        columns.drop_incomplete(columns.coerce_numeric(df, ["x", "absent"])),
        [(1e3, 0.0)],
    )


def test_filter_on_coerced_column_parses_only_once(spark):
    parsed = columns.coerce_numeric(spark.range(3).selectExpr("string(id) AS x"), ["x"])
    assert physical_plan(columns.keep_finite(parsed, ["x"])).count("RLIKE") == 1


def test_drop_empty_text(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), (" ",)], "text string")
    assert_rows(columns.drop_empty_text(df, "text"), [("a",), (" ",)])
