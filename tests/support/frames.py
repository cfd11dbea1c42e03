"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, rows)


def assert_rows(df, expected, tolerance=1e-9):
    """Assert `df` has exactly the expected rows, in any order, with doubles within `tolerance`."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute `df` and return the number of rows scanned. Assumes one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _sort_key(row):
    """Sort by doubles last so rounding errors cannot reorder rows that differ in other columns."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _is_close(actual, expected, tolerance):
    if not isinstance(actual, float) or expected is None:
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
