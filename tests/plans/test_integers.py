"""Test generating, loading and profiling the integer table."""

import math

import pytest
from pyspark.sql import DataFrameWriter

from tallyforge.plans.integers import loading, queries, sql
from tallyforge.session import configured
from tallyforge.sources import integer_csv
from tallyforge.sources.tables import read_table
from tests.support.frames import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    read_table_rows,
)
from tests.support.odd_tables import HEADER


def test_generated_files_reach_target_size(spark, sample_dir):
    rows = queries.csv_generate_to_size(spark, sample_dir).collect()
    assert [row.column_name for row in rows] == HEADER.split(",")
    for row in rows:
        assert row.target_bytes == 20 * len(read_table_rows(sample_dir, "int_records"))
        assert row.target_bytes <= row.total_bytes < 1.01 * row.target_bytes
        assert (row.min_value, row.max_value) == (1, 100)
        assert abs(row.mean_value - 50.5) <= 150 / math.sqrt(row.row_count)


def test_profile_matches_exact_column_statistics(spark, data_dir):
    records = read_table_rows(data_dir, "int_records")
    expected = []
    for column in HEADER.split(","):
        values = [record[column] for record in records if record[column] is not None]
        min_max = min(values, default=None), max(values, default=None)
        expected.append(
            (column, "bigint", len(records), len(values), *min_max, len(set(values)))
        )
    assert_rows(queries.int_table_profile_approx(spark, data_dir), expected)


def test_first_load_creates_table_and_second_load_appends(spark, tmp_path):
    source = tmp_path / "csv"
    target = f"{tmp_path}/table"
    source.mkdir()
    lines = [HEADER, "1,2,3,4,5", "1,2,x,4,5", "", HEADER, "7,,,,"]
    (source / "a.csv").write_bytes("\r\n".join(lines).encode())
    rows = [(1, 2, 3, 4, 5), (7, None, None, None, None)]
    assert_rows(loading.load_csv_to_table(spark, str(source), target).read(), rows)
    table = loading.load_csv_to_table(spark, str(source), target)
    assert_rows(table.read(), rows * 2)
    assert_rows(table.lookup("column_1", 2), rows[:1] * 2)
    uri = (source / "a.csv").as_uri().replace("///", "/")
    rejected = [
        (uri, 3, "1,2,x,4,5", "not_integer", 2),
        (uri, 5, HEADER, "repeated_header", None),
    ]
    assert_rows(spark.read.parquet(f"{target}/rejected").drop("load"), rejected * 2)


def test_rejected_lines_retain_source_file_and_line_number(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "bulk_csv_lines")
    integer_csv.land_lines(lines_df, f"{tmp_path}/csv")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        valid_df, rejected_df = integer_csv.read_integer_files(spark, f"{tmp_path}/csv")
    assert not any(
        path.endswith(".txt")
        for path in valid_df.inputFiles() + rejected_df.inputFiles()
    )
    file_id_expr = "bigint(regexp_extract(file, 'file_id=([^/]+)'))"
    actual_df = rejected_df.selectExpr(file_id_expr, "line_no", "reason")
    assert_rows(
        actual_df,
        loading.get_rejected_lines(lines_df).drop("line", "bad_column").collect(),
    )


def test_load_scans_and_validates_files_once(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(f"{HEADER}\n1,2,3,4,5\nbad\n")
    table = loading.load_csv_to_table(spark, f"{tmp_path}/csv", f"{tmp_path}/table")
    assert_rows(table.read(), [(1, 2, 3, 4, 5)])
    (scan_plan,) = (plan for plan in plans if "FileScan text" in plan)
    assert scan_plan.count("RLIKE") == 1 and "Exchange" not in scan_plan


def test_unknown_lookup_column_raises_before_loading(spark, tmp_path):
    with pytest.raises(ValueError, match="column_9"):
        loading.load_csv_to_table(
            spark, str(tmp_path), f"{tmp_path}/table", ["column_9"]
        )
    assert not list(tmp_path.iterdir())


def test_resumed_load_reuses_chunk_boundaries_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "bulk_csv_lines")
    assert (
        len(loading.load_in_chunks(lines_df, str(tmp_path), 4, max_commits=2).commits())
        == 2
    )
    commits = loading.load_in_chunks(lines_df, str(tmp_path), chunks=9).commits()
    table = loading.load_in_chunks(lines_df, str(tmp_path), chunks=2)
    assert len(commits) == 4
    assert table.commits() == commits
    assert_matches_sql(
        loading.compute_control_totals(lines_df, table.read()),
        odd_dir,
        sql.CSV_LOAD_RESUME,
    )
