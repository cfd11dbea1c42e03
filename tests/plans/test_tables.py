"""Test CSV loading with schema inference, and index maintenance, using synthetic files."""

import math

import pytest

from tallyforge.plans.tables import queries, sql
from tallyforge.plans.tables.loading import load_any_csv, unpivot_to_cells
from tallyforge.reporting import DataError
from tallyforge.sources.csv_files import export_csv
from tallyforge.sources.typed_csv import unique_names
from tests.support.frames import assert_matches_sql, assert_rows


@pytest.fixture
def load(spark, tmp_path_factory, tmp_path):
    def write_and_load(*csv_texts, **options):
        source_dir = tmp_path_factory.mktemp("csv")
        for idx, csv_text in enumerate(csv_texts):
            (source_dir / f"{idx}.csv").write_bytes(csv_text.encode())
        return load_any_csv(spark, str(source_dir), str(tmp_path), **options)

    return write_and_load


def test_schema_is_inferred_from_all_values_in_all_files(load):
    df = load(
        "id,big,real,empty,odd,when\n+1,1,2,,1,2024-01-01\n-2,2,NaN,NA,2,\n",
        "when,ID,big,real,odd\n nan ,007,9223372036854775808,-Infinity,1d\n",
    ).read()
    expected_types = ["bigint", "double", "double", "double", "string", "string"]
    assert df.dtypes == list(
        zip(["id", "big", "real", "empty", "odd", "when"], expected_types)
    )
    expected = [
        (1, 1.0, 2.0, None, "1", "2024-01-01"),
        (-2, 2.0, None, None, "2", None),
    ]
    assert_rows(df, [*expected, (7, 2.0**63, -math.inf, None, "1d", " nan ")])
    cells_df = unpivot_to_cells(df.filter("id = 1").select("id", "empty", "odd"))
    assert_rows(
        cells_df,
        [
            (1, "id", "bigint", 1, None, None),
            (1, "empty", "double", None, None, None),
            (1, "odd", "string", None, None, "1"),
        ],
    )


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    texts = [
        " a ",
        "\\",
        '\\"',
        '"',
        "x\r",
        "\r\n",
        "\n\n",
        "a,b",
        "#",
        "\0",
        "﻿😀",
        " ",
        "\t",
    ]
    rows = [(text, 1e300 / 7**n, -(2**63) + n) for n, text in enumerate(texts)]
    export_csv(
        spark.createDataFrame(rows, ["the text", "a.b", "`n`"]), f"{tmp_path}/csv"
    )
    table = load_any_csv(
        spark, f"{tmp_path}/csv", f"{tmp_path}/table", ["the text", "`n`"]
    )
    assert table.read().columns == ["the text", "a.b", "`n`"]
    assert_rows(table.read(), rows, tolerance=0)
    assert_rows(table.lookup("the text", " a "), rows[:1])


def test_append_matches_columns_by_name_and_rejects_incompatible_schema(
    spark, load, tmp_path
):
    load("n,x,s\n1,0.5,a\n", lookup_columns=["s"])
    for csv_text, message in (
        ("n,new\n1,2\n", "no column 'new'"),
        ("n\n1.5\n", "need double"),
    ):
        with pytest.raises(DataError, match=message):
            load(csv_text)
    table = load('S,x\n007,2\nshort\n1,2,3\n"open,1\n')
    assert_rows(
        table.read(), [(1, 0.5, "a"), (None, 2.0, "007"), (None, None, "short")]
    )
    assert len(table.lookup("s", "007").inputFiles()) == 1
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "line_no", "line", "reason"
    )
    assert_rows(
        rejected_df, [(4, "1,2,3", "field_count"), (5, '"open,1', "unclosed_quote")]
    )


def test_header_only_file_creates_empty_table_and_missing_header_raises(load):
    with pytest.raises(DataError, match="headers"):
        load("")
    with pytest.raises(ValueError, match="unknown columns"):
        load("a,b\n", lookup_columns=["c"])
    table = load("a,b\n", lookup_columns=["a"])
    assert table.read().columns == ["a", "b"] and table.lookup("a", 1).isEmpty()


def test_blank_and_duplicate_column_names_are_made_unique():
    assert unique_names(["a", "A", " ", "a_2", "a"]) == [
        "a",
        "A_2",
        "column_2",
        "a_2_2",
        "a_3",
    ]


def test_indexes_return_all_matches_and_are_smaller_than_table(spark, sample_dir):
    actual_df = queries.lookup_index_upkeep(spark, sample_dir)
    assert_matches_sql(
        actual_df.drop("table_bytes", "index_bytes"), sample_dir, sql.PROBED_LINE_ITEMS
    )
    (sizes,) = actual_df.select("table_bytes", "index_bytes").distinct().collect()
    assert 0 < sizes.index_bytes < sizes.table_bytes / 2
