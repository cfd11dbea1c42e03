"""Tests that split CSV reads match Python's csv reader, using deliberately malformed files."""

import csv
import io
import random

from tallyforge.session import configured
from tallyforge.sources import csv_records
from tests.support.frames import assert_rows

CSV_FRAGMENTS = [
    "a",
    "é ",
    ",",
    ",",
    '"',
    '"',
    '""',
    ',"',
    "\n",
    "\n",
    "\r\n",
    "\\",
    ";",
    "\0",
    "$1",
]


def read(spark, directory, files, separators=","):
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    records = csv_records.read_records(spark, str(directory), separators)
    return records.selectExpr("substring_index(file, '/', -1)", "line_no", "fields")


def parse_reference_records(text):
    reader = csv.reader(io.StringIO(text, newline=""))
    line_no = 1
    for fields in reader:
        if fields:
            yield line_no, fields
        line_no = reader.line_num + 1


def test_random_quotes_and_line_breaks_across_splits_and_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "BLOCK_BITS", 1)
    rng = random.Random(0)
    # The last line closes any unterminated quoted field; otherwise it parses as plain text.
    files = {
        f"{n}.csv": "".join(rng.choices(CSV_FRAGMENTS, k=600)) + '\nend"'
        for n in range(12)
    }
    files["long.csv"] = '"' + 'x""\n' * 300 + '",' + "y," * 300
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 400}):
        actual = read(spark, tmp_path, files)
    assert_rows(
        actual,
        [
            (name, *row)
            for name in files
            for row in parse_reference_records(files[name])
        ],
    )


def test_large_records_do_not_overflow_stack(spark, tmp_path):
    text = '"' + 'x""' * 300_000 + '",' + '"y",' * 100_000
    fields = ['x"' * 300_000, *"y" * 100_000, ""]
    assert_rows(read(spark, tmp_path, {"a": text}), [("a", 1, fields)])


def test_detects_separator_per_file(spark, tmp_path):
    files = {"a": '﻿"x;y",z\n1;2,3', "b": '\n"x";y,z\r\n1;2,3\r\n', "empty": ""}
    expected = [("a", 1, ["x;y", "z"]), ("a", 2, ["1;2", "3"])]
    expected += [("b", 2, ["x", "y,z"]), ("b", 3, ["1", "2,3"])]
    assert_rows(read(spark, tmp_path, files, ";,"), expected)


def test_overlong_or_unterminated_quoted_fields_are_not_merged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "RUNAWAY_LINES", 3)
    actual = read(spark, tmp_path, {"a": '"1\n2"\n"3\n4\n5\n6"\n7\n"8\n9'})
    malformed = [("a", line_no, None) for line_no in (3, 4, 8, 9)]
    assert_rows(actual, [("a", 1, ["1\n2"]), ("a", 7, ["7"]), *malformed])


def test_multiline_merge_task_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    task_counts = []
    materialize = csv_records.materialize

    def spy_materialize(records):
        materialized_df = materialize(records)
        task_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(csv_records, "materialize", spy_materialize)
    monkeypatch.setattr(csv_records, "BYTES_PER_TASK", 4000)
    text = "".join(f'{n},"two\nlines"\n' for n in range(500))
    expected = [("a.csv", *record) for record in parse_reference_records(text)]
    assert_rows(read(spark, tmp_path, {"a.csv": text}), expected)
    assert task_counts[0] >= 17
