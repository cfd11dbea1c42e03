"""Tests for reading and writing CSV and JSON files."""

import pytest
from pyspark.errors import AnalysisException

from tallyforge.session import configured
from tallyforge.sources import comment_pages, csv_files, integer_csv
from tallyforge.sources.synthetic import gen_int_table
from tests.support.frames import assert_rows
from tests.support.odd_tables import page, make_comment_thread


def test_csv_export_round_trips(spark, tmp_path):
    rows = [
        (1, 'ґрунт, "так"'),
        (2, "two\nlines"),
        (3, " padded\\ "),
        (4, None),
        (5, "a\r\nb"),
    ]
    df = spark.createDataFrame(rows, "id int, text string")
    csv_files.export_csv(df, f"{tmp_path}/out")
    reloaded_df = csv_files.read_csv(spark, f"{tmp_path}/out", multi_line=True)
    assert reloaded_df.dtypes == df.dtypes
    assert_rows(reloaded_df, rows)


def test_export_writes_one_directory_per_partition_value(spark, tmp_path):
    keys = ["a", "A", "../up", "", "nul\0", "long" * 100, "long" * 101]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    csv_files.export_csv(df, f"{tmp_path}/out", folder_per=["key"])
    assert (
        len(list(tmp_path.glob("out/key=*/*.csv")))
        == len(list(tmp_path.glob("out/key=*")))
        == 7
    )


def test_partitioned_export_matches_spark_writer_without_extra_files(spark, tmp_path):
    def read_contents(root, pattern):
        return sorted(
            (file.parent.name, file.read_bytes()) for file in root.glob(pattern)
        )

    keys = ["a", "", None, "../up", "\x01\t\"#%'*/:=?\\\x7f{}[]^ +~"]
    texts = ['ґрунт, "так"', "two\nlines", " padded\\ ", None, "", "a\r\nb", "#x"]
    rows = [(text, key, n / 3e5, text) for n, text in enumerate(texts) for key in keys]
    df = spark.createDataFrame(rows, ["first", "key", "a.b", "text"]).coalesce(1)
    csv_files.export_csv(df, f"{tmp_path}/out", folder_per=["key"])
    bom_df = df.withColumnRenamed("first", f"{csv_files.BYTE_ORDER_MARK}first")
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    bom_df.write.partitionBy("key").csv(
        f"{tmp_path}/plain", header=True, escape='"', **no_trim_options
    )
    assert read_contents(tmp_path / "out", "*/*") == read_contents(
        tmp_path / "plain", "*/*.csv"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        csv_files.export_csv(df, f"{tmp_path}/out", folder_per=["key"])


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a;b\n1;2\n3;x\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_files.read_csv(spark, str(tmp_path), "a int, b int", sep=";").collect()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [str(n) * (n % 5) for n in range(2000)],
        "short.csv": ["a", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 999}):
        lines_df = csv_files.read_numbered_lines(spark, str(tmp_path))
    assert_rows(
        lines_df.selectExpr("substring_index(file, '/', -1)", "line_no", "line"),
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )


def test_generated_csv_meets_target_size_and_matches_seeded_rows(spark, tmp_path):
    output_dir = tmp_path / "csv"
    size = integer_csv.write_csv_to_size(
        spark, str(output_dir), 2**18, 3, chunk_bytes=2**16, seed=7
    )
    files = list(output_dir.glob("*.csv"))
    assert len(files) == 4
    assert 2**18 <= size == sum(file.stat().st_size for file in files) < 2**18 + 2**10
    assert all(
        file.read_text().startswith("column_0,column_1,column_2\n") for file in files
    )
    rows = csv_files.read_csv(
        spark, str(output_dir), integer_csv.integer_schema(3)
    ).collect()
    assert_rows(gen_int_table(spark, len(rows), 3, seed=7), rows)
    with pytest.raises(AnalysisException, match="already exists"):
        integer_csv.write_csv_to_size(spark, str(output_dir), 10)


def test_saved_responses_get_video_and_page_ids_from_path(spark, tmp_path):
    (tmp_path / "my video+1").mkdir()
    for page_id in (9, 10):
        response = page(make_comment_thread(f"c{page_id}", "made up"), indent=2)
        (tmp_path / "my video+1" / f"{page_id}.json").write_text(response)
    pages = comment_pages.read_page_files(spark, str(tmp_path))
    assert_rows(
        comment_pages.flatten_comment_threads(pages).select(
            "video_id", "page_id", "comment_id"
        ),
        [("my video+1", 9, "c9"), ("my video+1", 10, "c10")],
    )
