"""Utilities for reading and writing standard CSV files."""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    sha1,
    struct,
    to_csv,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyforge.operators.columns import compute_once, other_columns
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import sum_before
from tallyforge.sources.filesystem import resolve_hadoop_path, source_file
from tallyforge.workspace import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Escaping can triple a name's length, and most file systems limit names to 255 bytes.
MAX_PARTITION_NAME_BYTES = 72
NULL_VALUES = ("", "NA", "NaN")
SPLIT_KEY = ("_file", "_split")
EXPORT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Match Spark's encoding of special characters and nulls in partition directory names.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header, failing on a malformed line.

    Without a schema, types are inferred in an extra pass. `multi_line` allows line breaks in
    quoted values, but makes files non-splittable.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=True,
        sep=sep,
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
    )


def read_numbered_lines(
    spark: SparkSession, directory: str, line_end: str | None = None
) -> DataFrame:
    """Read a directory's files into rows of `file`, 1-based `line_no` and `line`.

    Large files are read in splits. Each task indexes its own lines, and the indexes are offset by
    the line counts of the file's preceding splits. By default, LF, CRLF and CR all end a line.
    """
    lines = materialize(_read_lines_with_split_index(spark, directory, line_end))
    return _assign_line_numbers(lines, lines)


def parse_lines_with_rejects(
    spark: SparkSession, directory: str, parse_expr: Column
) -> tuple[DataFrame, DataFrame]:
    """Parse each `line` in one pass, returning the parsed `cells` and the numbered rejected lines.

    A line is rejected if `parse_expr` is null. Only rejected lines retain their text and file path.
    """
    lines = compute_once(
        _read_lines_with_split_index(spark, directory), "cells", parse_expr
    )
    is_rejected = isnull("cells")
    reject_cols = {name: when(is_rejected, col(name)) for name in ("file", "line")}
    parsed_df = materialize(lines.withColumns(reject_cols))
    rejected_df = _assign_line_numbers(parsed_df.filter(isnotnull("line")), parsed_df)
    return parsed_df.filter(~is_rejected).select("cells"), rejected_df


def export_csv(
    df: DataFrame, path: str, bom: bool = True, folder_per: Sequence[str] = ()
) -> None:
    """Write UTF-8 CSV files to a new directory, partitioned by the `folder_per` columns.

    Every file has a header. Spreadsheets need the byte-order mark to recognise UTF-8; Spark has
    no option for it, so it is prepended to the first column name.
    """
    df = df.withColumns(
        {name: _safe_partition_value(col(name).cast("string")) for name in folder_per}
    )
    if bom:
        first_col = other_columns(df, *folder_per)[0]
        df = df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    if folder_per and fs.getUri().getScheme() == "file" and not fs.exists(hadoop_path):
        _write_to_shared_mount(
            df, Path(fs.makeQualified(hadoop_path).toUri().getPath()), folder_per
        )
    else:
        df.write.partitionBy(*folder_per).options(**EXPORT_OPTIONS).csv(
            path, header=True
        )


def get_csv_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory's CSV files without reading their contents."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def _write_to_shared_mount(
    df: DataFrame, root: Path, folder_per: Sequence[str]
) -> None:
    """Write partitioned CSV files directly from each task to a directory mounted on all nodes.

    On such mounts, Spark's writer may spawn three `chmod` processes per file, and the driver moves
    directories sequentially. With many small files, this overhead dominates the write time.
    """

    def to_csv_line(cols: list[Column]) -> Column:
        return to_csv(struct(cols), EXPORT_OPTIONS)

    def escape_path_name(text: str) -> str:
        return PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    def write_partition(rows: Iterator[Row]) -> None:
        task_context = TaskContext.get()
        for partition_values, group in groupby(rows, lambda row: row[:-1]):
            partition_spec = zip(folder_per, partition_values)
            directory = Path(
                root,
                *(
                    f"{escape_path_name(key)}={escape_path_name(value)}"
                    for key, value in partition_spec
                ),
            )
            directory.mkdir(parents=True, exist_ok=True)
            # Write to a temp file, then rename it, so failed or duplicate task attempts are safe.
            temp_path = directory / f".attempt-{task_context.taskAttemptId()}"
            with temp_path.open("w", encoding="utf-8", newline="") as file:
                file.write(f"{header}\n")
                file.writelines(f"{row[-1]}\n" for row in group if row[-1])
            temp_path.replace(directory / f"part-{task_context.partitionId():05d}.csv")

    data_col_names = other_columns(df, *folder_per)
    header = df.sparkSession.range(1, numPartitions=1).select(
        to_csv_line(list(map(lit, data_col_names)))
    )
    header = header.first()[0]
    partition_cols = {
        name: coalesce(nullif(name, lit("")), lit(DEFAULT_PARTITION_NAME))
        for name in folder_per
    }
    indexed_df = df.withColumns(
        {**partition_cols, "_place": monotonically_increasing_id()}
    )
    data_cols = [col("`{}`".format(name.replace("`", "``"))) for name in data_col_names]
    lines = indexed_df.sortWithinPartitions(*partition_cols, "_place").select(
        *partition_cols, to_csv_line(data_cols)
    )
    root.mkdir(parents=True)
    lines.foreachPartition(write_partition)
    (root / "_SUCCESS").touch()


def _read_lines_with_split_index(
    spark: SparkSession, directory: str, line_end: str | None = None
) -> DataFrame:
    return spark.read.text(directory, lineSep=line_end).select(
        col("_metadata.file_path").alias("file"),
        xxhash64("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_count"),
        col("value").alias("line"),
    )


def _assign_line_numbers(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    split_aggs = count("*").alias("_lines"), F.min("_count").alias("_first")
    offset = sum_before("_lines", ["_file"], ["_split"]) - col("_first") + 1
    offsets = (
        all_lines.groupBy(*SPLIT_KEY)
        .agg(*split_aggs)
        .select(*SPLIT_KEY, offset.alias("_offset"))
    )
    return lookup_join(lines, offsets, SPLIT_KEY).select(
        source_file("file").alias("file"),
        (col("_count") + col("_offset")).alias("line_no"),
        "line",
    )


def _safe_partition_value(value: Column) -> Column:
    """Replace a partition value with its SHA-1 hash if it is too long or contains a NUL byte."""
    needs_hashing = (octet_length(value) > MAX_PARTITION_NAME_BYTES) | value.contains(
        "\0"
    )
    return when(needs_hashing, sha1(value)).otherwise(value)
