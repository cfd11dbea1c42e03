"""Generate, validate and parse the integer table's strict CSV format.

A valid line has exactly one comma-separated field per column. A field is empty (null) or an
optional minus sign and 1 to 18 digits, so it always fits a bigint. Nothing is quoted or trimmed.
"""

import math
import statistics

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    regexp_replace,
    shiftright,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyforge.operators.columns import compute_once, other_columns
from tallyforge.session import get_task_count
from tallyforge.sources.csv_files import (
    BYTE_ORDER_MARK,
    get_csv_size_bytes,
    parse_lines_with_rejects,
)
from tallyforge.sources.synthetic import (
    INTEGER_RANGE,
    integer_columns,
    gen_random_integers,
)

FIELD_PATTERN = "(?:-?[0-9]{1,18})?"
DEFAULT_COLUMNS = 5
DEFAULT_TARGET_BYTES = 2**30
DEFAULT_CHUNK_BYTES = 64 * 2**20
LANDED_LINE_BITS = 24


def integer_schema(n_cols: int = DEFAULT_COLUMNS) -> StructType:
    """Return the schema of a file with `n_cols` integer columns."""
    return StructType(
        [StructField(name, LongType()) for name in integer_columns(n_cols)]
    )


def header_line(n_cols: int = DEFAULT_COLUMNS) -> str:
    """Return the CSV header for `n_cols` columns."""
    return ",".join(integer_columns(n_cols))


def parse_integer_cells(n_cols: int = DEFAULT_COLUMNS) -> Column:
    """Parse `line` into an array of integers, or null if the line is invalid."""
    return when(_is_valid_line(n_cols), split("line", ",").try_cast("array<bigint>"))


def expand_cells_to_columns(
    parsed_df: DataFrame, n_cols: int = DEFAULT_COLUMNS
) -> DataFrame:
    """Keep rows with non-null `cells`, replacing `cells` and `line` with the schema's columns."""
    cells = col("cells")
    columns = [
        cells[index].alias(field.name)
        for index, field in enumerate(integer_schema(n_cols))
    ]
    return parsed_df.filter(cells.isNotNull()).select(
        *other_columns(parsed_df, "line", "cells"), *columns
    )


def parse_valid_rows(lines: DataFrame, n_cols: int = DEFAULT_COLUMNS) -> DataFrame:
    """Parse the `line` column into the integer schema, dropping invalid lines."""
    return expand_cells_to_columns(
        compute_once(lines, "cells", parse_integer_cells(n_cols)), n_cols
    )


def find_rejected_lines(
    lines: DataFrame, is_first_line: Column, n_cols: int = DEFAULT_COLUMNS
) -> DataFrame:
    """Return invalid lines with a `reason`, ignoring empty lines and each file's leading header.

    For `not_integer`, `bad_column` is the zero-based index of the first invalid field.
    """
    line = col("line")
    is_header = line == header_line(n_cols)
    fields = split(line, ",", n_cols + 1)
    reason = (
        when(is_header, "repeated_header")
        .when(size(fields) != n_cols, "field_count")
        .otherwise("not_integer")
    )
    field_is_valid = transform(
        fields, lambda field: field.rlike(rf"\A{FIELD_PATTERN}\z")
    )
    first_invalid_index = (array_position(field_is_valid, False) - 1).cast("int")
    return (
        lines.filter(
            ~_is_valid_line(n_cols) & (line != "") & ~(is_header & is_first_line)
        )
        .withColumn("reason", reason)
        .withColumn(
            "bad_column", when(col("reason") == "not_integer", first_invalid_index)
        )
    )


def read_integer_files(
    spark: SparkSession, directory: str, n_cols: int = DEFAULT_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Read a directory's files, returning valid rows and rejected lines with `file` and `line_no`.

    Each line is read and validated once. Validation uses the raw text because Spark's CSV reader
    is too permissive: it accepts "+5", strips quotes and skips blank lines.
    """
    valid_df, unparsed_df = parse_lines_with_rejects(
        spark, directory, parse_integer_cells(n_cols)
    )
    return expand_cells_to_columns(valid_df, n_cols), find_rejected_lines(
        unparsed_df, col("line_no") == 1, n_cols
    )


def land_lines(lines: DataFrame, directory: str) -> None:
    """Write deduplicated lines in order, partitioned by `file_id`, splitting long files into parts.

    Embedded line breaks and byte-order marks would be lost on read and could make an invalid
    line parse as valid, so they are written as the Unicode replacement character.
    """
    unsafe_char_pattern = f"[\r\n{BYTE_ORDER_MARK}]"
    partition_cols = ["file_id", "part"]
    (
        lines.withColumn("part", shiftright("line_no", LANDED_LINE_BITS))
        .repartition(get_task_count(lines.sparkSession), *partition_cols)
        .distinct()
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(
            *partition_cols,
            regexp_replace("line", unsafe_char_pattern, "\N{REPLACEMENT CHARACTER}"),
        )
        .write.partitionBy(partition_cols)
        .text(directory)
    )


def write_csv_to_size(
    spark: SparkSession,
    directory: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    n_cols: int = DEFAULT_COLUMNS,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    seed: int = 42,
) -> int:
    """Write at least `target_bytes` of random integer CSVs to a new directory and return its size.

    Each task writes one file of about `chunk_bytes`. The row count is estimated from the expected
    line size. The output is then measured, and more rows are appended in the rare case that it
    falls short.
    """
    if target_bytes < 0 or n_cols < 1 or chunk_bytes < 1:
        raise ValueError(
            "The target cannot be negative; columns and chunk size must be positive."
        )
    low, high = INTEGER_RANGE
    cell_widths = [len(f"{value},") for value in range(low, high + 1)]
    avg_line_bytes = n_cols * statistics.fmean(cell_widths)
    written_rows = written_bytes = 0
    while written_bytes < max(target_bytes, 1):
        remaining_bytes = target_bytes - written_bytes
        num_files = max(math.ceil(remaining_bytes / chunk_bytes), 1)
        margin_bytes = (
            4
            * statistics.pstdev(cell_widths)
            * math.sqrt(n_cols * remaining_bytes / avg_line_bytes)
        )
        header_bytes = num_files * (len(header_line(n_cols)) + 1)
        num_rows = max(
            math.ceil((remaining_bytes + margin_bytes - header_bytes) / avg_line_bytes),
            num_files,
        )
        row_ids = spark.range(
            written_rows, written_rows + num_rows, numPartitions=num_files
        )
        mode = "append" if written_rows else "errorifexists"
        gen_random_integers(row_ids, n_cols, seed).write.csv(
            directory, mode=mode, header=True
        )
        written_rows += num_rows
        written_bytes = get_csv_size_bytes(spark, directory)
    return written_bytes


def _is_valid_line(n_cols: int) -> Column:
    return col("line").rlike(rf"\A{','.join([FIELD_PATTERN] * n_cols)}\z")
