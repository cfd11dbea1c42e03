"""Read accelerometer CSV exports as rows of `recording_id`, `line_no` and `line`.

Each file's first line is its header. Column names vary between apps, so fields are mapped by
position: the first four are the time and the three axes. The separator is a semicolon if the header
contains one, otherwise a comma. A `line` is assumed to be unquoted. Files that may contain quotes
are read as records with pre-split `fields`, which can be used in place of lines when parsing
samples.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    forall,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    trim,
    when,
    zeroifnull,
)

from tallyforge.functions.numeric import finite_or_null, is_finite, parse_number
from tallyforge.operators import columns
from tallyforge.operators.columns import other_columns
from tallyforge.operators.joins import join_materialized, lookup_join
from tallyforge.reporting import report
from tallyforge.sources.csv_files import (
    BYTE_ORDER_MARK,
    NULL_VALUES,
    read_numbered_lines,
)
from tallyforge.sources.csv_records import read_records
from tallyforge.workspace import materialize

SAMPLE_COLUMNS = ("time_s", "acc_x", "acc_y", "acc_z")


def read_recording_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's files as numbered lines, using each file name as the `recording_id`."""
    lines = read_numbered_lines(spark, input_dir)
    return lines.select(_file_name().alias("recording_id"), "line_no", "line")


def read_quoted_recordings(
    spark: SparkSession, input_dir: str, recording_id: Column | None = None
) -> DataFrame:
    """Read CSV records with optional quoting, and report lines lost after an unclosed quote.

    `recording_id` is an expression over the `file` path column and defaults to the file name.
    """
    id_col = (_file_name() if recording_id is None else recording_id).alias(
        "recording_id"
    )
    records = materialize(
        read_records(spark, input_dir, ";,").select(id_col, "line_no", "fields")
    )
    unparsed_line_aggs = F.min("line_no").alias("line_no"), count("*").alias("lines")
    unclosed_quotes = (
        records.filter(isnull("fields"))
        .groupBy("recording_id")
        .agg(*unparsed_line_aggs)
    )
    report(
        unclosed_quotes,
        "unclosed_quotes",
        "Files with lines lost to a quote that is never closed",
    )
    return records


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Detect each file's header line number (`header_no`), `separator` and `field_count`."""
    has_semicolon = col("line").contains(";") if "line" in lines.columns else lit(False)
    field_count = zeroifnull(array_size(_fields(lines, _separator(has_semicolon))))
    return lines.groupBy("recording_id").agg(
        F.min("line_no").alias("header_no"),
        _separator(min_by(has_semicolon, "line_no")).alias("separator"),
        min_by(field_count, "line_no").alias("field_count"),
    )


def has_too_few_fields() -> Column:
    """Return a predicate for file layouts with too few fields to contain samples."""
    return col("field_count") < len(SAMPLE_COLUMNS)


def parse_samples(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse typed samples from complete lines whose first four fields are finite numbers.

    `layouts` is the materialized result of `detect_file_layouts`. Additional fields go in the
    `extras` array. A line is dropped if any value is missing, even in an additional field.
    Lines are not deduplicated.
    """
    fields = col("fields")
    data_lines = join_materialized(
        lines, layouts.filter(~has_too_few_fields()), ["recording_id"], "inner"
    ).filter(col("line_no") > col("header_no"))
    extras = F.slice(fields, len(SAMPLE_COLUMNS) + 1, col("field_count"))
    sample_fields = [fields[index] for index in range(len(SAMPLE_COLUMNS))]
    raw_samples = (
        columns.compute_once(data_lines, "fields", _fields(lines, col("separator")))
        .filter((size(fields) == col("field_count")) & forall(extras, _is_filled))
        .select(*sample_fields, "recording_id", "line_no", extras.alias("extras"))
    )
    return (
        columns.rename_by_position(raw_samples, SAMPLE_COLUMNS)
        .transform(columns.coerce_numeric, SAMPLE_COLUMNS)
        .transform(columns.keep_finite, SAMPLE_COLUMNS)
    )


def extract_extra_cells(lines: DataFrame) -> DataFrame:
    """Return one row per sample and extra field, with its name, text and finite numeric value."""
    layouts = materialize(
        detect_file_layouts(lines).filter(col("field_count") > len(SAMPLE_COLUMNS))
    )
    headers = (
        join_materialized(lines, layouts, ["recording_id"], "inner")
        .filter(col("line_no") == col("header_no"))
        .select("recording_id", posexplode(split("line", col("separator"))))
        .toDF("recording_id", "column_no", "column_name")
    )
    cells = (
        parse_samples(lines, layouts)
        .select("recording_id", "line_no", "time_s", "extras")
        .distinct()
        .select(
            "recording_id",
            "line_no",
            "time_s",
            posexplode("extras").alias("place", "cell"),
        )
        .withColumn("column_no", col("place") + len(SAMPLE_COLUMNS))
    )
    return lookup_join(cells, headers.distinct(), ["recording_id", "column_no"]).select(
        *("recording_id", "line_no", "column_no", "time_s"),
        trim("column_name").alias("column_name"),
        trim("cell").alias("text_value"),
        finite_or_null(parse_number(col("cell"))).alias("number_value"),
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Return each file's column names with counts of data lines, non-null and numeric cells."""
    join_keys = ["recording_id", "column_no"]
    lines_with_layout = lookup_join(lines, detect_file_layouts(lines), ["recording_id"])
    is_header = col("line_no") == col("header_no")
    line_without_bom = regexp_replace("line", rf"\A{BYTE_ORDER_MARK}", "")
    header_fields = split(line_without_bom, col("separator"))
    headers = (
        lines_with_layout.filter(is_header)
        .distinct()
        .select(
            "recording_id", posexplode(header_fields).alias("column_no", "column_name")
        )
        .withColumn("column_name", trim("column_name"))
    )
    cell = get("fields", "column_no")
    counts = (
        lines_with_layout.filter(~is_header & (col("line") != ""))
        .distinct()
        .withColumn("fields", split("line", col("separator")))
        .withColumn("column_no", explode(sequence(lit(0), col("field_count") - 1)))
        .groupBy(join_keys)
        .agg(
            count("*").alias("data_lines"),
            count_if(_is_filled(cell)).alias("filled_cells"),
            count_if(is_finite(parse_number(cell))).alias("numeric_cells"),
        )
    )
    return headers.join(counts, join_keys, "left").fillna(
        0, other_columns(counts, *join_keys)
    )


def _file_name() -> Column:
    return substring_index("file", "/", -1)


def _fields(lines: DataFrame, separator: Column) -> Column:
    return split("line", separator) if "line" in lines.columns else col("fields")


def _separator(has_semicolon: Column) -> Column:
    return when(has_semicolon, ";").otherwise(",")


def _is_filled(cell: Column) -> Column:
    return ~trim(cell).isin(*NULL_VALUES)
