"""Splittable CSV reader that supports multiline quoted fields.

Spark reads each multiline CSV file in a single task, since a line alone does not show whether it
starts inside quotes. However, each line either preserves the quote state, toggles it or resets it
to a constant, and so does any sequence of lines. This reader computes the state transition of each
block of lines in parallel, then composes those few transitions to get each block's initial state.

A quote is special only at the start of a field, and is escaped by doubling inside a quoted field.
Lines end in LF or CRLF. A byte-order mark at the start of a file is skipped.
"""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    endswith,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyforge.operators.columns import compute_once
from tallyforge.operators.joins import lookup_join
from tallyforge.session import get_task_count
from tallyforge.sources.csv_files import read_numbered_lines
from tallyforge.workspace import materialize

BLOCK_BITS = 14
# Spark sizes tasks by compressed bytes, but sorted lines take many times as much memory.
BYTES_PER_TASK = 2**26
ROW_BYTES = 64
# A record spanning this many lines is assumed to contain an unclosed quote.
RUNAWAY_LINES = 100_000
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def read_records(
    spark: SparkSession, directory: str, separators: str = ","
) -> DataFrame:
    """Read a directory's CSV records as `file`, starting `line_no`, `text` and unquoted `fields`.

    `is_header` marks each file's first record. A file's separator is the first of `separators`
    found outside quotes in its header, defaulting to the last. Blank lines are skipped. Lines
    affected by an unclosed quote have null `fields`.
    """
    raw_lines = read_numbered_lines(spark, directory, line_end="\n")
    # Paths are often longer than lines, so replace them with a hash to reduce shuffle size.
    file_paths = raw_lines.filter(col("line_no") == 1).select(xxhash64("file"), "file")
    lines = raw_lines.withColumn("file", xxhash64("file"))
    if lines.filter(_ends_in_quotes(col("line"), separators)).isEmpty():
        records = lines.withColumn("is_whole", lit(True))
    else:
        total_bytes = lines.agg(
            F.sum(octet_length("line").cast("long") + ROW_BYTES)
        ).first()[0]
        num_partitions = max(
            get_task_count(spark), math.ceil(total_bytes / BYTES_PER_TASK)
        )
        records = materialize(
            _merge_multiline_records(
                _with_record_ends(lines, separators, num_partitions), num_partitions
            )
        )
    text = when(endswith("line", lit("\r")), left("line", length("line") - 1))
    records = records.withColumn("text", text.otherwise(col("line"))).filter(
        col("text") != ""
    )

    header = col("header")
    separator = lit(separators[-1])
    text_outside_quotes = regexp_replace(
        header, f'(?<![^{re.escape(separators)}])"{QUOTED_TEXT_PATTERN}"', ""
    )
    for candidate in reversed(separators[:-1]):
        separator = when(text_outside_quotes.contains(candidate), candidate).otherwise(
            separator
        )
    headers = records.groupBy("file").agg(
        F.min("line_no").alias("header_no"), min_by("text", "line_no").alias("header")
    )
    file_metadata = headers.select("file", "header_no", separator.alias("separator"))
    file_metadata = file_metadata.join(file_paths.toDF("file", "path"), "file")

    fields = when(~col("is_whole"), None)
    for candidate in separators:
        candidate_fields = split_record(col("text"), candidate)
        fields = fields.when(col("separator") == candidate, candidate_fields)
    is_header = (col("line_no") == col("header_no")).alias("is_header")
    parsed_df = compute_once(
        lookup_join(records, file_metadata, ["file"]), "fields", fields
    )
    return parsed_df.select(
        col("path").alias("file"), "line_no", is_header, "text", "fields"
    )


def split_record(text: Column, separator: str) -> Column:
    """Split a complete CSV record into an array of unquoted fields."""
    escaped_sep = re.escape(separator)
    field_pattern = lit(
        f'((?:"{QUOTED_TEXT_PATTERN}")?+[^{escaped_sep}]*+){escaped_sep}'
    )

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, rf'(?s)"({QUOTED_TEXT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    unquoted_fields = transform(
        regexp_extract_all(concat(text, lit(separator)), field_pattern), unquote
    )
    return when(text.contains('"'), unquoted_fields).otherwise(split(text, escaped_sep))


def _ends_in_quotes(line: Column, separators: str) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts a record."""
    escaped_seps = re.escape(separators)
    closed_field_pattern = (
        f'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^{escaped_seps}]*+[{escaped_seps}]'
    )
    return line.contains('"') & line.rlike(
        rf'\A(?:{closed_field_pattern})*+"{QUOTED_TEXT_PATTERN}\z'
    )


def _with_record_ends(
    lines: DataFrame, separators: str, num_partitions: int
) -> DataFrame:
    """Add `last_no`, the line number where each line's record ends, or null if unterminated."""
    block_keys = ["file", "block"]
    line_no = col("line_no")
    block_window = Window.partitionBy(block_keys)
    file_window = Window.partitionBy("file")
    transition_cols = {
        "block": shiftright(line_no, BLOCK_BITS),
        "from_outside": _ends_in_quotes(col("line"), separators),
        "from_inside": _ends_in_quotes(concat(lit('"'), "line"), separators),
    }
    partitioned_df = lines.withColumns(transition_cols).repartition(
        num_partitions, *block_keys
    )
    lines = _compose_quote_transitions(partitioned_df, block_window.orderBy(line_no))

    start_states = ("outside", "inside")
    block_summaries = lines.groupBy(block_keys).agg(
        *(
            max_by(f"from_{state}", line_no).alias(f"from_{state}")
            for state in start_states
        ),
        *(
            F.min(when(~col(f"from_{state}"), line_no)).alias(f"end_{state}")
            for state in start_states
        ),
    )

    def select_by_start_state(prefix: str) -> Column:
        outside, inside = (col(f"{prefix}_{state}") for state in start_states)
        return when(col("is_inside"), inside).otherwise(outside)

    later_blocks_window = file_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_states = (
        _compose_quote_transitions(block_summaries, file_window.orderBy("block"))
        .withColumn(
            "is_inside",
            lag("from_outside", 1, False).over(file_window.orderBy("block")),
        )
        .select(
            *block_keys,
            "is_inside",
            F.min(select_by_start_state("end"))
            .over(later_blocks_window)
            .alias("later_end"),
        )
    )
    end_in_block = F.min(when(~select_by_start_state("from"), line_no)).over(
        block_window.orderBy(line_no.desc())
    )
    joined_df = lines.join(block_states.hint("shuffle_hash"), block_keys)
    return joined_df.select(
        "file", line_no, "line", coalesce(end_in_block, "later_end").alias("last_no")
    )


def _compose_quote_transitions(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the per-step transitions `from_outside` and `from_inside` into cumulative ones."""
    outside, inside, flipped = map(col, ("from_outside", "from_inside", "flipped"))
    reset_state = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(window)
    return (
        steps.withColumn("flipped", count_if(outside & ~inside).over(window) % 2 == 1)
        .withColumn("fixed", reset_state)
        .withColumn("from_outside", coalesce("fixed", lit(False)) != flipped)
        .withColumn("from_inside", coalesce("fixed", lit(True)) != flipped)
    )


def _merge_multiline_records(lines: DataFrame, num_partitions: int) -> DataFrame:
    last_no = when(col("last_no") - col("line_no") < RUNAWAY_LINES, col("last_no"))
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    record_keys = ["file", "record"]
    partitioned_df = lines.withColumn(
        "record", coalesce(last_no, "line_no")
    ).repartition(num_partitions, *record_keys)
    return partitioned_df.groupBy(record_keys).agg(
        F.min("line_no").alias("line_no"),
        array_join(sorted_lines["line"], "\n").alias("line"),
        count(last_no).between(1, RUNAWAY_LINES - 1).alias("is_whole"),
    )
