"""Load integer CSV data into stored tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tallyforge.operators.columns import other_columns
from tallyforge.operators.ordering import range_bounds, range_filters
from tallyforge.reporting import quarantine
from tallyforge.sources import integer_csv
from tallyforge.sources.lookup_table import LookupTable, require_columns
from tallyforge.sources.stored import AppendTable

LINE_KEY = ("file_id", "line_no")
LOOKUP_COLUMNS = ("column_0", "column_1")


def load_csv_to_table(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    lookup_columns: Sequence[str] = LOOKUP_COLUMNS,
    n_cols: int = integer_csv.DEFAULT_COLUMNS,
    batch_id: str | None = None,
    bloom_filters: Sequence[str] = (),
) -> LookupTable:
    """Append valid CSV rows from `source_path` to `target_path` and prepare the table for lookups.

    The table is created if it does not exist. Reloading the same files appends duplicates unless
    both loads specify the same `batch_id`. Invalid lines and repeated headers are quarantined,
    with their file and line number, in a new table under `<target_path>/rejected`. A sorted copy
    is written for each of `lookup_columns`; for rare values, listing the column in
    `bloom_filters` is much cheaper.
    """
    require_columns(
        [*lookup_columns, *bloom_filters], integer_csv.integer_schema(n_cols).names
    )
    valid_df, rejected_df = integer_csv.read_integer_files(spark, source_path, n_cols)
    quarantine(
        rejected_df,
        f"{target_path}/rejected/load={uuid.uuid4().hex}",
        "Lines not loaded",
    )
    table = LookupTable(spark, target_path)
    table.append(valid_df, batch_id, bloom_filters)
    table.prepare(lookup_columns)
    return table


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct numbered lines that fail validation, with the rejection reason."""
    return integer_csv.find_rejected_lines(lines, col("line_no") == 1).distinct()


def load_in_chunks(
    lines: DataFrame, target_path: str, chunks: int, max_commits: int | None = None
) -> AppendTable:
    """Deduplicate and load numbered lines in `chunks` commits, skipping committed chunks on rerun.

    The first run splits the lines into ranges by file and line number and persists the bounds
    with the table. Later runs reuse those bounds and ignore `chunks`. `max_commits` limits the
    commits per run, for example to fit a maintenance window.
    """
    spark = lines.sparkSession
    bounds_table = AppendTable(spark, f"{target_path}/cuts")
    table = AppendTable(spark, f"{target_path}/rows")
    if not bounds_table.commits():
        bounds = lit(range_bounds(lines, LINE_KEY, chunks)).cast("array<array<string>>")
        bounds_table.append(
            spark.range(1, numPartitions=1).select(bounds.alias("bounds"))
        )
    predicates = range_filters(lines, LINE_KEY, bounds_table.read().first()["bounds"])
    committed_ids = {commit.batch for commit in table.commits()}
    pending = [
        (chunk_id, predicate)
        for chunk_id, predicate in enumerate(predicates)
        if str(chunk_id) not in committed_ids
    ]
    for chunk_id, predicate in pending[:max_commits]:
        table.append(
            integer_csv.parse_valid_rows(lines.filter(predicate).distinct()), chunk_id
        )
    return table


def compute_control_totals(lines: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Compute the row count and sum of cell values in `loaded_df` for each file in `lines`."""
    value_columns = [
        zeroifnull(name).cast("decimal(38,0)")
        for name in other_columns(loaded_df, *LINE_KEY)
    ]
    totals = loaded_df.groupBy("file_id").agg(
        count("*").alias("rows_loaded"),
        sum(map(F.sum, value_columns)).alias("cell_sum"),
    )
    return (
        lines.select("file_id")
        .distinct()
        .join(totals, "file_id", "left")
        .withColumns({name: zeroifnull(name) for name in ("rows_loaded", "cell_sum")})
    )
