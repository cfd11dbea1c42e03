"""Queries over the `bulk_csv_lines`, `int_records` and `lookup_requests` tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyforge.operators.summaries import profile_columns, value_counts
from tallyforge.plans.integers import loading, lookups
from tallyforge.reporting import quarantine
from tallyforge.sources import integer_csv
from tallyforge.sources.csv_files import read_csv
from tallyforge.sources.lookup_table import LookupTable
from tallyforge.sources.tables import read_table
from tallyforge.workspace import create_scratch_folder

GENERATED_BYTES_PER_RECORD = 20

# Cover common, rare and absent values in both indexed and unindexed columns.
PROBES = (
    ("column_0", 42),
    ("column_0", 5_000_000),
    ("column_1", 101),
    ("column_2", 42),
    ("column_2", 5_000_000),
)


def csv_generate_to_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write random CSV files scaled to `int_records`, then read them back for column statistics."""
    target_bytes = (
        GENERATED_BYTES_PER_RECORD * read_table(spark, data_dir, "int_records").count()
    )
    output_dir = f"{create_scratch_folder(spark, 'generated')}/csv"
    total_bytes = integer_csv.write_csv_to_size(spark, output_dir, target_bytes)
    return lookups.compute_column_stats(
        read_csv(spark, output_dir, integer_csv.integer_schema())
    ).withColumns(
        {
            "target_bytes": lit(target_bytes).cast("long"),
            "total_bytes": lit(total_bytes).cast("long"),
        }
    )


def csv_load_indexed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage `bulk_csv_lines` as files, append them to a copy of `int_records` and return it."""
    scratch_dir = create_scratch_folder(spark, "load")
    source_path = f"{scratch_dir}/landed"
    target_path = f"{scratch_dir}/table"
    LookupTable(spark, target_path).append(read_table(spark, data_dir, "int_records"))
    integer_csv.land_lines(read_table(spark, data_dir, "bulk_csv_lines"), source_path)
    return loading.load_csv_to_table(spark, source_path, target_path).read()


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines and return the stored rows with their rejection reasons."""
    rejected_df = loading.get_rejected_lines(
        read_table(spark, data_dir, "bulk_csv_lines")
    )
    return quarantine(
        rejected_df,
        f"{create_scratch_folder(spark, 'validation')}/rejected",
        "Rejected lines",
    )


def csv_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after one commit, resume it and return control totals per file."""
    lines = read_table(spark, data_dir, "bulk_csv_lines")
    target_path = create_scratch_folder(spark, "resumed")
    loading.load_in_chunks(lines, target_path, chunks=3, max_commits=1)
    return loading.compute_control_totals(
        lines, loading.load_in_chunks(lines, target_path, chunks=3).read()
    )


def point_lookups(
    spark: SparkSession, data_dir: str, probes: Sequence[tuple[str, int]] = PROBES
) -> DataFrame:
    """Store `int_records` as an indexed lookup table and return the rows matching each probe."""
    table = LookupTable(spark, create_scratch_folder(spark, "lookups"))
    table.append(read_table(spark, data_dir, "int_records"))
    table.prepare(loading.LOOKUP_COLUMNS)
    return _run_lookups(table, probes)


def point_lookups_bloom(
    spark: SparkSession, data_dir: str, probes: Sequence[tuple[str, int]] = PROBES
) -> DataFrame:
    """Run point lookups on one copy of `int_records` with Bloom filters on the probed columns."""
    table = LookupTable(spark, create_scratch_folder(spark, "lookups"))
    table.append(
        read_table(spark, data_dir, "int_records"), bloom_filters=list(dict(probes))
    )
    return _run_lookups(table, probes)


def lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup request with its match count and a hit, miss or unknown-column status."""
    return lookups.count_lookup_matches(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "int_records"),
    )


def int_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies per column to show lookup selectivity."""
    cells = lookups.cells(read_table(spark, data_dir, "int_records"))
    return value_counts(cells, "cell_value", ["column_name"])


def int_table_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, non-null count, range and approximate cardinality in one scan."""
    return profile_columns(read_table(spark, data_dir, "int_records"))


def _run_lookups(table: LookupTable, probes: Sequence[tuple[str, int]]) -> DataFrame:
    results = [
        table.lookup(column, value).select(
            lit(column).alias("target_column"),
            lit(value).cast("long").alias("lookup_value"),
            "*",
        )
        for column, value in probes
    ]
    return reduce(DataFrame.union, results)
