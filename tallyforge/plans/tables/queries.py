"""Queries that store the `lineitem` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.ordering import split_by_range
from tallyforge.plans.tables.probes import run_probe_lookups
from tallyforge.sources.lookup_table import LookupTable
from tallyforge.sources.tables import read_table
from tallyforge.workspace import create_scratch_folder

NUM_APPENDS = 3
INDEXED_COLUMNS = ("l_orderkey", "l_partkey")


def lookup_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lookups on two indexes built after the first append and maintained across later ones."""
    table = LookupTable(spark, create_scratch_folder(spark, "indexed"))
    first_batch, *later_batches = split_by_range(
        read_table(spark, data_dir, "lineitem"), ["l_orderkey"], NUM_APPENDS
    )
    table.append(first_batch)
    table.index(INDEXED_COLUMNS)
    for batch in later_batches:
        table.append(batch)
    return run_probe_lookups(table, INDEXED_COLUMNS)
