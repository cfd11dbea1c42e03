"""Queries over the `item_lists` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators import combinatorics
from tallyforge.plans.lists.expansion import (
    filter_expandable_lists,
    compute_expansion_sizes,
)
from tallyforge.sources.tables import read_table, repartition_small_scan
from tallyforge.workspace import create_scratch_folder


def sequences_enumerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate distinct sequences drawn with replacement from each list within the size limit."""
    return combinatorics.explode_sequences(
        _read_expandable_lists(spark, data_dir), "elements"
    )


def list_permutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate permutations of each list within the size limit, from original to reverse order."""
    return combinatorics.explode_permutations(
        _read_expandable_lists(spark, data_dir), "elements"
    )


def list_multisets(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Enumerate each list's `k`-element combinations with replacement. No size limit applies."""
    return combinatorics.explode_multisets(
        read_table(spark, data_dir, "item_lists"), "elements", k
    )


def list_expansion_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each list's expanded row counts so that a run can be sized in advance."""
    return compute_expansion_sizes(read_table(spark, data_dir, "item_lists"))


def _read_expandable_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = read_table(spark, data_dir, "item_lists")
    expandable_lists = filter_expandable_lists(
        lists, f"{create_scratch_folder(spark, 'lists')}/refused"
    )
    return repartition_small_scan(expandable_lists, "list_id")
