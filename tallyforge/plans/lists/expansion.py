"""Size limits and output row counts for list expansion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, size

from tallyforge.operators.combinatorics import (
    MAX_ITEMS,
    permutation_count,
    sequence_count,
)
from tallyforge.reporting import quarantine


def filter_expandable_lists(lists: DataFrame, quarantine_path: str) -> DataFrame:
    """Return lists with at most `MAX_ITEMS` elements and quarantine the IDs of longer lists."""
    rejected_df = lists.filter(_exceeds_max_items()).select(
        "list_id", size("elements").alias("element_count")
    )
    quarantine(
        rejected_df, quarantine_path, f"Refused lists of more than {MAX_ITEMS} elements"
    )
    return lists.filter(~_exceeds_max_items())


def compute_expansion_sizes(lists: DataFrame) -> DataFrame:
    """Compute exact sequence and permutation counts for each non-null list without expanding it."""
    return lists.filter(col("elements").isNotNull()).select(
        "list_id",
        size("elements").alias("element_count"),
        size(array_distinct("elements")).alias("distinct_count"),
        sequence_count("elements").alias("sequence_count"),
        permutation_count("elements").alias("permutation_count"),
        _exceeds_max_items().alias("refused"),
    )


def _exceeds_max_items() -> Column:
    return size("elements") > MAX_ITEMS
