"""Helpers for selecting, renaming and cleaning columns. None of them triggers a shuffle."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct

from tallyforge.functions.numeric import is_finite, parse_number


def other_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of `df` in order, omitting `excluded`."""
    return [name for name in df.columns if name not in excluded]


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns to `names` by position, leaving the rest unchanged."""
    if len(df.columns) < len(names):
        raise ValueError(f"Expected at least {len(names)} columns, found {df.columns}.")
    return df.toDF(*names, *df.columns[len(names) :])


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence. Values are not compared."""
    names = df.columns
    indexed = df.toDF(*(f"c{position}" for position in range(len(names))))
    unique_names = list(dict.fromkeys(names))
    return indexed.select([f"c{names.index(name)}" for name in unique_names]).toDF(
        *unique_names
    )


def suffix_overlapping_columns(
    left: Sequence[str], right: Sequence[str], suffixes: tuple[str, str]
) -> tuple[list[Column], list[Column]]:
    """Return the left and right columns, suffixing any names that appear on both sides."""
    overlap = set(left) & set(right)

    def apply_suffix(names: Sequence[str], suffix: str) -> list[Column]:
        return [
            col(name).alias(name + suffix if name in overlap else name)
            for name in names
        ]

    return apply_suffix(left, suffixes[0]), apply_suffix(right, suffixes[1])


def select_features(
    df: DataFrame, features: Sequence[str], label: str, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the `features` that exist in `df` and are not in `drop`, followed by the label."""
    if label not in df.columns:
        raise ValueError(f"The label column {label!r} is missing.")
    present = [
        name for name in features if name in df.columns and name not in (label, *drop)
    ]
    if not present:
        raise ValueError(f"None of the features {list(features)} is available.")
    return df.select(*present, label)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `columns` as doubles, skipping missing columns. Non-numeric values become null."""
    present = [name for name in columns if name in df.columns]
    if not present:
        return df
    numbers = struct(
        [parse_number(col(name).cast("string")).alias(name) for name in present]
    )
    parsed = compute_once(df, "_numbers", numbers)
    return parsed.withColumns({name: col("_numbers")[name] for name in present}).drop(
        "_numbers"
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return df.dropna("any")


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike `dropna`, this supports predicate pushdown."""
    return df.filter(reduce(operator.and_, (col(name).isNotNull() for name in columns)))


def keep_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows in which all of `columns` are finite numbers."""
    return df.filter(reduce(operator.and_, map(is_finite, columns)))


def drop_empty_text(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is null or empty."""
    return df.filter(col(column) != "")


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row even if it is filtered on later.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    It cannot push a filter below the generator that produces the filtered column.
    """
    return df.withColumn(name, explode(array(expr)))
