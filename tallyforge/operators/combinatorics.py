"""Explode an array column into combinations, permutations and sequences.

Results are numbered arithmetically, so the output is never deduplicated, sorted or shuffled, and
the work for one long array is spread across many tasks. Expansion operates on indices; values are
looked up last. All other columns are repeated on every output row.

A *shape* encodes the multiplicity of each item in a selection as sorted digits: "0112" is one item,
two of a second and one of a third. Selections with the same shape share the same permutations.
"""

import itertools
import math
import string
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    concat,
    explode,
    get,
    instr,
    left,
    lit,
    overlay,
    raise_error,
    row_number,
    sequence,
    split,
    transform,
    try_add,
    try_multiply,
    when,
)

from tallyforge.functions.numeric import integer_divide
from tallyforge.operators.columns import other_columns
from tallyforge.session import get_task_count

# Eight distinct items already produce 19,173,961 sequences.
MAX_ITEMS = 8


def explode_multisets(df: DataFrame, items: str, k: int) -> DataFrame:
    """Explode into all `k`-combinations with replacement, as `combination_no` and `combination`.

    Results are numbered from 1 in lexicographic index order. Equal values are not deduplicated.
    """
    if k < 0:
        raise ValueError("A combination cannot have a negative size.")
    size = F.size(items)
    expanded = df.filter(size >= min(k, 1))
    index_cols = [f"_pick{i}" for i in range(k)]
    rank = _multiset_count(size, k)
    for i, index_col in enumerate(index_cols):
        min_index = col(index_cols[i - 1]) if i else lit(0)
        expanded = expanded.withColumn(
            index_col, explode(sequence(min_index, size - 1))
        )
        # Starting from the last rank, subtract the combinations with a greater index in this slot.
        rank -= _multiset_count(size - 1 - col(index_col), k - i)
        if i == max(k - 3, 0):
            expanded = _repartition_for_explode(expanded)
    combination = array([get(items, index_col) for index_col in index_cols]).cast(
        df.schema[items].dataType
    )
    return expanded.select(
        *other_columns(df, items),
        rank.alias("combination_no"),
        combination.alias("combination"),
    )


def explode_permutations(df: DataFrame, items: str) -> DataFrame:
    """Explode into all permutations, as `permutation_no` and `permutation`.

    Results are numbered from 1 in lexicographic index order. Equal values are not deduplicated.
    An array of more than `MAX_ITEMS` items fails the job.
    """
    all_distinct_shape = left(lit(string.digits), F.size(items))
    arrays = _enforce_max_items(df, items).withColumns(
        {"_shape": all_distinct_shape, "_before": lit(0)}
    )
    return _explode_permutations(arrays, arrays, items, "permutation")


def explode_sequences(df: DataFrame, items: str) -> DataFrame:
    """Explode into all distinct value sequences up to the array's length, as `seq_no` and `seq`.

    Values are indexed by first occurrence. Results are numbered from 1, ordered by length, then
    sorted indices, then indices. An array of more than `MAX_ITEMS` items fails the job.
    """
    join_keys = ["_symbols", "_length"]
    arrays = _enforce_max_items(df, items).select(
        *other_columns(df, items),
        array_distinct(items).alias(items),
        F.size(array_distinct(items)).alias("_symbols"),
        explode(sequence(lit(0), F.size(items))).alias("_length"),
    )
    combinations = broadcast(
        df.sparkSession.createDataFrame(_build_position_combinations())
    )
    values = transform("_positions", lambda position: get(items, position.cast("int")))
    selections = (
        arrays.join(combinations, join_keys)
        .withColumn(items, values)
        .drop(*join_keys, "_positions")
    )
    shapes = arrays.select(join_keys).distinct().join(combinations, join_keys)
    return _explode_permutations(selections, shapes, items, "seq")


def sequence_count(items: str) -> Column:
    """Return the `explode_sequences` row count for an array of any length; null past 38 digits."""
    symbol_count = F.size(array_distinct(items))
    return aggregate(
        items,
        _decimal_one(),
        lambda acc, _: try_add(try_multiply(acc, symbol_count), _decimal_one()),
    )


def permutation_count(items: str) -> Column:
    """Return the factorial of the array's length; null past 38 digits."""
    return aggregate(transform(items, lambda _, i: i + 1), _decimal_one(), try_multiply)


def _decimal_one() -> Column:
    return lit(1).cast("decimal(38,0)")


def _enforce_max_items(df: DataFrame, items: str) -> DataFrame:
    """Drop rows with a null array. An array longer than `MAX_ITEMS` raises when evaluated."""
    size_error = raise_error(f"Cannot expand an array of more than {MAX_ITEMS} items.")
    checked = when(F.size(items) > MAX_ITEMS, size_error).otherwise(col(items))
    return df.filter(col(items).isNotNull()).withColumn(items, checked)


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition before a fan-out. An explicit count stops AQE from coalescing the partitions."""
    return df.repartition(get_task_count(df.sparkSession))


def _multiset_count(n: Column, k: int) -> Column:
    """Return the binomial coefficient C(n + k - 1, k)."""
    count = lit(1).cast("long")
    for i in range(k):
        count = integer_divide(count * (n + i), i + 1)
    return count


@cache
def _build_position_combinations() -> pa.Table:
    """Build all 24,310 combinations with replacement of `_length` out of `_symbols` positions.

    `_before` is the rank offset: the permutation count of earlier combinations of equal `_symbols`.
    """
    rows = []
    for symbol_count in range(MAX_ITEMS + 1):
        offset = 0
        for length in range(MAX_ITEMS + 1):
            for combination in itertools.combinations_with_replacement(
                range(symbol_count), length
            ):
                positions = sorted(set(combination))
                multiplicities = [combination.count(position) for position in positions]
                shape = "".join(
                    digit * count for digit, count in zip(string.digits, multiplicities)
                )
                rows.append((symbol_count, length, positions, shape, offset))
                offset += math.factorial(length) // math.prod(
                    map(math.factorial, multiplicities)
                )
    return pa.table(
        list(zip(*rows)), ["_symbols", "_length", "_positions", "_shape", "_before"]
    )


def _build_permutations(shapes: DataFrame) -> DataFrame:
    """Build and rank the distinct permutations of each `_shape` (598,445 across all shapes)."""
    remaining, digit = col("_rest"), col("_digit")
    prefixes = (
        shapes.select("_shape")
        .distinct()
        .repartition(get_task_count(shapes.sparkSession), "_shape")
        .withColumns({"_ordering": lit(""), "_rest": col("_shape")})
    )
    # An empty `_rest` splits into one empty string, so explode keeps completed permutations.
    next_digit = explode(array_distinct(split(remaining, "")))
    for _ in range(MAX_ITEMS):
        prefixes = prefixes.withColumn("_digit", next_digit).select(
            "_shape",
            concat("_ordering", digit).alias("_ordering"),
            overlay(remaining, lit(""), instr(remaining, digit), 1).alias("_rest"),
        )
    rank = row_number().over(Window.partitionBy("_shape").orderBy("_ordering"))
    indices = array_remove(split("_ordering", ""), "").cast("array<tinyint>")
    return prefixes.select("_shape", rank.alias("_rank"), indices.alias("_picks"))


def _explode_permutations(
    selections: DataFrame, shapes: DataFrame, items: str, name: str
) -> DataFrame:
    """Explode `items` into every permutation of its `_shape`, with ranks offset by `_before`."""
    values = [get(items, get("_picks", i)) for i in range(MAX_ITEMS)]
    joined = _repartition_for_explode(selections).join(
        broadcast(_build_permutations(shapes)), "_shape"
    )
    return joined.select(
        *other_columns(selections, items, "_shape", "_before"),
        (col("_before").cast("long") + col("_rank")).alias(f"{name}_no"),
        F.slice(array(values), 1, F.size("_picks")).alias(name),
    )
