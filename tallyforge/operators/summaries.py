"""Frequency tables, column profiles and mergeable moments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import add_row_index
from tallyforge.workspace import materialize

# A theta sketch of 2^14 hashes is exact up to that many values, with about 0.8% error beyond.
SKETCH_BITS = 14


def rank_counts(
    counts: DataFrame, value_col: str, count_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `share` and a 1-based `frequency_rank` to a frequency table. Smaller values win ties."""
    counts = materialize(counts)
    ranked_df = add_row_index(
        counts, [desc(count_col), value_col], keys, start=1, name="frequency_rank"
    )
    if keys:
        ranked_df = lookup_join(
            ranked_df, counts.groupBy(*keys).agg(F.sum(count_col).alias("_total")), keys
        )
    else:
        ranked_df = ranked_df.withColumn(
            "_total", counts.agg(F.sum(count_col)).scalar()
        )
    share = (col(count_col) / col("_total")).alias("share")
    return ranked_df.select(*counts.columns, share, "frequency_rank")


def value_counts(df: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the `row_count`, `share` and `frequency_rank` of every non-null value, per key."""
    non_null_df = df.filter(col(value_col).isNotNull())
    counts = non_null_df.groupBy(*keys, value_col).agg(count("*").alias("row_count"))
    return rank_counts(counts, value_col, "row_count", keys)


def count_distinct_bitmap(
    df: DataFrame, keys: Sequence[str], counter_col: str, output_col: str
) -> DataFrame:
    """Compute the exact distinct count of an integer counter per key.

    Each value sets one bit of a 64-bit bitmap before the shuffle, so a dense counter shuffles 64
    times fewer rows than with `count_distinct`.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(counter_col, 64).cast("int")
    )
    bitmaps = df.groupBy(*keys, shiftright(counter_col, 6)).agg(
        bit_or(bit_mask).alias("_word")
    )
    return bitmaps.groupBy(*keys).agg(F.sum(bit_count("_word")).alias(output_col))


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a theta sketch. Duplicates and row order do not affect the result."""
    return theta_sketch_agg(value, SKETCH_BITS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: type, non-null count, range and approximate distinct count.

    The minimum and maximum are cast to strings if the columns differ in type.
    """
    types = {data_type for _, data_type in df.dtypes}
    range_type = types.pop() if len(types) == 1 else "string"

    def build_profile(name: str, data_type: str, column: Column) -> Column:
        sketch = distinct_sketch(when(column.isNotNull(), xxhash64(column)))
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(column).alias("non_null_count"),
            F.min(column).cast(range_type).alias("min_value"),
            F.max(column).cast(range_type).alias("max_value"),
            theta_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    profiles = [
        build_profile(*dtype, col(name))
        for dtype, name in zip(df.dtypes, renamed_df.columns)
    ]
    return renamed_df.agg(array(profiles).alias("profiles")).select(inline("profiles"))


def partial_moments(value_cols: Sequence[str]) -> list[Column]:
    """Return partial aggregates that `merge_moments` can combine.

    These are `samples` and, per value column, `_mean`, `_min`, `_max` and `_scatter`, the sum of
    squared deviations from the mean.
    """
    aggs = [count("*").alias("samples")]
    for value_col in value_cols:
        aggs += [
            avg(value_col).alias(f"{value_col}_mean"),
            F.min(value_col).alias(f"{value_col}_min"),
            F.max(value_col).alias(f"{value_col}_max"),
            (var_pop(value_col) * count("*")).alias(f"{value_col}_scatter"),
        ]
    return aggs


def merge_moments(
    partials: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge `partial_moments` rows per key, adding `extra_aggs`. Expects few rows per key.

    Squared deviations are computed around the merged mean rather than from raw sums of squares,
    which would lose precision when the variance is small relative to the mean.
    """
    mean_cols = [f"{value_col}_mean" for value_col in value_cols]
    aggs = [
        F.sum("samples").alias("samples"),
        collect_list(struct("samples", *mean_cols)).alias("_parts"),
    ]
    for value_col, mean_col in zip(value_cols, mean_cols):
        aggs += [
            (F.sum(col("samples") * col(mean_col)) / F.sum("samples")).alias(mean_col),
            F.min(f"{value_col}_min").alias(f"{value_col}_min"),
            F.max(f"{value_col}_max").alias(f"{value_col}_max"),
            F.sum(f"{value_col}_scatter").alias(f"{value_col}_scatter"),
        ]

    def merge_scatter(value_col: str) -> Column:
        def add_mean_correction(acc: Column, partial: Column) -> Column:
            delta = partial[f"{value_col}_mean"] - col(f"{value_col}_mean")
            return acc + partial["samples"] * delta * delta

        return aggregate("_parts", f"{value_col}_scatter", add_mean_correction)

    scatter_cols = {
        f"{value_col}_scatter": merge_scatter(value_col) for value_col in value_cols
    }
    return (
        partials.groupBy(*keys)
        .agg(*aggs, *extra_aggs)
        .withColumns(scatter_cols)
        .drop("_parts")
    )


def sample_variance(value_col: str) -> Column:
    """Compute the sample variance (divisor n - 1) from moments; null for a single sample."""
    return try_divide(col(f"{value_col}_scatter"), col("samples") - 1)
