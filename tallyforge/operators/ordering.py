"""Row indexing, top-N selection and deduplication, without sorting any key in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyforge.operators.columns import other_columns
from tallyforge.operators.joins import lookup_join
from tallyforge.session import get_task_count
from tallyforge.workspace import materialize

Order = Sequence[Column | str]

SAMPLES_PER_RANGE = 100
SCAN_BLOCK_BITS = 14
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def sum_before(value: Column | str, keys: Order, order: Order) -> Column:
    """Sum `value` over the preceding rows of the same key. Use for small or aggregated groups."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def running_sums(
    df: DataFrame, keys: Sequence[str], position: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum per key for each of `values`, ordered by the integer `position`.

    Blocks of consecutive positions are summed independently and offset by the totals of preceding
    blocks, so a large key is spread across tasks. `df` is read twice.
    """
    block_keys = [*keys, "_scan_block"]
    rows = df.withColumns(
        {block_keys[-1]: shiftright(position, SCAN_BLOCK_BITS), **values}
    )
    block_totals = rows.groupBy(block_keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    prefix_sums = struct(
        [sum_before(name, keys, block_keys[-1:]).alias(name) for name in values]
    )
    offsets = block_totals.select(*block_keys, prefix_sums.alias("_carried")).hint(
        "shuffle_hash"
    )
    window = (
        Window.partitionBy(block_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {name: col("_carried")[name] + F.sum(name).over(window) for name in values}
    return (
        rows.join(offsets, block_keys)
        .withColumns(sums)
        .drop(block_keys[-1], "_carried")
    )


def add_row_index(
    df: DataFrame,
    order: Order,
    keys: Sequence[str] = (),
    start: int = 0,
    name: str = "row_index",
) -> DataFrame:
    """Add a consecutive row index per key, or over the whole table. `order` must be unique.

    Range partitioning balances the rows regardless of key skew. Each partition is indexed
    independently and offset by the row counts of preceding partitions. The sorted rows are
    materialized because the partition bounds are sampled and would differ if recomputed.
    """
    # A struct makes the join null-safe, and its constant field is the join key if `keys` is empty.
    position_cols = {
        "_key": struct(lit(0).alias("_table"), *keys),
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    join_keys = ["_key", "_slice"]
    partition_stats = indexed_df.groupBy(join_keys).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    offset = sum_before("_rows", ["_key"], ["_slice"]) + start - col("_first")
    return lookup_join(
        indexed_df,
        partition_stats.select(*join_keys, offset.alias("_offset")),
        join_keys,
    ).select(*df.columns, (col("_place") + col("_offset")).alias(name))


def head_rows(df: DataFrame, order: Order, n: int = 5) -> DataFrame:
    """Return the first `n` rows by `order`. Each task keeps only its local top `n`."""
    return df.orderBy(*order).limit(n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, name: str
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in the column `name`.

    Up to the window group limit threshold, Spark applies the limit before the shuffle. Above it,
    keys are first salted and limited per bucket. Either way a task emits at most `n` rows per group.
    """

    def limit_per_group(rows: DataFrame, group_keys: Order) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order)
        )
        return rows.withColumn(name, row_number).filter(col(name) <= n)

    if n > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, [*keys, pmod(xxhash64(*df.columns), get_task_count(df.sparkSession))]
        )
    return limit_per_group(df, keys)


def filter_first_period(
    df: DataFrame, keys: Sequence[str], ts: str, hours: int
) -> DataFrame:
    """Keep the rows less than `hours` after the earliest timestamp of their key."""
    start_times = df.groupBy(*keys).agg(F.min(ts).alias("_start"))
    end_time = col("_start") + make_dt_interval(hours=lit(hours))
    return (
        lookup_join(df, start_times, keys, "inner")
        .filter(col(ts) < end_time)
        .select(df.columns)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, using map-side aggregation where possible."""
    return _one_per_key(df, keys, order, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`."""
    return _one_per_key(df, keys, order, min_by)


def split_by_range(
    df: DataFrame, order: Sequence[str], num_ranges: int
) -> list[DataFrame]:
    """Split `df` into `num_ranges` consecutive, similar-sized ranges of non-null `order` columns."""
    return [
        df.filter(predicate)
        for predicate in range_filters(df, order, range_bounds(df, order, num_ranges))
    ]


def range_bounds(
    df: DataFrame, order: Sequence[str], num_ranges: int
) -> list[list[str]]:
    """Return the lower bound of every range but the first, as strings.

    An empty table has one range, and so no bounds.
    """
    sample = (
        df.select(*order)
        .orderBy(xxhash64(*order))
        .limit(num_ranges * SAMPLES_PER_RANGE)
    )
    rows = (
        sample.orderBy(*order)
        .select([col(name).cast("string") for name in order])
        .collect()
    )
    return [
        list(rows[len(rows) * i // num_ranges]) for i in range(1, num_ranges) if rows
    ]


def range_filters(
    df: DataFrame, order: Sequence[str], bounds: Sequence[Sequence[str]]
) -> list[Column]:
    """Return one filter per range, using plain comparisons to allow Parquet predicate pushdown."""

    def is_at_or_above(bound: Sequence[str]) -> Column:
        condition = lit(True)
        for name, text in reversed(list(zip(order, bound))):
            value = lit(text).cast(df.schema[name].dataType)
            condition = (col(name) > value) | ((col(name) == value) & condition)
        return condition

    bound_predicates = [lit(True), *map(is_at_or_above, bounds), lit(False)]
    return [start & ~end for start, end in zip(bound_predicates, bound_predicates[1:])]


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    selected_row = agg_func(struct(other_columns(df, *keys)), struct(*order))
    return (
        df.groupBy(*keys)
        .agg(selected_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )
