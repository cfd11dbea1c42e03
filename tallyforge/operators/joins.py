"""Many-to-one joins that respect the broadcast size limit and handle key skew."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import MapType, NumericType, StructType

from tallyforge.operators.columns import other_columns, suffix_overlapping_columns
from tallyforge.session import get_task_count
from tallyforge.workspace import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.tallyforge.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 10_000
PROBE_ROWS_PER_TASK = 20_000


class GroupFeature(NamedTuple):
    """An aggregate grouped by `key`, with output column `name`."""

    name: str
    key: str
    aggregate: Column


def group_mean(key: str, value: str, name: str) -> GroupFeature:
    """Define a feature for the mean of `value` per `key`."""
    return GroupFeature(name, key, avg(value))


def group_max(key: str, value: str, name: str) -> GroupFeature:
    """Define a feature for the maximum of `value` per `key`."""
    return GroupFeature(name, key, F.max(value))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of `df` in bytes."""
    row_bytes = lit(8 * (len(df.columns) + 2))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return zeroifnull(F.sum(row_bytes))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check whether its uncompressed size is within the broadcast limit."""
    return df.agg(total_bytes(df)).first()[0] <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its measured size is within the broadcast limit."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize `lookup`, measuring its size in the same pass, then call `join_materialized`."""
    materialized, (size_bytes,) = materialize_with_metrics(lookup, total_bytes(lookup))
    return join_materialized(df, materialized, on, how, size_bytes)


def join_materialized(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    size_bytes: int | None = None,
) -> DataFrame:
    """Join `df` to a materialized lookup with few rows per key: broadcast if it fits, else salted.

    The lookup is measured unless `size_bytes`, as computed by `total_bytes`, is provided.
    """
    if (
        fits_broadcast(lookup)
        if size_bytes is None
        else size_bytes <= get_broadcast_limit(df.sparkSession)
    ):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a left, inner, semi or anti join, salting the hot keys of `df` across tasks.

    Only the lookup rows for hot keys are replicated. Every other key holds at most
    1/`MAX_SALTED_KEYS` of the rows, or at most `rows_per_salt` rows, and is joined as usual.
    """
    hot_keys = materialize(
        df.groupBy(xxhash64(*on).alias("_hot_key"))
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    salt_count = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            broadcast(hot_keys), xxhash64(*on) == col("_hot_key"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hot_key", "_salts")

    hashable_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, MapType)
    ]
    salted_df = add_salt(df, pmod(xxhash64(*hashable_cols), salt_count))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def cogroup_with_reference(
    df: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Split each key's rows into bounded buckets and apply `func` with the key's `reference`."""
    required_buckets = ceil(count("*") / PROBE_ROWS_PER_TASK).alias("_parts")
    hot_keys = materialize(
        df.groupBy(*keys).agg(required_buckets).filter(col("_parts") > 1)
    )
    bucket_count = coalesce("_parts", lit(1))
    group_keys = [*keys, "_part"]

    def group_by_bucket(side: DataFrame, bucket: Column) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        bucketed = join_materialized(side, hot_keys, keys).select(*side.columns, bucket)
        bucketed = bucketed.toDF(*side.columns, "_part")
        return bucketed.repartition(
            get_task_count(side.sparkSession), *group_keys
        ).groupBy(group_keys)

    def process_group(probe_rows: pa.Table, reference_rows: pa.Table) -> pa.Table:
        return (
            func(probe_rows.drop_columns("_part"), reference_rows)
            if len(probe_rows)
            else pa.table({})
        )

    probe_groups = group_by_bucket(df, pmod(xxhash64(*df.columns), bucket_count))
    reference_groups = group_by_bucket(
        reference, explode(sequence(lit(0), bucket_count - 1))
    )
    return probe_groups.cogroup(reference_groups).applyInArrow(
        process_group, schema.toNullable()
    )


def restrict_to_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys` on all columns of `keys`.

    Each key column's min/max range is also applied as a filter, which enables data skipping when
    scanning sorted Parquet files.
    """
    unique_keys = materialize(keys.distinct())
    min_max_exprs = [
        array(F.min(name), F.max(name)).cast("array<string>")
        for name in unique_keys.columns
    ]
    for field, bounds in zip(
        unique_keys.schema, unique_keys.agg(*min_max_exprs).first()
    ):
        low, high = (lit(bound).cast(field.dataType) for bound in bounds)
        df = df.filter(col(field.name).between(low, high))
    return join_materialized(df, unique_keys, unique_keys.columns, "left_semi").select(
        df.columns
    )


def attach_group_features(
    df: DataFrame, features: Sequence[GroupFeature], source: DataFrame | None = None
) -> DataFrame:
    """Join group aggregates onto every row of `df`. Null or unmatched keys get null features.

    The aggregates are computed over `source`, which defaults to `df`.
    """
    source = df if source is None else source
    result = df
    for feature in features:
        aggregated = source.groupBy(feature.key).agg(
            feature.aggregate.alias(feature.name)
        )
        result = lookup_join(result, aggregated, [feature.key])
    return result.select(*df.columns, *(feature.name for feature in features))


def join_with_suffixes(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str]
) -> DataFrame:
    """Left-join two tables on their unique key, suffixing overlapping column names."""
    left_cols, right_cols = suffix_overlapping_columns(
        other_columns(left, *on), other_columns(right, *on), suffixes
    )
    return left.select(*on, *left_cols).join(
        right.select(*on, *right_cols), list(on), "left"
    )
