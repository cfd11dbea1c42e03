"""Feature tables for meter readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from tallyforge.functions.draws import standard_normal
from tallyforge.functions.numeric import finite_or_null, is_finite
from tallyforge.operators import entities
from tallyforge.operators.columns import (
    dedupe_columns,
    other_columns,
    suffix_overlapping_columns,
)
from tallyforge.operators.entities import Entity, Relationship
from tallyforge.operators.joins import (
    attach_group_features,
    group_max,
    group_mean,
    lookup_join,
)
from tallyforge.sources.stored import MergeTable

CONSUMPTION_COL = "energy_consumption"
CUSTOMER_MEAN_COL = "mean_energy_consumption"
PRODUCT_MAX_COL = "max_energy_consumption"

READING_RELATIONSHIPS = (
    Relationship("reading", "customer_id", "customer"),
    Relationship("reading", "product_id", "product"),
)
# Suffixes for column names that appear in both the manual and the entity features.
FEATURE_SUFFIXES = ("_manual", "_ft")

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_reading_entities(readings: DataFrame) -> dict[str, Entity]:
    """Build the reading entity and derive customer and product entities from its foreign keys."""
    parents = {
        rel.parent: Entity(
            entities.distinct_keys(readings, [rel.foreign_key]), rel.foreign_key
        )
        for rel in READING_RELATIONSHIPS
    }
    return {"reading": Entity(readings, "reading_id"), **parents}


def build_feature_matrix(readings: DataFrame) -> DataFrame:
    """Build manual and entity features for each reading; non-finite values become null.

    Manual features are added directly to the entity features to avoid a join on `reading_id`.
    """
    clean_readings = readings.select(
        "reading_id",
        "customer_id",
        "product_id",
        finite_or_null(CONSUMPTION_COL).alias(CONSUMPTION_COL),
    )
    entity_df = entities.join_ancestor_features(
        build_reading_entities(clean_readings), READING_RELATIONSHIPS, "reading"
    )
    manual_features = [
        group_mean("customer_id", CONSUMPTION_COL, CUSTOMER_MEAN_COL),
        group_max("product_id", CONSUMPTION_COL, PRODUCT_MAX_COL),
    ]
    combined_df = attach_group_features(
        entity_df, manual_features, source=clean_readings
    )
    manual_cols, entity_cols = suffix_overlapping_columns(
        [
            *other_columns(clean_readings, "reading_id"),
            CUSTOMER_MEAN_COL,
            PRODUCT_MAX_COL,
        ],
        other_columns(entity_df, "reading_id"),
        FEATURE_SUFFIXES,
    )
    return dedupe_columns(combined_df.select("reading_id", *manual_cols, *entity_cols))


def count_readings_per_entity(readings: DataFrame) -> DataFrame:
    """Count readings per customer and per product, and those missing the other foreign key.

    Raises `DataError` on a null or duplicate primary key, or an orphaned foreign key.
    """
    tables = build_reading_entities(readings)
    entities.validate_primary_keys(tables)
    entities.validate_foreign_keys(tables, READING_RELATIONSHIPS)
    has_null_key = col("customer_id").isNull() | col("product_id").isNull()
    return (
        _explode_by_entity(readings)
        .groupBy("entity", "entity_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(has_null_key).alias("unlinked_readings"),
        )
    )


def compute_customer_statistics(readings: DataFrame) -> DataFrame:
    """Compute reading and product counts, top product and finite-value statistics per customer."""
    customer_readings = readings.filter(col("customer_id").isNotNull())
    consumption = finite_or_null(CONSUMPTION_COL)
    consumption_stats = customer_readings.groupBy("customer_id").agg(
        count(consumption).alias("value_count"),
        avg(consumption).alias("mean_consumption"),
        F.min(consumption).alias("min_consumption"),
        F.max(consumption).alias("max_consumption"),
        stddev_samp(consumption).alias("std_consumption"),
    )
    product_sort_key = when(
        col("product_id").isNotNull(), struct(-col("count"), "product_id")
    )
    product_stats = (
        customer_readings.groupBy("customer_id", "product_id")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("reading_count"),
            count("product_id").alias("product_count"),
            min_by("product_id", product_sort_key).alias("top_product_id"),
        )
    )
    return product_stats.join(consumption_stats, "customer_id")


def compute_product_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of each product's finite values with a sketch built before the shuffle."""
    estimates = percentile_approx(
        CONSUMPTION_COL, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        readings.filter(col("product_id").isNotNull() & is_finite(CONSUMPTION_COL))
        .groupBy("product_id")
        .agg(
            count("*").alias("reading_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def open_totals_table(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> MergeTable:
    """Open a table of consumption count, sum and max per key, fed by `to_partial_aggregates`."""
    return MergeTable(spark, path, keys, _merge_totals)


def to_partial_aggregates(
    readings: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Convert each reading with finite consumption into a partial aggregate."""
    return readings.filter(is_finite(CONSUMPTION_COL)).select(
        *keys,
        lit(1).cast("long").alias("reading_count"),
        col(CONSUMPTION_COL).alias("total_consumption"),
        col(CONSUMPTION_COL).alias("max_consumption"),
    )


def mean_of_totals() -> Column:
    """Compute mean consumption from the aggregated sum and count."""
    return col("total_consumption") / col("reading_count")


def generate_synthetic_readings(readings: DataFrame, seed: int = 42) -> DataFrame:
    """Replace consumption with samples from a normal distribution fit per customer-product pair.

    The mean and standard deviation each fall back to the global value if a pair has too few
    finite values. Consumption is null if either id is null or the table has no finite values.
    """
    pair_key = ["customer_id", "product_id"]
    consumption = finite_or_null(CONSUMPTION_COL)
    mean = avg(consumption)
    stddev = stddev_samp(consumption)
    global_mean, global_stddev = readings.agg(mean, zeroifnull(stddev)).first()
    pair_stats = readings.groupBy(pair_key).agg(
        coalesce(mean, lit(global_mean)).alias("_mean"),
        coalesce(stddev, lit(global_stddev)).alias("_spread"),
    )
    synthetic_value = col("_mean") + col("_spread") * standard_normal(
        seed, "consumption", "reading_id"
    )
    readings_with_stats = lookup_join(readings, pair_stats, pair_key)
    return readings_with_stats.withColumn(CONSUMPTION_COL, synthetic_value).select(
        readings.columns
    )


class FeatureStore:
    """Customer means and product maxima, updated incrementally without rereading past batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._totals = open_totals_table(spark, path, ["entity", "entity_id"])

    def merge(self, readings: DataFrame, batch_id: str | int) -> None:
        """Merge readings into the stored aggregates, unless `batch_id` was already merged."""
        self._totals.merge(
            to_partial_aggregates(_explode_by_entity(readings), self._totals.keys),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one `feature_value` per entity: a customer's mean or a product's maximum."""
        is_customer = col("entity") == "customer"
        value = when(is_customer, mean_of_totals()).otherwise(col("max_consumption"))
        return self._totals.read().select(
            "entity", "entity_id", "reading_count", value.alias("feature_value")
        )


def _explode_by_entity(readings: DataFrame) -> DataFrame:
    """Explode each reading into a customer row and a product row, dropping null ids."""
    entity_structs = [
        struct(lit(rel.parent).alias("entity"), col(rel.foreign_key).alias("entity_id"))
        for rel in READING_RELATIONSHIPS
    ]
    return readings.select("*", inline(array(entity_structs))).filter(
        col("entity_id").isNotNull()
    )


def _merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("total_consumption").alias("total_consumption"),
        F.max("max_consumption").alias("max_consumption"),
    )
