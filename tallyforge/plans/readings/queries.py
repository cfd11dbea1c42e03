"""Queries over the `meter_readings` table, and entity features over the order tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.entities import (
    Entity,
    Relationship,
    aggregate_features,
    join_ancestor_features,
)
from tallyforge.operators.ordering import add_row_index, head_rows, split_by_range
from tallyforge.plans.readings import features, models
from tallyforge.sources.tables import read_table
from tallyforge.workspace import create_scratch_folder

ARRIVAL_ORDER = ("received_at", "reading_id")


def readings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five readings in arrival order."""
    return head_rows(_read_meter_readings(spark, data_dir), ARRIVAL_ORDER)


def readings_synthetic_copy(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate test readings with synthetic consumption, preserving the real keys and key skew."""
    return features.generate_synthetic_readings(
        _read_meter_readings(spark, data_dir), seed
    )


def reading_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contiguous, zero-based index to all readings in arrival order."""
    readings = _read_meter_readings(spark, data_dir).select(*ARRIVAL_ORDER)
    return add_row_index(readings, ARRIVAL_ORDER).select("reading_id", "row_index")


def reading_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated customers and products with their total and unlinked reading counts."""
    return features.count_readings_per_entity(_read_meter_readings(spark, data_dir))


def entity_parent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the attributes of its customer and that customer's nation."""
    primary_keys = {
        "orders": "o_orderkey",
        "customer": "c_custkey",
        "nation": "n_nationkey",
    }
    entities = {
        name: Entity(read_table(spark, data_dir, name), key)
        for name, key in primary_keys.items()
    }
    relationships = [
        Relationship("orders", "o_custkey", "customer"),
        Relationship("customer", "c_nationkey", "nation"),
    ]
    return join_ancestor_features(entities, relationships, "orders")


def entity_aggregate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order prices and line item quantities for each customer."""
    primary_keys = {"customer": "c_custkey", "orders": "o_orderkey", "lineitem": None}
    entities = {
        name: Entity(read_table(spark, data_dir, name), key)
        for name, key in primary_keys.items()
    }
    relationships = [
        Relationship("orders", "o_custkey", "customer"),
        Relationship("lineitem", "l_orderkey", "orders"),
    ]
    value_columns = {"orders": ["o_totalprice"], "lineitem": ["l_quantity"]}
    return aggregate_features(entities, relationships, "customer", value_columns)


def consumption_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its customer mean, product maximum and entity features."""
    return features.build_feature_matrix(_read_meter_readings(spark, data_dir))


def consumption_features_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings in three batches and return the stored customer means and product maxima."""
    store = features.FeatureStore(spark, create_scratch_folder(spark, "features"))
    for batch_id, readings in enumerate(
        split_by_range(_read_meter_readings(spark, data_dir), ARRIVAL_ORDER, 3)
    ):
        store.merge(readings, batch_id)
    return store.read()


def customer_statistical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, the most frequent product and consumption statistics for each customer."""
    return features.compute_customer_statistics(_read_meter_readings(spark, data_dir))


def consumption_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median and upper quantiles (more robust to outliers than the max)."""
    return features.compute_product_quantiles(_read_meter_readings(spark, data_dir))


def consumption_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of four group-mean predictors as baselines for consumption models."""
    return models.compute_baseline_errors(_read_meter_readings(spark, data_dir))


def consumption_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions and their RMSE on a 20% holdout of the readings."""
    return models.evaluate_forest(_read_meter_readings(spark, data_dir))


def consumption_forest_pair_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest prediction and test RMSE for each customer-product pair."""
    return models.compute_pair_errors(_read_meter_readings(spark, data_dir))


def consumption_feature_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leakage-free test RMSE using no features, IDs, aggregate features, and both."""
    return models.compare_strategies(_read_meter_readings(spark, data_dir))


def consumption_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance as the increase in the forest's test RMSE."""
    return models.compute_permutation_importance(_read_meter_readings(spark, data_dir))


def consumption_predict_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then use it to impute missing consumption values."""
    model_path = f"{create_scratch_folder(spark, 'consumption')}/model"
    return models.impute_missing_consumption(
        _read_meter_readings(spark, data_dir), model_path
    )


def _read_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")
