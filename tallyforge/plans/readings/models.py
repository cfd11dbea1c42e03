"""Energy consumption prediction and model evaluation.

The random forest is trained on individual readings. Features depend only on the customer and
product, so features, predictions and errors are computed once per customer-product *pair*.
"""

import time
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tallyforge.functions.numeric import is_finite
from tallyforge.operators.columns import filter_not_null, select_features
from tallyforge.operators.forest.fitting import fit_regressor
from tallyforge.operators.forest.importance import permutation_importance
from tallyforge.operators.forest.model import ForestModel
from tallyforge.operators.forest.rule import Forest
from tallyforge.operators.joins import join_materialized, lookup_join
from tallyforge.operators.metrics import rmse
from tallyforge.operators.splits import train_test_split
from tallyforge.plans.readings.features import (
    CONSUMPTION_COL,
    CUSTOMER_MEAN_COL,
    PRODUCT_MAX_COL,
)
from tallyforge.reporting import LOG, DataError
from tallyforge.workspace import materialize, materialize_with_metrics

ID_COLUMNS = ("customer_id", "product_id")
AGGREGATE_FEATURES = (CUSTOMER_MEAN_COL, PRODUCT_MAX_COL)
FEATURES = (*ID_COLUMNS, *AGGREGATE_FEATURES)
STRATEGIES = {
    "constant": (),
    "ids": ID_COLUMNS,
    "aggregates": AGGREGATE_FEATURES,
    "both": FEATURES,
}
BASELINE_GROUPS = {
    "overall": (),
    "customer": ("customer_id",),
    "product": ("product_id",),
    "customer_product": ID_COLUMNS,
}
TEST_SIZE = 0.2


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with non-null customer and product IDs and a finite consumption value."""
    if CONSUMPTION_COL not in readings.columns:
        raise DataError(f"The readings lack the label column {CONSUMPTION_COL!r}.")
    return filter_not_null(readings, ID_COLUMNS).filter(is_finite(CONSUMPTION_COL))


def evaluate_forest(
    readings: DataFrame,
    features: Sequence[str] = FEATURES,
    test_size: float = TEST_SIZE,
    forest: Forest = Forest(),
) -> DataFrame:
    """Train on a split of the valid readings, predict the test set and add its `rmse` to every row.

    Aggregate features are computed over both splits, which causes slight target leakage.
    Use `compare_strategies` for a leakage-free error estimate.
    """
    split_df, pairs = _fit_and_predict_pairs(readings, features, test_size, forest)
    predictions = lookup_join(
        split_df, pairs.select(*ID_COLUMNS, "predicted"), ID_COLUMNS
    ).select(
        "reading_id",
        col(CONSUMPTION_COL).alias("actual"),
        "is_test",
        when(col("is_test"), col("predicted")).alias("predicted"),
    )
    test_rmse = predictions.agg(rmse("actual", "predicted")).first()[0]
    LOG.info("RMSE on the held-out readings: %s", test_rmse)
    return predictions.withColumn("rmse", lit(test_rmse).cast("double"))


def compute_pair_errors(
    readings: DataFrame, test_size: float = TEST_SIZE, forest: Forest = Forest()
) -> DataFrame:
    """Return reading counts, training statistics, the prediction and the test RMSE per pair."""
    _, pairs = _fit_and_predict_pairs(readings, FEATURES, test_size, forest)
    return pairs.select(
        *ID_COLUMNS,
        (col("train_count") + col("test_count")).alias("reading_count"),
        *("train_count", "test_count", "train_mean", "train_std", "predicted"),
        sqrt(_test_squared_error()).alias("test_rmse"),
    )


def compare_strategies(
    readings: DataFrame,
    strategies: Mapping[str, Sequence[str]] = STRATEGIES,
    test_size: float = TEST_SIZE,
    forest: Forest = Forest(),
) -> DataFrame:
    """Compute the test RMSE of each feature set on the same split and log each one's runtime.

    Aggregate features use only training rows. An empty feature set predicts the training mean.
    """
    split_df = train_test_split(
        filter_valid_readings(readings), ["reading_id"], test_size, forest.seed
    )
    pairs = _build_pair_features(split_df, describes=~col("is_test"))
    train_count = col("train_count")
    test_count = col("test_count")
    training_mean = pairs.agg(_weighted_mean(col("train_mean"), train_count)).scalar()
    scores = []
    for name, features in strategies.items():
        start_time = time.perf_counter()
        if features:
            predictions = _predict(_fit(split_df, pairs, features, forest), pairs)
        else:
            predictions = pairs.withColumn("predicted", training_mean)
        score = predictions.agg(
            lit(name).alias("strategy"),
            zeroifnull(F.sum(train_count)).alias("train_count"),
            zeroifnull(F.sum(test_count)).alias("test_count"),
            sqrt(_weighted_mean(_test_squared_error(), test_count)).alias("rmse"),
        )
        scores.append(materialize(score))
        LOG.info("Strategy %s took %.2f s", name, time.perf_counter() - start_time)
    return reduce(DataFrame.union, scores)


def compute_permutation_importance(
    readings: DataFrame, test_size: float = TEST_SIZE, forest: Forest = Forest()
) -> DataFrame:
    """Compute the increase in RMSE when each feature is permuted within the test set.

    Aggregate features use only training rows, as in `compare_strategies`.
    """
    split_df = train_test_split(
        filter_valid_readings(readings), ["reading_id"], test_size, forest.seed
    )
    pairs = _build_pair_features(split_df, describes=~col("is_test"))
    model = _fit(split_df, pairs, FEATURES, forest)
    metric = rmse(CONSUMPTION_COL, "predicted")
    test_df = _join_pair_features(split_df.filter("is_test"), pairs, FEATURES)
    return permutation_importance(
        model, test_df, ["reading_id"], CONSUMPTION_COL, metric, forest.seed
    )


def impute_missing_consumption(
    readings: DataFrame, model_path: str, forest: Forest = Forest()
) -> DataFrame:
    """Train a forest on all valid readings, save it and predict the missing consumption values."""
    has_label = is_finite(CONSUMPTION_COL)
    split_df = filter_not_null(readings, ID_COLUMNS).withColumn("is_test", ~has_label)
    pairs = _build_pair_features(split_df, describes=has_label)
    unlabeled_df = split_df.filter("is_test")
    model = _fit(split_df, pairs, FEATURES, forest).save(model_path)
    if model.is_empty():
        LOG.warning("No reading has a value to learn from, so none can be estimated.")
    predictions = _predict(model, pairs.filter(col("test_count") > 0).select(*FEATURES))
    valid_predictions = filter_not_null(predictions, ["predicted"])
    return lookup_join(unlabeled_df, valid_predictions, ID_COLUMNS, "inner").select(
        "reading_id", *AGGREGATE_FEATURES, "predicted"
    )


def compute_baseline_errors(readings: DataFrame) -> DataFrame:
    """Compute the leave-one-out RMSE of each group-mean baseline.

    Excluding a reading from a group of size n scales its residual by n / (n - 1), so the errors
    can be derived from each group's size and variance in a single scan. A reading in a singleton
    group falls back to the mean of all other readings.
    """
    size = col("size")
    is_singleton = col("size") == 1
    group_stats = (
        filter_valid_readings(readings)
        .groupingSets([list(keys) for keys in BASELINE_GROUPS.values()], *ID_COLUMNS)
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("size"),
            avg(CONSUMPTION_COL).alias("mean"),
            var_pop(CONSUMPTION_COL).alias("variance"),
        )
    )

    def when_grouped_by(keys: Sequence[str], value: Column) -> Column:
        grouping_id = int(
            "".join("0" if name in keys else "1" for name in ID_COLUMNS), 2
        )
        return when(col("level") == grouping_id, value)

    def leave_one_out_factor(count: Column) -> Column:
        return F.pow(try_divide(count, count - 1), 2)

    total_count = zeroifnull(F.max(when_grouped_by((), size)))
    overall_mean = F.max(when_grouped_by((), col("mean")))

    def score_baseline(name: str, keys: Sequence[str]) -> Column:
        group_sse = F.sum(
            when_grouped_by(keys, leave_one_out_factor(size) * size * col("variance"))
        )
        singletons = when_grouped_by(keys, when(is_singleton, col("mean")))
        singleton_mse = var_pop(singletons) + F.pow(avg(singletons) - overall_mean, 2)
        fallback_sse = (
            leave_one_out_factor(total_count) * F.count(singletons) * singleton_mse
        )
        total_sse = zeroifnull(group_sse) + zeroifnull(fallback_sse)
        return struct(
            lit(name).alias("predictor"),
            total_count.alias("reading_count"),
            (F.count(singletons) if keys else lit(0).cast("long")).alias(
                "fallback_count"
            ),
            when(total_count > 1, sqrt(total_sse / total_count)).alias("rmse"),
        )

    scores = array(
        [score_baseline(name, keys) for name, keys in BASELINE_GROUPS.items()]
    )
    return group_stats.agg(scores.alias("predictors")).select(inline("predictors"))


def _fit_and_predict_pairs(
    readings: DataFrame, features: Sequence[str], test_size: float, forest: Forest
) -> tuple[DataFrame, DataFrame]:
    """Fit a forest and return the split readings and their pairs with a `predicted` column."""
    split_df = train_test_split(
        filter_valid_readings(readings), ["reading_id"], test_size, forest.seed
    )
    pairs = _build_pair_features(split_df, describes=lit(True))
    return split_df, _predict(_fit(split_df, pairs, features, forest), pairs)


def _build_pair_features(split_df: DataFrame, describes: Column) -> DataFrame:
    """Compute train/test statistics and aggregate features for each pair.

    Aggregate features use only readings that match the `describes` predicate. A customer or
    product with no matches falls back to the mean or maximum of all matching readings.
    """
    is_test = col("is_test")
    value = col(CONSUMPTION_COL)
    train_value, test_value, feature_input = (
        when(mask, value) for mask in (~is_test, is_test, describes)
    )
    aggregates = _weighted_mean(col("seen_mean"), col("seen_count")), F.max("seen_max")
    pairs, global_stats = materialize_with_metrics(
        split_df.groupBy(*ID_COLUMNS).agg(
            F.count(train_value).alias("train_count"),
            avg(train_value).alias("train_mean"),
            stddev_samp(train_value).alias("train_std"),
            count_if(is_test).alias("test_count"),
            avg(test_value).alias("test_mean"),
            var_pop(test_value).alias("test_variance"),
            F.count(feature_input).alias("seen_count"),
            avg(feature_input).alias("seen_mean"),
            F.max(feature_input).alias("seen_max"),
        ),
        *aggregates,
    )
    features_df = pairs
    for key, name, aggregate, default in zip(
        ID_COLUMNS, AGGREGATE_FEATURES, aggregates, global_stats
    ):
        group_stats = pairs.groupBy(key).agg(
            coalesce(aggregate, lit(default)).alias(name)
        )
        features_df = features_df.join(group_stats, key)
    return materialize(features_df)


def _fit(
    split_df: DataFrame, pairs: DataFrame, features: Sequence[str], forest: Forest
) -> ForestModel:
    train_df = _join_pair_features(split_df.filter(~col("is_test")), pairs, features)
    return fit_regressor(train_df, ["reading_id"], CONSUMPTION_COL, forest)


def _join_pair_features(
    readings: DataFrame, pairs: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each reading's ID and consumption, joined with the `features` of its pair."""
    df = readings.select("reading_id", *ID_COLUMNS, CONSUMPTION_COL)
    df = join_materialized(
        df, _round_features(pairs).select(*FEATURES), ID_COLUMNS, "inner"
    )
    columns = select_features(
        df, features, CONSUMPTION_COL, drop=["reading_id"]
    ).columns
    return df.select("reading_id", *columns)


def _predict(model: ForestModel, pairs: DataFrame) -> DataFrame:
    predictions = model.predict(
        _round_features(pairs.withColumn("exact", struct(*AGGREGATE_FEATURES)))
    )
    return predictions.drop(*AGGREGATE_FEATURES).select("*", "exact.*").drop("exact")


def _round_features(pairs: DataFrame) -> DataFrame:
    """Cast aggregate features to float to drop low-order bits that vary with summation order."""
    return pairs.withColumns(
        {name: col(name).cast("float") for name in AGGREGATE_FEATURES}
    )


def _test_squared_error() -> Column:
    """Return the mean squared error of `predicted` over a pair's test readings."""
    return col("test_variance") + (col("predicted") - col("test_mean")) ** 2


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(weight * value), F.sum(weight))
