"""Test invariants and error bounds of meter reading train/test splits, sketches and models."""

import logging
import math
import random
from collections import defaultdict
from statistics import NormalDist, fmean, stdev

import pytest
from tallyforge.plans.readings import features, models, queries, sql
from tallyforge.reporting import DataError
from tallyforge.sources.tables import read_table
from tests.support.frames import assert_matches_sql, read_table_rows
from tests.support.odd_tables import timestamp_at, add_row_numbers, write_table


def has_value(reading):
    amount = reading["energy_consumption"]
    return amount is not None and math.isfinite(amount)


def load_valid_readings(data_dir):
    rows = read_table_rows(data_dir, "meter_readings")
    return {
        r["reading_id"]: r
        for r in rows
        if None not in (r["customer_id"], r["product_id"])
    }


def group_amounts_by(readings, key):
    groups = defaultdict(list)
    for reading in filter(has_value, readings):
        groups[reading[key]].append(reading["energy_consumption"])
    return groups


def root_mean_square(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts_by_product = group_amounts_by(
        read_table_rows(data_dir, "meter_readings"), "product_id"
    )
    rows = queries.consumption_quantiles_approx(spark, data_dir).collect()
    assert sorted(row.product_id for row in rows) == sorted(
        amounts_by_product.keys() - {None}
    )
    for row in rows:
        amounts = amounts_by_product[row.product_id]
        assert row.reading_count == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in amounts
            assert fmean(amount < estimate for amount in amounts) <= quantile + 0.002
            assert fmean(amount <= estimate for amount in amounts) >= quantile - 0.002


def test_forest_outperforms_training_mean_baseline(spark, model_dir):
    labelled = {
        key: row
        for key, row in load_valid_readings(model_dir).items()
        if has_value(row)
    }
    rows = queries.consumption_forest_regression(spark, model_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, row["energy_consumption"]) for key, row in labelled.items()
    )
    assert all((row.predicted is not None) == row.is_test for row in rows)
    test_rows = [row for row in rows if row.is_test]
    assert len(test_rows) == math.ceil(len(rows) / 5)
    rmse = root_mean_square(row.predicted - row.actual for row in test_rows)
    assert [*{row.rmse for row in rows}] == [pytest.approx(rmse)]
    train_mean = fmean(row.actual for row in rows if not row.is_test)
    assert rmse < 0.8 * root_mean_square(train_mean - row.actual for row in test_rows)


def test_all_feature_sets_outperform_constant_baseline(spark, model_dir, caplog):
    caplog.set_level(logging.INFO, "tallyforge")
    num_labelled = sum(map(has_value, load_valid_readings(model_dir).values()))
    rows = queries.consumption_feature_strategies(spark, model_dir).collect()
    assert {row[1:3] for row in rows} == {
        (num_labelled - math.ceil(num_labelled / 5), math.ceil(num_labelled / 5))
    }
    rmse = {row.strategy: row.rmse for row in rows}
    assert max(rmse["ids"], rmse["aggregates"], rmse["both"]) < rmse["constant"]
    assert all(f"Strategy {name}" in caplog.text for name in rmse)


def test_pair_errors_match_forest_fit_and_predictions_track_pair_means(spark, data_dir):
    readings = load_valid_readings(data_dir)
    rows_by_pair = defaultdict(list)
    for row in queries.consumption_forest_regression(spark, data_dir).collect():
        rows_by_pair[
            tuple(readings[row.reading_id][key] for key in models.ID_COLUMNS)
        ].append(row)
    rows = queries.consumption_forest_pair_errors(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(rows_by_pair)
    for row in rows:
        train_labels = [r.actual for r in rows_by_pair[row[:2]] if not r.is_test]
        errors = [r.predicted - r.actual for r in rows_by_pair[row[:2]] if r.is_test]
        assert row[2:5] == (
            len(train_labels) + len(errors),
            len(train_labels),
            len(errors),
        )
        assert row.train_mean == (
            pytest.approx(fmean(train_labels)) if train_labels else None
        )
        assert row.train_std == (
            pytest.approx(stdev(train_labels)) if len(train_labels) > 1 else None
        )
        assert row.test_rmse == (
            pytest.approx(root_mean_square(errors)) if errors else None
        )
        if len(train_labels) >= 30:
            assert abs(row.predicted - row.train_mean) < row.train_std / math.sqrt(
                len(train_labels)
            )


@pytest.mark.parametrize("hot", [False, True], ids=["two_customers", "hot_pair"])
def test_predictions_track_pair_means_for_low_cardinality_or_skewed_keys(
    spark, tmp_path, hot
):
    rng = random.Random(0)
    if hot:
        rows = [(1, 1, rng.gauss(300, 20)) for _ in range(2000)]
        rows += [(2 + n % 200, 1, rng.gauss(150, 20)) for n in range(4000)]
    else:
        rows = [
            (1 + n % 2, 1, 150 + 10 * (n % 2) + rng.uniform(-2, 2)) for n in range(6000)
        ]
    readings = add_row_numbers((*row, timestamp_at(0)) for row in [*rows, (1, 1, None)])
    write_table(tmp_path / "meter_readings.parquet", "meter_readings", readings)
    expected_mean = pytest.approx(300, abs=5) if hot else pytest.approx(150, abs=0.2)

    test_rows = (
        queries.consumption_forest_regression(spark, tmp_path)
        .filter("is_test")
        .collect()
    )
    assert [
        *{row.predicted for row in test_rows if rows[row.reading_id - 1][0] == 1}
    ] == [expected_mean]
    assert (
        queries.consumption_predict_missing(spark, tmp_path).first().predicted
        == expected_mean
    )
    scores = queries.consumption_feature_strategies(spark, tmp_path).collect()
    rmse = {row.strategy: row.rmse for row in scores}
    assert rmse.pop("constant") > 3 * max(rmse.values())


def test_missing_label_column_raises(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "meter_readings")
    with pytest.raises(DataError, match="label"):
        models.evaluate_forest(readings_df.drop("energy_consumption"))


def test_imputed_values_reflect_customer_and_product_effects(spark, model_dir):
    readings = load_valid_readings(model_dir)
    global_mean = fmean(
        row["energy_consumption"] for row in readings.values() if has_value(row)
    )
    groups = {
        key: group_amounts_by(readings.values(), key)
        for key in ("customer_id", "product_id")
    }

    def predict_additive(reading):
        return (
            sum(fmean(groups[key].get(reading[key], [global_mean])) for key in groups)
            - global_mean
        )

    expected = {
        key: predict_additive(row)
        for key, row in readings.items()
        if not has_value(row)
    }
    rows = queries.consumption_predict_missing(spark, model_dir).collect()
    assert sorted(row.reading_id for row in rows) == sorted(expected)
    rmse = root_mean_square(row.predicted - expected[row.reading_id] for row in rows)
    assert rmse < 0.5 * root_mean_square(
        global_mean - value for value in expected.values()
    )


def test_unseen_ids_fall_back_to_global_features(spark, odd_dir):
    readings = load_valid_readings(odd_dir)
    observed = [
        row["energy_consumption"] for row in readings.values() if has_value(row)
    ]
    rows = queries.consumption_predict_missing(spark, odd_dir).collect()
    (new_customer,) = (
        row for row in rows if readings[row.reading_id]["customer_id"] == 3
    )
    (new_product,) = (
        row for row in rows if readings[row.reading_id]["product_id"] == 9
    )
    assert new_customer.mean_energy_consumption == pytest.approx(fmean(observed))
    assert new_product.max_energy_consumption == max(observed)
    assert all(min(observed) <= row.predicted <= max(observed) for row in rows)


@pytest.mark.parametrize("usable", [0, 1])
def test_rmse_is_null_with_too_few_readings(spark, odd_dir, usable):
    readings_df = read_table(spark, odd_dir, "meter_readings").filter(
        f"customer_id = {3 - usable}"
    )
    assert [row.rmse for row in models.evaluate_forest(readings_df).collect()] == [
        None
    ] * usable
    assert {row[1:] for row in models.compare_strategies(readings_df).collect()} == {
        (0, usable, None)
    }
    baselines = models.compute_baseline_errors(readings_df).collect()
    assert [(row.reading_count, row.rmse) for row in baselines] == [(usable, None)] * 4


def test_imputation_returns_no_rows_without_training_data(spark, odd_dir, tmp_path):
    readings_df = read_table(spark, odd_dir, "meter_readings").filter("customer_id = 3")
    assert models.impute_missing_consumption(readings_df, f"{tmp_path}/model").isEmpty()


def test_feature_matrix_rejects_duplicate_reading_ids(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "meter_readings")
    with pytest.raises(DataError, match="repeated keys"):
        features.build_feature_matrix(
            readings_df.union(readings_df.filter("reading_id = 1"))
        )


def test_batch_merge_is_idempotent_across_restarts(spark, odd_dir, tmp_path):
    readings_df = read_table(spark, odd_dir, "meter_readings")
    for batch_id in (0, 1, 1, 2, 0):
        store = features.FeatureStore(spark, str(tmp_path))
        store.merge(readings_df.filter(f"reading_id % 3 = {batch_id}"), batch_id)
    assert_matches_sql(store.read(), odd_dir, sql.CONSUMPTION_FEATURES_MERGE)


def test_synthetic_copy_preserves_keys_and_pair_distributions(spark, sample_dir):
    rows = queries.readings_synthetic_copy(spark, sample_dir).collect()
    source_rows = read_table_rows(sample_dir, "meter_readings")
    assert {row[:3] for row in rows} == {tuple(row.values())[:3] for row in source_rows}
    amounts_by_pair = defaultdict(list)
    for reading in filter(has_value, source_rows):
        amounts_by_pair[reading["customer_id"], reading["product_id"]].append(
            reading["energy_consumption"]
        )
    distributions = {
        pair: NormalDist.from_samples(xs)
        for pair, xs in amounts_by_pair.items()
        if len({*xs}) > 1
    }
    z_scores = [
        distributions[row[1:3]].zscore(row.energy_consumption)
        for row in rows
        if None not in row[:3] and row[1:3] in distributions
    ]
    assert (fmean(z_scores), root_mean_square(z_scores)) == pytest.approx(
        (0, 1), abs=0.035
    )


def test_synthetic_copy_has_values_where_both_ids_are_non_null(spark, odd_dir):
    rows = queries.readings_synthetic_copy(spark, odd_dir).collect()
    assert {row.reading_id for row in rows if has_value(row)} == load_valid_readings(
        odd_dir
    ).keys()
