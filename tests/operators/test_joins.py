"""Check that broadcast and salted lookup joins return the same rows as a regular join."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyforge.operators import joins
from tallyforge.session import configured
from tests.support.frames import assert_rows, physical_plan

SHUFFLE_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(50).selectExpr("id AS key", "repeat('x', 100) AS payload")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join_and_balances_partitions(
    spark, skewed, lookup, how
):
    with configured(spark, SHUFFLE_JOINS):
        joined = joins.salted_join(skewed, lookup, ["key"], how, rows_per_salt=30)
        assert_rows(joined, skewed.join(lookup, "key", how).collect())
        partition_sizes = [
            row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (4_000, False)])
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, skewed, lookup, limit, broadcast
):
    with configured(spark, {**SHUFFLE_JOINS, joins.BROADCAST_BYTES_SETTING: limit}):
        plan = physical_plan(joins.lookup_join(skewed, lookup, ["key"]))
    assert ("SortMergeJoin" not in plan) == broadcast


def test_group_features(spark):
    rows = [(1, 1, 10.0), (1, 2, 30.0), (2, 1, 50.0), (None, 2, 0.0)]
    df = spark.createDataFrame(rows, "customer int, product int, amount double")
    features = [
        joins.group_mean("customer", "amount", "mean"),
        joins.group_max("product", "amount", "max"),
    ]
    expected = [(20.0, 50.0), (20.0, 30.0), (50.0, 50.0), (None, 30.0)]
    assert_rows(
        joins.attach_group_features(df, features), map(tuple.__add__, rows, expected)
    )


def test_join_suffixes_only_conflicting_columns(spark):
    left = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], ["id", "both", "mine"])
    right = spark.createDataFrame(
        [(1, "e", "f"), (3, "g", "h")], ["id", "both", "yours"]
    )
    joined = joins.join_with_suffixes(left, right, ["id"], ("_l", "_r"))
    assert joined.columns == ["id", "both_l", "mine", "both_r", "yours"]
    assert_rows(joined, [(1, "a", "b", "e", "f"), (2, "c", "d", None, None)])


def test_restrict_to_keys_pushes_down_range_predicate(spark, tmp_path):
    spark.range(100).write.parquet(f"{tmp_path}/ids")
    parquet_df = spark.read.parquet(f"{tmp_path}/ids")
    keys_df = spark.createDataFrame([(7,), (7,), (30,), (None,)], "id bigint")
    filtered_df = joins.restrict_to_keys(parquet_df, keys_df)
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,30)" in physical_plan(
        filtered_df
    )
    assert_rows(filtered_df, [(7,), (30,)])
    assert joins.restrict_to_keys(parquet_df, keys_df.limit(0)).isEmpty()
