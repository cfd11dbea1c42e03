"""Tests for entity keys, foreign key relationships and features from related tables."""

import pytest

from tallyforge.operators import entities
from tallyforge.operators.entities import Entity, Relationship
from tallyforge.reporting import DataError
from tests.support.frames import assert_rows

LINK = Relationship("pet", "owner", "person")


@pytest.fixture
def family(spark):
    pets = spark.createDataFrame(
        [(1, 10), (2, 10), (3, None), (4, 404)], "id int, owner int"
    )
    people = spark.createDataFrame([(10, 30), (11, 40)], "id int, age int")
    return {"pet": Entity(pets, "id"), "person": Entity(people, "id")}


def test_distinct_keys_excludes_nulls(family):
    assert_rows(entities.distinct_keys(family["pet"].table, ["owner"]), [(10,), (404,)])


def test_join_ancestor_features_adds_parent_columns(family):
    features = entities.join_ancestor_features(family, [LINK], "pet")
    assert features.columns == ["id", "owner", "person__age"]
    assert_rows(features, [(1, 10, 30), (2, 10, 30), (3, None, None), (4, 404, None)])


@pytest.mark.parametrize("bad_key", [10, None])
def test_rejects_duplicate_or_null_primary_key(spark, family, bad_key):
    invalid_df = spark.createDataFrame([(bad_key, 1)], "id int, age int")
    family["person"] = Entity(family["person"].table.union(invalid_df), "id")
    with pytest.raises(DataError, match="person"):
        entities.join_ancestor_features(family, [LINK], "pet")


def test_detects_orphaned_foreign_key(family):
    with pytest.raises(DataError, match="404"):
        entities.validate_foreign_keys(family, [LINK])


def test_rejects_cyclic_relationships(family):
    with pytest.raises(ValueError, match="pet -> person -> pet"):
        entities.join_ancestor_features(
            family, [LINK, Relationship("person", "age", "pet")], "pet"
        )


def test_aggregate_features_computes_selected_stats_and_rejects_duplicate_parent_keys(
    spark,
):
    people = spark.createDataFrame([(1,), (2,)], "id int")
    pets = spark.createDataFrame(
        [(1, 3), (1, 3), (1, None), (9, 1)], "owner int, age int"
    )
    tables = {"person": Entity(people, "id"), "pet": Entity(pets)}
    age_stats = entities.aggregate_features(
        tables, [LINK], "person", {"pet": ["age"]}, ["max", "sum"]
    )
    assert age_stats.columns == ["id", "pet__count", "pet__age_max", "pet__age_sum"]
    assert_rows(age_stats, [(1, 3, 3.0, 6.0), (2, 0, None, 0.0)])
    tables["person"] = Entity(people.union(people), "id")
    with pytest.raises(DataError, match="repeated"):
        entities.aggregate_features(tables, [LINK], "person", {})
