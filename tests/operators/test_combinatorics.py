"""Check that combinatorial expansions match `itertools` in content and order."""

import itertools

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, sequence, spark_partition_id

from tallyforge.operators import combinatorics
from tests.support.frames import assert_rows

LISTS = [[], ["a"], ["b", "a", "b"], ["d", None, "a", "c"], list("xyyxxxyx")]


@pytest.fixture
def lists(spark):
    return spark.createDataFrame(
        [*enumerate(LISTS), (99, None)], "id int, items array<string>"
    )


def expected_expansions(expand):
    return [
        (row_id, ordinal, list(result))
        for row_id, items in enumerate(LISTS)
        for ordinal, result in enumerate(expand(items), 1)
    ]


def sequences(items):
    values = list(dict.fromkeys(items))
    for length in range(len(items) + 1):
        for indices in sorted(
            itertools.product(range(len(values)), repeat=length), key=sorted
        ):
            yield [values[index] for index in indices]


def test_permutations(lists):
    expected = expected_expansions(itertools.permutations)
    assert_rows(combinatorics.explode_permutations(lists, "items"), expected)


@pytest.mark.parametrize("k", [0, 1, 2, 5])
def test_multisets(lists, k):
    expected = expected_expansions(
        lambda items: itertools.combinations_with_replacement(items, k)
    )
    assert_rows(combinatorics.explode_multisets(lists, "items", k), expected)


def test_sequences(lists):
    assert_rows(
        combinatorics.explode_sequences(lists, "items"), expected_expansions(sequences)
    )


def test_single_list_expansion_is_distributed_across_partitions(spark):
    df = spark.range(1).select(sequence(lit(1), lit(7)).alias("items"))
    expanded = combinatorics.explode_sequences(df, "items")
    partition_sizes = [
        row[1] for row in expanded.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == sum(7**length for length in range(8))
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("name", ["explode_permutations", "explode_sequences"])
def test_oversized_list_raises_instead_of_truncating(spark, name):
    oversized_df = spark.range(9, 10).select(sequence(lit(1), "id").alias("items"))
    with pytest.raises((PySparkException, Py4JJavaError), match="more than 8 items"):
        getattr(combinatorics, name)(oversized_df, "items").collect()
