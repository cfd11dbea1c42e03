"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallyforge.llm.steps import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `id` in a two-column edge list to its `component_id`, the smallest reachable id.

    The smallest id of each component has no output row. No step collects a node's neighbours into
    a list, and iteration continues until every component is a star, regardless of its diameter.
    """
    edges = store(_canonicalise_edges(edges, *edges.columns))
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        edges = store(next(steps)(edges))
    return edges.toDF("id", "component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that node and its neighbours."""
    parents = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return _canonicalise_edges(
        edges.join(parents, "low", "left"), "high", coalesce("parent", "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges), "high")
    node = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return _canonicalise_edges(joined, node, "parent")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("high").agg(F.min("low").alias("parent")))


def _canonicalise_edges(
    df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    edges = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return edges.filter(col("high") != col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_inner = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter(col("inner"))
        .count()
        == 0
    )
