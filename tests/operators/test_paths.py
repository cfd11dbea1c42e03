"""Test all three shortest-path strategies against a reference breadth-first search."""

import random

import pytest

from tallyforge.operators.paths import compute_shortest_distances
from tests.support.frames import assert_rows

rng = random.Random(5)
GRAPHS = {
    "chain": [(n, n + 1) for n in range(40)],
    "shortcuts": [(n, n + 1) for n in range(30)]
    + [(3, 11), (20, 5), (30, 0), (3, 4), (7, 7)],
    "stranded loop": [
        (0, 1),
        (5, 6),
        (6, 7),
        (7, 5),
        (7, 8),
        (8, 1),
        (9, 10),
        (10, 11),
    ],
    "tangle": [(rng.randrange(12), rng.randrange(14)) for _ in range(40)],
    "tiny": [(0, 1)],
}


def bfs_distances(edges):
    visited, frontier, distance = {0}, {0}, 0
    while frontier:
        frontier = {target for source, target in edges if source in frontier} - visited
        visited |= frontier
        distance += 1
        yield from ((str(node), distance) for node in frontier)


@pytest.mark.parametrize("local_edges", [1000, 5])
def test_shortest_distances_match_bfs(spark, local_edges):
    rows = [
        (name, str(src), str(dst))
        for name, edges in GRAPHS.items()
        for src, dst in edges
    ]
    edges_df = spark.createDataFrame(rows, ["graph", "source", "target"])
    expected = [
        (name, *row) for name, edges in GRAPHS.items() for row in bfs_distances(edges)
    ]
    assert_rows(
        compute_shortest_distances(edges_df, "graph", "0", local_edges), expected
    )
