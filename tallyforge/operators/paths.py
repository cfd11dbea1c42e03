"""Single-source shortest distances in many directed graphs that consist mostly of long chains."""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    least,
    lit,
    when,
    zeroifnull,
)

from tallyforge.operators.joins import broadcast_if_small, lookup_join
from tallyforge.workspace import materialize

MAX_LOCAL_EDGES = 100_000


def compute_shortest_distances(
    edges: DataFrame, key: str, root: str, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return the shortest `distance` from `root` to every other reachable `node`, per graph key.

    Edges go from `source` to `target` and may include duplicates or cycles. A graph with at most
    `max_local_edges` edges is searched in a single task. In a larger graph, traversing a chain
    would take one join per hop, so chains are first collapsed in log2(length) joins. Only the
    junction nodes, where paths merge, then need to be searched.
    """
    is_relevant = (col("target") != root) & (col("target") != col("source"))
    unit_length = lit(1).cast("long").alias("length")
    unique_edges = (
        edges.filter(is_relevant)
        .select(key, "source", "target", unit_length)
        .distinct()
    )
    small_graphs, large_graphs = _split_by_size(unique_edges, key, max_local_edges)
    local_distances = _run_local_dijkstra(small_graphs, key, root)
    if large_graphs is None:
        return local_distances

    links = _collapse_chains(large_graphs, key)
    small_collapsed, large_collapsed = _split_by_size(
        _junction_edges(large_graphs, links, key), key, max_local_edges
    )
    junctions = _run_local_dijkstra(small_collapsed, key, root)
    if large_collapsed is not None:
        junctions = junctions.union(
            _run_distributed_bellman_ford(large_collapsed, key, root)
        )
    junctions = materialize(junctions)
    chain_nodes = lookup_join(
        links, junctions.withColumnRenamed("node", "anchor"), [key, "anchor"]
    )
    distance = when(col("anchor") == root, 0).otherwise(col("distance")) + col("offset")
    chain_distances = chain_nodes.select(
        key, "node", distance.alias("distance")
    ).dropna()
    return local_distances.union(junctions).union(chain_distances)


def _split_by_size(
    edges: DataFrame, key: str, max_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split edges into graphs within `max_edges` and larger graphs (None if there are none)."""
    edges = materialize(edges)
    oversized_keys = (
        edges.groupBy(key).count().filter(col("count") > max_edges).select(key)
    )
    if oversized_keys.isEmpty():
        return edges, None
    oversized_keys = broadcast_if_small(materialize(oversized_keys))
    return edges.join(oversized_keys, key, "left_anti"), edges.join(
        oversized_keys, key, "left_semi"
    )


def _run_local_dijkstra(edges: DataFrame, key: str, root: str) -> DataFrame:
    """Run Dijkstra's algorithm on each graph within a single task."""

    def search(graph: pa.Table) -> pa.Table:
        successors = defaultdict(list)
        for edge in graph.to_pylist():
            successors[edge["source"]].append((edge["length"], edge["target"]))
        settled, queue = {}, [(0, root)]
        while queue:
            distance, node = heapq.heappop(queue)
            if node not in settled:
                settled[node] = distance
                for length, target in successors[node]:
                    heapq.heappush(queue, (distance + length, target))
        del settled[root]
        nodes = pa.array(settled, pa.string())
        distances = pa.array(settled.values(), pa.int64())
        key_values = pa.repeat(graph[key][0], len(settled))
        return pa.table({key: key_values, "node": nodes, "distance": distances})

    return edges.groupBy(key).applyInArrow(search, _as_distances(edges, key).schema)


def _run_distributed_bellman_ford(edges: DataFrame, key: str, root: str) -> DataFrame:
    """Run Bellman-Ford, relaxing the outgoing edges of updated nodes until convergence."""
    distances = _as_distances(edges.filter(col("source") == root), key)
    frontier = distances
    while not frontier.isEmpty():
        candidates = edges.join(
            frontier.withColumnRenamed("node", "source"), [key, "source"]
        ).select(
            key,
            col("target").alias("node"),
            (col("distance") + col("length")).alias("offer"),
        )
        relaxed = materialize(
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy(key, "node")
            .agg(F.min("distance").alias("known"), F.min("offer").alias("offer"))
            .withColumn("distance", least("known", "offer"))
        )
        distances = relaxed.select(key, "node", "distance")
        frontier = relaxed.filter(~equal_null("distance", "known")).select(
            distances.columns
        )
    return distances


def _as_distances(edges: DataFrame, key: str) -> DataFrame:
    return edges.select(key, "target", "length").toDF(key, "node", "distance")


def _collapse_chains(edges: DataFrame, key: str) -> DataFrame:
    """Map each `node` with one predecessor to its chain's start, `anchor`, `offset` hops upstream.

    Uses pointer jumping: each iteration replaces a node's anchor with its anchor's anchor, doubling
    the hops covered. Once an iteration resolves no new nodes, the rest are on or downstream of an
    unreachable cycle.
    """
    links = (
        edges.groupBy(key, col("target").alias("node"))
        .agg(count("*").alias("offset"), F.min("source").alias("anchor"))
        .filter(col("offset") == 1)
        .select(key, "node", "anchor", "offset", lit(False).alias("done"))
    )
    resolved_count = 0
    while True:
        anchor_links = links.toDF(
            key, "anchor", "next_anchor", "next_offset", "next_done"
        )
        unresolved = links.filter(~col("done"))
        updated_links = unresolved.join(anchor_links, [key, "anchor"], "left").select(
            key,
            "node",
            coalesce("next_anchor", "anchor"),
            col("offset") + zeroifnull("next_offset"),
            coalesce("next_done", lit(True)),
        )
        links = materialize(links.filter("done").union(updated_links))
        previous_count = resolved_count
        resolved_count = links.filter("done").count()
        if resolved_count == previous_count:
            return links.filter("done").drop("done")


def _junction_edges(edges: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Return the edges into nodes with multiple predecessors, extended to their chain's start."""
    return (
        edges.join(
            links.withColumnRenamed("node", "target"), [key, "target"], "left_anti"
        )
        .join(links.withColumnRenamed("node", "source"), [key, "source"], "left")
        .groupBy(key, coalesce("anchor", "source").alias("source"), "target")
        .agg(F.min(col("length") + zeroifnull("offset")).alias("length"))
    )
