"""Near-duplicate detection using HyperMinHash LSH, sketch filtering and exact Jaccard checks."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, posexplode, xxhash64

from tallyforge.llm import hyperminhash
from tallyforge.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    from_binary,
    from_matrix,
    ragged_ranges,
    to_matrix,
)
from tallyforge.llm.components import connected_components
from tallyforge.llm.neighbourhoods import (
    build_block_tiles,
    find_neighbourhoods,
    find_oversized_neighbourhoods,
    evaluate_in_batches,
    find_tile_edges,
    build_pair_tiles,
    assign_pivot_groups,
    build_pivot_tiles,
    screen,
)
from tallyforge.llm.prefix_filter import find_prefix_neighbourhoods
from tallyforge.llm.shingles import SHINGLE_WORDS, shingle_sets
from tallyforge.llm.steps import (
    map_batches,
    map_groups,
    store,
    stores_result,
    select_id_and_text,
)
from tallyforge.operators.joins import broadcast_if_small

THRESHOLD = 0.75
MISS_RATE = 1e-5
STANDARD_ERRORS = 5
BLOCK_DOCUMENTS = 192
BLOCK_SHINGLES = 500_000
TILES_PER_SHARD = 4
ROUNDING_TOLERANCE = 1e-9
# Reshuffle oversized neighbourhoods while each round leaves at most this fraction of `loose_blocks`.
WORTHWHILE_FRACTION = 0.75


@stores_result
def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `kept`. Every edge is verified on the full sets of 64-bit shingle hashes, and the threshold is
    inclusive. LSH misses a pair exactly at the threshold with probability below `MISS_RATE`;
    candidates are never capped. Identical sets are deduplicated first and treated as one document.

    A text with fewer words than a shingle yields one shingle. A null or blank text yields none and
    never matches. Long texts are not truncated. Duplicate rows produce one output row, rows with a
    null id are dropped, and other columns are ignored. Empty input gives empty output.
    """
    texts = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .withColumnRenamed("doc_id", "id")
    )
    sketches = store(sketch_texts(texts, shingle_words))
    non_empty = sketches.filter(col("n_shingles") > 0)
    canonical_ids = store(
        non_empty.groupBy("digest").agg(F.min("id").alias("original"))
    )
    representatives = non_empty.join(
        canonical_ids.select(col("original").alias("id")), "id", "left_semi"
    )
    edges = _find_duplicate_edges(
        store(representatives.distinct()),
        texts,
        threshold,
        shingle_words,
        block_documents,
    )
    components = connected_components(edges).withColumnRenamed("id", "original")

    doc_digests = sketches.select("id", "n_shingles", "digest").distinct()
    component_id = coalesce("component_id", "original")
    return (
        doc_digests.join(canonical_ids, "digest", "left")
        .withColumn("original", coalesce("original", "id"))
        .join(components, "original", "left")
        .select(
            col("id").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("id")).alias("kept"),
        )
    )


def sketch_texts(texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute the size, digest and HyperMinHash sketch of the shingle set for each `id`."""

    def sketch_batch(batch: pa.RecordBatch) -> Sequence:
        shingles = shingle_sets(batch["text"], shingle_words)
        digests = [
            blake2b(hashes, digest_size=16).digest() for hashes in shingles.split()
        ]
        registers = from_matrix(hyperminhash.build_sketches(shingles)).to_binary()
        return batch["id"], shingles.sizes(), digests, registers

    return map_batches(
        texts,
        sketch_batch,
        "id bigint, n_shingles bigint, digest binary, sketch binary",
    )


def _find_duplicate_edges(
    sketches: DataFrame,
    texts: DataFrame,
    threshold: float,
    width: int,
    block_documents: int,
) -> DataFrame:
    """Return edges with the same connected components as the full near-duplicate graph."""

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        screened = screen(
            tiles.join(registers, "id"), partial(_is_candidate_pair, threshold)
        )
        return find_tile_edges(
            screened.join(candidate_texts, "id"),
            partial(_verify_pairs, threshold, width),
        )

    block_fraction = least(
        col("n_shingles") / BLOCK_SHINGLES + 1 / block_documents, lit(0.5)
    )
    costs = sketches.groupBy("id").agg(F.max(block_fraction).alias("cost"))
    members = find_neighbourhoods(_build_band_index(sketches, threshold), costs)
    candidate_ids = broadcast_if_small(store(members.select("id").distinct()))
    registers = store(sketches.drop("digest").join(candidate_ids, "id", "left_semi"))
    candidate_texts = store(texts.join(candidate_ids, "id", "left_semi").distinct())

    pivot_tiles = store(build_pivot_tiles(members))
    groups = assign_pivot_groups(verify_tiles(pivot_tiles))
    # Shared boilerplate fills LSH buckets with documents that overlap too little to match any other.
    exclusive_counts = _count_exclusive_shingles(
        pivot_tiles.join(candidate_texts, "id"), width
    ).join(registers, "id")
    unmatchable = exclusive_counts.filter(
        1 - col("own") / col("n_shingles") < threshold - ROUNDING_TOLERANCE
    )
    candidates = store(members.join(unmatchable, ["pivot", "id"], "left_anti"))
    oversized = find_oversized_neighbourhoods(candidates, groups)
    if not oversized.isEmpty():
        member_ids = store(
            candidates.join(oversized, "pivot", "left_semi").select("id").distinct()
        )
        prefix_members = find_prefix_neighbourhoods(
            store(candidate_texts.join(member_ids, "id")), threshold, width
        )
        regular_members = candidates.join(oversized, "pivot", "left_anti")
        candidates = store(
            regular_members.unionByName(prefix_members.join(costs, "id"))
        )
        groups = _merge_groups_in_blocks(candidates, groups, verify_tiles)
    edges = verify_tiles(build_pair_tiles(candidates, groups))
    return edges.select("id", "root").union(groups)


def _merge_groups_in_blocks(
    members: DataFrame,
    groups: DataFrame,
    verify_tiles: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge groups using the edges found within random blocks of oversized neighbourhoods.

    Each round takes linear time. A densely connected neighbourhood quickly merges into one group,
    whose members need no further comparison with each other.
    """
    prev_unmerged_blocks = math.inf
    while True:
        oversized = find_oversized_neighbourhoods(members, groups)
        (unmerged_blocks,) = oversized.agg(F.sum("loose_blocks")).first()
        if (
            not unmerged_blocks
            or unmerged_blocks > WORTHWHILE_FRACTION * prev_unmerged_blocks
        ):
            return groups
        edges = verify_tiles(
            build_block_tiles(members, groups, oversized, seed=unmerged_blocks)
        )
        groups = connected_components(edges.select("id", "root").union(groups)).toDF(
            "id", "group"
        )
        prev_unmerged_blocks = unmerged_blocks


def _build_band_index(sketches: DataFrame, threshold: float) -> DataFrame:
    width = hyperminhash.band_width(threshold, MISS_RATE)

    def compute_band_keys(batch: pa.RecordBatch) -> Sequence:
        keys = hyperminhash.band_keys(to_matrix(batch["sketch"], np.uint16), width)
        return batch["id"], from_matrix(keys).to_lists()

    rows = sketches.select("id", "sketch")
    keyed = map_batches(
        rows, compute_band_keys, "id bigint, keys array<bigint>", sized_by="sketch"
    )
    return keyed.select("id", posexplode("keys").alias("band", "key"))


def _count_exclusive_shingles(pivot_tiles: DataFrame, width: int) -> DataFrame:
    """Count the shingles unique to each neighbourhood member, as `own` per `pivot` and `id`.

    Only shingles absent from the pivot are shuffled, packed into shards the size of a few tiles.
    """

    def shard_shingles(tile: pa.RecordBatch) -> Sequence:
        shingles = shingle_sets(tile["text"], width)
        pivot = tile["pivot"][0].as_py()
        doc_ids = tile["id"].to_numpy()[shingles.owners()]
        non_pivot_idx = np.flatnonzero(
            ~np.isin(shingles.values, shingles.values[doc_ids == pivot])
        )
        shard_ids = shingles.values[non_pivot_idx] % (
            1 + tile["blocks"][0].as_py() // TILES_PER_SHARD
        )
        shards, sizes = np.unique(shard_ids.astype(np.int64), return_counts=True)
        non_pivot_idx, bounds = non_pivot_idx[np.argsort(shard_ids)], sizes_to_bounds(
            sizes
        )
        packed = (
            RaggedArray(array[non_pivot_idx], bounds).to_binary()
            for array in (shingles.values, doc_ids)
        )
        return np.full(len(shards), pivot), shards, *packed

    def count_exclusive(shard: pa.RecordBatch) -> Sequence:
        hashes, doc_ids = (
            from_binary(shard[name], np.int64).values for name in ("hashes", "ids")
        )
        _, first_idx, frequencies = np.unique(
            hashes, return_index=True, return_counts=True
        )
        ids, exclusive_counts = np.unique(
            doc_ids[first_idx[frequencies == 1]], return_counts=True
        )
        return np.full(len(ids), shard["pivot"][0].as_py()), ids, exclusive_counts

    schema = "pivot bigint, shard bigint, hashes binary, ids binary"
    sharded = map_groups(pivot_tiles, "tile", shard_shingles, schema)
    keyed = sharded.withColumn("shard", xxhash64("pivot", "shard"))
    counts = map_groups(
        keyed, "shard", count_exclusive, "pivot bigint, id bigint, own bigint"
    )
    return counts.groupBy("pivot", "id").agg(F.sum("own").alias("own"))


def _is_candidate_pair(
    threshold: float, tile: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    registers = to_matrix(tile["sketch"], np.uint16)
    sizes = tile["n_shingles"].to_numpy()

    def may_meet_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        estimate, num_buckets = hyperminhash.estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        std_error = np.sqrt(threshold * (1 - threshold) / num_buckets)
        return estimate >= threshold - STANDARD_ERRORS * std_error - 1 / num_buckets

    return evaluate_in_batches(may_meet_threshold, first, second)


def _verify_pairs(
    threshold: float,
    width: int,
    tile: pa.RecordBatch,
    first: np.ndarray,
    second: np.ndarray,
) -> np.ndarray:
    """Check the exact Jaccard similarity of the pairs that pass the sketch filter."""
    is_match = _is_candidate_pair(threshold, tile, first, second)
    shingles = shingle_sets(tile["text"], width)
    vocabulary, codes = np.unique(shingles.values, return_inverse=True)
    sizes = shingles.sizes()
    for row in np.flatnonzero(np.bincount(first[is_match])):
        pairs = np.flatnonzero(is_match & (first == row))
        in_first = np.zeros(len(vocabulary), bool)
        in_first[codes[shingles.bounds[row] : shingles.bounds[row + 1]]] = True
        second_ranges = ragged_ranges(
            shingles.bounds[second[pairs]], sizes[second[pairs]]
        )
        overlap = np.add.reduceat(
            in_first[codes[second_ranges.values]],
            second_ranges.bounds[:-1],
            dtype=np.int64,
        )
        is_match[pairs] = (
            overlap
            >= threshold * (sizes[row] + second_ranges.sizes() - overlap)
            - ROUNDING_TOLERANCE
        )
    return is_match
