"""Near-duplicate embedding detection: Hamming LSH candidates, verified by exact cosine."""

import math
import operator
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from tallyforge.llm.arrays import from_lists, from_matrix, to_matrix
from tallyforge.llm.binary_codes import (
    BinaryEncoder,
    fit_binary_encoder,
    to_unit_vectors,
)
from tallyforge.llm.components import connected_components
from tallyforge.llm.neighbourhoods import (
    band_matrix,
    find_neighbourhoods,
    evaluate_in_batches,
    find_tile_edges,
    build_pair_tiles,
    assign_pivot_groups,
    build_pivot_tiles,
    screen,
)
from tallyforge.llm.steps import (
    sample_by_hash,
    map_batches,
    map_groups,
    store,
    stores_result,
)
from tallyforge.llm.vectors import select_finite_vectors

THRESHOLD = 0.95
RECALL = 0.999
TRAINING_ROWS = 4096
BLOCK_VECTORS = 128
# Each hash table has 2 ** SPARE_BITS times as many keys as vectors, to limit random collisions.
SPARE_BITS = 3
WIDTH_RANGE = (8, 32)
ROUNDING_TOLERANCE = 1e-12


@stores_result
def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    training_rows: int = TRAINING_ROWS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Group near-duplicates by linking vectors with cosine similarity of at least `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the connected component) and
    `kept`. Similarity is computed in double precision. The binary encoder is trained on at most
    `training_rows` vectors, but every vector is indexed. For any input size, the hash tables are
    tuned to reach `recall` for pairs exactly at the threshold, with higher recall for more similar
    pairs. Candidates are not capped. Identical vectors are deduplicated and weighted by count.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked.
    Neither are vectors of different dimensions. Duplicate rows produce one output row, rows with a
    null id are dropped, and other columns are ignored. Empty input produces an empty result.
    """
    valid_df = store(
        select_finite_vectors(embeddings).filter(exists("vector", lambda x: x != 0))
    )
    distinct_df = store(
        valid_df.groupBy("vector").agg(
            F.min("id").alias("original"), count("*").alias("copies")
        )
    )
    vectors = distinct_df.withColumnRenamed("original", "id")
    edges, link_counts = _find_similarity_edges(
        vectors, threshold, recall, training_rows, block_vectors
    )
    summary = link_counts.join(connected_components(edges), "id", "left").select(
        col("id").alias("original"),
        "n_links",
        coalesce("component_id", "id").alias("component_id"),
    )
    id_mapping = valid_df.join(distinct_df, "vector").select("id", "original")
    linked_df = id_mapping.join(store(summary), "original")
    ids = (
        embeddings.select(col("vec_id").cast("bigint").alias("id")).dropna().distinct()
    )
    component_id = coalesce("component_id", "id")
    return ids.join(linked_df, "id", "left").select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _find_similarity_edges(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    training_rows: int,
    block_vectors: int,
) -> tuple[DataFrame, DataFrame]:
    """Return edges spanning the components of distinct `vectors`, and per-vector link counts."""
    encoder = _fit_encoder(vectors, threshold, recall, training_rows)
    codes, index = _encode_vectors(vectors, encoder)
    costs = vectors.select("id", lit(1 / block_vectors).alias("cost"))
    members = find_neighbourhoods(index, costs)

    cliques = _group_near_centres(
        store(build_pivot_tiles(members).join(vectors, "id")), threshold
    )
    tiles = build_pair_tiles(members, cliques).join(codes, "id")
    is_candidate = partial(_is_first_near_collision, encoder.radius)

    def is_match(
        tile: pa.RecordBatch, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        return is_candidate(tile, first, second) & _meets_cosine_threshold(
            threshold, tile, first, second
        )

    candidates = screen(tiles, is_candidate).join(vectors, "id")
    links = store(find_tile_edges(candidates, is_match, weight="copies"))

    grouped = vectors.join(cliques, "id", "left").select(
        "id", "copies", coalesce("group", "id").alias("group")
    )
    clique_links = store(
        grouped.groupBy("group").agg((F.sum("copies") - 1).alias("links"))
    )
    counts = (
        grouped.join(clique_links, "group")
        .select("id", "links")
        .union(links.select("id", "links"))
    )
    link_counts = counts.groupBy("id").agg(F.sum("links").alias("n_links"))
    return links.select("id", "root").union(cliques), link_counts


def _group_near_centres(pivot_tiles: DataFrame, threshold: float) -> DataFrame:
    """Assign vectors within half the threshold angle of a cluster centroid to the same `group`.

    Each group is a clique, so its links can be counted without pairwise comparisons.
    """

    def sum_pivot_neighbours(tile: pa.RecordBatch) -> Sequence:
        vectors = from_lists(tile["vector"])
        pivot = tile["id"].index(tile["pivot"][0]).as_py()
        unit_vectors = to_unit_vectors(vectors, vectors.sizes()[pivot])
        return tile["pivot"][:1], [
            unit_vectors[unit_vectors @ unit_vectors[pivot] >= threshold].sum(axis=0)
        ]

    def dot(left_col: str, right_col: str) -> Column:
        products = zip_with(left_col, right_col, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), operator.add)

    centroids = store(
        map_groups(
            pivot_tiles,
            "tile",
            sum_pivot_neighbours,
            "pivot bigint, total array<double>",
        )
        .select("pivot", posexplode("total").alias("axis", "total"))
        .groupBy("pivot", "axis")
        .agg(F.sum("total").alias("total"))
        .groupBy("pivot")
        .agg(sort_array(collect_list(struct("axis", "total")))["total"].alias("centre"))
    )
    norms = sqrt(dot("vector", "vector") * dot("centre", "centre"))
    in_radius = (
        dot("vector", "centre")
        > (math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE) * norms
    )
    members = assign_pivot_groups(
        pivot_tiles.join(centroids, "pivot").filter(in_radius)
    )
    min_ids = store(members.groupBy("group").agg(F.min("id").alias("first")))
    return store(
        members.join(min_ids, "group").select("id", col("first").alias("group"))
    )


def _fit_encoder(
    vectors: DataFrame, threshold: float, recall: float, training_rows: int
) -> BinaryEncoder:
    sample_array = (
        sample_by_hash(vectors, "id", training_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sample_array):
        return BinaryEncoder(np.zeros(1), np.zeros((1, 0)), tables=1, radius=0.0)
    sample = from_lists(sample_array)
    unit_vectors = to_unit_vectors(sample, int(np.median(sample.sizes())))
    key_bits = int(np.clip(vectors.count().bit_length() + SPARE_BITS, *WIDTH_RANGE))
    return fit_binary_encoder(unit_vectors, key_bits, threshold, recall)


def _encode_vectors(
    vectors: DataFrame, encoder: BinaryEncoder
) -> tuple[DataFrame, DataFrame]:
    """Return each vector's binary code and its bucket key in every hash table."""

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        substrings = encoder.substrings(
            to_unit_vectors(from_lists(batch["vector"]), len(encoder.mean))
        )
        keys = substrings + (np.arange(encoder.tables) << 32)
        return (
            batch["id"],
            from_matrix(substrings).to_binary(),
            from_matrix(keys).to_lists(),
        )

    schema = "id bigint, code binary, keys array<bigint>"
    encoded_df = store(
        map_batches(
            vectors.select("id", "vector"), encode_batch, schema, sized_by="vector"
        )
    )
    return encoded_df.drop("keys"), encoded_df.select(
        "id", posexplode("keys").alias("band", "key")
    )


def _is_first_near_collision(
    radius: float, tile: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Flag pairs within Hamming `radius` whose first shared bucket is in this neighbourhood.

    A pair can collide in several neighbourhoods; this ensures it is counted exactly once.
    """
    codes = to_matrix(tile["code"], np.uint32)
    band_mask = band_matrix(tile, codes.shape[1])

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        difference = codes[left] ^ codes[right]
        distance = np.bitwise_count(difference).sum(axis=1)
        return (distance <= radius) & band_mask[left, np.argmin(difference, axis=1)]

    return evaluate_in_batches(is_candidate, first, second)


def _meets_cosine_threshold(
    threshold: float, tile: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    vectors = from_lists(tile["vector"])
    dims = vectors.sizes()
    unit_vectors = to_unit_vectors(vectors, dims.max())
    return ((unit_vectors @ unit_vectors.T)[first, second] >= threshold) & (
        dims[first] == dims[second]
    )
