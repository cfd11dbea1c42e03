"""Compare the members of hash buckets in bounded tiles, without materialising all candidate pairs.

Each bucket selects a pivot, and the buckets with the same pivot form its neighbourhood.
Near-duplicates share many buckets but few pivots, so their contents are shuffled only a few times.

A neighbourhood that fits in one block is a single tile. In a larger one, members are first compared
with the pivot only, which takes linear time and assigns most duplicates to one `group`. Pairs
within a group need no comparison, so the remaining tiles only pair members outside the main group
with all members. If those span many blocks, the neighbourhood is *oversized* and would need a
quadratic number of tiles.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from tallyforge.llm.arrays import from_lists
from tallyforge.llm.steps import map_groups, store

# Takes a tile and the row indices of its candidate pairs, and returns a boolean mask of matches.
PairPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

BOTH, LEFT, RIGHT = 0, -1, 1
PAIR_BATCH_SIZE = 8192
OVERSIZED_BLOCK_THRESHOLD = 3


def find_neighbourhoods(index: DataFrame, costs: DataFrame) -> DataFrame:
    """Convert an index of `id`, `band` and `key` into rows of `pivot`, `id`, `bands` and `cost`.

    Keys must differ between bands. A bucket's pivot is the member whose shared buckets have the
    largest total size, which tends to be the original of a group of duplicates. `costs` gives the
    fraction of a block that each `id` occupies.
    """
    index = store(index)
    shared_buckets = store(index.groupBy("key").count().filter(col("count") > 1))
    entries = store(index.join(shared_buckets, "key"))
    centrality = entries.groupBy("id").agg(F.sum("count").alias("company"))
    most_central = F.min(struct(-col("company"), "id"))["id"]
    pivots = store(
        entries.join(centrality, "id").groupBy("key").agg(most_central.alias("pivot"))
    )
    members = entries.join(pivots, "key").groupBy("pivot", "id")
    return store(members.agg(collect_set("band").alias("bands")).join(costs, "id"))


def build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of a multi-block neighbourhood with its pivot."""
    sizes = members.groupBy("pivot").agg(ceil(F.sum("cost")).alias("blocks"))
    multi_block_members = members.join(store(sizes.filter(col("blocks") > 1)), "pivot")
    is_pivot = col("id") == col("pivot")
    own_block = array(_assign_block(col("blocks")))
    blocks = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(own_block)
    return multi_block_members.withColumn("block", explode(blocks)).select(
        xxhash64("pivot", "block").alias("tile"),
        when(is_pivot, LEFT).otherwise(RIGHT).alias("side"),
        col("id").alias("group"),
        "pivot",
        "id",
        "bands",
        "blocks",
    )


def assign_pivot_groups(edges: DataFrame) -> DataFrame:
    """Assign each matched `id` its smallest matching pivot as its `group`."""
    return store(edges.groupBy("id").agg(F.min("pivot").alias("group")))


def find_oversized_neighbourhoods(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the `pivot`, `settled_blocks` and `loose_blocks` of each oversized neighbourhood."""
    return _compute_block_layouts(_with_groups(members, groups)).filter(
        col("loose_blocks") >= OVERSIZED_BLOCK_THRESHOLD
    )


def build_block_tiles(
    members: DataFrame, groups: DataFrame, oversized: DataFrame, seed: int
) -> DataFrame:
    """Randomly partition each `oversized` neighbourhood into blocks for within-block comparison."""
    num_blocks = col("settled_blocks") + col("loose_blocks")
    block = pmod(xxhash64("id", "pivot", lit(seed)), num_blocks)
    tile = xxhash64("pivot", block).alias("tile")
    side = lit(BOTH).alias("side")
    rows = _with_groups(members, groups).join(oversized, "pivot")
    return rows.select(tile, side, "group", "pivot", "id", "bands")


def build_pair_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build tiles that cover each cross-group pair in a neighbourhood exactly once."""
    members = _with_groups(members, groups)
    rows = members.join(_compute_block_layouts(members), "pivot")
    block = col("block")
    other = col("other")
    loose_blocks = col("loose_blocks")
    in_main_block = (col("group") == col("main_group")) & (col("settled_blocks") > 0)
    own_block = when(
        in_main_block, loose_blocks + _assign_block(col("settled_blocks"))
    ).otherwise(_assign_block(loose_blocks))
    num_paired_blocks = loose_blocks + when(in_main_block, 0).otherwise(
        col("settled_blocks")
    )
    return (
        rows.withColumn("block", own_block)
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(
            xxhash64("pivot", least(block, other), greatest(block, other)).alias(
                "tile"
            ),
            signum(block - other).cast("int").alias("side"),
            "group",
            "pivot",
            "id",
            "bands",
        )
    )


def screen(tiles: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Filter `tiles` to rows that match another row in the same tile according to `predicate`."""

    def filter_matched_rows(tile: pa.RecordBatch) -> Sequence:
        left, right = _find_matching_pairs(tile, predicate)
        return tile.take(np.union1d(left, right)).columns if len(left) else ()

    return map_groups(tiles, "tile", filter_matched_rows, tiles.schema.simpleString())


def find_tile_edges(
    tiles: DataFrame, predicate: PairPredicate, weight: str | None = None
) -> DataFrame:
    """Aggregate the pairs that satisfy `predicate` into one row per tile and matched member.

    `root` is the smallest id reachable from `id` within the tile, so these edges give the same
    connected components as the full set of pairs. `links` is the number of the member's neighbours,
    or the sum of their `weight` column if given.
    """

    def aggregate_edges(tile: pa.RecordBatch) -> Sequence:
        left, right = _find_matching_pairs(tile, predicate)
        if not len(left):
            return ()
        src = np.append(left, right)
        dst = np.append(right, left)
        weights = tile[weight].to_numpy()[dst] if weight else None
        degrees = np.bincount(src, weights, len(tile)).astype(np.int64)
        ids, matched = tile["id"].to_numpy(), degrees > 0
        roots = _find_local_roots(ids, src, dst)
        return (
            ids[matched],
            roots[matched],
            degrees[matched],
            tile["pivot"].to_numpy()[matched],
        )

    schema = "id bigint, root bigint, links bigint, pivot bigint"
    return map_groups(tiles, "tile", aggregate_edges, schema)


def evaluate_in_batches(
    predicate: Callable[..., np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply `predicate` to `PAIR_BATCH_SIZE` pairs at a time to bound memory use."""
    batches = [
        slice(start, start + PAIR_BATCH_SIZE)
        for start in range(0, len(left), PAIR_BATCH_SIZE)
    ]
    return np.concatenate([predicate(left[batch], right[batch]) for batch in batches])


def band_matrix(tile: pa.RecordBatch, min_bands: int = 0) -> np.ndarray:
    """Return a row-by-band mask of buckets shared with the pivot, at least `min_bands` wide."""
    row_bands = from_lists(tile["bands"])
    matrix = np.zeros((len(tile), max(min_bands, row_bands.values.max() + 1)), bool)
    matrix[row_bands.owners(), row_bands.values] = True
    return matrix


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, "id", "left").withColumn(
        "group", coalesce("group", "id")
    )


def _compute_block_layouts(members: DataFrame) -> DataFrame:
    """Compute the largest group and the block counts of each neighbourhood with multiple groups.

    `settled_blocks` counts the blocks reserved for the largest group, and `loose_blocks` the rest.
    """
    group_costs = members.groupBy("pivot", "group").agg(F.sum("cost").alias("cost"))
    total_cost = F.sum("cost")
    max_cost = F.max("cost")
    loose_blocks = greatest(ceil(total_cost - max_cost), lit(1))
    layouts = group_costs.groupBy("pivot").agg(
        count("*").alias("groups"),
        max_by("group", "cost").alias("main_group"),
        when(total_cost > 1, ceil(max_cost)).otherwise(0).alias("settled_blocks"),
        loose_blocks.alias("loose_blocks"),
    )
    return store(layouts.filter(col("groups") > 1))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("id"), greatest(num_blocks, lit(1)))


def _find_matching_pairs(
    tile: pa.RecordBatch, predicate: PairPredicate
) -> tuple[np.ndarray, np.ndarray]:
    side = tile["side"].to_numpy()
    group = tile["group"].to_numpy()
    bands = band_matrix(tile).astype(np.float32)
    is_candidate = (
        (side[:, None] + side == BOTH)
        & (group[:, None] < group)
        & (bands @ bands.T > 0)
    )
    left, right = np.nonzero(is_candidate)
    if not len(left):
        return left, right
    is_match = predicate(tile, left, right)
    return left[is_match], right[is_match]


def _find_local_roots(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return roots
