"""Merkle trees over indexed leaves, with inclusion proofs computed by a butterfly exchange.

A *partition* is an aligned range of leaves that forms a shallow subtree, which is hashed locally.
In round r, partitions whose indices differ only in digit r exchange their current roots, and each
computes the hash of their common parent. After the last round every partition has the tree's root
and all siblings on the path to it, so no top-down pass is needed.

Each tree is padded with empty partitions to complete its exchange groups. They add no nodes but
forward the hashes they receive, so no partition has to send data outside its own group.

A *proof* lists, from leaf to root, the sibling hashes `before` and `after` each node as
concatenated hex strings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyforge.functions.numeric import integer_divide
from tallyforge.llm.steps import store
from tallyforge.operators.columns import compute_once, other_columns
from tallyforge.operators.joins import join_materialized

PROOF_TYPE = "array<struct<before string, after string>>"
PARTITION_KEYS = ["tree", "partition"]


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout with up to `fanout` children per node.

    `local_levels` sets the partition size and does not affect any hash.
    """

    fanout: int = 8
    local_levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError(
                "A tree needs a fanout of at least 2, and a partition a level."
            )

    def height(self, n_nodes: int) -> int:
        """Return the number of levels needed to reduce `n_nodes` nodes to a single root."""
        return 0 if n_nodes <= 1 else 1 + self.height(-(-n_nodes // self.fanout))


def sha256(*parts: Column | str) -> Column:
    """Return the lowercase hex digest of the concatenated `parts`, or null if any part is null."""
    return sha2(concat(*parts), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda node, step: sha256(step.before, node, step.after)
    )


def exchange_roots(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Compute the Merkle `root` and the subtree's `proof` for each `tree` and `partition`.

    `leaves` needs a non-null `tree`, a contiguous zero-based `position` per tree, and a `leaf`.
    """
    subtrees = _build_local_trees(leaves.select("tree", "position", "leaf"), shape)
    sizes = store(leaves.groupBy("tree").agg(F.count("*").alias("size")))
    height = shape.height(sizes.agg(F.max("size")).first()[0] or 0)
    level_flags = [col("size") > shape.fanout**level for level in range(height)]
    local_height = sum(
        (level.cast("int") for level in level_flags[: shape.local_levels]), lit(0)
    )
    round_flags = level_flags[shape.local_levels :]

    level_roots = array(
        [col(f"level_{level}")[0] for level in range(shape.local_levels + 1)]
    )
    state = join_materialized(
        subtrees.select(*PARTITION_KEYS, level_roots.alias("tops")),
        sizes,
        ["tree"],
        "inner",
    )
    state = state.select(
        *PARTITION_KEYS, "size", col("tops")[local_height].alias("root")
    )
    state = _pad_subtrees(state, round_flags, shape).withColumn(
        "proof", array().cast(PROOF_TYPE)
    )
    for digit, is_active in enumerate(round_flags):
        state = _run_exchange_round(state, shape.fanout**digit, is_active, shape)
    return store(
        state.filter(~col("is_padding")).select(*PARTITION_KEYS, "root", "proof")
    )


def with_proofs(
    leaves: DataFrame, partitions: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add the `root` and full `proof` to each leaf, using `partitions` from `exchange_roots`."""

    def build_local_proof(row: Column, leaf_index: Column) -> Column:
        steps = []
        for level in range(shape.local_levels):
            node = integer_divide(leaf_index, shape.fanout**level).cast("int")
            siblings = F.slice(
                f"level_{level}", node - node % shape.fanout + 1, shape.fanout
            )
            has_parent = (size("proof") > 0) | (size(f"level_{level}") > 1)
            steps.append(
                when(
                    has_parent, _build_proof_step(siblings, node % shape.fanout, shape)
                )
            )
        return struct(row.alias("row"), array_compact(array(steps)).alias("local"))

    joined = _build_local_trees(leaves, shape).join(
        partitions.hint("shuffle_hash"), PARTITION_KEYS
    )
    rows = joined.select(
        "tree", "root", "proof", inline(transform("rows", build_local_proof))
    )
    return rows.select("tree", "row.*", "root", concat("local", "proof").alias("proof"))


def _build_local_trees(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Collect each partition's sorted `rows` and compute the node hashes at each subtree level."""
    partition = integer_divide("position", shape.fanout**shape.local_levels).alias(
        "partition"
    )
    row = struct("position", *other_columns(leaves, "tree", "position"))
    trees = leaves.groupBy("tree", partition).agg(
        sort_array(collect_list(row)).alias("rows")
    )

    def compute_parent_hashes(level_col: str) -> Column:
        return transform(
            sequence(lit(1), size(level_col), lit(shape.fanout)),
            lambda start: sha256(
                array_join(F.slice(level_col, start, shape.fanout), "")
            ),
        )

    trees = compute_once(trees, "level_0", col("rows.leaf"))
    for level in range(shape.local_levels):
        trees = compute_once(
            trees, f"level_{level + 1}", compute_parent_hashes(f"level_{level}")
        )
    return trees


def _pad_subtrees(
    state: DataFrame, round_flags: list[Column], shape: TreeShape
) -> DataFrame:
    """Pad the last subtree under each root. This less than doubles the number of partitions."""
    count = integer_divide(col("size") - 1, shape.fanout**shape.local_levels) + 1
    stride = lit(1)
    for digit, is_active in enumerate(round_flags):
        stride = when(is_active, shape.fanout**digit).otherwise(stride)
    is_padding = col("is_padding")
    return (
        state.withColumn("is_padding", explode(lit([False, True])))
        .filter(~is_padding | (col("partition") < pmod(-count, stride)))
        .withColumn(
            "partition", col("partition") + when(is_padding, count).otherwise(0)
        )
        .withColumn("root", when(~is_padding, col("root")))
    )


def _run_exchange_round(
    state: DataFrame, stride: int, is_active: Column, shape: TreeShape
) -> DataFrame:
    """Exchange roots among partitions that are multiples of `stride` apart under one parent."""
    digit = (integer_divide("partition", stride) % shape.fanout).cast("int")
    window = Window.partitionBy("tree", col("partition") - digit.cast("long") * stride)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    parent_hash = when(size("run") > 0, sha256(array_join("run", "")))
    extended_proof = array_append("proof", _build_proof_step(col("run"), digit, shape))
    return (
        state.withColumn(
            "run", collect_list("root").over(full_window.orderBy("partition"))
        )
        .withColumn("root", when(is_active, parent_hash).otherwise(col("root")))
        .withColumn("proof", when(is_active, extended_proof).otherwise(col("proof")))
        .drop("run")
    )


def _build_proof_step(siblings: Column, index: Column, shape: TreeShape) -> Column:
    sides = {
        "before": F.slice(siblings, 1, index),
        "after": F.slice(siblings, index + 2, shape.fanout),
    }
    return struct([array_join(nodes, "").alias(name) for name, nodes in sides.items()])
