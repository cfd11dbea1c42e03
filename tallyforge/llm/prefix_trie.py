"""Build a prefix trie of conversations to find shared prefixes and the savings from reusing them.

Each turn is stored once under a `turn_ref`; later steps shuffle only references and fingerprints.
A conversation may be a *fork* that inherits its leading turns (its head) from a base conversation.
A fork's prefix fingerprints combine the head's fingerprint with those of its own suffix, so its
full text is never materialised. Prefixes with the same depth and fingerprint form a node, once the
turns they refer to are verified to be equal.

The trie is never traversed level by level, so the number of Spark steps is independent of depth.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tallyforge.llm.fingerprints import Fingerprints
from tallyforge.llm.steps import STORE_SETTINGS, store
from tallyforge.operators.joins import broadcast_if_small, join_materialized
from tallyforge.operators.ordering import add_row_index, running_sums
from tallyforge.session import configured

WORD = r"[^\x20\x09-\x0D]+"
FORK_SCHEMA = "conv_id bigint, base_id bigint, head_turns bigint"
TURN_COLUMNS = ["role", "text"]
NODE_KEYS = ["depth", "fingerprint"]


class PrefixTrie(NamedTuple):
    """A trie stored as three tables. Nodes are keyed by smallest member `conv_id` and `depth`.

    - `nodes` also has `parent_conv_id`, the `turn_ref` of the last turn (both null for the root),
      `n_convs` (member count), `n_children`, and two subtree totals that include the node itself:
      `n_leaves` and `saved_tokens`, the number of words that prefix sharing avoids reprocessing.
    - `ends` maps each conversation, `member_id`, to its terminal node.
    - `turns` maps each `turn_ref` to its `role` and `text`.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def build_prefix_trie(
    conversations: DataFrame,
    forks: DataFrame | None = None,
    monoid: Fingerprints = Fingerprints(),
) -> PrefixTrie:
    """Build a trie from the (`role`, `text`) sequence of each `conv_id`, ordered by `turn`.

    Each row of `forks` replaces the first `head_turns` turns of `conv_id` with the first
    `head_turns` input turns of `base_id` (all of them if it has fewer, none if it is missing). If a
    conversation has multiple fork rows, the smallest (`base_id`, `head_turns`) is used.

    A null `turn` sorts first, and a null role or text is treated as empty. Ties are broken by role
    and text, and duplicate rows count as separate turns. Extra columns and rows with a null
    `conv_id` are ignored. Long texts are compared in full. Empty input produces no nodes, not even
    a root. On a fingerprint collision, the grouping is retried with twice as many lanes.
    """
    turns = _index_turns(conversations)
    if forks is None:
        forks = conversations.sparkSession.createDataFrame([], FORK_SCHEMA)
    content = concat_ws(":", octet_length("role"), "role", "text")
    word_count = regexp_count("text", lit(WORD)).cast("long").alias("words")
    digest = unhex(sha2(content, 256)).alias("digest")
    turn_refs = store(turns.select("conv_id", "turn_ref", digest, word_count))
    layouts = store(_build_conversation_layouts(turn_refs, forks))
    while True:
        prefixes = store(_compute_prefix_fingerprints(turn_refs, layouts, monoid))
        groups = store(_group_prefixes(prefixes, monoid))
        if _hold_equal_turns(groups, prefixes, turns):
            break
        monoid = replace(monoid, lanes=2 * monoid.lanes)

    terminals = prefixes.filter(col("is_last")).select(
        *NODE_KEYS, col("conv_id").alias("member_id")
    )
    ends = _with_smallest_member(terminals, groups, "member_id", "conv_id").drop(
        "fingerprint"
    )
    return PrefixTrie(
        store(_build_nodes(groups, prefixes)),
        ends,
        turns.select("turn_ref", *TURN_COLUMNS),
    )


def _index_turns(conversations: DataFrame) -> DataFrame:
    """Assign each turn a global `turn_ref` index, so each conversation is a contiguous range."""
    filled_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in TURN_COLUMNS
    )
    turns = conversations.select(col("conv_id").cast("bigint"), "turn", *filled_cols)
    valid_turns = turns.filter(col("conv_id").isNotNull())
    with configured(turns.sparkSession, STORE_SETTINGS):
        return add_row_index(valid_turns, turns.columns, name="turn_ref")


def _build_conversation_layouts(turn_refs: DataFrame, forks: DataFrame) -> DataFrame:
    """Resolve forks into the ranges of turns that make up each conversation.

    A layout is `head` turns starting at `base_ref`, followed by the conversation's own turns
    except the first `skipped`.
    """
    range_aggs = F.min("turn_ref").alias("first_ref"), count("*").alias("own")
    turn_ranges = store(turn_refs.groupBy("conv_id").agg(*range_aggs))
    fork_spec = struct(
        [col(name).cast("bigint").alias(name) for name in ("base_id", "head_turns")]
    )
    deduped_forks = forks.groupBy("conv_id").agg(F.min(fork_spec).alias("wish"))
    base_ranges = turn_ranges.toDF("base_id", "base_ref", "available")
    resolved_forks = join_materialized(
        deduped_forks.select("conv_id", "wish.*"), base_ranges, ["base_id"]
    )
    num_skipped = greatest("head_turns", lit(0))
    head_length = least(num_skipped, zeroifnull("available"))
    return turn_ranges.join(resolved_forks, "conv_id", "left").select(
        *("conv_id", "first_ref", "base_ref"),
        num_skipped.alias("skipped"),
        head_length.alias("head"),
        (head_length + greatest(col("own") - num_skipped, lit(0))).alias("length"),
    )


def _compute_cumulative_fingerprints(
    turn_refs: DataFrame, layouts: DataFrame, monoid: Fingerprints
) -> DataFrame:
    """Compute running fingerprints over all input turns (`given`) and over the `suffix` only."""
    position = col("turn_ref") - col("first_ref")
    rows = join_materialized(turn_refs, layouts, ["conv_id"], "inner").withColumns(
        {
            "given": position,
            "suffix": position - col("skipped"),
            "last": monoid.single(col("digest")),
        }
    )
    scopes = ("given", "suffix")
    terms = {
        f"{scope}_{lane}": when(
            col(scope) >= 0, monoid.shifted(col("last"), col(scope), lane)
        )
        for scope in scopes
        for lane in monoid.names
    }

    def build_fingerprint(scope: str) -> Column:
        return monoid.build(lambda lane: col(f"{scope}_{lane}")).alias(scope)

    return running_sums(rows, ["conv_id"], col("given"), terms).select(
        *("conv_id", "turn_ref", "last", "words", "head", "length"),
        when(col("suffix") >= 0, col("head") + col("suffix") + 1).alias("depth"),
        when(col("head") > 0, col("base_ref") + col("head") - 1).alias("head_ref"),
        *map(build_fingerprint, scopes),
    )


def _compute_prefix_fingerprints(
    turn_refs: DataFrame, layouts: DataFrame, monoid: Fingerprints
) -> DataFrame:
    """Return one row per conversation and depth, fingerprinting its first `depth` turns."""
    cumulative = store(_compute_cumulative_fingerprints(turn_refs, layouts, monoid))
    input_prefixes = cumulative.select("turn_ref", "given", "last", "words")
    head_fingerprint = coalesce("given", monoid.empty())

    depths = layouts.withColumn("depth", explode(sequence(lit(0), "head")))
    base_turn_ref = when(col("depth") > 0, col("base_ref") + col("depth") - 1)
    heads = join_materialized(
        depths.withColumn("turn_ref", base_turn_ref), input_prefixes, ["turn_ref"]
    )

    suffix_turns = cumulative.filter(col("depth").isNotNull()).drop("given")
    head_lookup = input_prefixes.select(col("turn_ref").alias("head_ref"), "given")
    suffixes = join_materialized(suffix_turns, head_lookup, ["head_ref"])
    combined_fingerprint = monoid.concat(head_fingerprint, col("head"), col("suffix"))

    is_last = (col("depth") == col("length")).alias("is_last")
    columns = ["conv_id", "depth", "turn_ref", "last", "words", is_last]
    heads = heads.select(*columns, head_fingerprint.alias("fingerprint"))
    return heads.union(suffixes.select(*columns, combined_fingerprint))


def _group_prefixes(prefixes: DataFrame, monoid: Fingerprints) -> DataFrame:
    groups = prefixes.groupBy(NODE_KEYS).agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        bool_and("is_last").alias("is_leaf"),
        F.min("words").alias("words"),
        F.min("turn_ref").alias("turn_ref"),
        (F.min("turn_ref") < F.max("turn_ref")).alias("needs_proof"),
        monoid.build(lambda lane: F.min(col("last")[lane])).alias("last"),
    )
    parent = monoid.strip(col("fingerprint"), col("depth") - 1, col("last"))
    return groups.withColumn("parent", parent).drop("last")


def _hold_equal_turns(groups: DataFrame, prefixes: DataFrame, turns: DataFrame) -> bool:
    """Return whether each group's prefixes end in the same turn, ruling out fingerprint collisions.

    Prefixes with the same fingerprint and last turn also have the same parent fingerprint, so they
    are equal by induction. Texts are read only for groups with more than one distinct `turn_ref`.
    """
    unverified = groups.filter(col("needs_proof")).select(NODE_KEYS)
    members = join_materialized(
        prefixes.select(*NODE_KEYS, "turn_ref"), unverified, NODE_KEYS, "left_semi"
    )
    refs_to_verify = broadcast_if_small(store(members.distinct()))
    turn = struct(TURN_COLUMNS)
    differs = (F.min(turn) != F.max(turn)).alias("differs")
    return (
        turns.join(refs_to_verify, "turn_ref")
        .groupBy(NODE_KEYS)
        .agg(differs)
        .filter("differs")
        .isEmpty()
    )


def _build_nodes(groups: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Build the node table with parent references, child counts and subtree totals.

    Each node's metrics are attributed to its smallest member, which also belongs to all of its
    ancestors. A node's subtree total is therefore the sum of the metrics attributed to its members
    at that depth or deeper.
    """
    metrics = {
        "n_leaves": zeroifnull(col("is_leaf").cast("long")),
        "saved_tokens": zeroifnull((col("n_convs") - 1) * col("words")),
    }
    join_keys = ["conv_id", "depth"]
    node_stats = groups.select(*join_keys, "is_leaf", "n_convs", "words")
    prefix_stats = store(
        prefixes.select("conv_id", *NODE_KEYS).join(node_stats, join_keys, "left")
    )
    depth_desc = bitwise_not("depth")
    member_totals = running_sums(prefix_stats, ["conv_id"], depth_desc, metrics).select(
        *NODE_KEYS, *metrics
    )

    parent_keys = {"depth": col("depth") - 1, "fingerprint": col("parent")}
    children = (
        groups.filter(col("depth") > 0)
        .withColumns(parent_keys)
        .select(*NODE_KEYS, "conv_id")
    )
    node_totals = (
        member_totals.unionByName(children, allowMissingColumns=True)
        .groupBy(NODE_KEYS)
        .agg(
            count("conv_id").alias("n_children"),
            *(F.sum(metric).alias(metric) for metric in metrics),
        )
    )
    nodes = groups.join(node_totals, NODE_KEYS).withColumns(parent_keys)
    return _with_smallest_member(nodes, groups, "conv_id", "parent_conv_id").select(
        "conv_id",
        (col("depth") + 1).alias("depth"),
        when(col("depth") >= 0, col("parent_conv_id")).alias("parent_conv_id"),
        *("turn_ref", "n_convs", "n_children", *metrics),
    )


def _with_smallest_member(
    rows: DataFrame, groups: DataFrame, member_col: str, name: str
) -> DataFrame:
    """Add the smallest member of each row's node as column `name`.

    Most nodes have a single member, already given by `member_col`, so only shared nodes are joined.
    """
    shared_nodes = groups.filter(col("n_convs") > 1).select(
        *NODE_KEYS, col("conv_id").alias(name)
    )
    return join_materialized(rows, shared_nodes, NODE_KEYS).withColumn(
        name, coalesce(name, member_col)
    )
