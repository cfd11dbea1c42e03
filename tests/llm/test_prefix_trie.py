"""Check the prefix trie against a brute-force reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tallyforge.llm import digests, prefix_trie
from tallyforge.llm.fingerprints import Fingerprints
from tallyforge.llm.prefix_trie import FORK_SCHEMA, build_prefix_trie
from tallyforge.llm.queries import trie_report
from tallyforge.operators import ordering
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support.frames import assert_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expand_conversations(rows, forks=()):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    turns_by_id = {
        conv_id: tuple(row[2:] for row in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }
    return turns_by_id | {
        conv_id: turns_by_id.get(base_id, ())[:prefix_len]
        + turns_by_id[conv_id][prefix_len:]
        for conv_id, base_id, prefix_len in sorted(forks, reverse=True)
        if conv_id in turns_by_id
    }


def brute_force_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    child_counts, leaf_counts, saved_words = (defaultdict(int) for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        member_ids, parent = members[node], node[:-1]
        leaf_counts[node] += not child_counts[node]
        if node:
            saved_words[node] += (len(member_ids) - 1) * len(split_words(node[-1][1]))
            child_counts[parent] += 1
            leaf_counts[parent] += leaf_counts[node]
            saved_words[parent] += saved_words[node]
        terminal_ids = ",".join(
            str(member) for member in member_ids if conversations[member] == node
        )
        stats = (
            len(member_ids),
            child_counts[node],
            leaf_counts[node],
            saved_words[node],
        )
        parent_id = members[parent][0] if node else None
        yield member_ids[0], len(node), parent_id, *stats, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def generate_conversations(count, seed=0):
    rng = random.Random(seed)
    rows = [
        (
            conv_id,
            3 * turn,
            rng.choice(["user", "user", "bot"]),
            rng.choice(["hi", "so be it"]),
        )
        for conv_id in range(-5, count)
        for turn in range(rng.randint(1, 7))
    ]
    forks = [
        (n, rng.randrange(count + 20), rng.randint(0, 9))
        for n in range(0, count + 5, 2)
    ]
    return rows, forks


def test_fingerprint_concat_is_associative_noncommutative_and_invertible(spark):
    monoid = Fingerprints(lanes=1)
    a, b, c = (monoid.single(lit(name)) for name in "abc")
    large_offset, one = lit(70_000_000), lit(1)
    checks_df = spark.range(1).select(
        monoid.concat(monoid.concat(a, large_offset, b), large_offset + 1, c)
        == monoid.concat(a, large_offset, monoid.concat(b, one, c)),
        monoid.concat(a, one, b) != monoid.concat(b, one, a),
        monoid.concat(monoid.empty(), lit(0), a) == a,
        monoid.strip(monoid.concat(a, large_offset, b), large_offset, b) == a,
    )
    assert all(checks_df.first())


def test_resolves_forks_of_short_missing_and_forked_bases_with_small_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "SCAN_BLOCK_BITS", 1)
    monkeypatch.setattr(digests, "PIECE_BITS", 3)
    rows, forks = generate_conversations(200)
    forks += [(1, 999, 50), (3, 4, 2), (3, 7, 1)]
    report = trie_report(
        spark.createDataFrame(rows, TURNS_SCHEMA),
        spark.createDataFrame(forks, FORK_SCHEMA),
    )
    assert_rows(report, brute_force_trie(expand_conversations(rows, forks)))


def test_detects_fingerprint_collisions_and_round_trips_turns(spark, monkeypatch):
    check_results = []
    original_check = prefix_trie._hold_equal_turns

    def check_spy(*tables):
        check_results.append(original_check(*tables))
        return check_results[-1]

    monkeypatch.setattr(prefix_trie, "_hold_equal_turns", check_spy)
    rows, forks = generate_conversations(120)
    tables = spark.createDataFrame(rows, TURNS_SCHEMA), spark.createDataFrame(
        forks, FORK_SCHEMA
    )
    trie = build_prefix_trie(*tables, Fingerprints(lanes=1, prime=251))
    assert not check_results[0] and check_results[-1]

    node_rows = trie.nodes.join(trie.turns, "turn_ref").collect()
    nodes = {(row.conv_id, row.depth): row for row in node_rows}

    def reconstruct_turns(conv_id, depth):
        node = nodes.get((conv_id, depth))
        return (
            (*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text))
            if depth
            else ()
        )

    reconstructed = {
        end.member_id: reconstruct_turns(end.conv_id, end.depth)
        for end in trie.ends.collect()
    }
    assert reconstructed == expand_conversations(rows, forks)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [(n, 0, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, None, None, None),
        (20, -1, "b", "x"),
        (20, -1, "a", "y"),
        (None, 0, "a", "b"),
    ]
    rows += [(21, 5, "", ""), (21, 6, "a", "y"), (21, 6, "a", "y")]
    rows += [(22, 0, "ab", ""), (23, 0, "a", "b")]
    rows += [
        (2**63 - 1, 0, "user", long_text),
        (-(2**63), 0, "user", long_text),
        (24, 0, "user", long_text + "."),
    ]
    rows += [(n, turn, "user", "again") for n in (30, 31) for turn in range(20 * n)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "depth", "turn_ref", "fingerprint"
    )
    assert_rows(trie_report(df), brute_force_trie(expand_conversations(rows)))


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "hi")]])
def test_handles_empty_input_and_conversation_without_turns(spark, rows):
    forks = [(1, 0, 3)]
    report = trie_report(
        spark.createDataFrame(rows, TURNS_SCHEMA),
        spark.createDataFrame(forks, FORK_SCHEMA),
    )
    assert_rows(report, brute_force_trie(expand_conversations(rows, forks)))
