import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyforge.llm import hyperminhash, near_duplicates
from tallyforge.llm.arrays import RaggedArray, sizes_to_bounds
from tallyforge.llm.components import connected_components
from tallyforge.llm.near_duplicates import near_duplicate_groups
from tallyforge.llm.neighbourhoods import build_pair_tiles, screen
from tallyforge.llm.prefix_filter import find_prefix_neighbourhoods
from tallyforge.llm.queries import document_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_words,
    get_shingles,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows, read_table_rows


def brute_force_clusters(rows):
    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_templated_documents(count, choices):
    """Yield documents from a synthetic 200-word template with eight randomly filled slots.

    Two documents are near-duplicates if at least three slots match.
    """
    rng = random.Random(count)
    words = generate_words(5, 200)
    for doc_id in range(count):
        words[12::25] = [f"value{rng.randrange(choices)}" for _ in range(8)]
        yield doc_id, " ".join(words)


def sketches_of(*hash_sets):
    sorted_hashes = np.concatenate([np.sort(hashes) for hashes in hash_sets])
    return hyperminhash.build_sketches(
        RaggedArray(
            sorted_hashes, sizes_to_bounds([len(hashes) for hashes in hash_sets])
        )
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows(document_duplicates(spark, sample_dir), brute_force_clusters(rows))


def test_edge_case_rows_and_skewed_buckets_match_brute_force(spark):
    rng = random.Random(0)
    base_words = generate_words(1, 120)
    long_words = generate_words(2, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "É",
        "é",
        "a b c d e",
        "a b c d",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        " ".join(long_words),
        " ".join(long_words[:-9000]),
    ]
    for variant in range(150):
        mutation_rate = rng.choice([0.005, 0.02, 0.04, 0.08])
        texts.append(
            " ".join(
                f"x{variant}" if rng.random() < mutation_rate else word
                for word in base_words
            )
        )
    chain = generate_words(3, 400)
    template = generate_words(4, 40)
    texts += [" ".join(chain[start : start + 74]) for start in range(0, 320, 10)]
    texts += [
        " ".join(template + generate_words(100 + n, 4 + n % 20)) for n in range(80)
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**20), len(texts)), texts))
    rows += [rows[-1], rows[40], (None, texts[-1])]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "id", "digest", "kept", "component_id"
    )
    assert_rows(
        near_duplicate_groups(docs, block_documents=16), brute_force_clusters(rows)
    )


def test_templated_documents_match_brute_force_with_bounded_tile_rows(
    spark, monkeypatch
):
    tile_row_counts = []
    rows = list(make_templated_documents(800, choices=12))

    def screen_spy(tiles, predicate):
        tile_row_counts.append(tiles.count())
        return screen(tiles, predicate)

    monkeypatch.setattr(near_duplicates, "screen", screen_spy)
    result_df = near_duplicate_groups(
        spark.createDataFrame(rows, DOCS_SCHEMA), block_documents=8
    )
    assert_rows(result_df, brute_force_clusters(rows))
    assert sum(tile_row_counts) < 40 * len(rows)


def test_tile_rows_scale_linearly_for_templates_with_rare_values(spark):
    def count_tile_rows(num_docs):
        texts = spark.createDataFrame(
            make_templated_documents(num_docs, num_docs // 20), "id bigint, text string"
        )
        members = find_prefix_neighbourhoods(texts, 0.75, 5).selectExpr(
            "*", "1 / 192 AS cost"
        )
        return build_pair_tiles(
            members, spark.range(0).selectExpr("id", "id AS group")
        ).count()

    assert count_tile_rows(4000) < 4.4 * count_tile_rows(1000)


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_prefix_filter_finds_all_pairs_at_or_above_threshold(spark, threshold):
    rng = random.Random(3)
    shingle_sets = [
        set(rng.sample("abcdefghijklmn", rng.randint(1, 12))) for _ in range(300)
    ]
    texts = spark.createDataFrame(
        enumerate(map(" ".join, shingle_sets)), "id bigint, text string"
    )
    pivots = defaultdict(set)
    for row in find_prefix_neighbourhoods(texts, threshold, width=1).collect():
        pivots[row.id].add(row.pivot)
    pairs = combinations(enumerate(shingle_sets), 2)
    similarities = {
        (a, b): len(left & right) / len(left | right) for (a, left), (b, right) in pairs
    }
    assert threshold in similarities.values()
    assert all(
        pivots[a] & pivots[b]
        for (a, b), jaccard in similarities.items()
        if jaccard >= threshold
    )


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS_SCHEMA)).count() == 0


def test_registers_encode_leading_zeros_and_mantissa():
    bucket_bits = 5 << 56
    remaining_bits = 0b001_1000000001 << 43
    (registers,) = sketches_of(
        np.array([bucket_bits | remaining_bits, bucket_bits | 1 << 55], np.uint64)
    )
    assert registers[5] == 3 << 10 | 0b1000000001
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [40, 400, 40_000])
def test_jaccard_estimates_are_unbiased(size):
    unions = np.random.default_rng(0).integers(2**64, size=(60, size), dtype=np.uint64)
    left = sketches_of(*unions[:, size // 8 :])
    right = sketches_of(*unions[:, : -size // 8])
    sizes = np.full(60, size - size // 8)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)


def test_expected_collisions_match_observed_for_disjoint_sets():
    hash_sets = np.random.default_rng(0).integers(
        2**64, size=(400, 3000), dtype=np.uint64
    )
    registers = sketches_of(*hash_sets)
    observed = (registers[:200, None] == registers[None, 200:]).sum(axis=2).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(3000, 3000), rel=0.15
    )


def test_tiles_skip_pairs_within_large_existing_cluster(spark):
    members = spark.range(5000).selectExpr(
        "0L pivot", "id", "array(0) bands", "0.01D cost"
    )
    tiles = build_pair_tiles(members, spark.range(4990).selectExpr("id", "0L AS group"))
    sizes = [row["count"] for row in tiles.groupBy("tile").count().collect()]
    assert sum(sizes) < 6000 and max(sizes) < 200


def test_connected_components_on_long_paths_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(1000, 1100), 100)
    edges = [*zip(path_nodes, path_nodes[1:]), *((n, n + 1) for n in range(64)), (7, 7)]
    edges += [(900, leaf) for leaf in range(500, 800)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
