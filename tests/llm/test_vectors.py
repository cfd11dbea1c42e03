import math

import numpy as np
import pytest

from tallyforge.llm import sql, vector_search
from tallyforge.llm.approximation_file import find_top_k, build_page, scan_page
from tallyforge.llm.binary_codes import fit_binary_encoder, learn_rotation
from tallyforge.llm.queries import embedding_duplicates, nearest_embeddings
from tallyforge.llm.similar_embeddings import embedding_duplicate_groups
from tallyforge.llm.vector_search import find_top_k_matches
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support.frames import assert_matches_sql, assert_rows, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
DIMENSIONS = 32
INVALID_EMBEDDINGS = [
    None,
    [],
    *([invalid] + [1.0] * 31 for invalid in (None, float("nan"), float("-inf"))),
]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_near_centres(centres, noise_scale, rng):
    return l2_normalize(
        l2_normalize(centres)
        + noise_scale * l2_normalize(rng.standard_normal(centres.shape))
    )


def to_embedding_rows(vectors):
    return list(enumerate(np.asarray(vectors, np.float32).tolist()))


def brute_force_groups(rows):
    ids, vectors = zip(*rows)
    unit_vectors = l2_normalize(np.array(vectors))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, degrees)
    ]


def brute_force_matches(rows, query_ids, k):
    quantized = {
        vec_id: np.array([math.floor(1024 * x) for x in vector], object)
        for vec_id, vector in rows
    }
    expected = []
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id in quantized
            if vec_id != query_id and len(quantized[vec_id]) == len(quantized[query_id])
        ]
        top_k = sorted(
            (-int(quantized[query_id] @ quantized[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return expected


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    assert_rows(embedding_duplicates(spark, sample_dir), brute_force_groups(rows))


def test_dense_clusters_duplicates_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((300, DIMENSIONS))
    cluster = sample_near_centres(
        np.tile(base_vectors[0], (200, 1)), rng.uniform(0.01, 0.2, (200, 1)), rng
    )
    rows = to_embedding_rows(
        [
            *base_vectors,
            *cluster,
            *[cluster[5]] * 50,
            *sample_near_centres(base_vectors[1:40], 0.15, rng) * 1e20,
        ]
    )
    singletons = list(
        enumerate(
            [*INVALID_EMBEDDINGS, *[[0.0] * DIMENSIONS] * 2, rows[50][1] + [0.0]], 1000
        )
    )
    df = spark.createDataFrame(
        [*rows, *singletons, rows[0], (None, rows[0][1])], EMBEDDINGS_SCHEMA
    )
    df = with_conflicting_columns(df, "id", "vector", "kept")
    actual = embedding_duplicate_groups(df, block_vectors=16)
    assert_rows(
        actual,
        brute_force_groups(rows)
        + [(vec_id, 0, vec_id, True) for vec_id, _ in singletons],
    )


@pytest.mark.parametrize("offset", [0, 1.5])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((1500, DIMENSIONS)) + offset
    rows = to_embedding_rows([*centres, *sample_near_centres(centres, 0.33, rng)])
    expected_degrees = {
        vec_id: degree for vec_id, degree, *_ in brute_force_groups(rows)
    }
    actual = embedding_duplicate_groups(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    ).collect()
    assert 500 < sum(expected_degrees.values()) < 2500
    assert all(row.n_links <= expected_degrees[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.99 * sum(expected_degrees.values())


def test_rotation_reduces_quantization_loss_and_balances_bits():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((2000, 8)) * [8, 4, 2, 1, 1, 1, 0.2, 0.1]
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(8))
    assert np.abs(points @ rotation).sum() > 1.3 * np.abs(points).sum()
    unit_vectors = l2_normalize(points + 3)
    popcounts = np.bitwise_count(
        fit_binary_encoder(unit_vectors, 8, 0.95, 0.9).substrings(unit_vectors)
    )
    assert popcounts.mean() == pytest.approx(4, abs=0.4)


def test_sample_search_matches_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), sample_dir, sql.NEAREST_EMBEDDINGS
    )


def test_multi_page_search_handles_ties_and_edge_case_rows(spark):
    rng = np.random.default_rng(3)
    ternary_vectors = rng.integers(-1, 2, (200, DIMENSIONS))
    rows = to_embedding_rows(
        [
            *ternary_vectors,
            *[ternary_vectors[0]] * 100,
            *rng.normal(0, 0.3, (200, DIMENSIONS)),
        ]
    )
    rows += [(600, [0.0] * DIMENSIONS), (610, [1.0, -0.0001]), (611, [-2.0, 3.0])]
    ignored_rows = [*enumerate(INVALID_EMBEDDINGS, 995), (None, rows[1][1]), rows[10]]
    df = with_conflicting_columns(
        spark.createDataFrame(rows + ignored_rows, EMBEDDINGS_SCHEMA),
        "id",
        "score",
        "rank",
    )
    queries_df = df.filter("vec_id % 5 = 0")
    actual = find_top_k_matches(
        df, queries_df, page_components=2000, block_components=1000
    )
    assert_rows(
        actual,
        brute_force_matches(
            rows, [vec_id for vec_id, _ in rows if vec_id % 5 == 0], 10
        ),
    )


def test_query_fetches_exact_vectors_from_few_pages(spark, monkeypatch):
    request_counts = []
    original_read = vector_search._read_exact

    def read_spy(requests_df, *args):
        request_counts.append(requests_df.count())
        return original_read(requests_df, *args)

    monkeypatch.setattr(vector_search, "_read_exact", read_spy)
    rows = to_embedding_rows(
        np.random.default_rng(5).standard_normal((3000, DIMENSIONS))
    )
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    actual = find_top_k_matches(
        df, df.filter("vec_id < 20"), k=2, page_components=100 * DIMENSIONS
    )
    assert_rows(actual, brute_force_matches(rows, range(20), 2))
    assert request_counts[0] < 20 * 31 / 4


def test_large_vectors_raise_only_when_returned_score_overflows(spark):
    vectors = [
        [1, 0],
        [3e6, 0],
        [0.5, 0.25],
        [1, -1],
        [-1e30, -1e30],
        [-2e6, 1e-3],
        [-1e-30, 0],
    ]
    rows = to_embedding_rows(vectors)
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    actual = find_top_k_matches(df, df.filter("vec_id < 4"), k=5)
    assert_rows(actual, brute_force_matches(rows, range(4), 5))
    with pytest.raises(Exception, match="score of 4 and 5 exceeds 64 bits"):
        find_top_k_matches(df, df.filter("vec_id = 4"), k=1).collect()


def test_score_bounds_are_valid_and_prune_most_reads():
    vectors = np.random.default_rng(4).integers(-500, 500, (4000, 64))
    page = build_page(np.arange(4000), vectors)
    (lower,), (upper,) = page.score_bounds(vectors[:1])
    exact_scores = vectors @ vectors[0]
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    (candidates,) = scan_page(page, page.ids[:1], vectors[:1], 10)
    _, scores, read_count = find_top_k(page.ids, vectors, vectors[0], candidates, 10)
    assert (
        scores.tolist() == sorted(exact_scores[1:], reverse=True)[:10]
        and read_count < 100
    )


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert (
        embedding_duplicate_groups(empty_df).count()
        == find_top_k_matches(empty_df, empty_df).count()
        == 0
    )
