from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import holders, repeated_passages
from tallyforge.llm.arrays import RaggedArray, sizes_to_bounds
from tallyforge.llm.compact_windows import compact_windows, find_overlaps
from tallyforge.llm.queries import documents_without_repeats
from tallyforge.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_words,
    get_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import assert_rows, read_table_rows

HASHES = st.integers(0, 6).map(lambda level: level << 60)
POSITIONS = st.integers(0, 250)


def find_repeated_words(texts, length):
    """Return each document's word positions covered by a `length`-gram seen in a lower doc_id."""
    seen, repeated = set(), {}
    for doc_id in sorted(texts):
        ngram_hashes = list(map(hash, get_ngrams(split_words(texts[doc_id]), length)))
        starts = [
            start for start, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen
        ]
        repeated[doc_id] = {
            start + offset for start in starts for offset in range(length)
        }
        seen.update(ngram_hashes)
    return repeated


def removed_words(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.stop)
    }


def run_passage_deduplication(spark, documents):
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(documents)]
    result = remove_repeated_passages(spark.createDataFrame(rows, DOCS_SCHEMA))
    return [row.text.split() for row in result.orderBy("doc_id").collect()]


@settings(deadline=None)
@given(st.lists(st.lists(HASHES, max_size=30), max_size=4), st.integers(1, 8))
def test_compact_windows_cover_each_span_once_with_its_min_hash(sequences, width):
    hashes = RaggedArray(
        np.array(sum(sequences, []), np.uint64),
        sizes_to_bounds(list(map(len, sequences))),
    )
    actual = [
        (sequence_id, span, value)
        for sequence_id, value, start, stop in zip(*compact_windows(hashes, width))
        for span in range(start, stop)
    ]
    assert actual == [
        (sequence_id, start, min(window))
        for sequence_id, sequence in enumerate(sequences)
        for start, window in enumerate(get_ngrams(sequence, width))
    ]


@given(
    st.lists(st.tuples(st.booleans(), st.integers(0, 20), st.integers(1, 9))),
    st.integers(1, 3),
)
def test_interval_join_matches_brute_force_overlap_counts(intervals, min_depth):
    is_group_start, start, length = np.array(intervals, int).reshape(-1, 3).T
    is_group_start[:1] = 1
    groups = np.flatnonzero(is_group_start)[is_group_start.cumsum() - 1]
    depths = Counter(
        (g, pos) for g, a, n in zip(groups, start, length) for pos in range(a, a + n)
    )
    overlaps = zip(*find_overlaps(is_group_start > 0, start, start + length, min_depth))
    positions = [
        (group, pos) for group, low, high in overlaps for pos in range(low, high)
    ]
    assert positions == sorted(
        position for position, count in depths.items() if count >= min_depth
    )


def test_removes_all_exact_repeats_from_sample_with_few_false_positives(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    exact_repeats = find_repeated_words(texts, 50)
    shingle_repeats = find_repeated_words(texts, 5)
    rows = documents_without_repeats(spark, sample_dir).collect()
    assert len(rows) == len(texts) and sum(map(len, exact_repeats.values())) > 0
    for row in rows:
        removed, words = removed_words(row), split_words(texts[row.doc_id])
        assert exact_repeats[row.doc_id] <= removed
        assert len(removed - shingle_repeats[row.doc_id]) <= 0.1 * len(removed)
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert row.removed_words == len(removed)
        assert removed or row.text == texts[row.doc_id]


def test_removes_exact_and_near_duplicates_but_keeps_short_passages(spark):
    passage = generate_words(1, 50)
    long_passage = generate_words(2, 200)
    short_passage = generate_words(3, 49)
    edited = [
        *long_passage[:60],
        "changed",
        *long_passage[61:130],
        "inserted",
        *long_passage[130:],
    ]
    filler = [generate_words(10 + n, 30) for n in range(400)]
    documents = [
        filler[0] + passage + filler[1] + long_passage + filler[2] + short_passage
    ]
    documents += [
        filler[3] + edited + filler[4],
        filler[5] + short_passage + filler[6],
        filler[7] + filler[8] * 6,
    ]
    uppercased = [word.upper() for word in passage]
    documents += [filler[n] + uppercased + filler[n + 1] for n in range(10, 398, 2)]
    deduplicated = run_passage_deduplication(spark, documents)
    assert deduplicated[:4] == [
        documents[0],
        filler[3] + filler[4],
        documents[2],
        documents[3],
    ]
    assert deduplicated[4:] == [filler[n] + filler[n + 1] for n in range(10, 398, 2)]


def test_detects_duplicate_despite_earlier_fragments(spark):
    first = generate_words(1, 50)
    second = generate_words(2, 50)
    # Repeat each fragment to fill a span so that its shingles become that span's min-hashes.
    fragments = [
        [words[pos : pos + 6] * 12 for pos in range(45)] for words in (first, second)
    ]
    documents = [*fragments[0], first, sum(fragments[1], []) + ["gap"] * 200 + second]
    assert run_passage_deduplication(spark, [*documents, first, second]) == [
        *documents,
        [],
        [],
    ]


def mutate_words(words, *positions):
    return [f"{word}x" if pos in positions else word for pos, word in enumerate(words)]


def find_near_duplicate_words(documents):
    """Return each document's words in near-duplicate spans.

    A span is a near-duplicate if a span in an earlier document has the same first and last
    shingle and shares at least 40 shingles with it.
    """
    seen_spans, repeated = {}, []
    for words in documents:
        spans = [
            ((span[0], span[-1]), set(span))
            for span in get_ngrams(get_ngrams(words, 5), 46)
        ]
        starts = [
            start
            for start, (endpoints, span) in enumerate(spans)
            if any(len(span & other) >= 40 for other in seen_spans.get(endpoints, ()))
        ]
        repeated.append(
            {word for start in starts for word in words[start : start + 50]}
        )
        for endpoints, span in spans:
            seen_spans.setdefault(endpoints, []).append(span)
    return repeated


def test_detects_near_duplicate_despite_fragments_and_variants(spark):
    documents = []
    for seed in range(60):
        passage = generate_words(seed, 80)
        fragments = [passage[pos : pos + 30] * 2 for pos in (0, 17, 34, 50)]
        variants = [mutate_words(passage, *range(pos, 80, 16)) for pos in (3, 11)]
        documents += [
            *(fragments if seed % 2 else variants),
            passage,
            mutate_words(passage, 40),
        ]
    expected = [
        [word for word in words if word not in repeated]
        for words, repeated in zip(documents, find_near_duplicate_words(documents))
    ]
    assert expected.count([]) == 60
    deduplicated = run_passage_deduplication(spark, documents)
    assert deduplicated.count([]) == 60
    assert deduplicated == expected


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_words(1, 50)
    below_threshold = generate_words(2, 50)
    documents = [
        at_threshold,
        below_threshold,
        mutate_words(below_threshold, 24, 25, 26),
    ]
    assert run_passage_deduplication(
        spark, [*documents, mutate_words(at_threshold, 24, 25)]
    ) == [*documents, []]


def test_finds_source_preceded_by_many_fragments(spark, as_if_large):
    passage = generate_words(0, 80)
    fragments = [
        passage[n % 41 : n % 41 + 40] + generate_words(n, 15) for n in range(1, 400)
    ]
    near_duplicates = [mutate_words(passage, pos) for pos in range(35, 45)] * 2
    assert run_passage_deduplication(
        spark, [*fragments, passage, *near_duplicates]
    ) == [*fragments, passage, *[[]] * 20]


def test_candidate_pair_count_is_linear_in_variant_count(spark, monkeypatch):
    pair_counts = []
    original_verify = repeated_passages._verify_pairs

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(repeated_passages, "_verify_pairs", verify_spy)
    passage = generate_words(0, 80)
    variant_ids = range(1, 3001)
    fragments = [
        passage[n % 41 : n % 41 + 40] + generate_words(n, 15) for n in variant_ids
    ]
    variants = [
        [*passage[: 35 + n % 10], f"own{n}", *passage[36 + n % 10 :]]
        for n in variant_ids
    ]
    assert run_passage_deduplication(spark, [*fragments, passage, *variants]) == [
        *fragments,
        passage,
        *[[]] * len(variant_ids),
    ]
    assert 0 < sum(pair_counts) < len(variant_ids)


def test_gap_from_rare_edit_is_not_compared_with_all_variants(spark, monkeypatch):
    pair_counts = []
    original_verify = repeated_passages._verify_pairs

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(repeated_passages, "_verify_pairs", verify_spy)
    passage = generate_words(0, 160)
    variant_ids = range(150)
    edits = [generate_words(1 + n, 12) for n in variant_ids]
    variants = [passage[:74] + edit + passage[86:] for edit in edits]
    # Each variant shares its edit with a single fragment, which is too short to be its source.
    fragments = [words[70:90] * 4 for words in variants]
    assert run_passage_deduplication(spark, [passage, *fragments, *variants]) == [
        passage,
        *fragments,
        *edits,
    ]
    assert 0 < sum(pair_counts) < 20 * len(variant_ids)


@settings(deadline=None)
@given(st.lists(st.tuples(POSITIONS, st.integers(0, 4)), max_size=25), POSITIONS)
def test_passage_cannot_overlap_gap_without_critical_shingle(edits, gap_start):
    rules = repeated_passages.PassageRules()
    counts = np.full(255, 1000)
    for pos, count in edits:
        counts[pos : pos + 5] = count
    counts[
        repeated_passages._find_critical_shingles(
            counts, gap_start, gap_start + 3, rules
        )
    ] = 0
    passages = repeated_passages._mask_to_passages(counts > 0, 0, rules)
    assert all(stop <= gap_start or gap_start + 3 <= start for start, stop in passages)


def test_probes_join_only_earliest_segment_per_group(spark):
    columns = "id div 4 AS doc_id", "xxhash64(id div 4) AS stretch", "id % 2 AS shingle"
    index_df = spark.range(4000).selectExpr(*columns)
    representatives_df = (
        index_df.filter("doc_id % 250 = 0").select("doc_id", "stretch").distinct()
    )
    postings_df = repeated_passages._build_postings(index_df, representatives_df)
    assert postings_df.count() == 16
    unresolved_df = representatives_df.filter("doc_id = 750").selectExpr(
        "*", "array(0L, 1L) AS probes"
    )
    segment_ids = dict(representatives_df.collect())
    expected = [
        (segment_ids[750], segment_ids[0], False),
        (segment_ids[750], segment_ids[250], True),
    ]
    assert_rows(
        repeated_passages._join_postings(unresolved_df, postings_df, 2), expected
    )


@pytest.mark.parametrize("sample_every", [2, 10**9])
def test_hot_and_cold_keys_resolve_to_same_first_occurrence(
    spark, monkeypatch, sample_every
):
    def compute_keys(batch):
        ids = batch["doc_id"].to_numpy()
        keys = np.column_stack([0 * ids, ids // 3, -ids, -ids])
        return ids.repeat(4), np.tile(np.arange(4), len(ids)), keys.ravel()

    monkeypatch.setattr(holders, "SAMPLE_EVERY", sample_every)
    monkeypatch.setattr(holders, "ROWS_PER_SHARD", 50)
    docs = spark.range(3, 300).selectExpr("id AS doc_id", "'' AS text")
    schema = "doc_id bigint, place int, key bigint"
    actual = holders.find_shared_key_rows(
        docs, compute_keys, schema, "key", ["place"], sized_by="text"
    )
    expected = [(0, n, 0, (3, 0), 297) for n in range(3, 300)]
    expected += [(n // 3, n, 1, (n - n % 3, 1), 3) for n in range(3, 300)]
    assert_rows(actual, expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(1, 200_000))
    repetitive_text = "la " * 100_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (-(2**63), long_text),
        (None, long_text),
        (100, repetitive_text),
    ]
    duplicates = [
        (101, "own\nwords " + long_text[-20_000:].partition(" ")[2]),
        (2**63 - 1, repetitive_text),
    ] * 2
    docs = with_conflicting_columns(
        spark.createDataFrame(rows + duplicates, DOCS_SCHEMA),
        "passages",
        "start",
        "stop",
    )
    result = remove_repeated_passages(docs).select("doc_id", "text", "start").collect()
    expected = [
        (*row, "clash") for row in rows + [(101, "own\nwords"), (2**63 - 1, "")] * 2
    ]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert remove_repeated_passages(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).count() == len(rows)
