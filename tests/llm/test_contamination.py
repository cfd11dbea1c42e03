"""Test decontamination against brute-force n-gram matching. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import sql, wu_manber
from tallyforge.llm.contamination import drop_contaminated, find_contamination
from tallyforge.llm.queries import document_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    ASCII_LOWERCASE_TABLE,
    generate_words,
    get_ngrams,
    with_conflicting_columns,
)
from tests.support.frames import assert_matches_sql, assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.lists(st.integers(0, 2), max_size=300)


def split_alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def brute_force_contamination(docs, items, width):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for item_ngram in get_ngrams(words, min(width, len(words))) if words else ():
            item_ids_by_ngram.setdefault(item_ngram, set()).add(item_id)
    for doc_id, text in set(docs):
        words, hit_positions, matched_item_ids = (
            split_alphanumeric_words(text),
            set(),
            set(),
        )
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(get_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        stops = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        yield doc_id, len(words), starts, stops, len(hit_positions), sorted(
            map(str, matched_item_ids)
        )


def assert_matches_brute_force(spark, docs, items, width=10, **options):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(docs, DOCS_SCHEMA), "item_id", "spans", "content"
    )
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), "doc_id", "n_words"
    )
    result_df = find_contamination(docs_df, benchmark_df, width, **options)
    flattened_df = result_df.select(
        "doc_id", "n_words", "spans.start", "spans.stop", "n_hit", "item_ids"
    )
    assert_rows(flattened_df, brute_force_contamination(docs, items, width))


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS, st.integers(1, 9))
def test_wu_manber_search_matches_brute_force(source, text, length):
    patterns = get_ngrams(source, length)[::7]
    tables = wu_manber.compile_patterns(
        np.array(source, int), 7 * np.arange(len(patterns)), length
    )
    assert sorted(map(tuple, tables.search(np.array(text, int)).T.tolist())) == [
        (pos, pattern_index)
        for pos, ngram in enumerate(get_ngrams(text, length))
        for pattern_index, pattern in enumerate(patterns)
        if ngram == pattern
    ]


def test_shift_table_skips_most_positions():
    source, text = np.random.default_rng(0).integers(5000, size=(2, 50_000))
    candidates, num_visited = wu_manber.compile_patterns(
        source, np.arange(5000), 10
    ).stops(text)
    assert num_visited < len(text) / 6 and len(candidates) < len(text) / 100


def test_search_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(wu_manber, "GOLDEN", np.uint64(0))
    monkeypatch.setattr(wu_manber, "COMPARED_AT_ONCE", 5)
    tables = wu_manber.compile_patterns(np.arange(9), np.array([0, 3, 6]), 3)
    assert tables.search(np.array([3, 4, 0, 1, 2, 5, 6, 7, 8])).T.tolist() == [
        [2, 0],
        [6, 2],
    ]


def test_sample_matches_sql(spark, sample_dir):
    result_df = document_contamination(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, sql.DOCUMENT_CONTAMINATION)
    assert 0 < result_df.filter("contaminated").count() < result_df.count() / 2


@pytest.mark.parametrize("shard_bytes", [2**20, 500])
def test_overlapping_short_and_shared_ngrams_across_shard_sizes(spark, shard_bytes):
    rng = random.Random(0)

    def generate_text(max_words):
        words = rng.choices(
            ["a", "B", "é", "É", "7", "ab"], k=rng.randint(2, max_words)
        )
        return "".join(
            word + rng.choice([" ", "_", ".\n", "\x7f", "@["]) for word in words
        )

    items = [(n, generate_text(9)) for n in range(40)]
    items += [(100, items[0][1]), (None, "7 7"), items[1], (2, "ab ab ab")]
    docs = [(n, generate_text(30)) for n in range(300)]
    assert_matches_brute_force(spark, docs, items, width=4, shard_bytes=shard_bytes)


def test_edge_case_rows(spark):
    item_words = generate_words(1, 30)
    long_words = generate_words(2, 200_000)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, " ".join(item_words)),
        (51, "la " * 20_000),
    ]
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "y"), (4, "no")]
    docs += [
        *[(60, "la " * 90_000)] * 3,
        (61, " ".join(long_words + item_words[-10:]).upper()),
    ]
    docs += [(62, " ".join(item_words[:9])), (63, " ".join(item_words[9:]))]
    assert_matches_brute_force(spark, docs, items)


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "some words")]])
@pytest.mark.parametrize("items", [[], [(1, "words")]])
def test_empty_tables(spark, docs, items):
    assert_matches_brute_force(spark, docs, items)


def test_drops_documents_above_contamination_threshold(spark):
    rows = [(1, "red fox"), (2, "a red fox ran"), (3, "red hen"), (None, "Red, fox!")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA), "n_hit")
    contamination_df = find_contamination(
        docs, spark.createDataFrame([(1, "red fox")], ITEMS_SCHEMA)
    )
    assert_rows(drop_contaminated(docs, contamination_df), [(3, "red hen", "clash")])
    assert_rows(
        drop_contaminated(docs, contamination_df, 0.5).select("doc_id"), [(2,), (3,)]
    )
