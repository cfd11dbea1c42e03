import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyforge.llm import word_cache
from tallyforge.llm.bin_slack import solve_subset_sum, minimum_slack_patterns
from tallyforge.llm.byte_bpe import ByteBpeEncoder
from tallyforge.llm.packing import assemble_sequences, pack_documents
from tallyforge.llm.queries import BYTE_BPE_FILE, packed_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_words,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support.frames import read_table_rows

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4)
TEXT_FRAGMENTS = [*" \n\t\xa0\u2003.,!'<sa1é世", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ByteBpeEncoder(
        Path(get_tokenizer_path(BYTE_BPE_FILE)).read_text(encoding="utf-8")
    )


def get_contiguous_totals(chunks, key_col, offset_col):
    totals = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == totals[chunk[key_col]] and chunk.length > 0
        totals[chunk[key_col]] += chunk.length
    return totals


def test_sample_is_packed_losslessly_with_minimal_padding(
    spark, sample_dir, library_ids
):
    rows = read_table_rows(sample_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: np.array([*library_ids(row["text"]), 1], "<u4") for row in rows
    }
    chunks = packed_documents(spark, sample_dir).collect()
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
    assert get_contiguous_totals(chunks, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    seq_lengths = get_contiguous_totals(chunks, "sequence_id", "offset")
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 2048
    )
    assert sum(length < 2046 for length in seq_lengths.values()) <= 1
    assert len(chunks) <= 1.05 * sum(
        -(-len(token_ids) // 2048) for token_ids in tokens_by_doc.values()
    )


def test_assembled_sequences_preserve_edge_case_rows(spark, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, " ".join(generate_words(1, 30_000))),
        (None, "no id"),
    ]
    rows += [(60, "the" + " the" * 38)] * 40 + [(61, "the" + " the" * 62)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "length", "part", "ids", "offset"
    )
    chunks_df = pack_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE), end_id=1, capacity=64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df, 7, 64).collect()
    }
    chunks = chunks_df.collect()
    token_counts = Counter()
    for chunk in chunks:
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset :
        ][: chunk.length]
        token_counts.update(
            (chunk.doc_id, *token)
            for token in enumerate(token_ids.tolist(), chunk.start)
        )
    assert token_counts == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*library_ids(text), 1])
    )
    seq_lengths = get_contiguous_totals(chunks, "sequence_id", "offset")
    assert sum(length < 62 for length in seq_lengths.values()) <= 1
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            64 - row.n_tokens
        )


def test_empty_table_and_unsupported_tokenizer(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert pack_documents(docs, get_tokenizer_path(BYTE_BPE_FILE), 1).count() == 0
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(docs, get_tokenizer_path("word_bpe_49k.json"), 1)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    encoded = encoder.encode(pa.array(texts)).split()
    assert [token_ids.tolist() for token_ids in encoded] == list(
        map(library_ids, texts)
    )


def test_full_cache_does_not_affect_encoding(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 3)
    for text in ["a b c d e", "e d x y z", "a z"]:
        assert encoder.encode(pa.array([text])).values.tolist() == library_ids(text)


@given(LENGTH_HISTOGRAMS, st.integers(0, 70))
def test_subset_sum_is_optimal(histogram, capacity):
    candidates = product(
        *(range(0, size * count + 1, size) for size, count in histogram.items())
    )
    subset = solve_subset_sum(histogram, capacity)
    assert Counter(subset) <= Counter(histogram)
    assert sum(Counter(subset).elements()) == max(
        sum(c) for c in candidates if sum(c) <= capacity
    )


@given(LENGTH_HISTOGRAMS, st.integers(0, 30), st.sampled_from([1, 10**12]))
def test_patterns_account_for_every_item(histogram, max_slack, scale_factor):
    counts = {length: count * scale_factor for length, count in histogram.items()}
    patterns, unpacked_counts = minimum_slack_patterns(counts, 30, max_slack)
    actual_counts = Counter(unpacked_counts)
    for pattern, num_bins in patterns:
        assert 30 - max_slack <= sum(Counter(pattern).elements()) <= 30
        actual_counts.update(
            {
                length: count_per_bin * num_bins
                for length, count_per_bin in pattern.items()
            }
        )
    assert actual_counts == counts
