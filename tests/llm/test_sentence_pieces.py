import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyforge.llm.piece_lattice import WINDOW, Lattice, MergeHistories
from tallyforge.llm.piece_model import BYTE, Piece, PieceModel, read_piece_model
from tallyforge.llm.queries import SENTENCEPIECE_FILE, document_pieces
from tallyforge.llm.sentence_pieces import (
    decode_documents,
    decode_ids,
    encode_documents,
    encode_texts,
)
from tallyforge.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_words,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows, read_table_rows

TEXTS = st.text(st.characters(codec="utf-8", exclude_characters="▁")) | st.text(
    " aeinrst.-=\n"
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def model():
    return read_piece_model(get_tokenizer_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def words(model):
    return WordCache(Lattice(model, MergeHistories(model)).encode_words)


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, library):
    rows = read_table_rows(sample_dir, "documents")
    ids_by_doc = {row["doc_id"]: library.encode(row["text"]) for row in rows}
    expected = [
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert_rows(document_pieces(spark, sample_dir), expected)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(
    model, words, library, texts
):
    token_ids = encode_texts(model, words, pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert decode_ids(model, token_ids).cast(pa.string()).to_pylist() == texts


def test_merge_tie_breaking_on_repeated_characters_matches_sentencepiece(
    model, words, library
):
    texts = [f"a{character * count}the" for character in " -a.=" for count in range(70)]
    assert encode_texts(model, words, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_very_long_words_match_sentencepiece(model, words, library):
    random_word = "".join(random.Random(0).choices("aeinrst", k=3000))
    texts = ["x" * 300_001, " " * 5003, "the" * 999, random_word]
    assert encode_texts(model, words, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_repeats_across_window_boundaries_match_sentencepiece(model, words, library):
    rng = random.Random(1)
    subwords = ["a", "e", "s", "in", "the", "ss", "tion"]
    texts = [
        "".join(
            rng.choice(subwords) * rng.choice([1, 1, 2, 7, 131, 600]) for _ in range(12)
        )
        for _ in range(12)
    ]
    texts += ["-" * (WINDOW + extra) for extra in (0, 1, 2, 383, 384, 385)]
    assert encode_texts(model, words, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_viterbi_batches_windows_of_long_word(model, words, library, monkeypatch):
    step_counts = []
    original_viterbi = Lattice._viterbi

    def viterbi_spy(lattice, code_points):
        step_counts.append(len(code_points))
        return original_viterbi(lattice, code_points)

    monkeypatch.setattr(Lattice, "_viterbi", viterbi_spy)
    texts = ["".join(random.Random(2).choices("aeinrst", k=300_000))]
    assert encode_texts(model, words, pa.array(texts)).to_pylist() == library.encode(
        texts
    )
    assert sum(step_counts) <= 4 * WINDOW


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(0)
    vocab = {
        *" abc",
        *("".join(rng.choices(" abc", k=rng.randint(2, 5))) for _ in range(60)),
    }
    scores = {text: -rng.randint(2, 9) for text in sorted(vocab)}
    pieces = [Piece(f"<0x{value:02X}>", 0.0, BYTE) for value in range(256)]
    pieces += [Piece(text, score) for text, score in scores.items()]
    unigram = PieceModel(pieces, merges=False, dummy_prefix=False)

    @cache
    def get_best_score(text):
        candidates = (
            (score, text[len(piece) :])
            for piece, score in scores.items()
            if text.startswith(piece)
        )
        return max(
            (score + get_best_score(suffix) for score, suffix in candidates), default=0
        )

    inputs = ["".join(rng.choices(" abc", k=rng.randint(1, 30))) for _ in range(200)]
    encoded = encode_texts(
        unigram, WordCache(Lattice(unigram, None).encode_words), pa.array(inputs)
    )
    assert [unigram.scores[ids].sum() for ids in encoded.to_pylist()] == list(
        map(get_best_score, inputs)
    )
    assert decode_ids(unigram, encoded).cast(pa.string()).to_pylist() == inputs


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a literal ▁ stays"),
        *[(50, "ab" * 3000)] * 2,
    ]
    rows.append((51, " ".join(generate_words(1, 100_000))))
    encoded = encode_documents(
        with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA), "ids"), model
    )
    assert_rows(
        decode_documents(encoded, model),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert encoded.filter("round_trip").count() == len(rows)


def test_decode_handles_edge_case_ids_and_empty_input(spark, model, library):
    rows = [
        (1, None),
        (2, [1, *library.encode("Hi"), None, -5, 10**6, 2]),
        (3, [3 + 0xFF]),
    ]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    assert_rows(decode_documents(encoded, model), [(1, ""), (2, "Hi"), (3, "\ufffd")])
    empty_df = encode_documents(spark.createDataFrame([], DOCS_SCHEMA), model)
    assert decode_documents(empty_df, model).count() == 0
