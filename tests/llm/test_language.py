import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyforge.llm import language
from tallyforge.llm.language import fit_language_model, identify_language
from tallyforge.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support.frames import read_table_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": ["en", "er", "sk", "og", "til", "hv", "øj"],
    "no": ["en", "er", "sk", "og", "til", "hv", "øy"],
    "sv": ["en", "er", "sk", "og", "til", "hv", "ö"],
    "ru": ["на", "по", "ст", "ко", "ы"],
    "uk": ["на", "по", "ст", "ко", "ї"],
    "xx": ["zu", "qa", "xi"],
}


def make_examples(first_id, count):
    languages = list(SYLLABLES) * count
    return [
        (doc_id, generate_prose(doc_id, SYLLABLES[lang], 40), lang)
        for doc_id, lang in enumerate(languages, first_id)
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_similar_languages_and_edge_case_rows(spark):
    train_rows = [
        *make_examples(0, 40),
        (None, None, "da"),
        (-1, "text", None),
        (-2, "123", "digits"),
    ]
    model = fit_language_model(
        spark.createDataFrame(train_rows, LABELLED_SCHEMA), examples_per_side=30
    )
    assert model.families.choices == ["germanic", "slavic", "xx"]
    assert model.languages["germanic"].weights.shape[1] == 3

    mixed_text = generate_prose(1, SYLLABLES["ru"], 5000) + generate_prose(
        2, SYLLABLES["sv"], 200_000
    )
    rows = [
        *make_examples(1000, 20),
        (None, mixed_text, "sv"),
        *[(1, "12 + 3!", "und"), (2, None, "und")] * 2,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, LABELLED_SCHEMA), "score", "lang_pred"
    )
    predictions = identify_language(docs, model).drop("text").collect()
    assert [row.lang_pred for row in predictions] == [lang for *_, lang in rows]
    assert [row.score for row in predictions[-4:]] == [0.0] * 4
    assert model.predict("完全不同的文字")[1] < 0.4
    assert all(0 <= model.predict(text or "")[1] <= 1 for text in EDGE_CASE_TEXTS)


def test_many_labels_without_known_language_family(spark):
    def generate_text(lang, seed):
        """Generate text in a synthetic language of eight random syllables."""
        rng = random.Random(lang)
        syllables = ["".join(rng.sample("aeioubdgklmnprstvz", 2)) for _ in range(8)]
        return generate_prose(seed, syllables, 40)

    labels = [f"x{i}-Latn" for i in range(150)]
    rows = [(n, generate_text(lang, n), lang) for n, lang in enumerate(labels * 4)]
    model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), examples_per_side=60
    )
    assert len(model.families.choices) <= language.MAX_CHOICES
    is_correct = [
        model.predict(generate_text(lang, -n))[0] == lang
        for n, lang in enumerate(labels * 2, 1000)
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_features_are_square_roots_of_relative_ngram_frequencies():
    normalized = " the théme then "
    ngram_counts = Counter(
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    )
    del ngram_counts[" "]
    _, values = language.extract_ngram_features(
        "The  THÉME,7 then!", language.character_categories()
    )
    expected = [
        math.sqrt(count / ngram_counts.total()) for count in ngram_counts.values()
    ]
    assert sorted(values) == pytest.approx(sorted(expected))


def test_svm_converges_to_grid_search_minimum_loss(monkeypatch):
    monkeypatch.setattr(language, "EPOCHS", 200)
    angles = np.random.default_rng(0).uniform(0, 1.5, 60)
    grid = np.linspace(-8, 8, 161)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = np.sign(angles - 0.6)

    def loss(weights):
        hinge_losses = np.maximum(0, 1 - labels * (weights @ points.T))
        return (weights**2).sum(axis=-1) / 2 + hinge_losses.sum(axis=-1)

    fitted_weights = language.fit_svm(
        [(np.arange(2), point) for point in points], labels.tolist(), 2
    )
    assert (
        loss(fitted_weights)
        <= 1e-4 + loss(np.stack(np.meshgrid(grid, grid), axis=-1)).min()
    )


def test_exact_tie_resolves_to_first_label():
    classifier = language.OneVsOneClassifier(["da", "no", "sv"], np.zeros((4, 3)))
    assert classifier.decide((np.array([1]), np.array([1.0]))) == ("da", 0.0)


def test_single_language_and_empty_training_sets(spark):
    docs = spark.createDataFrame([(1, "some words", "en")], LABELLED_SCHEMA)
    assert fit_language_model(docs).predict("other words") == ("en", 1.0, "germanic")
    empty_model = fit_language_model(docs.limit(0))
    assert identify_language(docs, empty_model).first().lang_pred == "und"
    assert identify_language(docs.limit(0), empty_model).count() == 0
