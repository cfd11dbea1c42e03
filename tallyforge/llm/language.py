"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear SVMs on hashed character n-grams. The SVM for two
related languages is trained on only those two, so it learns the features that distinguish them.
When there are many families, or many languages in one family, those with similar n-gram profiles
are clustered first, so that the number of SVMs grows linearly rather than quadratically.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, map_from_arrays, xxhash64

from tallyforge.llm.arrays import from_binary, to_strings
from tallyforge.llm.steps import (
    add_columns,
    broadcast_model,
    map_batches,
    map_groups,
    store,
    uniform,
)
from tallyforge.reporting import DataError

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILY_OF = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

NUM_FEATURES = 2**16
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
OTHER, MARK, LETTER = 0, 1, 2

EXAMPLES_PER_SIDE = 1000
# Word counts of the excerpts added alongside each full training text, to cover short inputs.
EXCERPT_WORDS = (1, 1, 1, 2, 2, 3, 5, 10)
SVM_PENALTY = 1.0
EPOCHS = 6
MARGIN_SLOPE = 2.0
MAX_CHOICES = 8
# Cap on the weights in the broadcast model. Above 256 SVMs, each uses fewer hashed features.
MAX_MODEL_WEIGHTS = 2**24
PROFILE_FEATURES = 2**10
# Exceeds the number of languages, so a column with higher cardinality cannot be language labels.
MAX_LABELS = 10_000

# A list of labels or nested subtrees.
LabelTree = list["str | Bracket"]
Features = tuple[np.ndarray, np.ndarray]


class OneVsOneClassifier(NamedTuple):
    """A classifier with one SVM per pair of `choices`; a positive margin favours the earlier one.

    Each choice is either a label or a nested classifier for a group of labels.
    """

    choices: list["str | Contest"]
    weights: np.ndarray

    def decide(self, features: Features) -> tuple[str, float]:
        """Return the top-voted label and a confidence from its lowest margin, which breaks ties."""
        if len(self.choices) == 1:
            return self.choices[0], 1.0
        ngrams, values = features
        class_margins = [[] for _ in self.choices]
        pairs = combinations(class_margins, 2)
        margins = values @ self.weights.take(ngrams & len(self.weights) - 1, 0)
        for (left, right), margin in zip(pairs, margins.tolist()):
            left.append(margin)
            right.append(-margin)
        scores = [
            (sum(margin > 0 for margin in row), min(row)) for row in class_margins
        ]
        best = max(scores)
        choice = self.choices[scores.index(best)]
        label, confidence = (
            (choice, 1.0) if isinstance(choice, str) else choice.decide(features)
        )
        return label, min(confidence, math.tanh(MARGIN_SLOPE * max(0.0, best[1])))


class LanguageModel(NamedTuple):
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]
    alphabet: np.ndarray

    def predict(self, text: str) -> tuple[str, float, str | None]:
        """Return the predicted language, a confidence from 0 to 1, and the language family."""
        features = extract_ngram_features(text, self.alphabet)
        if features is None or not self.languages:
            return UNDETERMINED, 0.0, None
        family, family_confidence = self.families.decide(features)
        language, confidence = self.languages[family].decide(features)
        return language, family_confidence * confidence, family


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `family` to every row, based only on its full `text`.

    The values are `und`, 0 and null if the text is null or has no letters, or if the model had no
    training data. Exact ties resolve to the label that sorts first. Rows are scored independently,
    so duplicates get the same result, nulls in other columns have no effect, and empty input gives
    empty output. Existing columns with these three names are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batch(batch: pa.RecordBatch) -> Sequence:
        return list(zip(*map(model_broadcast.value.predict, to_strings(batch["text"]))))

    return add_columns(
        docs, predict_batch, "lang_pred string, score double, family string"
    )


def fit_language_model(
    labelled_docs: DataFrame,
    examples_per_side: int = EXAMPLES_PER_SIDE,
    family_by_lang: Mapping[str, str] = FAMILY_OF,
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows where either is null.

    Each SVM is trained in a separate task, on at most `examples_per_side` full documents for each
    of its two classes. Documents are sampled by a hash of `doc_id`.
    """
    rows = labelled_docs.select(
        "doc_id", col("text").cast("string"), col("lang").cast("string")
    )
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = dict(rows.groupBy("lang").count().limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise DataError(
            f"The column 'lang' has over {MAX_LABELS} values; these are no languages."
        )
    langs_by_family = defaultdict(list)
    for lang in sorted(counts):
        langs_by_family[family_by_lang.get(lang, lang)].append(lang)
    label_maps = [dict(sorted(langs_by_family.items()))]
    label_maps += [{lang: [lang] for lang in langs} for langs in label_maps[0].values()]

    category_table, profiles = character_categories(), {}
    if len(counts) > 1:
        examples = _build_training_examples(
            _sample_per_language(rows, counts, examples_per_side), category_table
        )
    if max(map(len, label_maps)) > MAX_CHOICES:
        profiles = _compute_language_profiles(examples)
    trees = [
        _build_label_tree(list(label_map), label_map, profiles)
        for label_map in label_maps
    ]
    pairs = [
        pair for args in zip(trees, label_maps) for pair in _iter_class_pairs(*args)
    ]

    size = min(NUM_FEATURES, MAX_MODEL_WEIGHTS >> (len(pairs) - 1).bit_length())
    svm_rows = (
        _train_pairwise_svms(examples, pairs, examples_per_side, size).collect()
        if pairs
        else []
    )
    svm_weights = (
        np.frombuffer(weights, np.float32) for _, weights in sorted(svm_rows)
    )
    family_classifier, *lang_classifiers = (
        _build_classifier(tree, svm_weights) for tree in trees
    )
    return LanguageModel(
        family_classifier, dict(zip(label_maps[0], lang_classifiers)), category_table
    )


def character_categories() -> np.ndarray:
    """Map each code point in the Unicode planes that contain letters to LETTER, MARK or OTHER."""
    category_codes = {"L": LETTER, "M": MARK}
    categories = (
        unicodedata.category(chr(code_point))[0] for code_point in range(0x40000)
    )
    return np.array(
        [category_codes.get(category, OTHER) for category in categories], np.uint8
    )


def extract_ngram_features(text: str, category_table: np.ndarray) -> Features | None:
    """Return hashed character n-grams and the square roots of their relative frequencies.

    Returns None if the text contains no letters.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    categories = category_table.take(code_points, mode="clip")
    if categories.max() < LETTER:
        return None
    is_word_char = categories != OTHER
    keep_mask = np.append(True, is_word_char[1:] | is_word_char[:-1])
    code_points = np.where(is_word_char, code_points, np.uint32(ord(" ")))[keep_mask]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngrams = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
        ) * NGRAM_HASH_MULTIPLIER
        ngrams.append((hashes >> 16).astype(np.uint16))
    ngrams[0] = ngrams[0][is_word_char[keep_mask]]
    unique_ngrams, counts = np.unique(np.concatenate(ngrams), return_counts=True)
    return unique_ngrams, np.sqrt(counts / counts.sum(), dtype=np.float32)


def fit_svm(
    examples: Sequence[Features], labels: Sequence[int], size: int
) -> np.ndarray:
    """Fit a linear SVM on unit vectors using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(size, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(len(examples)).tolist():
            ngrams, values = examples[row]
            neg_gradient = 1 - labels[row] * float(weights[ngrams] @ values)
            dual = min(max(duals[row] + neg_gradient, 0.0), SVM_PENALTY)
            if dual != duals[row]:
                weights[ngrams] += (dual - duals[row]) * labels[row] * values
                duals[row] = dual
    return weights


def _build_label_tree(
    labels: list[str], label_map: Mapping[str, list], profiles: Mapping
) -> LabelTree:
    """Recursively split `labels` into at most `MAX_CHOICES` groups per level.

    Groups are bisected along the first principal component of their profiles.
    """
    if len(labels) <= MAX_CHOICES:
        return sorted(labels)
    groups = [labels]
    while (
        len(groups) < MAX_CHOICES and len(largest := max(groups, key=len)) > MAX_CHOICES
    ):
        centroids = np.array(
            [
                np.mean([profiles[lang] for lang in label_map[label]], 0)
                for label in largest
            ]
        )
        projection = np.linalg.svd(
            centroids - centroids.mean(axis=0), full_matrices=False
        ).U[:, 0]
        groups.remove(largest)
        groups += [
            [largest[i] for i in half]
            for half in np.array_split(projection.argsort(), 2)
        ]
    return [
        _build_label_tree(group, label_map, profiles)
        for group in sorted(groups, key=min)
    ]


def _iter_class_pairs(
    tree: LabelTree, label_map: Mapping[str, list]
) -> Iterator[tuple[list, list]]:
    """Yield the languages in each SVM's two classes, in the order `_build_classifier` expects."""

    def get_languages(node: "str | Bracket") -> list[str]:
        return (
            label_map[node]
            if isinstance(node, str)
            else sum(map(get_languages, node), [])
        )

    yield from combinations(map(get_languages, tree), 2)
    for node in tree:
        yield from () if isinstance(node, str) else _iter_class_pairs(node, label_map)


def _build_classifier(
    tree: LabelTree, svm_weights: Iterator[np.ndarray]
) -> OneVsOneClassifier:
    weights = np.ascontiguousarray(
        np.array([*islice(svm_weights, math.comb(len(tree), 2))]).T
    )
    choices = [
        node if isinstance(node, str) else _build_classifier(node, svm_weights)
        for node in tree
    ]
    return OneVsOneClassifier(choices, weights)


def _compute_language_profiles(examples: DataFrame) -> dict[str, np.ndarray]:
    """Return each language's mean full-text features, hashed to a short unit vector."""

    def compute_profile(batch: pa.RecordBatch) -> Sequence:
        ngrams = from_binary(batch["grams"], np.uint16).values % PROFILE_FEATURES
        values = from_binary(batch["values"], np.float32).values
        totals = np.bincount(ngrams, values, PROFILE_FEATURES)
        return batch["lang"][:1], [
            (totals / np.linalg.norm(totals)).astype(np.float32).tobytes()
        ]

    full_examples = examples.filter(col("part") == 0).withColumn(
        "key", xxhash64("lang")
    )
    rows = map_groups(
        full_examples, "key", compute_profile, "lang string, profile binary"
    ).collect()
    return {lang: np.frombuffer(profile, np.float32) for lang, profile in rows}


def _fold_features(features: Features, size: int) -> Features:
    if size == NUM_FEATURES:
        return features
    ngrams, inverse = np.unique(features[0] % size, return_inverse=True)
    values = np.bincount(inverse, features[1])
    return ngrams, values / np.linalg.norm(values)


def _sample_per_language(
    rows: DataFrame, counts: Mapping[str, int], max_per_lang: int
) -> DataFrame:
    """Sample at most `max_per_lang` documents per language, numbered from 1 in `place`."""
    fractions = [2.0 * max_per_lang / count for count in counts.values()]
    fraction = map_from_arrays(lit(list(counts)), lit(fractions))[col("lang")]
    sampled = rows.withColumn("draw", uniform("doc_id")).filter(col("draw") < fraction)
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    numbered = sampled.select("lang", row_number.alias("place"), "text")
    return store(numbered.filter(col("place") <= max_per_lang))


def _build_training_examples(
    sampled_docs: DataFrame, category_table: np.ndarray
) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> Sequence:
        rows = []
        texts = to_strings(batch["text"])
        for lang, rank, text in zip(
            batch["lang"].to_pylist(), batch["place"].to_pylist(), texts
        ):
            words = text.split()
            starts = np.random.default_rng(rank).integers(
                len(words), size=len(EXCERPT_WORDS)
            )
            excerpts = [
                " ".join(words[i : i + size]) for i, size in zip(starts, EXCERPT_WORDS)
            ]
            for part, example in enumerate([text, *excerpts]):
                if features := extract_ngram_features(example, category_table):
                    rows.append(
                        (lang, rank, part, *(array.tobytes() for array in features))
                    )
        return [[row[column] for row in rows] for column in range(5)]

    schema = "lang string, place int, part int, grams binary, values binary"
    return map_batches(sampled_docs, featurize_batch, schema)


def _train_pairwise_svms(
    examples: DataFrame, class_pairs: Sequence, max_per_class: int, size: int
) -> DataFrame:
    """Train SVM `i` on `class_pairs[i]`, splitting each class's quota evenly among its languages."""
    assignments = examples.sparkSession.createDataFrame(
        [
            (svm_id, lang, sign, max(1, max_per_class // len(class_langs)))
            for svm_id, pair in enumerate(class_pairs)
            for sign, class_langs in zip((1, -1), pair)
            for lang in class_langs
        ],
        "machine int, lang string, sign int, quota int",
    )
    training_data = examples.join(broadcast(assignments), "lang").filter(
        col("place") <= col("quota")
    )

    def train_svm(batch: pa.RecordBatch) -> Sequence:
        batch = batch.sort_by(
            [(name, "ascending") for name in ("lang", "place", "part")]
        )
        ngrams = from_binary(batch["grams"], np.uint16).split()
        values = from_binary(batch["values"], np.float32).split()
        hashed_features = [
            _fold_features(features, size) for features in zip(ngrams, values)
        ]
        weights = fit_svm(hashed_features, batch["sign"].to_pylist(), size)
        return batch["machine"][:1], [weights.tobytes()]

    return map_groups(
        training_data, "machine", train_svm, "machine int, weights binary"
    )
