"""Document quality scoring that combines a text classifier with site-level priors.

The classifier's features are word and symbol counts and a spelling anomaly score. The labelled
texts are augmented with scrambled copies of good ones as synthetic negatives, since labels seldom
cover every kind of gibberish.

Site priors follow a beta-binomial hierarchy: corpus, host, path. Each level is shrunk toward its
parent, with the shrinkage estimated from the variance between its groups.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    octet_length,
    tanh,
    try_divide,
    when,
)

from tallyforge.llm.arrays import from_binary, from_matrix, sigmoid, to_matrix
from tallyforge.llm.spelling import SpellingModel, fit_spelling_model, scramble_letters
from tallyforge.llm.steps import (
    sample_by_hash,
    map_batches,
    store,
    stores_result,
    select_id_and_text,
)
from tallyforge.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

TRAINING_ROWS = 20_000
# About one in SCRAMBLE_EVERY good texts of at least SCRAMBLED_BYTES adds a scrambled negative.
SCRAMBLE_EVERY = 4
SCRAMBLED_BYTES = 150
KNOT_QUANTILES = (0.1, 0.5, 0.9)
RIDGE = 1.0
NEWTON_STEPS = 25
# Bound a prior's strength (in documents) and probability, so text evidence can override it.
PRIOR_STRENGTH_RANGE = (2.0, 1e6)
MIN_PRIOR = 0.01


class Classifier(NamedTuple):
    """Logistic regression on piecewise linear functions of the standardised text statistics."""

    spelling: SpellingModel
    mean: np.ndarray
    scale: np.ndarray
    knots: np.ndarray
    weights: np.ndarray
    base_log_odds: float

    def basis(self, features: np.ndarray) -> np.ndarray:
        standardised = (features - self.mean) / self.scale
        hinges = [np.maximum(standardised - knot, 0) for knot in self.knots]
        return np.hstack([np.ones((len(standardised), 1)), standardised, *hinges])

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return the log likelihood ratio of good to bad: the log odds minus `base_log_odds`."""
        return self.basis(features) @ self.weights


@stores_result
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Score each document from its text, its `host` and its `path` on that host.

    `labels` has `doc_id` and `quality` (1 good, 0 bad). The classifier is fitted on at most
    `training_rows` of them; site rates are computed over all documents, using labels where
    available. Returns `doc_id`, `host`, `path`, `text_score` (the classifier alone), `host_prior`,
    `path_prior`, `score` and `kept` (`score` is at least `threshold`). Priors are leave-one-out:
    each document is excluded from its own.

    Null or blank texts score 0 and do not affect site priors. Long texts are not truncated. A null
    host or path becomes the empty string. Null labels are ignored and conflicting ones averaged;
    with no labels, all non-blank texts score 0.5 and are kept. Each input row produces one output
    row, including duplicates and null ids. Other columns are ignored, and empty input gives an
    empty result.
    """
    doc_labels = labels.select(
        col("doc_id").cast("bigint"), col("quality").cast("double")
    ).dropna()
    doc_labels = store(
        doc_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    )
    classifier = fit_classifier(select_id_and_text(docs), doc_labels, training_rows)
    scored = store(
        _apply_classifier(docs, host, path, classifier)
        .withColumn(
            "text_score", _probability(col("evidence") + classifier.base_log_odds)
        )
        .join(doc_labels, "doc_id", "left")
        .withColumn(
            "belief", coalesce(when(~col("blank"), col("quality")), "text_score")
        )
    )
    prior = greatest(lit(MIN_PRIOR), least(lit(1 - MIN_PRIOR), col("path_prior")))
    score = _probability(col("evidence") + log(prior / (1 - prior)))
    return _with_site_priors(scored).select(
        *("doc_id", "host", "path", "text_score", "host_prior", "path_prior"),
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def fit_classifier(texts: DataFrame, labels: DataFrame, max_rows: int) -> Classifier:
    """Fit the classifier by Newton's method on at most `max_rows` labelled documents."""
    sampled_labels = sample_by_hash(
        store(labels.join(texts, "doc_id", "left_semi")), "doc_id", max_rows
    )
    examples = store(
        texts.join(broadcast(store(sampled_labels)), "doc_id").dropDuplicates(
            ["doc_id"]
        )
    )
    spelling = fit_spelling_model(examples.filter(col("quality") > 0.5))
    sample = (
        _build_training_examples(examples, spelling).toArrow().sort_by("statistics")
    )
    n_features = len(STATISTIC_NAMES) + 1
    if not len(sample):
        neutral_params = (
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((0, n_features)),
            np.zeros(n_features + 1),
        )
        return Classifier(spelling, *neutral_params, 0.0)

    features = to_matrix(sample["statistics"].combine_chunks(), np.float32).astype(
        np.float64
    )
    targets = sample["quality"].to_numpy()
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    knots = np.quantile((features - mean) / scale, KNOT_QUANTILES, axis=0)
    base_log_odds = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    weights = np.zeros(1 + n_features * (1 + len(knots)))
    basis = Classifier(spelling, mean, scale, knots, weights, base_log_odds).basis(
        features
    )
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(basis @ weights + base_log_odds)
        gradient = basis.T @ (predicted - targets) + RIDGE * weights
        hessian = (basis.T * (predicted * (1 - predicted))) @ basis + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.linalg.norm(step))
    return Classifier(spelling, mean, scale, knots, weights, base_log_odds)


def _extract_features(
    texts: pa.Array, spelling: SpellingModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and a mask of blank texts."""
    statistics = compute_text_statistics(texts)
    anomaly_scores = spelling.oddness(from_binary(texts)).astype(np.float32)
    return (
        np.column_stack([statistics, anomaly_scores]),
        statistics[:, STATISTIC_NAMES.index("log_words")] == 0,
    )


def _build_training_examples(examples: DataFrame, spelling: SpellingModel) -> DataFrame:
    def featurise_batch(batch: pa.RecordBatch) -> Sequence:
        negatives = scramble_letters(batch["text"].filter(batch["has_decoy"]))
        texts = pa.concat_arrays([batch["text"].cast(pa.binary()), negatives])
        features, is_blank = _extract_features(texts, spelling)
        quality = np.append(batch["quality"].to_numpy(), np.zeros(len(negatives)))
        return from_matrix(features[~is_blank]).to_binary(), quality[~is_blank]

    can_scramble = (col("quality") > 0.5) & (octet_length("text") >= SCRAMBLED_BYTES)
    flagged = examples.withColumn(
        "has_decoy", can_scramble & (F.hash("doc_id") % SCRAMBLE_EVERY == 0)
    )
    return map_batches(flagged, featurise_batch, "statistics binary, quality double")


def _apply_classifier(
    docs: DataFrame, host: Column, path: Column, classifier: Classifier
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Sequence:
        features, is_blank = _extract_features(batch["text"], classifier.spelling)
        return *batch.columns[:3], is_blank, classifier.evidence(features)

    inputs = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(host.cast("string"), lit("")).alias("host"),
        coalesce(path.cast("string"), lit("")).alias("path"),
        col("text").cast("string"),
    )
    schema = "doc_id bigint, host string, path string, blank boolean, evidence double"
    return map_batches(inputs, score_batch, schema)


def _with_site_priors(scored: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior rate of good documents for each row's host and path."""
    doc_weight = (~col("blank")).cast("int")
    path_aggs = [F.sum(doc_weight).alias("docs"), F.sum("belief").alias("good")]
    path_stats = store(scored.groupBy("host", "path").agg(*path_aggs))
    host_aggs = [F.sum(name).alias(f"host_{name}") for name in ("docs", "good")]
    host_stats = store(path_stats.groupBy("host").agg(*host_aggs))
    site_stats = store(path_stats.join(host_stats, "host"))

    path_docs, path_good, host_docs, host_good = map(
        col, ("docs", "good", "host_docs", "host_good")
    )
    total_docs, total_good = host_stats.agg(F.sum(host_docs), F.sum(host_good)).first()
    corpus_rate = lit(((total_good or 0) + 1) / ((total_docs or 0) + 2))
    host_strength = _prior_strength(host_stats, host_docs, host_good, corpus_rate)
    host_rate = _smoothed_rate(host_docs, host_good, corpus_rate, host_strength)
    path_strength = _prior_strength(
        site_stats.filter(path_docs < host_docs), path_docs, path_good, host_rate
    )

    doc_quality = col("belief")
    host_prior = _smoothed_rate(
        host_docs - doc_weight, host_good - doc_quality, corpus_rate, host_strength
    )
    path_prior = _smoothed_rate(
        path_docs - doc_weight, path_good - doc_quality, host_prior, path_strength
    )
    priors = {"host_prior": host_prior, "path_prior": path_prior}
    return scored.join(site_stats, ["host", "path"]).withColumns(priors)


def _prior_strength(
    groups: DataFrame, n_docs: Column, n_good: Column, rate: Column
) -> float:
    """Estimate the strength, in documents, of a beta prior with mean `rate` (method of moments).

    A group's count has variance n p (1 - p) (1 + (n - 1) rho), and the strength is 1 / rho - 1.
    """
    overdispersion = (
        try_divide((n_good - n_docs * rate) ** 2, n_docs * rate * (1 - rate)) - 1
    )
    correlation = try_divide(F.sum(overdispersion), F.sum(n_docs - 1))
    rho = groups.filter(n_docs > 1).agg(correlation).first()[0] or 0.0
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    return max(min_strength, 1 / max(rho, 1 / max_strength) - 1)


def _smoothed_rate(
    n_docs: Column, n_good: Column, rate: Column, strength: float
) -> Column:
    return (n_good + strength * rate) / (n_docs + strength)


def _probability(log_odds: Column) -> Column:
    return when(col("blank"), 0.0).otherwise(0.5 + 0.5 * tanh(log_odds / 2))
