import random
import re

import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tallyforge.llm.quality import score_quality
from tallyforge.llm.queries import quality_by_source
from tallyforge.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support.frames import assert_rows

SITE_DOCS_SCHEMA = "doc_id bigint, text string, site string, section string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def prose(seed, words=80):
    return generate_prose(seed, ["ta", "ri", "mon", "el", "ko", "sa", "du"], words)


def junk(seed):
    """Generate synthetic spam text."""
    return f"WIN{seed}!!! $$$ " * 40


def score(spark, rows, labels):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SITE_DOCS_SCHEMA),
        "host",
        "score",
        "blank",
        "quality",
    )
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    return score_quality(docs, labels_df, col("site"), col("section"))


def test_predictions_match_holdout_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_holdout = pmod(xxhash64("doc_id"), lit(3)) == 0
    scored_df = quality_by_source(docs, labels.filter(~is_holdout)).join(
        labels.filter(is_holdout), "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_sparse_sites_shrink_toward_parent_prior(spark):
    sections = [
        ("good", "a", 200, 2),
        ("good", "b", 200, 4),
        ("good", "forum", 60, 40),
        ("good", "new", 0, 2),
        ("farm", "a", 5, 100),
        ("farm", "b", 5, 100),
        ("tiny", "a", 0, 2),
    ]
    cases = [
        (site, section, is_good)
        for site, section, n_good, n_bad in sections
        for is_good in [1] * n_good + [0] * n_bad
    ]
    rows = [
        (n, (prose if is_good else junk)(n), *source)
        for n, (*source, is_good) in enumerate(cases)
    ]
    probes = [
        (-1 - n, prose(0), site, section)
        for n, (site, section, *_) in enumerate(sections)
    ]
    labels = [(n, is_good) for n, (*_, is_good) in enumerate(cases)][::3]
    scored_rows = score(spark, rows + probes, labels).filter("doc_id < 0").collect()
    by_source = {(row.host, row.path): row for row in scored_rows}

    assert len({row.text_score for row in scored_rows}) == 1
    assert (
        by_source["good", "a"].score
        > by_source["good", "forum"].score
        > by_source["farm", "a"].score
    )
    assert (
        by_source["farm", "a"].host_prior
        < 0.1
        < by_source["tiny", "a"].host_prior
        < 0.66
    )
    assert by_source["good", "forum"].path_prior == pytest.approx(0.6, abs=0.06)
    assert by_source["good", "new"].path_prior > by_source["tiny", "a"].path_prior > 0.1


def test_prose_with_random_consonants_is_rejected(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = docs.join(
        labels.filter("quality = 1"), "doc_id", "left_semi"
    ).filter("n_chars > 200")
    rng = random.Random(0)
    # Deliberately corrupt the text by replacing lowercase letters with random consonants.
    corrupted_rows = [
        (
            -1 - doc_id,
            re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text),
            *rest,
        )
        for doc_id, text, *rest in high_quality_df.orderBy("doc_id").take(100)
    ]
    scored_df = quality_by_source(
        docs.union(spark.createDataFrame(corrupted_rows, docs.schema)), labels
    )
    assert scored_df.filter("doc_id < 0 AND kept").count() <= 2


def test_priors_match_reference_and_improve_accuracy_on_similar_texts(spark):
    # Labels depend on the site, while all texts come from the same distribution.
    rng = random.Random(0)
    sources = [(f"site {n % 6}", f"section {n % 4}") for n in range(600)]
    true_labels = [int(rng.random() < (0.9 if n % 3 else 0.1)) for n in range(600)]
    labels = dict(list(enumerate(true_labels))[:450])
    scored_df = score(
        spark,
        [(n, prose(n), *source) for n, source in enumerate(sources)],
        labels.items(),
    )
    rows = sorted(scored_df.collect())
    text_only_correct = sum(
        (row.text_score >= 0.5) == true_labels[row.doc_id] for row in rows[450:]
    )
    assert sum(row.kept == true_labels[row.doc_id] for row in rows[450:]) >= max(
        120, text_only_correct + 20
    )

    def get_probs(key):
        return [
            prob for prob, source in zip(probs, sources) if source[: len(key)] == key
        ]

    def shrink_mean(values, prior, strength):
        return (sum(values) + strength * prior) / (len(values) + strength)

    def estimate_strength(priors):
        overdispersion = [
            (sum(get_probs(key)) - len(get_probs(key)) * p) ** 2
            / (len(get_probs(key)) * p * (1 - p))
            - 1
            for key, p in priors.items()
        ]
        return max(
            2, 1 / max(sum(overdispersion) / (len(rows) - len(priors)), 1e-6) - 1
        )

    probs = [labels.get(row.doc_id, row.text_score) for row in rows]
    global_prior = (sum(probs) + 1) / (len(rows) + 2)
    host_strength = estimate_strength({source[:1]: global_prior for source in sources})
    path_strength = estimate_strength(
        {
            key: shrink_mean(get_probs(key[:1]), global_prior, host_strength)
            for key in set(sources)
        }
    )
    expected = []
    for doc_id, (prob, source) in enumerate(zip(probs, sources)):
        host_probs = get_probs(source[:1])
        path_probs = get_probs(source)
        host_probs.remove(prob)
        path_probs.remove(prob)
        host_prior = shrink_mean(host_probs, global_prior, host_strength)
        expected.append(
            (doc_id, host_prior, shrink_mean(path_probs, host_prior, path_strength))
        )
    assert_rows(scored_df.select("doc_id", "host_prior", "path_prior"), expected)


def test_handles_edge_case_rows(spark):
    rows = [(n, prose(n) if n % 3 else junk(n), "site", None) for n in range(90)]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(90)),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    edge_cases = [(100 + n, text, None, "x") for n, text in enumerate(EDGE_CASE_TEXTS)]
    edge_cases += [
        (None, prose(1), None, None),
        *[(200, prose(2) + junk(1) * 5000, "site", None)] * 2,
    ]
    result = score(spark, rows + edge_cases, labels).collect()
    assert len(result) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in result
    )
    by_id = {row.doc_id: row for row in result}
    assert [by_id[doc_id].score for doc_id in range(100, 104)] == [0.0] * 4
    assert by_id[None].kept and not by_id[200].kept


def test_handles_empty_labels_or_documents(spark):
    assert score(spark, [(1, junk(1), "a", "b")], []).select(
        "score", "kept"
    ).first() == (0.5, True)
    assert score(spark, [], [(1, 1)]).count() == 0
