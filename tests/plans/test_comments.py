"""Test comment jobs whose side effects or approximate results cannot be expressed in SQL."""

import csv
import math
import re
import statistics
from collections import defaultdict
from urllib.parse import unquote

import pytest

from tallyforge.operators.ordering import WINDOW_GROUP_LIMIT_SETTING
from tallyforge.plans.comments import fetches, opinions, queries, sql
from tallyforge.session import configured
from tallyforge.sources.tables import read_table
from tallyforge.workspace import materialize
from tests.support.frames import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    run_sql,
    read_table_rows,
)


def test_export_writes_one_csv_per_video(spark, odd_dir, tmp_path, caplog):
    pages_df = read_table(spark, odd_dir, "comment_pages")
    lexicon_df = read_table(spark, odd_dir, "sentiment_lexicon")
    expected = defaultdict(
        lambda: [["comment_id", "text", "sentiment_score", "sentiment_label"]]
    )
    for row in sorted(
        opinions.export_sentiment(pages_df, lexicon_df, f"{tmp_path}/out", 20).collect()
    ):
        expected[row.video_id].append([row.comment_id or "", *row[3:]])

    files = list(tmp_path.glob("out/video_id=*/*.csv"))
    assert len(files) == len(expected)
    for file in files:
        assert file.read_bytes().startswith(b"\xef\xbb\xbfcomment_id,")
        with file.open(encoding="utf-8-sig", newline="") as stream:
            header, *records = csv.reader(stream)
        actual = [
            [key, text, float(score), label] for key, text, score, label in records
        ]
        assert [header, *actual] == expected[
            unquote(file.parent.name.partition("=")[2])
        ]
    assert len(expected["busy"]) == 1 + 20
    assert "Unreadable pages (17 in all)" in caplog.text


def test_videos_without_comments_are_logged(spark, odd_dir, caplog):
    queries.video_sentiment_summary(spark, odd_dir)
    assert "Videos without comments (2 in all)" in caplog.text


def test_late_arriving_page_does_not_overwrite_newer_records(spark, odd_dir, tmp_path):
    pages_df = read_table(spark, odd_dir, "comment_pages")
    store = fetches.CommentStore(spark, str(tmp_path))
    store.merge(pages_df.filter("page_id > 1"), "new")
    store.merge(pages_df.filter("page_id = 1"), "old")
    store.merge(pages_df.filter("page_id = 1"), "old-again")
    assert_matches_sql(store.read(), odd_dir, sql.COMMENTS_UPSERT)


def test_distinct_author_estimate_is_exact_at_low_cardinality(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        f"""
        SELECT if(video_id IS NULL, 'all', 'video'), coalesce(video_id, ''), count(*),
               count(DISTINCT author)
        FROM ({sql.COMMENTS_FLATTEN}) WHERE author <> '' GROUP BY ROLLUP (video_id)
        """,
    )
    assert_rows(queries.video_distinct_authors_approx(spark, data_dir), expected)


def test_high_cardinality_author_estimate_is_accurate_and_ignores_duplicates(spark):
    def collect_estimates(df):
        return {
            r.video_id: r.author_estimate
            for r in fetches.estimate_distinct_authors(df).collect()
        }

    comments_df = spark.range(200_000).selectExpr(
        "if(id < 150000, 'big', 'small') AS video_id", "string(id % 150000) AS author"
    )
    baseline = collect_estimates(comments_df)
    assert baseline == pytest.approx(
        {"big": 150_000, "small": 50_000, "": 150_000}, rel=0.03
    )
    assert (
        collect_estimates(comments_df.union(comments_df.limit(70_000)).repartition(3))
        == baseline
    )
    assert collect_estimates(comments_df.limit(0)) == {"": 0}


def is_finite(value):
    return value is not None and math.isfinite(value)


def reference_phrase_score(text, polarities, intensities):
    """Score one text with a pure-Python reference implementation of the phrase rules."""
    tokens = re.findall(r"(?:[^\W\d_]|')+|!", text.lower())
    tokens = [token for token in tokens if token not in ("a", "an")]
    negations = {
        token
        for token in tokens
        if token in ("no", "not", "never") or token.endswith("n't")
    }
    modifiers = negations | {token for token in tokens if token in intensities}
    match_indices = [
        idx
        for idx, (token, next_token) in enumerate(zip(tokens, [*tokens[1:], None]))
        if token in polarities and token not in negations
        if not (
            token in modifiers and (next_token in modifiers or next_token in polarities)
        )
    ]
    scores = []
    for idx, next_idx in zip(match_indices, [*match_indices[1:], len(tokens)]):
        start = idx
        score = polarities[tokens[idx]]
        negated = False
        while start and tokens[start - 1] in modifiers:
            start -= 1
        for token in tokens[start:idx]:
            negated = negated or token in negations
            if token not in negations:
                score *= intensities[token] ** (-1 if negated else 1)
        score *= 1.25 ** tokens[idx:next_idx].count("!")
        scores.append(max(-1, min(1, score)) * (-0.5 if negated else 1))
    return statistics.fmean(scores or [0])


def test_english_scores_match_reference_implementation(spark, data_dir):
    lexicon = read_table_rows(data_dir, "english_lexicon")
    lookups = [
        {row["word"]: row[column] for row in lexicon if is_finite(row[column])}
        for column in ("polarity", "intensity")
    ]
    expected = [
        (source, *row[:-1], reference_phrase_score(row[-1], *lookups))
        for source in ("comment_pages", "english_pages")
        for row in run_sql(
            data_dir, sql.COMMENTS_CLEAN_TEXT.replace("comment_pages", source)
        )[1]
    ]
    scored_df = queries.comment_polarity_full_rules(spark, data_dir)
    assert_rows(scored_df.drop("sentiment_label"), expected)


def test_flatten_quarantines_malformed_pages_with_full_body(spark, odd_dir, caplog):
    queries.comments_flatten(spark, odd_dir)
    quarantined = spark.read.parquet(
        caplog.messages[-1].rpartition("kept in ")[2]
    ).collect()
    bodies = {
        row["page_id"]: row["body"] for row in read_table_rows(odd_dir, "comment_pages")
    }
    assert len(quarantined) == 17 and all(
        row.body == bodies[row.page_id] for row in quarantined
    )


def test_scoring_avoids_shuffle_and_comment_limit_shuffles_once(spark, odd_dir):
    pages_df = materialize(read_table(spark, odd_dir, "comment_pages").repartition(16))
    lexicon_df = read_table(spark, odd_dir, "sentiment_lexicon")

    def count_comment_shuffles(df):
        return len(
            re.findall(
                r"Exchange hashpartitioning\((?:video|page)_id", physical_plan(df)
            )
        )

    assert count_comment_shuffles(opinions.score_comments(pages_df, lexicon_df)) == 0
    assert (
        count_comment_shuffles(opinions.score_english_comments(pages_df, lexicon_df))
        == 0
    )
    with configured(spark, {WINDOW_GROUP_LIMIT_SETTING: 2000}):
        limited_df = opinions.analyze_pages(pages_df, lexicon_df, 2000)
        assert count_comment_shuffles(
            limited_df
        ) == 1 and "2000, Partial" in physical_plan(limited_df)
