"""Test the sentiment scoring rules using synthetic comments and a synthetic lexicon."""

import time

import pytest

from tallyforge.operators import sentiment
from tallyforge.sources.english_lexicon import english_lexicon
from tallyforge.sources.tables import SCHEMAS
from tests.support.frames import assert_rows, physical_plan

POSITIVE_COMMENTS = """I'm so excited for the next episode|My daughter loves this song|What a gem of a channel
    |Beautifully filmed and edited|This helped me pass my exam, thanks|She sings like an angel
    |The happiest three minutes of my day|Easily the funniest thing on here|I can't stop smiling
    |You explained it perfectly|Not bad at all|The drummer nailed it|Such an inspiring story
    |I would recommend this to anyone|These guys never disappoint|Goosebumps every time
    |A thoughtful and honest review|We really enjoyed the tour|Congrats on the award|Loving it"""
NEGATIVE_COMMENTS = """The acting was horrific|He hates his own fans|What a waste of time|This sucks
    |The sequel disappointed everyone|Poorly researched and misleading|I fell asleep halfway
    |The dumbest plot ever|They ruined the original|The app keeps crashing|Not funny
    |Stop lying to people|These ads are infuriating|It isn't worth the money|Total scam
    |His voice annoys me|I regret clicking on this|Badly out of tune|Rude staff|Sadly dull"""


@pytest.fixture
def assert_scores(spark):
    entries = [
        ("good", 0.4, None),
        ("bad", -0.6, None),
        ("meh", 0.0, None),
        ("pretty", 0.2, 2.0),
    ]
    entries += [("very", None, 1.5), ("really", None, 1.2)]
    lexicon_df = spark.createDataFrame(entries, SCHEMAS["sentiment_lexicon"])

    def check_scores(scorer, cases):
        texts_df = spark.createDataFrame(list(enumerate(cases)), "id int, text string")
        scored_df = scorer(texts_df, ["id"], "text", lexicon_df)
        assert_rows(scored_df.select("text", "sentiment_score"), cases.items())

    return check_scores


def test_word_rules(assert_scores):
    cases = {
        "Good": 0.4,
        "very good": 0.6,
        "not good": -0.2,
        "isn't very good": -0.3,
        "really very good": 0.6,
        "pretty bad": (0.2 - 1) / 2,
        "good good good bad bad": 0.0,
        "table": 0.0,
        "...": 0.0,
        None: 0.0,
    }
    assert_scores(sentiment.sentiment_score, cases)


def test_phrase_rules(assert_scores):
    cases = {
        "really very good": 0.4 * 1.5 * 1.2,
        "not a good song": -0.2,
        "not very good": -0.5 * 0.4 / 1.5,
        "really not bad": 0.5 * 0.6 * 1.2,
        "not the good one": 0.4,
        "never not very good!": -0.5 * 0.4 / 1.5 * 1.25,
        "good pretty very!": 0.5,
        "not now good": 0.4,
        "no, good": -0.2,
        "very! good": 0.4,
        "good song!! bad": (0.4 * 1.25**2 - 0.6) / 2,
        "pretty good": 0.8,
        "very pretty": 0.3,
        "bad!!!!!!": -1.0,
        "meh" + "!" * 4000: 0.0,
        "very very": 0.0,
        "the": 0.0,
        None: 0.0,
    }
    assert_scores(sentiment.phrase_polarity, cases)


def test_long_text_is_scored_without_truncation(assert_scores):
    for scorer in (sentiment.sentiment_score, sentiment.phrase_polarity):
        assert_scores(scorer, {"good " * 200_000 + "bad " * 200_000: -0.1})


def test_large_lexicon_is_shared_without_per_row_overhead(spark):
    def score_texts(num_words, num_texts):
        word_template = "translate(string({}), '0123456789', 'bcdfghjklm')"
        entry_exprs = word_template.format("id"), "0.5D", "double(null)"
        lexicon_df = (
            spark.range(num_words)
            .selectExpr(*entry_exprs)
            .toDF("word", "polarity", "intensity")
        )
        text_expr = (
            f"repeat({word_template.format(f'id % {num_words}')} || ' and ', 5) AS text"
        )
        comments_df = spark.range(num_texts).selectExpr("id", text_expr)
        return sentiment.sentiment_score(comments_df, ["id"], "text", lexicon_df)

    def time_scoring(num_words, num_texts):
        start_time = time.perf_counter()
        assert (
            score_texts(num_words, num_texts).filter("sentiment_score = 0.5").count()
            == num_texts
        )
        return time.perf_counter() - start_time

    plan = physical_plan(score_texts(150_000, 10))
    assert "_lexicon" not in plan and "Exchange" not in plan
    small_secs, large_secs = (
        time_scoring(size, 200_000) - time_scoring(size, 10) for size in (200, 150_000)
    )
    assert large_secs < 2 * small_secs + 3


def test_summary_returns_label_fractions_or_zeros_for_empty_input(spark):
    labels = [("positive",), ("negative",), ("neutral",), ("neutral",)]
    scored_df = spark.createDataFrame(labels, ["sentiment_label"])
    assert_rows(sentiment.summarize_sentiment(scored_df, []), [(4, 0.25, 0.25, 0.5)])
    assert_rows(
        sentiment.summarize_sentiment(scored_df.limit(0), []), [(0, 0.0, 0.0, 0.0)]
    )


def test_builtin_lexicon_has_no_duplicate_words(spark):
    words = [row.word for row in english_lexicon(spark).collect()]
    assert len(words) == len({word.lower() for word in words})


def test_builtin_lexicon_meets_coverage_and_accuracy_thresholds(spark):
    labelled = [(1, text) for text in POSITIVE_COMMENTS.split("|")] + [
        (-1, text) for text in NEGATIVE_COMMENTS.split("|")
    ]
    comments_df = spark.createDataFrame(labelled, "sign int, text string")
    scored_df = sentiment.phrase_polarity(
        comments_df, ["text"], "text", english_lexicon(spark)
    )
    margins = [row.sign * row.sentiment_score for row in scored_df.collect()]
    assert sum(margin != 0 for margin in margins) >= 0.85 * len(labelled)
    assert sum(margin > 0 for margin in margins) >= 0.8 * len(labelled)
