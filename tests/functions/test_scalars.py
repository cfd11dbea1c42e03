"""Example-based tests for the scalar column expressions."""

import math
import sys

import pytest
from pyspark.sql.functions import avg, concat, corr, kurtosis, lit, repeat, stddev

from tallyforge.functions import draws, motion, numeric, text
from tallyforge.functions.tariff import tariff_price


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_clean_text(evaluate):
    # These comments and URLs are synthetic test data.
    cases = {
        "<b>Great</b> song!!! 10/10": "Great song!!!",
        "see https://x.y/z now": "see  now",
        "httpd is ok": "is ok",
        "HTTPs http": "HTTPs http",
        "a < b and c > d": "a  d",
        "<>x<<y>z<": "xz",
        "ht<i>tp://hidden stays": "stays",
        "Привіт, ёж": "Привіт, ж",
        "café": "caf",
        "123 👍": "",
    }
    assert evaluate(*(text.clean_text(lit(raw)) for raw in cases)) == list(
        cases.values()
    )


def test_clean_text_handles_long_input_with_unclosed_tags(evaluate):
    unclosed_tags = concat(lit("<b>"), repeat(lit("<3 a"), 200_000))
    assert evaluate(text.clean_text(unclosed_tags)) == [" ".join("a" * 200_000)]


def test_clean_text_handles_all_unicode_whitespace(evaluate):
    spaces = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    )
    assert evaluate(text.clean_text(lit(f"{spaces}a{spaces}b{spaces}"))) == [
        f"a{spaces}b"
    ]


def test_latin_and_cyrillic_tokens_are_lowercased(evaluate):
    assert evaluate(text.tokens(lit("ISN'T it-ҐЄЇІЯА, Z"))) == [
        ["isn't", "it", "ґєїіяа", "z"]
    ]


def test_sentiment_label(evaluate):
    labels = evaluate(
        *(text.sentiment_label(lit(score)) for score in (0.1, -1e-12, 0.0))
    )
    assert labels == ["positive", "negative", "neutral"]


def test_parse_number(evaluate):
    cases = {"1.5": 1.5, "1e3": 1000, " -.5 ": -0.5, "5.": 5, "+2E-1": 0.2}
    cases |= dict.fromkeys(
        ["1,5", "1d", "2f", "0x1p3", "abc", "", ".", "1e", "inf", "1\n"]
    )
    assert evaluate(*(numeric.parse_number(lit(raw)) for raw in cases)) == list(
        cases.values()
    )


def test_is_finite_is_never_null(evaluate):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    flags = evaluate(
        *(numeric.is_finite(lit(value).cast("double")) for value in values)
    )
    assert flags == [True, True, False, False, False, False]


def test_integer_divide_is_exact_beyond_double_precision(evaluate):
    assert evaluate(numeric.integer_divide(lit(2**62 + 3), 3)) == [(2**62 + 3) // 3]


def test_peak_tariff_applies_to_hours_17_through_20(evaluate):
    times = [
        lit(f"2024-01-01 {h}:59:00").cast("timestamp_ntz") for h in (16, 17, 20, 21)
    ]
    assert evaluate(*map(tariff_price, times)) == [0.10, 0.20, 0.20, 0.10]


def test_magnitude_and_step_lengths(evaluate):
    height = lit(16.0)
    results = evaluate(
        motion.magnitude(lit(3), lit(4), lit(12)),
        motion.step_length_sqrt(height),
        motion.step_length_weinberg(height),
    )
    assert results == pytest.approx([13, 1.4, 1.1])


def test_random_draws_have_expected_moments_and_are_uncorrelated(spark):
    uniform = draws.uniform(1, "a", "id")
    normal = draws.standard_normal(1, "a", "id")
    moments = spark.range(200_000).agg(
        avg(uniform),
        avg(normal),
        stddev(normal),
        kurtosis(normal) / 5,
        corr(uniform, draws.uniform(2, "a", "id")),
        corr(uniform, draws.uniform(1, "b", "id")),
    )
    assert moments.first() == pytest.approx((0.5, 0, 1, 0, 0, 0), abs=0.01)
