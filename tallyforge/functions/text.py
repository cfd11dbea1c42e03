"""Cleaning, tokenising and labelling of comment text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace, when

from tallyforge.functions.numeric import as_column

# Characters allowed in a cleaned comment: Latin and Cyrillic letters, all Unicode whitespace
# (which Java's \s does not fully cover) and basic punctuation.
LETTERS = "a-zA-Zа-яА-ЯіІїЇєЄґҐ"
WHITE_SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
PUNCTUATION = "'.,!?-"

# Patterns removed during cleaning, in this order.
TAG = "<[^>]+>"
URL_PATTERN = f"http[^{WHITE_SPACE}]+"
DISALLOWED_CHARACTERS = f"[^{LETTERS}{WHITE_SPACE}{PUNCTUATION}]+"
OUTER_WHITE_SPACE = rf"\A[{WHITE_SPACE}]++|(?<![{WHITE_SPACE}])[{WHITE_SPACE}]++\z"
# No tag can follow an unclosed "<". Retrying the match at each later "<" would take quadratic time.
TRAILING_UNCLOSED_TAG = r"<[^>]*\z"

WORD = f"[{LETTERS}']+"
NEGATIONS = ("no", "not", "never")
NEGATION_SUFFIX = "n't"

SENTIMENT_LABELS = ("positive", "negative", "neutral")


def clean_text(text: Column | str) -> Column:
    """Remove tags, URLs and disallowed characters, then trim. Inner whitespace is preserved."""
    cleaned = regexp_replace(text, f"{TAG}|({TRAILING_UNCLOSED_TAG})", "$1")
    for pattern in (URL_PATTERN, DISALLOWED_CHARACTERS, OUTER_WHITE_SPACE):
        cleaned = regexp_replace(cleaned, pattern, "")
    return cleaned


def tokens(text: Column | str, pattern: str = WORD) -> Column:
    """Split cleaned text into lowercase tokens, by default runs of letters and apostrophes."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def is_negation(token: Column) -> Column:
    """Return whether a lowercase token is a negation word. Null input returns false."""
    return token.isNotNull() & (
        token.isin(*NEGATIONS) | token.endswith(NEGATION_SUFFIX)
    )


def sentiment_label(score: Column | str) -> Column:
    """Label a score as `positive` above 0, `negative` below 0, and `neutral` otherwise."""
    score = as_column(score)
    return when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
