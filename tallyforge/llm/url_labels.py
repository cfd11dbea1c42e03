"""Generate weak labels for the URL filter from a keyword list when no labelled data exists.

Within one crawl, hosts that match the list tend to share spurious features, such as a hyphen, and
a model would overfit to them. Each URL is therefore augmented with two synthetic hosts, one
unwanted and one harmless, that share a template and differ only in their keywords.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    format_string,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    printf,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tallyforge.llm.url_filter import ALLOW, BLOCK, UNWANTED_WORDS, count_unwanted_words
from tallyforge.llm.urls import url_host

# Common words for host names. Some contain an unwanted word as a substring.
HARMLESS_WORDS = tuple(
    "alphabet atlas best between club daily diabetes downloads free guide home kitchen live local "
    "museum online roads school shop threads tibet top travel world".split()
)
# Templates that build a host label from a keyword, a filler word and a number.
LABEL_FORMATS = ("%1$s", "%1$s-%2$s", "%2$s-%1$s", "%1$s%3$d", "%2$s-%1$s-%3$d")
JOINED_FORMATS = ("%1$s%2$s", "%2$s%1$s", "%2$s%1$s%3$d")
# Shorter keywords carry no signal as a substring of another word.
MIN_JOINED_LETTERS = 4


def generate_seed_labels(pages: DataFrame) -> DataFrame:
    """Return `url` and a host-keyword `verdict` for each page and its two synthetic variants."""
    url = make_valid_utf8(F.col("url").cast("string"))
    keyword_verdict = when(count_unwanted_words(url_host(url)) > 0, BLOCK).otherwise(
        ALLOW
    )
    examples = [
        (url, keyword_verdict),
        (_with_synthetic_host(url, UNWANTED_WORDS), lit(BLOCK)),
        (_with_synthetic_host(url, HARMLESS_WORDS), lit(ALLOW)),
    ]
    rows = array(
        [struct(col.alias("url"), label.alias("verdict")) for col, label in examples]
    )
    return pages.filter(url_host(url) != "").select(inline(rows))


def _with_synthetic_host(url: Column, words: Sequence[str]) -> Column:
    def choose(salt: str, options: Sequence) -> Column:
        return lit(list(options))[pmod(xxhash64(url, lit(salt)), lit(len(options)))]

    word = choose("word", words)
    can_concat = length(word) >= MIN_JOINED_LETTERS
    long_word_template = when(
        can_concat, choose("form", LABEL_FORMATS + JOINED_FORMATS)
    )
    template = coalesce(long_word_template, choose("form", LABEL_FORMATS))
    label = printf(
        template, word, choose("other", HARMLESS_WORDS), choose("number", (7, 24, 365))
    )
    domain = substring_index(url_host(url), ".", -2)
    safe_domain = when(count_unwanted_words(domain) == 0, domain).otherwise("example")
    suffix = regexp_extract(url, r"(?s)://[^/?#]*(.*)", 1)
    return format_string(
        "https://%s%s.%s%s", choose("prefix", ("", "www.")), label, safe_domain, suffix
    )
