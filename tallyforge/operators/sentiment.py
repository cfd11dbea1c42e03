"""Sentiment scoring against a lexicon of `word`, `polarity` and `intensity`.

Tokens are looked up and scored within each row using higher-order functions, avoiding a shuffle.
A lexicon that is too large to broadcast is joined to the exploded tokens instead.
"""

import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tallyforge.functions.numeric import finite_or_null, ratio_or_zero
from tallyforge.functions.text import (
    SENTIMENT_LABELS,
    WORD,
    is_negation,
    sentiment_label,
    tokens,
)
from tallyforge.operators.columns import compute_once, filter_not_null, other_columns
from tallyforge.operators.joins import (
    DEFAULT_BROADCAST_BYTES,
    get_broadcast_limit,
    salted_join,
    total_bytes,
)

# Polarity multipliers for a negation and for each exclamation mark.
NEGATION_FACTOR = -0.5
EXCLAMATION_FACTOR = 1.25
ARTICLES = ("a", "an")
# Matches that cancel out can leave a rounding error, which must still be classified as neutral.
NEUTRAL_BAND = 1e-9
# Multipliers are kept in log space and capped, so thousands of exclamation marks cannot overflow.
MAX_LOG_VALUE = 700.0
# Spark map lookups are linear scans, so the lexicon is bucketed into maps of about this size.
WORDS_PER_BUCKET = 2


def find_lexicon_matches(
    df: DataFrame, ids: Sequence[str], text: str, lexicon: DataFrame
) -> DataFrame:
    """Return one row per token that has a polarity, with its `word`, `negated` flag and `value`."""
    rated_df = _with_token_ratings(
        df.select(*ids, text), ids, tokens(text), _select_lexicon_entries(lexicon)
    )
    return rated_df.select(*ids, inline(_word_matches()))


def sentiment_score(
    df: DataFrame, ids: Sequence[str], text: str, lexicon: DataFrame
) -> DataFrame:
    """Add `sentiment_score`, the mean value of a text's lexicon matches, and `sentiment_label`.

    A match's value is its polarity, times the intensity of the preceding token, times -0.5 if a
    negation directly precedes the two, clamped to [-1, 1]. `ids` must uniquely identify the rows.
    """
    rated_df = _with_token_ratings(
        df, ids, tokens(text), _select_lexicon_entries(lexicon)
    )
    return _with_score(rated_df, _array_mean(_word_matches()["value"]))


def phrase_polarity(
    df: DataFrame, ids: Sequence[str], text: str, lexicon: DataFrame
) -> DataFrame:
    """Score like `sentiment_score`, but at phrase level, following De Smedt and Daelemans (2012).

    A phrase is a sequence of modifiers and negations ending in a sentiment word; "a" and "an" are
    ignored. Modifiers multiply the polarity ("really very good"), or divide it after a negation
    ("not very good"). Each exclamation mark boosts the most recent sentiment word. The result is
    clamped and then, if the phrase has any negation, multiplied by -0.5. A word that is both a
    sentiment word and a modifier ("pretty") acts as a modifier only if the phrase continues.
    """
    token_array = F.filter(
        tokens(text, f"{WORD}|!"), lambda token: ~token.isin(*ARTICLES)
    )
    entries = _select_lexicon_entries(lexicon).filter(~is_negation(col("word")))
    entries = entries.withColumn(
        "intensity", when(col("intensity") > 0, col("intensity"))
    )
    return _with_score(
        _with_token_ratings(df, ids, token_array, entries), _phrase_mean()
    )


def label_counts() -> list[Column]:
    """Return one row count aggregate per `sentiment_label` value, aliased to that label."""
    return [
        count_if(col("sentiment_label") == label).alias(label)
        for label in SENTIMENT_LABELS
    ]


def counts_to_shares(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace `label_counts` with `comment_count` and label shares, all 0 without comments."""
    total = sum(map(zeroifnull, SENTIMENT_LABELS))
    shares = [
        ratio_or_zero(label, total).alias(f"{label}_share")
        for label in SENTIMENT_LABELS
    ]
    other_cols = other_columns(counts, *keys, *SENTIMENT_LABELS)
    return counts.select(*keys, total.alias("comment_count"), *other_cols, *shares)


def summarize_sentiment(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the shares of positive, negative and neutral rows per key, plus any `extra_aggs`."""
    return counts_to_shares(
        scored_df.groupBy(*keys).agg(*label_counts(), *extra_aggs), keys
    )


def _select_lexicon_entries(lexicon: DataFrame) -> DataFrame:
    ratings = [finite_or_null(name).alias(name) for name in ("polarity", "intensity")]
    return filter_not_null(lexicon, ["word"]).select("word", *ratings)


def _with_token_ratings(
    df: DataFrame, ids: Sequence[str], token_array: Column, entries: DataFrame
) -> DataFrame:
    """Add `_rated`, an array with the `word`, `polarity` and `intensity` of each token."""
    entry_count, size_bytes = entries.agg(count("*"), total_bytes(entries)).first()
    broadcast_limit = get_broadcast_limit(df.sparkSession)
    if size_bytes <= broadcast_limit or (
        df.isStreaming and size_bytes <= DEFAULT_BROADCAST_BYTES
    ):
        return _lookup_ratings_by_subquery(
            df, token_array, entries, 1 + entry_count // WORDS_PER_BUCKET
        )
    if df.isStreaming:
        raise ValueError(
            f"A stream needs its lexicon of {size_bytes} bytes within the broadcast limit."
        )
    words = df.select(*ids, posexplode_outer(token_array).alias("place", "word"))
    sorted_ratings = sort_array(collect_list(struct("place", *entries.columns)))
    rated_df = (
        salted_join(words, entries, ["word"])
        .groupBy(*ids)
        .agg(sorted_ratings.alias("_rated"))
    )
    return df.join(rated_df, list(ids)).select(*df.columns, "_rated")


def _lookup_ratings_by_subquery(
    df: DataFrame, token_array: Column, entries: DataFrame, num_buckets: int
) -> DataFrame:
    """Look up tokens in a hash table, built as a scalar subquery shared by all rows of a task."""

    def bucket_id(word: Column) -> Column:
        return pmod(F.hash(word), lit(num_buckets))

    def lookup_rating(word: Column) -> Column:
        null_ratings = [
            lit(None).cast("double").alias(name) for name in ("polarity", "intensity")
        ]
        matched_entry = try_element_at(get("_lexicon", bucket_id(word)), word)
        return coalesce(matched_entry, struct(word.alias("word"), *null_ratings))

    entry = struct("word", struct("*")).alias("entry")
    bucketed_entries = entries.select(bucket_id(col("word")).alias("id"), entry)
    padded_entries = bucketed_entries.unionByName(
        df.sparkSession.range(0, num_buckets, 1, 1), allowMissingColumns=True
    )
    buckets = (
        padded_entries.coalesce(1)
        .groupBy("id")
        .agg(collect_list("entry").alias("entries"))
    )
    sorted_buckets = sort_array(collect_list(struct("id", "entries")))["entries"]
    hash_table = buckets.agg(
        transform(sorted_buckets, lambda bucket: map_from_entries(bucket))
    )
    # Above a generator, the hash table is the only computed column, so Catalyst inlines it into the
    # lambda that reads it. As a separate column it would be copied into every row.
    tokenized_df = compute_once(df, "_pieces", token_array).withColumn(
        "_lexicon", hash_table.scalar()
    )
    rated_df = tokenized_df.select(
        *df.columns, transform("_pieces", lookup_rating).alias("_rated")
    )
    return compute_once(rated_df, "_rated", col("_rated"))


def _word_matches() -> Column:
    def score_match(position: Column) -> Column:
        token, prev, prev_prev = (
            get("_rated", position - offset) for offset in range(3)
        )
        intensity = prev["intensity"]
        negated = is_negation(
            when(intensity.isNull(), prev["word"]).otherwise(prev_prev["word"])
        )
        value = (
            token["polarity"]
            * coalesce(intensity, lit(1.0))
            * _negation_multiplier(negated)
        )
        return _fields(word=token["word"], negated=negated, value=_clamp(value))

    positions = transform(
        "_rated", lambda token, i: when(token["polarity"].isNotNull(), i)
    )
    return transform(array_compact(positions), score_match)


def _array_mean(values: Column) -> Column:
    def compute_mean(array: Column) -> Column:
        return try_divide(aggregate(array, lit(0.0), operator.add), size(array))

    return transform(F.array(values), compute_mean)[0]


def _phrase_mean() -> Column:
    """Average the phrase scores. The latest match stays pending, as a later "!" may boost it."""

    def is_modifier_or_negation(token: Column) -> Column:
        return token["intensity"].isNotNull() | is_negation(token["word"])

    def classify_token(token: Column, next_token: Column) -> Column:
        phrase_continues = next_token["polarity"].isNotNull() | is_modifier_or_negation(
            next_token
        )
        is_hit = token["polarity"].isNotNull() & ~(
            token["intensity"].isNotNull() & phrase_continues
        )
        return _fields(token=token, is_hit=is_hit)

    def sum_scores(hits: Column) -> Column:
        multiplier = exp(least(hits["log"], lit(MAX_LOG_VALUE)))
        return hits["closed"] + _clamp(hits["polarity"] * multiplier) * hits["sign"]

    def update_state(state: Column, item: Column) -> Column:
        hits = state["hits"]
        log_scale = state["log"]
        negated = state["negated"]
        token = item["token"]
        updated_hits = _fields(
            count=hits["count"] + 1,
            closed=sum_scores(hits),
            polarity=token["polarity"],
            log=log_scale,
            sign=_negation_multiplier(negated),
        )
        boosted_hits = hits.withField("log", hits["log"] + math.log(EXCLAMATION_FACTOR))
        new_log_scale = log_scale + log(token["intensity"]) * when(
            negated, -1
        ).otherwise(1)
        return (
            when(item["is_hit"], _fields(hits=updated_hits, log=0.0, negated=False))
            .when(
                token["intensity"].isNotNull(),
                _fields(hits=hits, log=new_log_scale, negated=negated),
            )
            .when(
                is_negation(token["word"]),
                _fields(hits=hits, log=log_scale, negated=True),
            )
            .when(
                token["word"] == "!", _fields(hits=boosted_hits, log=0.0, negated=False)
            )
            .otherwise(_fields(hits=hits, log=0.0, negated=False))
        )

    classified_tokens = zip_with(
        "_rated", F.slice("_rated", 2, array_size("_rated")), classify_token
    )
    no_hits = _fields(count=0, closed=0.0, polarity=0.0, log=0.0, sign=1.0)
    initial_state = _fields(hits=no_hits, log=0.0, negated=False)
    return aggregate(
        classified_tokens,
        initial_state,
        update_state,
        lambda acc: try_divide(sum_scores(acc["hits"]), acc["hits"]["count"]),
    )


def _fields(**values: Column | float) -> Column:
    return struct([lit(value).alias(name) for name, value in values.items()])


def _negation_multiplier(negated: Column) -> Column:
    return when(negated, NEGATION_FACTOR).otherwise(1.0)


def _clamp(value: Column) -> Column:
    return greatest(least(value, lit(1.0)), lit(-1.0))


def _with_score(rated_df: DataFrame, mean: Column) -> DataFrame:
    score = when(F.abs("_mean") > NEUTRAL_BAND, col("_mean")).otherwise(0.0)
    return (
        compute_once(rated_df, "_mean", mean)
        .withColumns(
            {"sentiment_score": score, "sentiment_label": sentiment_label(score)}
        )
        .drop("_rated", "_mean")
    )
