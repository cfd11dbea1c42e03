"""Comment cleaning, sentiment scoring and sentiment reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    substring,
    when,
)

from tallyforge.functions.numeric import is_finite
from tallyforge.functions.text import clean_text, tokens
from tallyforge.operators import sentiment
from tallyforge.operators.columns import compute_once, drop_empty_text, other_columns
from tallyforge.operators.ordering import (
    WINDOW_GROUP_LIMIT_SETTING,
    first_per_key,
    latest_per_key,
)
from tallyforge.plans.comments.fetches import COMMENT_KEY, OCCURRENCE_KEY
from tallyforge.reporting import report
from tallyforge.session import configured, get_task_count
from tallyforge.sources.comment_pages import flatten_comment_threads, is_unreadable
from tallyforge.sources.csv_files import export_csv
from tallyforge.sources.english_lexicon import english_lexicon
from tallyforge.workspace import materialize

# Default per-video comment limits for collection and for analysis.
COLLECTION_LIMIT = 100
ANALYSIS_LIMIT = 2000

EXPORT_COLUMNS = ("comment_id", "text", "sentiment_score", "sentiment_label")
PUBLISHED_AT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"


def extract_clean_comments(pages: DataFrame) -> DataFrame:
    """Return the comments whose `text` is non-empty after cleaning."""
    comments = compute_once(
        flatten_comment_threads(pages), "text", clean_text("raw_text")
    )
    return drop_empty_text(comments, "text").drop("raw_text")


def score_comments(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return every occurrence of a cleaned comment with its sentiment score and label."""
    ids = ["video_id", *OCCURRENCE_KEY]
    return sentiment.sentiment_score(
        extract_clean_comments(pages), ids, "text", lexicon
    )


def score_english_comments(
    pages: DataFrame, lexicon: DataFrame | None = None
) -> DataFrame:
    """Score like `score_comments`, but by phrase, defaulting to the built-in English lexicon."""
    lexicon = english_lexicon(pages.sparkSession) if lexicon is None else lexicon
    ids = ["video_id", *OCCURRENCE_KEY]
    return sentiment.phrase_polarity(
        extract_clean_comments(pages), ids, "text", lexicon
    )


def score_latest_comments(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score the latest non-empty version of each comment that has an id."""
    comments_with_id = extract_clean_comments(pages).filter(
        col("comment_id").isNotNull()
    )
    latest_comments = latest_per_key(comments_with_id, COMMENT_KEY, OCCURRENCE_KEY)
    return sentiment.sentiment_score(latest_comments, COMMENT_KEY, "text", lexicon)


def get_first_comments(pages: DataFrame, limit: int = COLLECTION_LIMIT) -> DataFrame:
    """Return each video's first `limit` cleaned comments in fetch order, numbered from 1."""
    first_comments = first_per_key(
        extract_clean_comments(pages), ["video_id"], OCCURRENCE_KEY, limit, "comment_no"
    )
    return first_comments.select(
        "video_id",
        col("comment_no").cast("long"),
        "comment_id",
        "author",
        "text",
        "published_at",
    )


def analyze_pages(pages: DataFrame, lexicon: DataFrame | None, limit: int) -> DataFrame:
    """Return each video's first `limit` scored comments and all unreadable pages, parsing once.

    Comments are scored with `lexicon`, or by phrase with the built-in English lexicon if it is None.
    """
    rows = flatten_comment_threads(pages, with_unreadable=True)
    rows = compute_once(rows, "text", clean_text("raw_text"))
    rows = rows.filter(is_unreadable() | (col("text") != "")).select(
        *("video_id", *OCCURRENCE_KEY, "state", "comment_id", "text"),
        when(is_unreadable(), col("page_id")).alias("unread_page"),
    )
    first_rows = first_per_key(
        rows, ["video_id", "unread_page"], OCCURRENCE_KEY, limit, "comment_no"
    )
    ids = ["video_id", "page_id", "comment_no"]
    if lexicon is None:
        return sentiment.phrase_polarity(
            first_rows, ids, "text", english_lexicon(pages.sparkSession)
        )
    return sentiment.sentiment_score(first_rows, ids, "text", lexicon)


def score_first_comments(
    pages: DataFrame, lexicon: DataFrame | None, limit: int
) -> DataFrame:
    """Materialize `analyze_pages`, report unreadable pages and return the scored comments."""
    # Scoring is expensive per byte, so even small shuffle partitions justify their own task.
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
    }
    with configured(
        pages.sparkSession, {WINDOW_GROUP_LIMIT_SETTING: limit, **small_partition_conf}
    ):
        rows = materialize(analyze_pages(pages, lexicon, limit))
    unreadable_pages = rows.filter(is_unreadable()).select(
        "video_id", "page_id", "state"
    )
    report(unreadable_pages, "unreadable_pages", "Unreadable pages")
    comments = rows.filter(~is_unreadable())
    return comments.select("video_id", col("comment_no").cast("long"), *EXPORT_COLUMNS)


def export_sentiment(
    pages: DataFrame,
    lexicon: DataFrame | None,
    output_dir: str,
    limit: int = ANALYSIS_LIMIT,
) -> DataFrame:
    """Write one spreadsheet-ready CSV file per video to a new directory and return the rows."""
    scored_df = score_first_comments(pages, lexicon, limit)
    partitioned_df = scored_df.repartition(
        get_task_count(pages.sparkSession), "video_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("video_id", "comment_no")
    export_csv(
        sorted_df.select("video_id", *EXPORT_COLUMNS),
        output_dir,
        folder_per=["video_id"],
    )
    return scored_df


def summarize_by_video(pages: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compute sentiment shares for every video in `pages` and report videos without comments."""
    counts = scored_df.groupBy("video_id").agg(*sentiment.label_counts())
    videos = pages.select("video_id").distinct().join(counts, "video_id", "left")
    summary = materialize(sentiment.counts_to_shares(videos, ["video_id"]))
    videos_without_comments = summary.filter(col("comment_count") == 0).select(
        "video_id"
    )
    report(
        videos_without_comments, "videos_without_comments", "Videos without comments"
    )
    return summary


def compute_daily_trend(scored_df: DataFrame) -> DataFrame:
    """Aggregate sentiment by video and publication date, excluding invalid timestamps."""
    published_at = col("published_at")
    day = when(
        published_at.rlike(PUBLISHED_AT_PATTERN),
        substring(published_at, 1, 10).try_cast("date"),
    )
    valid_df = scored_df.withColumn("published_date", day).filter(
        col("published_date").isNotNull()
    )
    mean_score = avg("sentiment_score").alias("mean_score")
    return sentiment.summarize_sentiment(
        valid_df, ["video_id", "published_date"], mean_score
    )


def summarize_by_author(scored_df: DataFrame) -> DataFrame:
    """Aggregate sentiment by author across all videos, excluding null or empty authors."""
    return sentiment.summarize_sentiment(
        scored_df.filter(col("author") != ""),
        ["author"],
        count_distinct("video_id").alias("video_count"),
        avg("sentiment_score").alias("mean_score"),
    )


def find_extreme_comments(scored_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each video's `top_n` positive and negative comments, breaking ties by fetch order."""
    abs_score = F.round(F.abs("sentiment_score"), 9)
    non_neutral_df = scored_df.filter(col("sentiment_label") != "neutral")
    group_keys = ["video_id", "sentiment_label"]
    return first_per_key(
        non_neutral_df, group_keys, [abs_score.desc(), *OCCURRENCE_KEY], top_n, "place"
    ).select(*group_keys, "place", "comment_id", "text", "sentiment_score")


def compute_word_impact(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each sentiment word's match, comment, video and negation counts and mean value."""
    per_video = (
        sentiment.find_lexicon_matches(
            comments, ["video_id", *OCCURRENCE_KEY], "text", lexicon
        )
        .groupBy("word", "video_id")
        .agg(
            count("*").alias("hits"),
            count_distinct(*OCCURRENCE_KEY).alias("comments"),
            count_if("negated").alias("negated"),
            F.sum("value").alias("value"),
        )
    )
    per_word = per_video.groupBy("word").agg(
        F.sum("hits").alias("hit_count"),
        F.sum("comments").alias("comment_count"),
        count("*").alias("video_count"),
        F.sum("negated").alias("negated_count"),
        (F.sum("value") / F.sum("hits")).alias("mean_value"),
    )
    sentiment_words = lexicon.filter(is_finite("polarity")).select("word")
    count_cols = other_columns(per_word, "word", "mean_value")
    return sentiment_words.join(per_word, "word", "left").fillna(0, count_cols)


def find_frequent_unscored_words(
    comments: DataFrame, lexicon: DataFrame, inverse_min_share: int = 1000
) -> DataFrame:
    """Find out-of-vocabulary words making up at least 1 / `inverse_min_share` of all such tokens.

    Partial aggregation before the shuffle makes counting cheap enough to need no sketch, so
    `count_estimate` is exact.
    """
    counts = materialize(
        comments.select(explode(tokens("text")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("count_estimate"))
        .join(lexicon, "word", "left_anti")
    )
    total = counts.agg(F.sum("count_estimate")).scalar()
    return counts.filter(col("count_estimate") * inverse_min_share >= total)
