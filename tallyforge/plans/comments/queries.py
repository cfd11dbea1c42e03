"""Queries over the comment page and lexicon tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyforge.operators.ordering import split_by_range
from tallyforge.plans.comments import fetches, opinions
from tallyforge.plans.comments.fetches import COMMENT_KEY, OCCURRENCE_KEY
from tallyforge.reporting import quarantine
from tallyforge.sources.comment_pages import (
    flatten_comment_threads,
    find_unreadable_pages,
)
from tallyforge.sources.tables import read_table, repartition_small_scan
from tallyforge.workspace import create_scratch_folder

SCORE_COLUMNS = (*OCCURRENCE_KEY, *COMMENT_KEY, "sentiment_score", "sentiment_label")


def comments_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pages to one row per raw top-level comment and quarantine unreadable pages."""
    pages = _pages(spark, data_dir)
    quarantine_path = f"{create_scratch_folder(spark, 'pages')}/unreadable"
    quarantine(find_unreadable_pages(pages), quarantine_path, "Unreadable pages")
    return flatten_comment_threads(pages).select(
        *OCCURRENCE_KEY, *COMMENT_KEY, "author", "raw_text", "published_at"
    )


def comment_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch errors, malformed responses and duplicate comments per video."""
    return fetches.audit_fetches(_pages(spark, data_dir))


def comment_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each video's pages by pagination token to find orphan pages and truncated fetches."""
    return fetches.build_page_chain(_pages(spark, data_dir))


def comments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert comments in two batches of pages and return the latest stored version of each."""
    store = fetches.CommentStore(spark, create_scratch_folder(spark, "comments"))
    pages = read_table(spark, data_dir, "comment_pages")
    for batch_id, batch_df in enumerate(
        split_by_range(pages, ["fetched_at", "page_id"], 2)
    ):
        store.merge(repartition_small_scan(batch_df, "page_id"), batch_id)
    return store.read()


def video_distinct_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct comment authors per video and across all videos."""
    return fetches.estimate_distinct_authors(
        flatten_comment_threads(_pages(spark, data_dir))
    )


def comments_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags, URLs and unsupported characters, dropping comments that end up empty."""
    comments = opinions.extract_clean_comments(_pages(spark, data_dir))
    return comments.select(*OCCURRENCE_KEY, *COMMENT_KEY, "text")


def comments_first_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 cleaned comments per video, with author and publication time."""
    return opinions.get_first_comments(_pages(spark, data_dir))


def comment_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each cleaned comment using the `sentiment_lexicon` table."""
    scored = opinions.score_comments(_pages(spark, data_dir), _lexicon(spark, data_dir))
    return scored.select(*SCORE_COLUMNS)


def comment_polarity_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score comments from both page tables using English phrase rules and `english_lexicon`."""
    lexicon = read_table(spark, data_dir, "english_lexicon")

    def score_table(table: str) -> DataFrame:
        comments = opinions.score_english_comments(
            _pages(spark, data_dir, table), lexicon
        )
        return comments.select(lit(table).alias("source"), *SCORE_COLUMNS)

    return score_table("comment_pages").union(score_table("english_pages"))


def comment_sentiment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first 2000 comments of each video, export them as CSV per video and return them."""
    output_dir = f"{create_scratch_folder(spark, 'export')}/csv"
    return opinions.export_sentiment(
        _pages(spark, data_dir), _lexicon(spark, data_dir), output_dir
    )


def video_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive, negative and neutral shares of each video's first 2000 comments."""
    scored = opinions.score_first_comments(
        _pages(spark, data_dir), _lexicon(spark, data_dir), opinions.ANALYSIS_LIMIT
    )
    return opinions.summarize_by_video(
        read_table(spark, data_dir, "comment_pages"), scored
    )


def sentiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by video and comment publication date."""
    return opinions.compute_daily_trend(_read_latest_scored_comments(spark, data_dir))


def author_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by comment author across all videos."""
    return opinions.summarize_by_author(_read_latest_scored_comments(spark, data_dir))


def video_extreme_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative comments per video."""
    return opinions.find_extreme_comments(_read_latest_scored_comments(spark, data_dir))


def sentiment_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon word's contribution to the sentiment scores."""
    comments = opinions.extract_clean_comments(_pages(spark, data_dir))
    return opinions.compute_word_impact(comments, _lexicon(spark, data_dir))


def unscored_frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent out-of-vocabulary words as candidates for extending the lexicon."""
    comments = opinions.extract_clean_comments(_pages(spark, data_dir))
    return opinions.find_frequent_unscored_words(comments, _lexicon(spark, data_dir))


def _pages(
    spark: SparkSession, data_dir: str, table: str = "comment_pages"
) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, table), "page_id")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def _read_latest_scored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return opinions.score_latest_comments(
        _pages(spark, data_dir), _lexicon(spark, data_dir)
    )
