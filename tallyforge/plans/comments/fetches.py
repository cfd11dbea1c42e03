"""Fetch auditing, pagination order and storage for fetched comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    posexplode_outer,
    struct,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    zeroifnull,
)

from tallyforge.operators.joins import lookup_join
from tallyforge.operators.paths import compute_shortest_distances
from tallyforge.operators.summaries import SKETCH_BITS, distinct_sketch
from tallyforge.sources.comment_pages import flatten_comment_threads, parse_pages
from tallyforge.sources.stored import MergeTable
from tallyforge.workspace import materialize

COMMENT_KEY = ("video_id", "comment_id")
# Identifies one occurrence of a comment. The occurrence that sorts last is the latest version.
OCCURRENCE_KEY = ("page_id", "item_no")
PAGE_STATES = ("readable", "error", "broken")
FIRST_REQUEST = "first"


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Count each video's pages by state, and its total, missing-id and duplicate comments."""
    items = parse_pages(pages).select(
        "video_id", "state", posexplode_outer("items.id").alias("item_no", "comment_id")
    )
    is_page_start = zeroifnull("item_no") == 0
    per_comment = items.groupBy(*COMMENT_KEY).agg(
        *(
            count_if(is_page_start & (col("state") == state)).alias(state)
            for state in PAGE_STATES
        ),
        count("item_no").alias("items"),
        count("comment_id").alias("identified"),
    )
    return per_comment.groupBy("video_id").agg(
        sum(map(F.sum, PAGE_STATES)).alias("page_count"),
        *(F.sum(state).alias(f"{state}_pages") for state in PAGE_STATES),
        F.sum("items").alias("item_count"),
        (F.sum("items") - F.sum("identified")).alias("items_without_id"),
        (F.sum("identified") - count("comment_id")).alias("repeated_items"),
    )


def build_page_chain(pages: DataFrame) -> DataFrame:
    """Number each video's pages by following pagination tokens, and flag missing next pages.

    `page_no` is null if the page is unreachable from a first page. The graph is built on requests
    rather than pages, so that retries of a request do not multiply its edges.
    """
    edges = materialize(
        parse_pages(pages).select(
            "page_id",
            "video_id",
            coalesce(_request_key("page_token"), lit(FIRST_REQUEST)).alias("source"),
            _request_key("next_token").alias("target"),
            (col("state") == "readable").alias("readable"),
        )
    )
    source_keys = ["video_id", "source"]
    target_keys = ["video_id", "target"]
    distances = compute_shortest_distances(edges, "video_id", FIRST_REQUEST).toDF(
        *source_keys, "distance"
    )
    successful_requests = (
        edges.filter("readable").select(*source_keys, "readable").distinct()
    )
    edges_with_distance = lookup_join(edges, distances, source_keys)
    distance = when(col("source") == FIRST_REQUEST, 0).otherwise(col("distance"))
    return lookup_join(
        edges_with_distance,
        successful_requests.toDF(*target_keys, "answered"),
        target_keys,
    ).select(
        "page_id",
        "video_id",
        (distance + 1).alias("page_no"),
        (col("target").isNotNull() & col("answered").isNull()).alias("next_missing"),
    )


def estimate_distinct_authors(comments: DataFrame) -> DataFrame:
    """Count comments and estimate distinct authors per video, and overall by merging sketches."""
    per_video = (
        comments.filter(col("author") != "")
        .groupBy(lit("video").alias("scope"), "video_id")
        .agg(
            count("*").alias("comment_count"),
            distinct_sketch("author").alias("authors"),
        )
    )
    overall = per_video.agg(
        lit("all").alias("scope"),
        lit("").alias("video_id"),
        zeroifnull(F.sum("comment_count")).alias("comment_count"),
        theta_union_agg("authors", SKETCH_BITS).alias("authors"),
    )
    estimate = theta_sketch_estimate("authors")
    return (
        per_video.union(overall).withColumn("author_estimate", estimate).drop("authors")
    )


class CommentStore:
    """Stores the latest version of every comment with an id, regardless of page arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, COMMENT_KEY, _get_latest_with_fetch_range)

    def merge(self, pages: DataFrame, batch_id: str | int) -> None:
        """Upsert the comments in `pages`."""
        fetch_range_cols = {
            name: col("fetched_at") for name in ("first_fetched_at", "last_fetched_at")
        }
        comments = flatten_comment_threads(pages).filter(col("comment_id").isNotNull())
        self._table.merge(
            comments.withColumns(fetch_range_cols).drop("fetched_at"), batch_id
        )

    def read(self) -> DataFrame:
        """Return every comment with its latest version's page and first and last fetch times."""
        return self._table.read().drop("item_no")


def _request_key(token_col: str) -> Column:
    return concat(lit("token "), token_col)


def _get_latest_with_fetch_range(comments: DataFrame, keys: Sequence[str]) -> DataFrame:
    version = struct("author", "raw_text", "published_at", *OCCURRENCE_KEY)
    return (
        comments.groupBy(*keys)
        .agg(
            max_by(version, struct(*OCCURRENCE_KEY)).alias("newest"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .select(*keys, "newest.*", "first_fetched_at", "last_fetched_at")
    )
