"""Incremental sentiment shares over a stream of comment pages, without rereading earlier output.

Spark's keyed state holds a few values per comment: its latest version and when it had each label.
The comments updated in a batch produce two kinds of rows, which later batches never read back:

- when a comment gets a label for the first time, its video's *count* for that label is incremented;
- a comment that has had several labels gets a *correction*, which retracts all but the latest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, least, struct, when

from tallyforge.functions.text import SENTIMENT_LABELS
from tallyforge.operators.sentiment import counts_to_shares
from tallyforge.plans.comments.fetches import COMMENT_KEY, OCCURRENCE_KEY
from tallyforge.plans.comments.opinions import score_comments
from tallyforge.sources.english_lexicon import english_lexicon
from tallyforge.sources.stored import MergeTable
from tallyforge.streaming.base import ResultTable, TableSinkJob

VIDEO_KEY = ["video_id"]


class VideoSentiment(TableSinkJob):
    """Maintains each video's sentiment shares, counting only the latest version of each comment."""

    source_table = "comment_pages"
    stateful = True
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, lexicon: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self._lexicon = english_lexicon(spark) if lexicon is None else lexicon
        self._tallies = MergeTable(spark, f"{path}/tallies", VIDEO_KEY, _merge_counts)
        self._corrections = ResultTable(spark, f"{path}/corrections", COMMENT_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        def get_time_range(label: str) -> Column:
            seen_at = when(col("sentiment_label") == label, col("now"))
            return struct(
                F.min(seen_at).alias("first"), F.max(seen_at).alias("last")
            ).alias(label)

        latest_label = F.max(struct(*OCCURRENCE_KEY, "sentiment_label"))[
            "sentiment_label"
        ]
        # In a stream, `now` is the batch timestamp. It identifies the batch and need not be monotonic.
        return (
            score_comments(stream, self._lexicon)
            .filter(isnotnull("comment_id"))
            .withColumn("now", current_timestamp())
            .groupBy(*COMMENT_KEY)
            .agg(latest_label.alias("newest"), *map(get_time_range, SENTIMENT_LABELS))
            .withColumn("now", current_timestamp())
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        def is_new(label: str) -> Column:
            time_range = col(label)
            batch_time = col("now")
            return time_range["first"].eqNullSafe(batch_time) & time_range[
                "last"
            ].eqNullSafe(batch_time)

        def is_superseded(label: str) -> Column:
            return col(label)["first"].isNotNull() & (col("newest") != label)

        retractions = [
            (-is_superseded(label).cast("long")).alias(label)
            for label in SENTIMENT_LABELS
        ]
        corrections = rows.select(*COMMENT_KEY, *retractions).filter(
            least(*SENTIMENT_LABELS) < 0
        )
        self._corrections.replace(corrections, batch)
        increments = [
            is_new(label).cast("long").alias(label) for label in SENTIMENT_LABELS
        ]
        self._tallies.merge(rows.select(*VIDEO_KEY, *increments), batch)

    def result(self) -> DataFrame:
        # The counts are committed last, so their version corresponds to the last completed batch.
        version = len(self._tallies.commits())
        corrections = self._corrections.read(version=version).drop("comment_id")
        counts = self._tallies.read(version=version).unionByName(corrections)
        return counts_to_shares(_merge_counts(counts, VIDEO_KEY), VIDEO_KEY)


def _merge_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(label).alias(label) for label in SENTIMENT_LABELS)
    )
