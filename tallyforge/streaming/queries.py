"""Queries that replay a table through a streaming job in arrival order and return the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.ordering import split_by_range
from tallyforge.session import configured
from tallyforge.sources.tables import read_table
from tallyforge.streaming import jobs
from tallyforge.streaming.base import StreamJob
from tallyforge.streaming.gait import GaitMetrics
from tallyforge.streaming.live_steps import LiveStepAlerts
from tallyforge.streaming.sentiment import VideoSentiment
from tallyforge.workspace import create_scratch_folder

NUM_REPLAY_BATCHES = 3
PACKET_ARRIVAL_ORDER = ("sent_at", "recording_id", "sample_no")


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV lines and return the integer table, with each line loaded exactly once."""
    job = jobs.CsvLoad(spark, create_scratch_folder(spark, "csv-load"))
    return _replay(job, data_dir, ["line_no", "file_id"])


def stream_consumption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all readings and return each customer's daily consumption statistics."""
    job = jobs.DailyConsumption(spark, create_scratch_folder(spark, "consumption"))
    return _replay(job, data_dir, ["reading_id"])


def stream_load_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all forecast revisions and return each site's daily costs under both methods."""
    job = jobs.LoadSchedules(spark, create_scratch_folder(spark, "schedules"))
    return _replay(job, data_dir, ["forecast_id"])


def stream_video_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all comment pages, including edits, and return each video's sentiment shares."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    job = VideoSentiment(spark, create_scratch_folder(spark, "sentiment"), lexicon)
    return _replay(job, data_dir, ["fetched_at", "page_id"])


def stream_accel_second_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return magnitude statistics per recording and second, for charting long signals."""
    job = jobs.SecondStats(spark, create_scratch_folder(spark, "seconds"))
    return _replay(job, data_dir, PACKET_ARRIVAL_ORDER)


def stream_gait_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all packets and return each recording's step count, cadence and step length."""
    job = GaitMetrics(spark, create_scratch_folder(spark, "gait"))
    return _replay(job, data_dir, PACKET_ARRIVAL_ORDER)


def stream_live_step_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all packets and return the provisional steps that were emitted."""
    job = LiveStepAlerts(spark, create_scratch_folder(spark, "alerts"))
    return _replay(job, data_dir, PACKET_ARRIVAL_ORDER)


def _replay(job: StreamJob, data_dir: str, arrival_order: Sequence[str]) -> DataFrame:
    """Replay the source table in batches, restarting the job from its checkpoint between them."""
    input_dir = create_scratch_folder(job.spark, "inbox")
    table = read_table(job.spark, data_dir, job.source_table)
    # AQE cannot coalesce state partitions, and each has a fixed cost per batch, so use one per core.
    stateful_conf = {
        "spark.sql.shuffle.partitions": job.spark.sparkContext.defaultParallelism
    }
    for batch_df in split_by_range(table, arrival_order, NUM_REPLAY_BATCHES):
        batch_df.write.parquet(input_dir, mode="append")
        with configured(job.spark, stateful_conf if job.stateful else {}):
            job.drain(input_dir)
    return job.result()
