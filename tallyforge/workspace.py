"""Scratch space on the cluster's shared file system."""

import queue
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyforge.sources import filesystem

EVENT_WAIT_SECONDS = 10

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyforge-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named scratch folder under the shared folder and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    path = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if scope := _cleanup.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so they do not accumulate in long-running jobs.

    DataFrames built inside the block cannot be used after it exits.
    """
    with ExitStack() as scope:
        scope.callback(_cleanup.reset, _cleanup.set(scope))
        yield


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. `path` must not exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` once and store it in a scratch table that survives executor loss."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession, 'stage')}/rows")


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `df` and return it with the numeric `aggregates` observed during the write.

    Metrics are delivered by a listener event, which Spark can drop under heavy load. On timeout,
    they are recomputed from the materialized table.
    """
    observation = Observation()
    metrics_queue = queue.SimpleQueue()
    metric_cols = [aggregate.alias(str(i)) for i, aggregate in enumerate(aggregates)]
    materialized_df = materialize(df.observe(observation, *metric_cols))
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        metrics = metrics_queue.get(timeout=EVENT_WAIT_SECONDS)
    except queue.Empty:
        metrics = materialized_df.agg(*metric_cols).first()
    return materialized_df, [metrics[str(i)] for i in range(len(metric_cols))]
