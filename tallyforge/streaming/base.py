"""Base classes for streaming jobs that read from a file source and write to stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyforge.operators.ordering import latest_per_key
from tallyforge.sources.stored import MergeTable
from tallyforge.sources.tables import SCHEMAS
from tallyforge.workspace import materialize, scratch_scope

MAX_FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """A job that reads `source_table` files and stores its results and checkpoint under `path`."""

    source_table: str
    stateful = False
    interval = "1 minute"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the input stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int = MAX_FILES_PER_BATCH,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start streaming Parquet files from `input_dir`, resuming from the checkpoint."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.schema(SCHEMAS[self.source_table]).parquet(input_dir)
        writer = self.writer(stream).trigger(
            **trigger or {"processingTime": self.interval}
        )
        return writer.start(checkpointLocation=f"{self.path}/progress")

    def drain(self, input_dir: str) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(input_dir, availableNow=True).awaitTermination()


class TableSinkJob(StreamJob):
    """A job that commits each micro-batch to stored tables.

    After a restart, Spark retries the incomplete batch with the same batch ID. Table writes are
    idempotent per batch ID, so no data is lost or duplicated wherever the job was interrupted.
    """

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Jobs that keep state here must set `stateful`."""
        return stream

    @abstractmethod
    def store(self, rows: DataFrame, batch: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self._run_batch)

    def _run_batch(self, rows: DataFrame, batch: int) -> None:
        with scratch_scope():
            # The state must be updated exactly once, even if the batch is already committed.
            self.store(materialize(rows) if self.stateful else rows, batch)


class ResultTable:
    """A table with one row per key, where later batches overwrite earlier ones."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._table = MergeTable(spark, path, keys, _deduplicate_by_latest_batch)

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Upsert `rows` by key."""
        self._table.merge(rows.withColumn("batch", lit(batch).cast("long")), batch)

    def exists(self) -> bool:
        return bool(self._table.commits())

    def read(
        self, only: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table. See `MergeTable.read` for the parameters."""
        return self._table.read(only, version).drop("batch")


def _deduplicate_by_latest_batch(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(rows, keys, ["batch"])
