"""Shared Spark helpers for corpus operators: materialization, sampling and Arrow batch mapping."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.llm.arrays import run_start_mask
from tallyforge.session import configured, get_task_count
from tallyforge.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

BatchFunction = Callable[[pa.RecordBatch], Sequence]
Schema = StructType | str

BATCH_BYTES = 2**20
ROW_BYTES = 512
GROUPS_PER_BATCH = 256

STORE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size: sending a batch to Python keeps several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BATCH_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so Spark can clean up its shuffle files.

    The table survives executor loss. Materializing an aggregate before joining it back also lets
    AQE split skewed join partitions, which it cannot do directly above an aggregation.
    """
    with configured(df.sparkSession, STORE_SETTINGS):
        return materialize(df)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        path = f"{create_scratch_folder(df.sparkSession, 'result')}/rows"
        with scratch_scope(), configured(df.sparkSession, STORE_SETTINGS):
            return write_table(operator(df, *args, **kwargs), path)

    return wrapper


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definitions, which executors may lack."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `key`, keeping all rows if `df` is within the limit."""
    fraction = 2 * max_rows / max(1, df.count())
    return df.where(uniform(key) < fraction).orderBy(uniform(key), key).limit(max_rows)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to about `target_size` bytes or list items of `column` each."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        for _, chunk in _iter_groups(
            batch, np.cumsum(sizes, dtype=np.int64) // target_size
        ):
            yield chunk


def map_in_arrow(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: Schema
) -> DataFrame:
    """Run `mapInArrow`, then release unused memory, as the worker may sit idle while others run."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def map_batches(
    df: DataFrame, func: BatchFunction, schema: Schema, sized_by: str = "text"
) -> DataFrame:
    """Apply `func` to small Arrow batches. `func` must return columns matching `schema`."""
    arrow_schema = as_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, sized_by):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return map_in_arrow(df, process_partition, schema)


def add_columns(
    df: DataFrame, func: BatchFunction, schema: str, sized_by: str = "text"
) -> DataFrame:
    """Append the columns in `schema` using `map_batches`, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(*added_schema.names).schema
    return map_batches(
        df,
        lambda batch: [*batch.select(passthrough_schema.names).columns, *func(batch)],
        StructType([*passthrough_schema, *added_schema]),
        sized_by,
    )


def map_groups(df: DataFrame, key: str, func: BatchFunction, schema: str) -> DataFrame:
    """Group by the integer column `key` and apply `func` to each group. Group size must be bounded.

    Unlike `applyInArrow`, this packs many groups into one Arrow batch, which suits millions of tiny
    groups. `func` must return columns matching `schema`, or an empty sequence to emit no rows.
    """
    arrow_schema = as_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_chunks = (
            item
            for batch in batches
            for item in _iter_groups(batch, batch[key].to_numpy())
        )
        buffer, buffered_bytes = [], 0
        for _, group_chunks in groupby(keyed_chunks, itemgetter(0)):
            if columns := func(pa.concat_batches([chunk for _, chunk in group_chunks])):
                buffer.append(pa.record_batch(list(columns), schema=arrow_schema))
                buffered_bytes += buffer[-1].get_total_buffer_size()
            if len(buffer) >= GROUPS_PER_BATCH or buffered_bytes >= BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    partitioned_df = df.repartition(
        get_task_count(df.sparkSession), key
    ).sortWithinPartitions(key)
    return map_in_arrow(partitioned_df, process_partition, schema)


def map_group_batches(
    df: DataFrame, key: str, func: BatchFunction, schema: str
) -> DataFrame:
    """Apply `func` to batches sorted by the integer column `key`, without splitting any group."""
    arrow_schema = as_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            keys = batch[key].to_numpy()
            if last_group_start := keys.searchsorted(keys[-1]):
                complete_groups = pa.concat_batches([*buffer, batch[:last_group_start]])
                buffer = []
                yield pa.record_batch(list(func(complete_groups)), schema=arrow_schema)
            buffer.append(batch[last_group_start:])
        if buffer:
            yield pa.record_batch(
                list(func(pa.concat_batches(buffer))), schema=arrow_schema
            )

    return map_in_arrow(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def as_arrow_schema(schema: Schema) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


class _PickleByValue(NamedTuple):
    model: object

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.model),)


def _iter_groups(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
    ):
        yield keys[start], batch.slice(start, end - start)
