"""Find hashes shared by multiple documents, and the first occurrence of each, in one shuffle.

Nearly all hashes in a corpus are unique, so map-side aggregation would save nothing, and joining
the counts back would shuffle every row again. Instead, rows are hash-partitioned into bounded
shards and packed into binary blobs to reduce Spark's row count. Each shard keeps only shared keys.
Hot keys detected by sampling are salted across all shards and re-aggregated afterwards. The sample
affects only the partitioning, never the result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, when

from tallyforge.llm.arrays import RaggedArray, from_binary, mix_hash, run_start_mask
from tallyforge.llm.steps import (
    BatchFunction,
    as_arrow_schema,
    map_batches,
    map_groups,
    map_in_arrow,
    split_batches,
    store,
    uniform,
)
from tallyforge.session import get_task_count

SAMPLE_EVERY = 64
HOT_KEY_MIN_SAMPLED_ROWS = 4
# A key outside the N most frequent cannot account for more than 1/N of the rows.
MAX_HOT_KEYS = 100_000
ROWS_PER_SHARD = 2**18
SHARDS_PER_TASK = 4


def find_shared_key_rows(
    source: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    key: str,
    tiebreak_cols: list[str],
    sized_by: str,
) -> DataFrame:
    """Return the integer rows produced by `batch_fn` whose `key` occurs in multiple documents.

    Adds `holders`, the row count for the key, and `first`, the minimum struct of `doc_id` and
    `tiebreak_cols` over those rows. The result reads from materialised tables.
    """
    sampled_docs = source.where(uniform("doc_id") * SAMPLE_EVERY < 1)
    sample = store(map_batches(sampled_docs, batch_fn, schema, sized_by))
    hot_keys = _find_hot_keys(sample, key)
    sort_cols = [key, "doc_id", *tiebreak_cols]
    num_shards = SHARDS_PER_TASK * get_task_count(source.sparkSession)
    num_shards += sample.count() * SAMPLE_EVERY // ROWS_PER_SHARD
    row_dtype = np.dtype(
        [
            (field.name, field.type.to_pandas_dtype())
            for field in as_arrow_schema(schema)
        ]
    )

    def is_hot(keys: np.ndarray) -> np.ndarray:
        return pc.is_in(keys, hot_keys).to_numpy(zero_copy_only=False)

    def pack_by_shard(rows: np.ndarray) -> pa.RecordBatch:
        shard_ids = (
            mix_hash(
                np.where(is_hot(rows[key]), rows["doc_id"], rows[key]).view(np.uint64)
            )
            % num_shards
        )
        sort_idx = shard_ids.argsort()
        starts = np.flatnonzero(run_start_mask(shard_ids[sort_idx]))
        packed = RaggedArray(
            rows.take(sort_idx), np.append(starts, len(rows))
        ).to_binary()
        return pa.record_batch(
            {"shard": shard_ids[sort_idx[starts]].view(np.int64), "rows": packed}
        )

    def partition_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches, sized_by):
            buffer.append(np.rec.fromarrays(list(batch_fn(batch)), row_dtype))
            if sum(map(len, buffer)) >= ROWS_PER_SHARD:
                yield pack_by_shard(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield pack_by_shard(np.concatenate(buffer))

    def filter_shared_keys(shard: pa.RecordBatch) -> Sequence:
        rows = from_binary(shard["rows"], row_dtype).values
        rows = rows.take(rows[key].argsort())
        starts = np.flatnonzero(run_start_mask(rows[key]))
        doc_ids = rows["doc_id"]
        counts = np.diff(starts, append=len(rows))
        is_salted = is_hot(rows[key][starts])
        is_shared = is_salted | (
            np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(doc_ids, starts)
        )
        rows, counts, is_salted = (
            rows.compress(is_shared.repeat(counts)),
            counts[is_shared],
            is_salted[is_shared],
        )

        first_idx = _argmin_per_run(
            [rows[name] for name in sort_cols[1:]], counts
        ).repeat(counts)
        first = pa.StructArray.from_arrays(
            [rows[name][first_idx] for name in sort_cols[1:]], sort_cols[1:]
        )
        is_partial_agg = is_salted.repeat(counts) & (first_idx == np.arange(len(rows)))
        return (
            *(rows[name] for name in row_dtype.names),
            first,
            counts.repeat(counts),
            is_partial_agg,
        )

    first_type = sample.select(sort_cols[1:]).schema.simpleString()
    sharded_df = map_in_arrow(source, partition_rows, "shard bigint, rows binary")
    extra_fields = f"first {first_type}, holders bigint, is_part boolean"
    shared_rows = store(
        map_groups(sharded_df, "shard", filter_shared_keys, f"{schema}, {extra_fields}")
    )

    agg_exprs = F.min("first").alias("all_first"), F.sum("holders").alias("all_holders")
    hot_key_totals = store(shared_rows.where("is_part").groupBy(key).agg(*agg_exprs))
    merged_cols = {name: coalesce(f"all_{name}", name) for name in ("first", "holders")}
    joined = shared_rows.join(broadcast(hot_key_totals), key, "left").withColumns(
        merged_cols
    )
    return joined.drop("is_part", "all_first", "all_holders")


def _find_hot_keys(sample: DataFrame, key: str) -> pa.Array:
    is_shared = F.min("doc_id") < F.max("doc_id")
    counts = sample.groupBy(key).agg(when(is_shared, count("*")).alias("rows"))
    hot_keys = counts.where(col("rows") >= HOT_KEY_MIN_SAMPLED_ROWS).orderBy(
        desc("rows")
    )
    return hot_keys.limit(MAX_HOT_KEYS).toArrow()[key].combine_chunks()


def _argmin_per_run(
    columns: Sequence[np.ndarray], run_lengths: np.ndarray
) -> np.ndarray:
    """Return the index of each run's first minimum row, comparing `columns` lexicographically."""
    row_idx = np.arange(run_lengths.sum())
    run_ids = np.arange(len(run_lengths)).repeat(run_lengths)
    for column in columns:
        minima = np.minimum.reduceat(
            column[row_idx], np.flatnonzero(run_start_mask(run_ids))
        )
        is_min = column[row_idx] == minima[run_ids]
        row_idx = row_idx[is_min]
        run_ids = run_ids[is_min]
    return row_idx[run_start_mask(run_ids)]
