"""Streaming deduplication of redelivered rows, however late they arrive.

Without a watermark, `dropDuplicates` would keep a state entry for every row indefinitely. This
module stores the counters seen so far as merged ranges, so state grows with the number of gaps
rather than rows. To mitigate skew from hot keys, stripes of consecutive counters are assigned
round-robin to `2**LANE_BITS` shards. Each shard maps its stripes to contiguous offsets, so a gapless
counter sequence is still a single range within the shard.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftleft, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STRIPE_BITS = 13
LANE_BITS = 8
# A state entry spans at most 2**EPOCH_BITS counters, which bounds its size when there are many gaps.
EPOCH_BITS = 30


def drop_redelivered(stream: DataFrame, key: str, counter: str) -> DataFrame:
    """Deduplicate the stream, keeping the first row for each `key` and integer `counter`."""

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate each Arrow batch to drop most copies of a hot row before the shuffle."""
        for batch in batches:
            indexed_keys = pa.table(
                [batch[key], batch[counter], np.arange(len(batch))], list("kcp")
            )
            first_indices = indexed_keys.group_by(
                ["k", "c"], use_threads=False
            ).aggregate([("p", "min")])
            yield batch.take(first_indices["p_min"].to_numpy())

    def deduplicate_with_state(
        _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        deltas = zlib.decompress(state.get[0]) if state.exists else b""
        bounds = np.frombuffer(deltas, np.int64).cumsum()
        for frame in frames:
            new_indices, bounds = deduplicate_offsets(
                get_shard_offsets(frame[counter].to_numpy()), bounds
            )
            yield frame.iloc[new_indices]
        state.update((zlib.compress(np.diff(bounds, prepend=0)),))

    shard = shiftright(counter, STRIPE_BITS).bitwiseAND(2**LANE_BITS - 1)
    state_key = shiftleft(shiftright(counter, EPOCH_BITS), LANE_BITS) + shard
    sharded = stream.mapInArrow(deduplicate_within_batches, stream.schema).withColumn(
        "_entry", state_key
    )
    return (
        sharded.groupBy(key, "_entry")
        .applyInPandasWithState(
            deduplicate_with_state,
            sharded.schema,
            "ranges binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .drop("_entry")
    )


def get_shard_offsets(counters: np.ndarray) -> np.ndarray:
    """Convert counters to offsets within their shard by removing the shard ID bits."""
    return (
        counters >> STRIPE_BITS + LANE_BITS << STRIPE_BITS
        | counters & 2**STRIPE_BITS - 1
    )


def deduplicate_offsets(
    offsets: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each unseen offset's first occurrence, and the updated `bounds`.

    `bounds` holds the alternating starts and stops of the half-open ranges seen so far.
    """
    values, first_indices = np.unique(offsets, return_index=True)
    is_new = bounds.searchsorted(values, side="right") % 2 == 0
    new_bounds = np.setxor1d(values[is_new], values[is_new] + 1, assume_unique=True)
    return first_indices[is_new], np.setxor1d(bounds, new_bounds, assume_unique=True)
