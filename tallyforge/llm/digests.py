"""Streaming digests of id lists that may not fit in memory."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, shiftright, sort_array

from tallyforge.llm.steps import as_arrow_schema, map_in_arrow

PIECE_BITS = 16
ROWS_PER_BATCH = 10_000


def digest_ids(df: DataFrame, keys: Sequence[str], id_col: str, name: str) -> DataFrame:
    """Compute, per key, the SHA-256 of the sorted, comma-separated distinct integers in `id_col`.

    Id ranges are sorted and serialised into chunks in parallel. Only hashing a key's chunks is
    sequential, as SHA-256 requires, and it keeps one batch of chunks in memory at a time.
    """
    ids_csv = array_join(sort_array(collect_set(id_col)).cast("array<string>"), ",")
    id_range = shiftright(id_col, PIECE_BITS).alias("_range")
    chunks = df.groupBy(*keys, id_range).agg(ids_csv.alias(name))
    sorted_chunks = (
        chunks.repartition(*keys).sortWithinPartitions(*keys, "_range").drop("_range")
    )
    schema = as_arrow_schema(sorted_chunks.schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, group in groupby(rows, lambda row: row[:-1]):
            digest = hashlib.sha256(next(group)[-1].encode())
            for *_, chunk in group:
                digest.update(f",{chunk}".encode())
            yield *key, digest.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_digests(batches)
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return map_in_arrow(sorted_chunks, digest_partition, sorted_chunks.schema)
