"""Pack tokenised documents into fixed-length training sequences with few splits.

Each document is split into full-length pieces and a remainder. Only the histogram of piece lengths,
which has at most `capacity` rows, is collected to the driver for bin packing. Each piece's position
is then computed from its length and its rank among the pieces of that length.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from tallyforge.llm.arrays import RaggedArray, sizes_to_bounds, ragged_ranges
from tallyforge.llm.bin_slack import minimum_slack_patterns
from tallyforge.llm.byte_bpe import ByteBpeEncoder, require_byte_level
from tallyforge.llm.steps import (
    as_arrow_schema,
    broadcast_model,
    map_in_arrow,
    split_batches,
    store,
    select_id_and_text,
)
from tallyforge.llm.word_cache import ENCODING_BYTES
from tallyforge.operators.joins import broadcast_if_small
from tallyforge.operators.ordering import sum_before

CAPACITY = 2048
MAX_SLACK = 2
ID_BYTES = 4
SLOT_SCHEMA = "length bigint, first bigint, stop bigint, copies bigint, origin bigint, stride bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_slack: int = MAX_SLACK,
) -> DataFrame:
    """Pack each document's token ids, plus `end_id`, into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` and `ids`. Sequences are numbered from 0 and filled from
    offset 0 without gaps. Remainders that cannot be packed with at most `max_slack` unused tokens
    are concatenated and split again, so only the last sequence can have more padding than that.

    `tokenizer_file` is read on the driver; executors need no copy. Null or empty text encodes to
    just `end_id`, and long texts are not truncated. Every row is packed, including duplicates and
    rows with a null id. Pieces of equal length are placed in input order. Other columns are
    ignored, and empty input gives an empty result.
    """
    pieces = store(_tokenise_into_pieces(docs, tokenizer_file, end_id, capacity))
    counts = pieces.groupBy("part", "length").count()
    rank_offsets = store(
        counts.withColumn("before", sum_before("count", ["length"], ["part"]))
    )
    histogram = dict(rank_offsets.groupBy("length").agg(F.sum("count")).collect())
    slots = docs.sparkSession.createDataFrame(
        _plan_slots(histogram, capacity, max_slack), SLOT_SCHEMA
    )

    rank = col("before") + col("rank_in_part")
    position = expr(
        "origin + (number div copies) * stride + (number % copies) * length"
    )
    placed = (
        pieces.join(broadcast_if_small(rank_offsets.drop("count")), ["part", "length"])
        .join(broadcast(slots), "length")
        .filter((rank >= col("first")) & (rank < col("stop")))
        .withColumn("number", rank - col("first"))
        .withColumn("position", position)
    )
    head_length = least("length", capacity - col("position") % capacity)
    slices = array(
        _slice_struct(lit(0), head_length),
        _slice_struct(head_length, col("length") - head_length),
    )
    skip, size = col("skip"), col("size")
    return (
        placed.select("*", inline(slices))
        .filter(size > 0)
        .select(
            "doc_id",
            (col("start") + skip).alias("start"),
            size.cast("bigint").alias("length"),
            "doc_tokens",
            expr(f"(position + skip) div {capacity}").alias("sequence_id"),
            ((col("position") + skip) % capacity).alias("offset"),
            substring("ids", skip * ID_BYTES + 1, size * ID_BYTES).alias("ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate packed pieces into padded `ids`, with `doc_ids` and `offsets` for masking.

    `pieces` must be the output of `pack_documents`, in which pieces never overlap. Null `doc_id`
    values are kept in `doc_ids`. Other columns are ignored, and empty input gives an empty result.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(concatenated_ids, capacity * ID_BYTES, padding).alias("ids"),
    )


def _tokenise_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    require_byte_level(definition)
    broadcast_definition = broadcast_model(docs.sparkSession, definition)
    schema = (
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, rank_in_part bigint, "
        "ids binary"
    )
    arrow_schema = as_arrow_schema(schema)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpeEncoder(broadcast_definition.value)
        length_counts = Counter()
        for batch in split_batches(batches, "text", ENCODING_BYTES):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.bounds[1:], end_id).astype("<u4")
            token_counts = encoded.sizes() + 1
            piece_indices = ragged_ranges(0, -(-token_counts // capacity))
            doc_indices = piece_indices.owners()
            starts = piece_indices.values * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            ranks = []
            for length in lengths.tolist():
                ranks.append(length_counts[length])
                length_counts[length] += 1
            contents = RaggedArray(ids, sizes_to_bounds(lengths)).to_binary()
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                token_counts[doc_indices],
                ranks,
                contents,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    return map_in_arrow(texts, tokenise, schema).withColumn(
        "part", spark_partition_id()
    )


def _plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> pa.Table:
    """Plan the positions for each piece length, in tokens from the start of the first sequence.

    Pieces with a rank in [`first`, `stop`) are placed in contiguous groups of `copies`, starting
    at `origin` and repeating every `stride` tokens.
    """
    patterns, unpacked_counts = minimum_slack_patterns(histogram, capacity, max_slack)
    slots = []
    assigned_counts = Counter()
    position = 0
    for pattern, num_bins in patterns:
        origin = position
        for length, copies in pattern.items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += num_bins * copies
            slots.append(
                (length, first_rank, assigned_counts[length], copies, origin, capacity)
            )
            origin += length * copies
        position += num_bins * capacity
    for length, count in unpacked_counts.items():
        slots.append(
            (
                length,
                assigned_counts[length],
                assigned_counts[length] + count,
                1,
                position,
                length,
            )
        )
        position += length * count
    schema = as_arrow_schema(SLOT_SCHEMA)
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(schema)).T), schema=schema
    )


def _slice_struct(skip: Column, size: Column) -> Column:
    return struct(skip.cast("int").alias("skip"), size.cast("int").alias("size"))
