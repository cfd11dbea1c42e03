"""SentencePiece encoding and decoding of whole documents.

Token ids match the SentencePiece library, with one exception that keeps decoding lossless: a
literal U+2581 is encoded as byte tokens, whereas the library would turn it into a space.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tallyforge.llm.arrays import RaggedArray, sizes_to_bounds, from_binary
from tallyforge.llm.piece_lattice import Lattice, MergeHistories
from tallyforge.llm.piece_model import PieceModel
from tallyforge.llm.steps import (
    as_arrow_schema,
    broadcast_model,
    map_batches,
    map_in_arrow,
    split_batches,
    select_id_and_text,
)
from tallyforge.llm.word_cache import ENCODING_BYTES, WordCache


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, token `ids`, `n_tokens` and `round_trip` (the ids decode to the text).

    Null or empty texts have no tokens, long texts are not truncated, and invalid UTF-8 is first
    replaced by U+FFFD. Ties between lattice paths go to the one with the shorter last piece. Each
    input row produces one output row, including duplicates and rows with a null `doc_id`. Other
    columns are ignored, and empty input gives an empty result.
    """
    merges = MergeHistories(model) if model.merges else None
    model_broadcast = broadcast_model(docs.sparkSession, (model, merges))
    schema = "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean"
    arrow_schema = as_arrow_schema(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_model = model_broadcast.value[0]
        cache = WordCache(Lattice(*model_broadcast.value).encode_words)
        for batch in split_batches(batches, "text", ENCODING_BYTES):
            ids = encode_texts(piece_model, cache, batch["text"])
            round_trip = pc.equal(
                decode_ids(piece_model, ids), batch["text"].cast(pa.binary())
            )
            yield pa.record_batch(
                [batch["doc_id"], ids, ids.value_lengths(), round_trip],
                schema=arrow_schema,
            )

    valid_text = coalesce(make_valid_utf8("text"), lit(""))
    return map_in_arrow(
        select_id_and_text(docs).withColumn("text", valid_text), encode_batches, schema
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    A null list decodes to an empty string. Control, null and out-of-vocabulary ids are skipped, and
    invalid UTF-8 becomes U+FFFD. Every row is decoded in full, including duplicates and rows with a
    null `doc_id`. Other columns are ignored, and empty input gives an empty result.
    """
    model_broadcast = broadcast_model(encoded.sparkSession, model)
    inputs = encoded.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    decoded = map_batches(
        inputs,
        lambda batch: (
            batch["doc_id"],
            decode_ids(model_broadcast.value, batch["ids"]),
        ),
        "doc_id bigint, text binary",
        sized_by="ids",
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def encode_texts(model: PieceModel, cache: WordCache, column: pa.Array) -> pa.ListArray:
    """Split texts into words at byte pairs that occur in no piece, then encode the words."""
    data, bounds = from_binary(column)
    if model.dummy_prefix:
        is_nonempty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
        bounds = bounds + sizes_to_bounds(is_nonempty)
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    split_points = np.flatnonzero(~model.joined_bytes.ravel()[byte_pairs]) + 1
    return cache.encode(RaggedArray(data, bounds), split_points).to_lists()


def decode_ids(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to UTF-8 bytes."""
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(model.surfaces)))
    data, token_bounds = from_binary(
        model.surfaces.take(pc.if_else(in_vocabulary, ids, None))
    )
    bounds = token_bounds[
        sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    has_prefix = (np.diff(bounds) > 0) & model.dummy_prefix
    has_prefix[has_prefix] = data[bounds[:-1][has_prefix]] == ord(" ")
    return RaggedArray(
        np.delete(data, bounds[:-1][has_prefix]), bounds - sizes_to_bounds(has_prefix)
    ).to_binary()
