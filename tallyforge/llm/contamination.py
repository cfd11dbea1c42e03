"""Benchmark decontamination: find documents that contain text from a test set.

Each word n-gram (window) of a benchmark item is a pattern. Documents are searched for all patterns
at once using Wu-Manber tables over word ids. The tables are broadcast to avoid shuffling text.
A benchmark too large to broadcast is hash-partitioned into shards, each requiring one corpus scan.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tallyforge.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    from_binary,
    from_matrix,
    ragged_ranges,
    run_start_mask,
)
from tallyforge.llm.steps import (
    broadcast_model,
    map_batches,
    store,
    stores_result,
    select_id_and_text,
)
from tallyforge.llm.wu_manber import CompiledPatterns, compile_patterns
from tallyforge.operators.joins import broadcast_if_small

WINDOW_WORDS = 10
# A shard's search tables are about six times the size of its text.
SHARD_BYTES = 8 * 2**20
ITEM_BYTES = 16
# Maps each byte to its normalised value, or to 0 if it is a word separator.
WORD_BYTES = np.array(
    [
        code if code > 127 else ord(chr(code).lower()) * chr(code).isalnum()
        for code in range(256)
    ],
    np.uint8,
)


class BenchmarkShard(NamedTuple):
    """Index of one shard: per length, the distinct windows and the items that contain each."""

    vocabulary: pa.Array
    item_ids: pa.Array
    windows: list[tuple[CompiledPatterns, RaggedArray]]

    def search(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array, pa.Array, pa.Array]:
        """Return each text's word count, match starts, match stops and matched item ids."""
        words, bounds = split_words(texts)
        word_ids = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        spans = [np.empty((3, 0), np.int64)]
        item_matches = [np.empty((2, 0), np.int64)]
        for patterns, postings in self.windows:
            matches = patterns.search(word_ids)
            position, window_idx = matches[:, np.argsort(matches[0])]
            text_idx = bounds.searchsorted(position, side="right") - 1
            in_bounds = position + patterns.length <= bounds[text_idx + 1]
            text_idx, start, window_idx = (
                text_idx[in_bounds],
                (position - bounds[text_idx])[in_bounds],
                window_idx[in_bounds],
            )
            spans.append(_merge_consecutive_hits(text_idx, start, patterns.length))
            text_idx, window_idx = _distinct_pairs(text_idx, window_idx)
            posting_start = postings.bounds[window_idx]
            posting_idx = ragged_ranges(
                posting_start, postings.bounds[window_idx + 1] - posting_start
            )
            item_matches.append(
                np.stack(
                    [
                        text_idx[posting_idx.owners()],
                        postings.values[posting_idx.values],
                    ]
                )
            )

        def group_by_text(text_indices: np.ndarray, values: pa.Array) -> pa.Array:
            offsets = sizes_to_bounds(
                np.bincount(text_indices, minlength=len(texts))
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, values.take(np.argsort(text_indices))
            )

        span_text_idx, *endpoints = np.hstack(spans)
        text_idx, item_idx = _distinct_pairs(*np.hstack(item_matches))
        starts, stops = (
            group_by_text(span_text_idx, pa.array(values)) for values in endpoints
        )
        return (
            np.diff(bounds),
            starts,
            stops,
            group_by_text(text_idx, self.item_ids.take(item_idx)),
        )


@stores_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the spans of each document that match `window_words` consecutive words of an item.

    `benchmark` has columns `item_id` and `text`; an item shorter than the window is matched whole.
    Returns, per document, `doc_id`, `n_words`, `spans` (matched word ranges [`start`, `stop`),
    merged and sorted), `n_hit` (the number of matched words) and `item_ids` (sorted strings).

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    Long texts are not truncated. A window shared by several items matches all of them. An item with
    a null id contributes matches but is omitted from `item_ids`. Both inputs are deduplicated; rows
    with the same or a null id but different text are evaluated separately. Other columns are
    ignored. Empty `docs` yields no rows, and an empty benchmark reports every document as clean.
    """
    if window_words < 1 or shard_bytes < 1:
        raise ValueError("The window and the shard size must be positive.")
    items = benchmark.select([col(name).cast("string") for name in ("item_id", "text")])
    items = store(items.distinct())
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws("", *items.columns)) + ITEM_BYTES)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shard_col = pmod(xxhash64(*items.columns), lit(num_shards))
    shard_results = []
    for shard_id in range(num_shards):
        shard = compile_shard(
            items.filter(shard_col == shard_id).toArrow(), window_words
        )
        shard_results.append(
            _scan_shard(select_id_and_text(docs), shard, with_clean=not shard_results)
        )

    def collect_sorted(name: str) -> Column:
        return sort_array(flatten(collect_list(name))).alias(name)

    findings = (
        reduce(DataFrame.union, shard_results)
        .groupBy("doc_id", "content", "n_words")
        .agg(*map(collect_sorted, ("starts", "stops", "item_ids")))
        .withColumn("spans", _merge_spans())
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    item_ids = array_distinct(array_compact("item_ids")).alias("item_ids")
    return findings.select("doc_id", "n_words", "spans", n_hit.alias("n_hit"), item_ids)


def drop_contaminated(
    docs: DataFrame, findings: DataFrame, max_hit_ratio: float = 0
) -> DataFrame:
    """Drop documents whose fraction of matched words in `findings` exceeds `max_hit_ratio`.

    Rows with the same id, including null, are kept or dropped together. All columns are preserved.
    """
    contaminated = findings.filter(col("n_hit") > max_hit_ratio * col("n_words"))
    ids = broadcast_if_small(contaminated.select("doc_id").distinct())
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of normalised words and the offsets of each text within it."""
    raw = from_binary(texts)
    normalised = WORD_BYTES[raw.values]
    is_word_byte = normalised != 0
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[raw.bounds] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = normalised[is_word_byte]
    words = RaggedArray(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words.to_binary(), np.flatnonzero(is_word_start).searchsorted(raw.bounds)


def compile_shard(items: pa.Table, window_words: int) -> BenchmarkShard:
    """Dictionary-encode the items' words and build search tables for their distinct windows."""
    words, bounds = split_words(items["text"].combine_chunks())
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_counts = np.diff(bounds)
    lengths = np.minimum(word_counts, window_words)
    windows = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_rows = np.flatnonzero(lengths == length)
        starts = ragged_ranges(bounds[item_rows], word_counts[item_rows] - length + 1)
        window_keys = from_matrix(
            sliding_window_view(word_ids, length)[starts.values]
        ).to_binary()
        window_codes = window_keys.dictionary_encode().indices.to_numpy()
        pattern_starts = starts.values[np.unique(window_codes, return_index=True)[1]]
        window_idx, item_idx = _distinct_pairs(window_codes, item_rows[starts.owners()])
        postings = RaggedArray(
            item_idx.astype(np.int32), sizes_to_bounds(np.bincount(window_idx))
        )
        windows.append((compile_patterns(word_ids, pattern_starts, length), postings))
    return BenchmarkShard(
        encoded.dictionary, items["item_id"].combine_chunks(), windows
    )


def _scan_shard(texts: DataFrame, shard: BenchmarkShard, with_clean: bool) -> DataFrame:
    broadcast_shard = broadcast_model(texts.sparkSession, shard)

    def search_batch(batch: pa.RecordBatch) -> Sequence:
        return (
            batch["doc_id"],
            batch["content"],
            *broadcast_shard.value.search(batch["text"]),
        )

    schema = (
        "doc_id bigint, content bigint, n_words bigint, "
        "starts array<bigint>, stops array<bigint>, item_ids array<string>"
    )
    matches = map_batches(
        texts.withColumn("content", xxhash64("text")), search_batch, schema
    )
    stored = store(matches.filter(lit(with_clean) | (size("starts") > 0)).distinct())
    broadcast_shard.destroy()
    return stored


def _merge_consecutive_hits(
    text_idx: np.ndarray, start: np.ndarray, length: int
) -> np.ndarray:
    """Merge matches at consecutive word positions into spans, as rows of text, start and stop."""
    is_first = run_start_mask(text_idx, start - np.arange(len(start)))
    return np.stack(
        [text_idx[is_first], start[is_first], start[np.roll(is_first, -1)] + length]
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(first.astype(np.int64) << 32 | second)
    return np.divmod(packed[run_start_mask(packed)], 2**32)


def _merge_spans() -> Column:
    """Merge overlapping or adjacent spans. `starts` and `stops` must each be sorted."""

    def is_gap(stop: Column, start: Column) -> Column:
        return coalesce(stop < start, lit(True))

    starts = F.filter("starts", lambda start, i: is_gap(get("stops", i - 1), start))
    stops = F.filter("stops", lambda stop, i: is_gap(stop, get("starts", i + 1)))
    return arrays_zip(starts.alias("start"), stops.alias("stop"))
