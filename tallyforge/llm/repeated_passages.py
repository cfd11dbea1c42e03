"""Substring deduplication: find exact and near-duplicate passages across documents.

A span is a run of `min_words` words, represented by its word shingles. For each of a few hash
functions, compact windows group the spans by min-hash, and every window is matched with the first
window in the corpus that has the same min-hash. This gives one row per window however often a
passage repeats. An interval join finds the spans for which enough hashes point to the same earlier
document, and those are verified against its shingles.

That first document may contain only a fragment or a less similar variant of the passage. So
*segments* (`stretches`), runs of spans that share enough min-hashes with any documents, also go
into an inverted index by shingle. Segments that differ only in shingles found in no other document
form an equivalence class (`kind`). The earliest in a class is the best source for the others and
becomes their *representative*. For its words that could still be duplicates, a few *probes* are
selected: rare shingles, at least one of which any source must contain. Those words are verified
against the probes' earliest postings, with a growing limit, until they are removed or the postings
are exhausted.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tallyforge.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    from_binary,
    mix_hash,
    ragged_ranges,
    run_start_mask,
)
from tallyforge.llm.compact_windows import compact_windows, find_overlaps
from tallyforge.llm.holders import find_shared_key_rows
from tallyforge.llm.shingles import SHINGLE_WORDS, find_words, shingle_sequences
from tallyforge.llm.steps import (
    add_columns,
    map_batches,
    map_group_batches,
    store,
    stores_result,
    select_id_and_text,
)
from tallyforge.operators.joins import (
    broadcast_if_small,
    join_materialized,
    lookup_join,
)
from tallyforge.operators.ordering import first_per_key

# Verification compares shingles by the low 32 bits of their hashes.
SHORT_HASH_DTYPE = np.dtype(np.uint32)
# Each attempt multiplies the number of postings checked per probe by this factor.
POSTING_LIMIT_GROWTH = 8
PASSAGES_SCHEMA = "passages array<struct<start int, stop int, source_id bigint>>"


@dataclass(frozen=True)
class PassageRules:
    """Match criteria: candidates share `votes` of `hashes` min-hashes and must meet `threshold`."""

    min_words: int = 50
    threshold: float = 0.75
    hashes: int = 8
    votes: int = 2
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.min_words <= self.shingle_words or not 1 <= self.votes <= self.hashes:
            raise ValueError(
                "A passage must be longer than a shingle, and votes 1 to hashes."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a span."""
        return self.min_words - self.shingle_words + 1

    @property
    def overlap(self) -> int:
        """The number of shingles two spans must share for a Jaccard similarity of `threshold`."""
        return math.ceil(2 * self.threshold / (1 + self.threshold) * self.width)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller `doc_id`.

    Returns the rows of `docs` with the deduplicated `text`, `removed_words` and `passages`, a list
    of `start`, `stop` and `source_id` as in `find_repeated_passages`. Existing columns with those
    names are replaced and all others pass through. No run of `min_words` words remains intact in
    two documents.

    Null, empty and short texts and rows with a null id are unchanged. Long texts are searched in
    full. A complete duplicate becomes empty. Repeats within one document are kept, and duplicate
    rows count as one document and get the same removals. The threshold is inclusive. Empty input
    gives an empty result.
    """
    passages = find_repeated_passages(docs, rules)
    passage_list = sort_array(collect_list(struct("start", "stop", "source_id")))
    passages_by_doc = broadcast_if_small(
        store(passages.groupBy("doc_id").agg(passage_list.alias("passages")))
    )
    joined = docs.drop("passages", "removed_words").join(
        passages_by_doc, "doc_id", "left"
    )
    with_passages = joined.withColumn("passages", coalesce("passages", array()))
    return add_columns(
        with_passages, _remove_batch_passages, "text string, removed_words bigint"
    )


@stores_result
def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return the word ranges [`start`, `stop`) of `doc_id` that repeat an earlier `source_id`."""
    matches = _match_earliest_sources(
        select_id_and_text(docs).filter(col("doc_id").isNotNull()), rules
    )
    passages = matches.select("doc_id", inline("passages"))

    segments = _with_earliest_source(
        matches.select("doc_id", inline("stretches")), "content"
    )
    is_earliest = col("doc_id") == col("source_id")
    is_unresolved = ~col("is_cut")
    exact_duplicates = segments.filter(is_unresolved & ~is_earliest).select(
        "doc_id", "origin", "stop", "source_id"
    )
    with_ids = segments.withColumn("stretch", xxhash64("doc_id", "origin", "content"))
    originals = with_ids.filter(is_earliest).select(
        "doc_id", "stretch", "origin", "shingles", "is_cut"
    )

    index = _find_shared_shingles(originals)
    profiles = _with_earliest_source(
        store(_profile_segments(originals, index, rules)), "kind"
    )
    near_duplicates = profiles.filter(is_unresolved & ~is_earliest).select(
        "doc_id", inline("reach"), "source_id"
    )
    passages = passages.union(store(exact_duplicates.union(near_duplicates)))

    representatives = store(profiles.filter(is_earliest).drop("source_id", "kind"))
    unresolved = representatives.filter(is_unresolved & (size("reach") > 0))
    for attempt in count(1):
        probed = store(_with_probes(unresolved, passages, rules, attempt > 1))
        if probed.isEmpty():
            return _merge_intervals(passages, ["doc_id", "source_id"])
        if attempt == 1:
            postings = store(_build_postings(index, representatives))
        pairs = store(_join_postings(probed, postings, POSTING_LIMIT_GROWTH**attempt))
        passages = passages.union(store(_verify_pairs(pairs, representatives, rules)))
        unresolved = probed.join(pairs.filter("has_more"), "stretch", "left_semi")


@stores_result
def _match_earliest_sources(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Match spans to their earliest sources by min-hash and verify them.

    This is a separate step so that the windows are freed from disk before shingles are indexed.
    """
    shared_windows = _find_shared_windows(texts, rules).select(
        "doc_id", "start", "stop", "first.*"
    )
    matches = shared_windows.toDF(
        "doc_id", "start", "stop", "source_id", "source_start", "source_stop"
    )
    return _verify_passages(texts, store(_join_intervals(matches, rules)), rules)


def _find_shared_windows(texts: DataFrame, rules: PassageRules) -> DataFrame:
    def compute_windows(batch: pa.RecordBatch) -> Sequence:
        values, bounds = shingle_sequences(batch["text"], rules.shingle_words)
        multipliers = mix_hash(np.arange(rules.hashes, dtype=np.uint64)) | 1
        permutations = (
            RaggedArray(values * multiplier, bounds) for multiplier in multipliers
        )
        windows_per_hash = [
            compact_windows(hashes, rules.width) for hashes in permutations
        ]
        row_indices, min_hashes, start, stop = map(
            np.concatenate, zip(*windows_per_hash)
        )
        return batch["doc_id"].take(row_indices), min_hashes.view(np.int64), start, stop

    schema = "doc_id bigint, min_hash bigint, start int, stop int"
    return find_shared_key_rows(
        texts, compute_windows, schema, "min_hash", ["start", "stop"], sized_by="text"
    )


def _join_intervals(matches: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the shingle ranges [`start`, `stop`) where the windows of enough hashes overlap.

    A row whose `source_id` equals its `doc_id` is a segment of that document. Any other row is a
    range in a source that the spans from `first` to `last` may duplicate.
    """

    def compute_overlaps(batch: pa.RecordBatch) -> Sequence:
        doc_ids, start, stop, source_ids, source_start, source_stop = (
            c.to_numpy() for c in batch.columns
        )
        rows, *segment_range = find_overlaps(
            run_start_mask(doc_ids), start, stop, rules.votes, rules.width - 1
        )
        segments = doc_ids[rows], doc_ids[rows], *segment_range, *segment_range

        cross_doc = np.flatnonzero(source_ids < doc_ids)
        cross_doc = cross_doc[np.lexsort((source_ids[cross_doc], doc_ids[cross_doc]))]
        is_pair_start = run_start_mask(doc_ids[cross_doc], source_ids[cross_doc])
        match_rows, match_starts, match_stops = find_overlaps(
            is_pair_start, start[cross_doc], stop[cross_doc], rules.votes
        )
        padded_start = np.maximum(source_start[cross_doc] - rules.width, 0)
        pair_rows, *source_range = find_overlaps(
            is_pair_start, padded_start, source_stop[cross_doc], 1, 2 * rules.width
        )
        low, high = match_rows.searchsorted(pair_rows), match_rows.searchsorted(
            pair_rows, side="right"
        )
        rows, low, high, *source_range = (
            values[low < high]
            for values in (cross_doc[pair_rows], low, high, *source_range)
        )
        candidates = (
            doc_ids[rows],
            source_ids[rows],
            match_starts[low],
            match_stops[high - 1],
            *source_range,
        )
        return list(map(np.append, segments, candidates))

    schema = "doc_id bigint, source_id bigint, first int, last int, start int, stop int"
    return map_group_batches(matches, "doc_id", compute_overlaps, schema)


def _verify_passages(
    texts: DataFrame, intervals: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the verified passages and the segments of each document that shares min-hashes."""
    is_segment = col("doc_id") == col("source_id")
    segments_by_doc = intervals.filter(is_segment).groupBy("doc_id")
    candidate_docs = segments_by_doc.agg(
        collect_list(array("start", "stop")).alias("familiar")
    )
    candidate_sources = _find_candidate_sources(
        texts, intervals.filter(~is_segment), rules
    )
    candidate_docs = store(candidate_docs.join(candidate_sources, "doc_id", "full"))

    def verify_batch(batch: pa.RecordBatch) -> Sequence:
        shingles = shingle_sequences(batch["text"], rules.shingle_words).split()
        rows = zip(
            shingles, batch["candidates"].to_pylist(), batch["familiar"].to_pylist()
        )
        results = []
        for doc_shingles, candidates, shared_ranges in rows:
            passages = [
                (start, stop, candidate["source_id"])
                for candidate in candidates or ()
                for start, stop in _find_shared_passages(doc_shingles, candidate, rules)
            ]
            results.append(
                (
                    passages,
                    _build_segments(doc_shingles, shared_ranges or (), passages, rules),
                )
            )
        return batch["doc_id"], *map(list, zip(*results))

    schema = (
        f"doc_id bigint, {PASSAGES_SCHEMA}, stretches "
        "array<struct<origin int, stop int, shingles binary, content bigint, is_cut boolean>>"
    )
    candidate_texts = _lookup_texts(texts, candidate_docs.select("doc_id"))
    return map_batches(
        candidate_texts.join(candidate_docs, "doc_id"), verify_batch, schema
    )


def _find_candidate_sources(
    texts: DataFrame, source_ranges: DataFrame, rules: PassageRules
) -> DataFrame:
    """Collect each document's candidate sources, with the shingles of their matching ranges."""
    pair_keys = ["doc_id", "source_id"]

    def compute_shingles(batch: pa.RecordBatch) -> Sequence:
        values, bounds = shingle_sequences(batch["text"], rules.shingle_words)
        return (
            batch["doc_id"],
            RaggedArray(values.astype(SHORT_HASH_DTYPE), bounds).to_binary(),
        )

    source_texts = _lookup_texts(
        texts, store(source_ranges.select("source_id").distinct())
    )
    sources = store(
        map_batches(source_texts, compute_shingles, "source_id bigint, shingles binary")
    )
    start, stop = (col(name) * SHORT_HASH_DTYPE.itemsize for name in ("start", "stop"))
    excerpt = substring("shingles", start + 1, stop - start)
    return (
        source_ranges.join(sources, "source_id")
        .select(*pair_keys, "first", "last", excerpt.alias("excerpt"))
        .repartition("doc_id")
        .groupBy(*pair_keys, "first", "last")
        .agg(collect_list("excerpt").alias("excerpts"))
        .groupBy("doc_id")
        .agg(
            collect_list(struct("source_id", "first", "last", "excerpts")).alias(
                "candidates"
            )
        )
    )


def _with_earliest_source(stretches: DataFrame, key: str) -> DataFrame:
    """Add `source_id`, the earliest document that has a segment with the same `key`."""
    min_max_aggs = F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    id_ranges = stretches.groupBy(key).agg(*min_max_aggs)
    shared_keys = id_ranges.filter(col("source_id") < col("last")).drop("last")
    joined = lookup_join(stretches, shared_keys, [key])
    return joined.withColumn("source_id", coalesce("source_id", "doc_id"))


def _find_shared_shingles(stretches: DataFrame) -> DataFrame:
    def explode_shingles(batch: pa.RecordBatch) -> Sequence:
        shingles = from_binary(batch["shingles"], np.int64)
        segment_keys = batch.select(["doc_id", "stretch"]).take(shingles.owners())
        return (
            *segment_keys.columns,
            ragged_ranges(0, shingles.sizes()).values,
            shingles.values,
        )

    schema = "doc_id bigint, stretch bigint, place int, shingle bigint"
    inputs = stretches.select("doc_id", "stretch", "shingles")
    return find_shared_key_rows(
        inputs, explode_shingles, schema, "shingle", [], sized_by="shingles"
    )


def _profile_segments(
    stretches: DataFrame, index: DataFrame, rules: PassageRules
) -> DataFrame:
    """Add each segment's equivalence class (`kind`), shingle frequencies (`holders`) and `reach`.

    The frequency is 0 for shingles found in no earlier document. `reach` lists the word ranges
    that would be removed if one source contained every shingle with a nonzero frequency.
    """

    def profile_batch(batch: pa.RecordBatch) -> Sequence:
        profiles = []
        shingles = from_binary(batch["shingles"], np.int64).split()
        for segment_shingles, shared, offset in zip(
            shingles, batch["shared"], batch["origin"].to_pylist()
        ):
            counts, positions = np.divmod(shared.values.to_numpy(), 2**32)
            frequencies = np.zeros(len(segment_shingles), np.int32)
            frequencies[positions] = counts
            removable_ranges = list(
                map(tuple, _mask_to_passages(frequencies > 0, offset, rules))
            )
            profiles.append(
                (
                    segment_shingles[np.unique(positions)].sum(),
                    frequencies.tobytes(),
                    removable_ranges,
                )
            )
        return *batch.select(input_schema.names).columns, *map(list, zip(*profiles))

    frequency = when(
        col("first.doc_id") < col("doc_id"), least("holders", lit(2**31 - 1))
    )
    packed_entry = zeroifnull(frequency) * 2**32 + col("place")
    entries = index.select("stretch", packed_entry.alias("entry")).repartition(
        "stretch"
    )
    entries_by_segment = entries.groupBy("stretch").agg(
        collect_list("entry").alias("shared")
    )
    joined = stretches.join(
        entries_by_segment.filter(size("shared") >= rules.overlap), "stretch"
    )
    input_schema = stretches.schema.toNullable()
    profile_ddl = (
        "kind bigint, holders binary, reach array<struct<start int, stop int>>"
    )
    return map_batches(
        joined,
        profile_batch,
        f"{input_schema.toDDL()}, {profile_ddl}",
        sized_by="shingles",
    )


def _with_probes(
    unresolved: DataFrame, passages: DataFrame, rules: PassageRules, is_retry: bool
) -> DataFrame:
    """Add `probes` to the unresolved segments, dropping segments that have none."""

    def compute_probes(batch: pa.RecordBatch) -> Sequence:
        probes = []
        counts = from_binary(batch["holders"], np.int32).split()
        metadata = zip(counts, batch["origin"].to_pylist(), batch["cuts"].to_pylist())
        shingles = from_binary(batch["shingles"], np.int64).split()
        for segment_shingles, (frequencies, offset, removed_ranges) in zip(
            shingles, metadata
        ):
            is_removed = _removed_word_mask(
                removed_ranges or (),
                offset,
                len(segment_shingles) + rules.shingle_words - 1,
            )
            probes.append(
                np.unique(
                    segment_shingles[
                        _select_probes(frequencies, is_removed, rules, is_retry)
                    ]
                )
            )
        return [probes]

    removed_by_doc = passages.groupBy("doc_id").agg(
        collect_set(array("start", "stop")).alias("cuts")
    )
    joined = unresolved.join(removed_by_doc, "doc_id", "left")
    probed = add_columns(
        joined, compute_probes, "probes array<bigint>", sized_by="shingles"
    )
    return probed.filter(size("probes") > 0).drop("cuts")


def _build_postings(index: DataFrame, representatives: DataFrame) -> DataFrame:
    """Filter the shingle index to the representative segments of each equivalence class."""
    entries = index.select("shingle", "doc_id", "stretch")
    postings = join_materialized(
        entries, representatives.select("stretch"), ["stretch"], "left_semi"
    )
    return postings.withColumnRenamed("stretch", "source")


def _join_postings(unresolved: DataFrame, postings: DataFrame, limit: int) -> DataFrame:
    """Pair each unresolved segment with earlier sources in its probes' first `limit` postings.

    `has_more` marks a source ranked at the limit, so further earlier sources may exist. Adjacent
    shingles usually have the same posting list, so each list (`company`) is joined only once.
    """
    probes = unresolved.select("doc_id", "stretch", explode("probes").alias("shingle"))
    entries = lookup_join(
        postings, probes.select("shingle").distinct(), ["shingle"], "left_semi"
    )
    top_postings = first_per_key(
        entries.distinct(), ["shingle"], ["doc_id", "source"], limit, "turn"
    )
    list_hash = bit_xor("source").over(Window.partitionBy("shingle"))
    top_postings = store(top_postings.withColumn("company", list_hash))

    list_hashes = top_postings.filter(col("turn") == 1).select("shingle", "company")
    list_entries = (
        top_postings.drop("shingle").withColumnRenamed("doc_id", "source_id").distinct()
    )
    probed_lists = (
        join_materialized(probes, list_hashes, ["shingle"], "inner")
        .drop("shingle")
        .distinct()
    )
    candidates = lookup_join(probed_lists, list_entries, ["company"], "inner")
    pairs = candidates.filter(col("source_id") < col("doc_id"))
    return pairs.groupBy("stretch", "source").agg(
        (F.max("turn") == limit).alias("has_more")
    )


def _verify_pairs(
    pairs: DataFrame, stretches: DataFrame, rules: PassageRules
) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> Sequence:
        shingle_columns = (
            from_binary(batch[name], np.int64).split() for name in ("shingles", "known")
        )
        rows = zip(
            *shingle_columns,
            batch["origin"].to_pylist(),
            batch["source_id"].to_pylist(),
        )
        return batch["doc_id"], [
            [
                (*word_range, source_id)
                for word_range in _mask_to_passages(
                    _isin_sorted(shingles, source_shingles), offset, rules
                )
            ]
            for shingles, source_shingles, offset, source_id in rows
        ]

    def lookup_segments(id_column: str, *columns: str) -> DataFrame:
        segment_ids = pairs.select(col(id_column).alias("stretch")).distinct()
        return lookup_join(
            stretches.select("stretch", *columns), segment_ids, ["stretch"], "left_semi"
        )

    sources = lookup_segments("source", "doc_id", "shingles").toDF(
        "source", "source_id", "known"
    )
    unresolved = lookup_segments("stretch", "doc_id", "origin", "shingles")
    candidates = lookup_join(
        pairs.join(sources, "source"), unresolved, ["stretch"], "inner"
    )
    results = map_batches(
        candidates, verify_batch, f"doc_id bigint, {PASSAGES_SCHEMA}", sized_by="known"
    )
    passages = results.select("doc_id", inline("passages")).groupBy(
        "doc_id", "start", "stop"
    )
    return passages.agg(F.min("source_id").alias("source_id"))


def _lookup_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter `texts` to the materialized `ids`, avoiding a shuffle if they can be broadcast."""
    return texts.join(broadcast_if_small(ids.toDF("doc_id")), "doc_id", "left_semi")


def _merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals for each key."""
    window = Window.partitionBy(keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("island", count_if("opens").over(window))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("island")
    )


def _find_shared_passages(
    doc_shingles: np.ndarray, candidate: dict, rules: PassageRules
) -> list[list[int]]:
    """Return the word ranges of spans with at least `overlap` shingles in the source's excerpts."""
    offset = max(0, candidate["first"] - rules.width)
    shingles = doc_shingles[offset : candidate["last"] + 2 * rules.width].astype(
        SHORT_HASH_DTYPE
    )
    source_shingles = np.frombuffer(b"".join(candidate["excerpts"]), SHORT_HASH_DTYPE)
    return _mask_to_passages(_isin_sorted(shingles, source_shingles), offset, rules)


def _isin_sorted(shingles: np.ndarray, source_shingles: np.ndarray) -> np.ndarray:
    source_shingles = np.sort(source_shingles)
    return (
        source_shingles.take(np.searchsorted(source_shingles, shingles), mode="clip")
        == shingles
    )


def _mask_to_passages(
    is_shared: np.ndarray, offset: int, rules: PassageRules
) -> list[list[int]]:
    """Return word ranges, shifted by `offset`, of spans with at least `overlap` shared shingles."""
    if np.count_nonzero(is_shared) < rules.overlap:
        return []
    prefix_sums = sizes_to_bounds(is_shared)
    span_starts = np.flatnonzero(
        prefix_sums[rules.width :] - prefix_sums[: -rules.width] >= rules.overlap
    )
    is_passage_start = np.diff(span_starts, prepend=-2 * rules.width) > rules.width
    # A passage runs from the first to the last shared shingle of its overlapping spans.
    positions = offset + np.flatnonzero(is_shared)
    start = positions[prefix_sums[span_starts[is_passage_start]]]
    stop = (
        positions[
            prefix_sums[span_starts[np.roll(is_passage_start, -1)] + rules.width] - 1
        ]
        + rules.shingle_words
    )
    return np.stack([start, stop], axis=1)[stop - start >= rules.min_words].tolist()


def _build_segments(
    doc_shingles: np.ndarray,
    shared_ranges: Sequence,
    passages: Sequence,
    rules: PassageRules,
) -> list[tuple]:
    """Return each shared range's word bounds, shingles, hash and whether passages cover it."""
    trailing_words = rules.shingle_words - 1
    is_removed = _removed_word_mask(passages, 0, len(doc_shingles) + trailing_words)
    segments = []
    for start, stop in shared_ranges:
        shingles = doc_shingles[start:stop].view(np.int64)
        is_covered = is_removed[start : stop + trailing_words].all()
        segments.append(
            (
                start,
                stop + trailing_words,
                shingles.tobytes(),
                shingles.sum(),
                is_covered,
            )
        )
    return segments


def _removed_word_mask(passages: Sequence, offset: int, n_words: int) -> np.ndarray:
    """Return a mask of the words covered by a passage, starting at word `offset`."""
    is_removed = np.zeros(n_words, bool)
    for start, stop, *_ in passages:
        is_removed[max(0, start - offset) : max(0, stop - offset)] = True
    return is_removed


def _select_probes(
    frequencies: np.ndarray, is_removed: np.ndarray, rules: PassageRules, is_retry: bool
) -> np.ndarray:
    """Return a mask of shingles such that any source that would remove more words contains one.

    `frequencies` is 0 where no earlier document has the shingle. No single source removes more than
    all sources combined. To match into a gap between removed ranges, a source needs a shingle where
    the passage can start, one where it can end, and one of any `max_misses` + 1 in a span. The
    rarest of these three sets is selected. For the few gaps that remain on a retry,
    `_find_critical_shingles` provides a fourth set.
    """
    is_shared = frequencies > 0
    max_misses = rules.width - rules.overlap
    is_selected = np.zeros(len(frequencies), bool)
    trailing_words = rules.shingle_words - 1
    for start, stop in _mask_to_passages(is_shared, 0, rules):
        spans = sliding_window_view(frequencies, rules.width)
        gap_bounds = start + np.flatnonzero(
            np.diff(is_removed[start:stop], prepend=True, append=True)
        )
        for left, right in gap_bounds.reshape(-1, 2):
            span_indices = np.arange(
                max(0, left - rules.min_words + 1), min(right, len(spans))
            )
            rarest = (
                span_indices[:, None]
                + np.argsort(spans[span_indices], kind="stable")[:, : max_misses + 1]
            )
            start_positions = np.arange(start, min(right, stop - rules.min_words + 1))
            end_positions = np.arange(
                max(left - trailing_words, start + rules.width - 1),
                stop - trailing_words,
            )
            probe_sets = [np.unique(rarest), start_positions, end_positions]
            if is_retry:
                probe_sets.append(
                    _find_critical_shingles(frequencies, left, right, rules)
                )
            is_selected[
                min(probe_sets, key=lambda positions: frequencies[positions].sum())
            ] = True
    return is_selected & is_shared


def _find_critical_shingles(
    frequencies: np.ndarray, left: int, right: int, rules: PassageRules
) -> np.ndarray:
    """Locate the rarest shingles without which no word in [`left`, `right`) could be removed.

    Among many near-duplicates, a gap often remains removable only through an edit that a few of
    them share. Those few are then its only possible sources, however common the surrounding text.
    """
    offset = max(0, left - 2 * rules.min_words)
    local_frequencies = frequencies[offset : right + 2 * rules.min_words]

    def is_gap_unmatched(max_frequency: int) -> bool:
        passages = _mask_to_passages(local_frequencies > max_frequency, offset, rules)
        return not any(start < right and left < stop for start, stop in passages)

    cutoffs = np.unique(local_frequencies)
    max_frequency = cutoffs[bisect_left(cutoffs, True, key=is_gap_unmatched)]
    return offset + np.flatnonzero(local_frequencies <= max_frequency)


def _remove_batch_passages(batch: pa.RecordBatch) -> Sequence:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    removed_counts = [0] * len(batch)
    for row, passages in enumerate(batch["passages"].to_pylist()):
        if passages:
            texts[row], removed_counts[row] = _remove_text_passages(
                batch["text"].slice(row, 1), passages
            )
    return pa.array(texts, pa.binary()).view(pa.string()), removed_counts


def _remove_text_passages(text: pa.Array, passages: list[dict]) -> tuple[bytes, int]:
    """Remove the passages' words along with their trailing whitespace."""
    words = find_words(text)
    is_removed = np.zeros(len(words.starts), bool)
    for passage in passages:
        is_removed[passage["start"] : passage["stop"]] = True
    data = words.texts.values
    sizes = np.diff(words.starts, prepend=0, append=len(data))
    remaining = data[np.repeat(np.append(True, ~is_removed), sizes)].tobytes()
    return remaining.rstrip() if is_removed[-1:].any() else remaining, int(
        is_removed.sum()
    )
