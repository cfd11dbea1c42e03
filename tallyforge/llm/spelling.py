"""Gibberish detection with a letter trigram model trained on known-good reference text.

Word and symbol counts cannot distinguish prose from random letters with the same structure. The
model treats bytes as letters and ignores those missing from the reference text, so an unseen
script neither raises nor lowers the score.
"""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.llm.arrays import RaggedArray, from_binary, mix_hash, ragged_ranges
from tallyforge.llm.steps import map_batches

LETTER_BYTES = [*string.ascii_lowercase.encode(), *range(128, 256)]
LETTER_BITS = 6
# Smooth the mean by treating each text as having this many extra trigrams of average surprisal.
PADDING_TRIGRAMS = 20


class SpellingModel(NamedTuple):
    """Per-byte letter `codes` (0 for non-letters) and mean-centred trigram surprisal (`surprise`)."""

    codes: np.ndarray
    surprise: np.ndarray

    def oddness(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's mean surprisal: near 0 for normal prose, much higher for gibberish."""
        trigrams = _extract_trigrams(texts, self.codes)
        totals = np.bincount(
            trigrams.owners(), self.surprise[trigrams.values], len(trigrams.sizes())
        )
        return totals / (trigrams.sizes() + PADDING_TRIGRAMS)


def fit_spelling_model(reference_df: DataFrame) -> SpellingModel:
    """Fit a trigram model over the most frequent letters in a materialized `text` column."""
    byte_counts = _histogram(reference_df, lambda texts: texts.values, 256)
    letters = sorted(
        (byte for byte in LETTER_BYTES if byte_counts[byte]),
        key=lambda byte: -byte_counts[byte],
    )
    codes = np.zeros(256, np.int32)
    for code, letter in zip(range(1, 2**LETTER_BITS), letters):
        codes[letter] = code
    counts = _histogram(
        reference_df,
        lambda texts: _extract_trigrams(texts, codes).values,
        2 ** (3 * LETTER_BITS),
    )
    surprisal = -np.log1p(counts)
    return SpellingModel(
        codes,
        (surprisal - surprisal @ counts / max(1, counts.sum())).astype(np.float32),
    )


def scramble_letters(column: pa.Array) -> pa.Array:
    """Replace each lowercase ASCII letter with a pseudorandom one."""
    texts = from_binary(column)
    seeds = ragged_ranges(texts.sizes() << 32, texts.sizes()).values.view(np.uint64)
    random_letters = (mix_hash(seeds) % 26 + ord("a")).astype(np.uint8)
    is_letter = (texts.values >= ord("a")) & (texts.values <= ord("z"))
    return RaggedArray(
        np.where(is_letter, random_letters, texts.values), texts.bounds
    ).to_binary()


def _extract_trigrams(texts: RaggedArray, codes: np.ndarray) -> RaggedArray:
    letters = np.insert(codes[texts.values], texts.bounds[1:], 0)
    first = letters[:-2]
    second = letters[1:-1]
    third = letters[2:]
    positions = np.flatnonzero((first > 0) & (second > 0) & (third > 0))
    trigrams = ((first << LETTER_BITS | second) << LETTER_BITS | third)[positions]
    return RaggedArray(
        trigrams, positions.searchsorted(texts.bounds + np.arange(len(texts.bounds)))
    )


def _histogram(
    docs: DataFrame, extract_values: Callable[[RaggedArray], np.ndarray], num_bins: int
) -> np.ndarray:
    def count_values(batch: pa.RecordBatch) -> Sequence:
        counts = np.bincount(extract_values(from_binary(batch["text"])))
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select("text"), count_values, "value bigint, count bigint"
    )
    values, counts = partial_counts.groupBy("value").sum("count").toArrow().columns
    return np.bincount(values.to_numpy(), counts.to_numpy(), num_bins)
