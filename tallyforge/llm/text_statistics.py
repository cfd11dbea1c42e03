"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tallyforge.llm.arrays import (
    GOLDEN,
    RaggedArray,
    sizes_to_bounds,
    mix_hash,
    run_start_mask,
)
from tallyforge.llm.shingles import find_words, hash_words

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "short_words",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "line_breaks",
    "stutters",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "commonest_pair",
)
# Character classes for the statistics "capitals" through "line_breaks", in the same order.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!#$%&*+<=>@[\\]^_`{|}~",
    "\n",
)
SHORT_WORD_BYTES = 3
# Smoothing terms added to the text length to stabilize ratios for very short texts.
PADDING_WORDS = 2
PADDING_BYTES = 12


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `STATISTIC_NAMES` order."""
    words = find_words(column)
    hashes = hash_words(words)
    row_indices = hashes.owners()
    word_counts = hashes.sizes()
    word_lengths = words.ends - words.starts
    prev_hashes = np.where(
        run_start_mask(row_indices), np.uint64(0), np.roll(hashes.values, 1)
    )
    bigrams = RaggedArray(mix_hash(prev_hashes * GOLDEN + hashes.values), hashes.bounds)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_bounds(values)[words.bounds])

    smoothed_counts = word_counts + PADDING_WORDS
    columns = [
        np.log1p(word_counts),
        np.log((sum_per_text(word_lengths) + PADDING_BYTES) / smoothed_counts),
        sum_per_text(word_lengths <= SHORT_WORD_BYTES) / smoothed_counts,
        *_count_character_classes(words.texts) / (words.texts.sizes() + PADDING_BYTES),
        sum_per_text(hashes.values == prev_hashes) / smoothed_counts,
        *_count_repetitions(hashes, row_indices) / smoothed_counts,
        *_count_repetitions(bigrams, row_indices) / smoothed_counts,
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def _count_character_classes(texts: RaggedArray) -> np.ndarray:
    lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        lookup[list(characters.encode())] = class_id
    classes = lookup[texts.values]
    positions = np.flatnonzero(classes)
    matches = classes[positions]
    class_ids = range(1, len(CHARACTER_CLASSES) + 1)
    return np.diff(
        [
            np.searchsorted(positions[matches == class_id], texts.bounds)
            for class_id in class_ids
        ]
    )


def _count_repetitions(hashes: RaggedArray, row_indices: np.ndarray) -> np.ndarray:
    """Return each text's total and maximum per-item repeat counts, excluding first occurrences."""
    keys = np.sort(row_indices.view(np.uint64) << 44 | hashes.values >> 20)
    run_starts = np.flatnonzero(run_start_mask(keys))
    repeats = np.diff(run_starts, append=len(keys)) - 1
    result = np.zeros((2, len(hashes.bounds) - 1), np.int64)
    np.add.at(result[0], row_indices[run_starts], repeats)
    np.maximum.at(result[1], row_indices[run_starts], repeats)
    return result
