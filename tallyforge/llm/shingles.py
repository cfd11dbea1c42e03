"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

Words are delimited by ASCII whitespace. Only A to Z are lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyforge.llm.arrays import (
    GOLDEN,
    RaggedArray,
    sizes_to_bounds,
    from_binary,
    mix_hash,
    ragged_ranges,
    run_start_mask,
)

SHINGLE_WORDS = 5


class WordOffsets(NamedTuple):
    """The byte offsets of words in `texts.values`, and the bounds of each text's words."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(column: pa.Array) -> WordOffsets:
    texts = from_binary(column)
    is_word_byte = (texts.values != 32) & ((texts.values < 9) | (texts.values > 13))
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordOffsets(texts, starts, ends, np.searchsorted(starts, texts.bounds))


def hash_words(words: WordOffsets) -> RaggedArray:
    """Hash every word of each text in eight-byte chunks."""
    data = words.texts.values
    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    uint64_view = np.ndarray(len(data), "<u8", lowercased, strides=(1,))
    lengths = words.ends - words.starts
    chunk_indices = ragged_ranges(0, (lengths + 7) >> 3)
    word_indices = chunk_indices.owners()
    offsets = words.starts[word_indices] + 8 * chunk_indices.values
    excess_bits = 8 * np.maximum(0, offsets + 8 - words.ends[word_indices])
    chunks = uint64_view[offsets] << excess_bits.view(np.uint64)
    sums = np.add.reduceat(
        mix_hash(chunks + chunk_indices.values.view(np.uint64) * GOLDEN),
        chunk_indices.bounds[:-1],
    )
    return RaggedArray(mix_hash(sums + lengths.view(np.uint64)), words.bounds)


def shingle_sequences(column: pa.Array, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Return each text's shingles in order. A text of 1 to `width` words yields one shingle."""
    word_hashes = hash_words(find_words(column))
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.bounds[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(
        word_hashes.sizes() - width + 1, np.minimum(word_hashes.sizes(), 1)
    )
    positions = ragged_ranges(
        word_hashes.bounds[:-1] + width * np.arange(len(counts)), counts
    )
    return RaggedArray(mix_hash(rolling_hashes[positions.values]), positions.bounds)


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Return each text's distinct shingles, sorted."""
    shingles = shingle_sequences(column, width)
    for text_shingles in shingles.split():
        text_shingles.sort()
    is_distinct = run_start_mask(shingles.values, shingles.owners())
    return RaggedArray(
        shingles.values[is_distinct], sizes_to_bounds(is_distinct)[shingles.bounds]
    )
