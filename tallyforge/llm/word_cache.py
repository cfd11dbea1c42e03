"""Word-level tokenization cache that avoids re-encoding words a task has already seen."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyforge.llm.arrays import RaggedArray, from_lists

CACHED_WORDS = 600_000
MAX_CACHE_BYTES = 48 * 2**20
# Texts are encoded in batches of this size; each batch scans the cache once.
ENCODING_BYTES = 3 * 2**20


class WordCache:
    """Cache of per-word `encode_words` results, limited by entry count and size in bytes."""

    def __init__(self, encode_words: Callable[[pa.Array], RaggedArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: RaggedArray, split_offsets: np.ndarray) -> RaggedArray:
        """Return each text's token ids. `split_offsets` are byte offsets that no token can span."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[split_offsets] = is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._rows_of(words.dictionary)
        ids = from_lists(self._ids.take(cache_indices).take(words.indices))
        if (
            len(self._words) > CACHED_WORDS
            or self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            self._words, self._ids = self._words.take(cache_indices), self._ids.take(
                cache_indices
            )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(boundaries, texts.bounds)]
        )

    def _rows_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        word_indices = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words).to_lists()]
            )
        return cache_indices
