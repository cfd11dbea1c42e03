"""Byte-level BPE encoding with the `tokenizers` library, caching token ids per distinct word."""

import json
import string
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from tallyforge.llm.arrays import RaggedArray, sizes_to_bounds, from_binary
from tallyforge.llm.word_cache import WordCache

if TYPE_CHECKING:
    from tokenizers import Tokenizer

WORDS_PER_CALL = 500
# Bytes that end a run of ASCII letters for the byte-level pre-tokenizer.
WORD_END_BYTES = b"\n!,."
# UTF-8 lead bytes of non-ASCII whitespace characters.
SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def require_byte_level(tokenizer_json: str) -> None:
    """Raise ValueError if splitting the input into words could change the tokenizer's output."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_safe = not any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & {32, *WORD_END_BYTES}
        for token in config["added_tokens"]
    )
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        config["normalizer"]
        or not splits_words
        or pre_tokenizer["add_prefix_space"]
        or not added_tokens_safe
    ):
        raise ValueError(
            "Only byte-level tokenizers that leave the text unchanged are supported."
        )


class ByteBpeEncoder:
    """Batch encoder with the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str) -> None:
        # Imported lazily because no other operator needs this optional dependency.
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_byte_lengths[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[list(SPACE_LEAD_BYTES)] = False
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            token_byte_lengths[token_id] = len(token.content.encode())
            self._opens_word[token.content.encode()[0]] = False
        self._cache = WordCache(partial(_encode_words, tokenizer, token_byte_lengths))

    def encode(self, column: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Input must be valid UTF-8; nulls count as empty."""
        texts = from_binary(column)
        positions = np.flatnonzero(texts.values[1:-1] <= max(WORD_END_BYTES)) + 1
        prev_byte, curr_byte, next_byte = (
            texts.values[positions + shift] for shift in (-1, 0, 1)
        )
        starts_word = (curr_byte == ord(" ")) & self._opens_word[next_byte]
        ends_word = (
            _build_byte_mask(WORD_END_BYTES)[curr_byte]
            & _build_byte_mask(string.ascii_letters.encode())[prev_byte]
        )
        return self._cache.encode(texts, positions[starts_word | ends_word])


def _encode_words(
    tokenizer: "Tokenizer", token_byte_lengths: np.ndarray, words: pa.Array
) -> RaggedArray:
    strings = words.cast(pa.string()).to_pylist()
    id_chunks = []
    for start in range(0, len(strings), WORDS_PER_CALL):
        (encoding,) = tokenizer.encode_batch_fast(
            [strings[start : start + WORDS_PER_CALL]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        id_chunks.append(np.array(encoding.ids, np.int32))
    token_ids = np.concatenate(id_chunks)
    byte_offsets = sizes_to_bounds(token_byte_lengths[token_ids])
    return RaggedArray(
        token_ids, np.searchsorted(byte_offsets, from_binary(words).bounds)
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
