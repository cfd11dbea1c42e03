"""Batched Viterbi segmentation of words into the pieces of a SentencePiece vocabulary.

For a unigram model, the encoding is the highest-scoring path. A BPE model's scores are only merge
priorities, but a path is the BPE encoding if and only if each adjacent pair of pieces re-encodes to
the same pair in isolation. Disallowing all other transitions makes Viterbi produce the BPE ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyforge.llm.arrays import (
    GOLDEN,
    RaggedArray,
    sizes_to_bounds,
    from_binary,
    from_matrix,
    mix_hash,
    to_matrix,
)
from tallyforge.llm.piece_model import PieceModel

UNKNOWN_PENALTY = 10.0
CHARACTERS_PER_BATCH = 2**18
PAIR_CACHE_BITS = 21
WINDOW, WINDOW_OVERLAP = 512, 128
NO_PIECE, INSIDE_PIECE = -1, -2


class Lattice:
    """Viterbi word segmenter. It caches transition checks, so reuse one instance per task."""

    def __init__(self, model: PieceModel, merges: "MergeHistories | None") -> None:
        self._model, self._merges = model, merges
        # Indexing with NO_PIECE selects the last entry: the score of an unknown character.
        self._scores = np.append(model.scores, model.scores.min() - UNKNOWN_PENALTY)
        self._longest = int(model.lengths.max())
        self._verdicts = np.full(2**PAIR_CACHE_BITS, -1)

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word. Words must be non-empty, valid UTF-8."""
        data, byte_bounds = from_binary(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_char_start = (data & 0xC0) != 0x80
        char_offsets = sizes_to_bounds(is_char_start)
        bounds = char_offsets[byte_bounds]
        lengths = np.diff(bounds)
        pieces = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            starts = bounds[:-1][lengths == length]
            batch_size = 1 + CHARACTERS_PER_BATCH // length
            for offset in range(0, len(starts), batch_size):
                indices = (
                    starts[offset : offset + batch_size] + np.arange(length)[:, None]
                )
                if self._merges and length > WINDOW:
                    pieces[indices] = np.apply_along_axis(
                        self._in_windows, 0, code_points[indices]
                    )
                else:
                    pieces[indices] = self._viterbi(code_points[indices])

        piece_by_byte = pieces[char_offsets[1:] - 1]
        is_unknown = piece_by_byte == NO_PIECE
        emit_mask = is_unknown | (is_char_start & (piece_by_byte >= 0))
        ids = np.where(is_unknown, self._model.byte_ids[data], piece_by_byte)
        return RaggedArray(ids[emit_mask], sizes_to_bounds(emit_mask)[byte_bounds])

    def _in_windows(self, code_points: np.ndarray) -> np.ndarray:
        """Segment one long BPE word by running `_viterbi` on batches of overlapping windows.

        In repetitive text such as a line of dashes, a window can be misaligned with the path so
        far. It is then recomputed from a piece boundary, and cached because such windows recur.
        """
        paths = self._window_paths(code_points)
        path_cache = {}
        pieces = np.empty(len(code_points), np.int32)
        prev_stop = WINDOW
        _, pieces[:WINDOW] = next(paths)
        for start, path in paths:
            stop = start + WINDOW
            if not _splice(pieces[start:stop], prev_stop - start, path):
                while pieces[start] == INSIDE_PIECE:
                    start -= 1
                if (key := code_points[start:stop].tobytes()) not in path_cache:
                    path_cache[key] = self._viterbi(code_points[start:stop, None])[:, 0]
                if not _splice(pieces[start:stop], prev_stop - start, path_cache[key]):
                    return self._viterbi(code_points[:, None])[:, 0]
            prev_stop = stop
        return pieces

    def _window_paths(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and path of each window, segmented as a standalone word."""
        last_start = len(code_points) - WINDOW
        starts = np.append(
            np.arange(0, last_start, WINDOW - WINDOW_OVERLAP), last_start
        )
        for batch in np.array_split(
            starts, 1 + len(starts) * WINDOW // CHARACTERS_PER_BATCH
        ):
            windows = from_matrix(code_points[batch[:, None] + np.arange(WINDOW)])
            distinct = windows.to_binary().dictionary_encode()
            paths = self._viterbi(to_matrix(distinct.dictionary, np.uint32).T).T
            yield from zip(batch.tolist(), paths[distinct.indices.to_numpy()])

    def _viterbi(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece starting at each character of equal-length words, one per column."""
        length, num_words = code_points.shape
        word_indices = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        last_piece = np.full((length + 1, num_words), NO_PIECE, np.int32)
        backpointers = np.zeros((length + 1, num_words), np.int16)
        hashes = np.empty((0, num_words), np.uint64)
        empty_hash = np.zeros((1, num_words), np.uint64)
        for end in range(1, length + 1):
            # Row j corresponds to the substring of j + 1 characters that ends at `end`.
            prefix_hashes = np.vstack([empty_hash, hashes[: self._longest - 1]])
            hashes = prefix_hashes * GOLDEN + (code_points[end - 1] + 1)
            starts = end - 1 - np.arange(len(hashes))
            pieces = self._model.find(hashes)
            is_valid = pieces != NO_PIECE
            if self._merges:
                prev_pieces = last_piece[starts]
                has_prev = is_valid & (prev_pieces != NO_PIECE)
                is_valid[has_prev] = self._may_follow(
                    prev_pieces[has_prev], pieces[has_prev]
                )
            is_valid[0] |= pieces[0] == NO_PIECE
            scores = np.where(
                is_valid, best_scores[starts] + self._scores[pieces], -np.inf
            )
            best_rows = scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                scores[best_rows, word_indices],
                pieces[best_rows, word_indices],
            )
            backpointers[end] = best_rows + 1

        result = np.full((length, num_words), INSIDE_PIECE, np.int32)
        end = np.full(num_words, length)
        while len(word_indices):
            start = end - backpointers[end, word_indices]
            result[start, word_indices] = last_piece[end, word_indices]
            end = start[start > 0]
            word_indices = word_indices[start > 0]
        return result

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check transitions with `MergeHistories.stay_apart`, using a fixed-size result cache."""
        pair_keys = left.astype(np.int64) << 31 | right
        slots = (mix_hash(pair_keys.view(np.uint64)) >> (64 - PAIR_CACHE_BITS)).view(
            np.int64
        )
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._merges.stay_apart(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1


class MergeHistories:
    """The BPE merge sequence of each piece when encoded in isolation.

    Each step records the first and last symbols before the merge, and the merge's priority.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        shape = (len(model.texts), int(model.lengths.max()))
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._priority = np.full(shape, -np.inf)
        self._buildable = np.zeros(len(model.texts), bool)
        self._powers = GOLDEN ** np.arange(shape[1] + 1, dtype=np.uint64)
        ids = {text: piece_id for piece_id, text in enumerate(model.texts) if text}
        scores = {text: model.scores[piece_id] for text, piece_id in ids.items()}
        if any(character not in ids for text in ids for character in text):
            raise ValueError("Every character of a BPE piece must be a piece itself.")
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                self._first[piece_id, step] = ids[symbols[0]]
                self._last[piece_id, step] = ids[symbols[-1]]
                merge_scores = [
                    scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
                ]
                if max(merge_scores, default=-np.inf) == -np.inf:
                    break
                pos = merge_scores.index(max(merge_scores))
                self._priority[piece_id, step] = merge_scores[pos]
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._buildable[piece_id] = len(symbols) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE builds both adjacent pieces without merging across their boundary.

        The two merge histories are replayed together. Priority ties go to the leftmost merge.
        """
        model = self._model
        is_valid = self._buildable[left] & self._buildable[right]
        pairs = np.flatnonzero(is_valid)
        left_step, right_step = np.zeros((2, len(pairs)), np.int64)
        while len(pairs):
            left_index = (left[pairs], left_step)
            right_index = (right[pairs], right_step)
            left_symbol = self._last[left_index]
            right_symbol = self._first[right_index]
            boundary_piece = model.find(
                model.hashes[left_symbol] * self._powers[model.lengths[right_symbol]]
                + model.hashes[right_symbol]
            )
            boundary_priority = np.where(
                boundary_piece == NO_PIECE, -np.inf, model.scores[boundary_piece]
            )
            left_priority = self._priority[left_index]
            right_priority = self._priority[right_index]
            merged = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_valid[pairs[merged]] = False
            active = ~merged & (np.maximum(left_priority, right_priority) > -np.inf)
            advance_left = left_priority >= right_priority
            left_step = left_step + advance_left
            right_step = right_step + ~advance_left
            pairs = pairs[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return is_valid


def _splice(pieces: np.ndarray, overlap: int, path: np.ndarray) -> bool:
    """Splice `path` into `pieces` in place at a common piece within the first `overlap` positions.

    Returns whether one was found. Transitions on both sides of that piece remain valid, so the
    result is also a valid encoding.
    """
    matches = np.flatnonzero(
        (pieces[:overlap] == path[:overlap]) & (path[:overlap] != INSIDE_PIECE)
    )
    if len(matches):
        pieces[matches[0] :] = path[matches[0] :]
    return len(matches) > 0
