"""NumPy and Arrow helpers for ragged arrays: variable-length sequences in one flat buffer."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Contiguously stored sequences, where sequence `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that contains each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def split(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with the raw bytes of one sequence per element."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def from_binary(column: pa.Array, dtype: np.typing.DTypeLike = np.uint8) -> RaggedArray:
    """View strings or binary values as a ragged array of `dtype`, treating nulls as empty."""
    binary = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return RaggedArray(values, (bounds - bounds[0]) // values.itemsize)


def from_lists(column: pa.ListArray) -> RaggedArray:
    """View numeric lists as a ragged array, treating nulls as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return RaggedArray(
        column.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)
    )


def from_matrix(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(column: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    """View equal-length binary values as the rows of a matrix."""
    return from_binary(column, dtype).values.reshape(len(column), -1)


def to_strings(column: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in column.cast(pa.binary()).to_pylist()
    ]


def sizes_to_bounds(sizes: np.typing.ArrayLike) -> np.ndarray:
    """Convert `sizes` to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> RaggedArray:
    """Build a ragged array of integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return RaggedArray(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values bijectively with SplitMix64. Each seed gives a different permutation."""
    values = values + np.uint64((seed + 1) * int(GOLDEN) % 2**64)
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
