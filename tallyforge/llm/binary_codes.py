"""Iterative quantisation (ITQ; Gong and Lazebnik, 2011) codes for multi-index Hamming search.

One rotation gives at most one bit per dimension, too few for high recall, so each code concatenates
the bits of several independently initialised rotations. Each hash table is keyed by one substring
of the code (Norouzi, Punjani and Fleet, 2012).
"""

from typing import NamedTuple

import numpy as np

from tallyforge.llm.arrays import RaggedArray

BITS_PER_ROTATION = 64
ITERATIONS = 20
MAX_TABLES = 256
NUM_PROBE_PAIRS = 4000
RADIUS_QUANTILE = 0.9999
RADIUS_MARGIN = 1.25


class BinaryEncoder(NamedTuple):
    """Encodes vectors as `tables` substrings. Matches must be within Hamming distance `radius`."""

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    radius: float

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of substrings, each packed into a 32-bit integer."""
        width = self.projection.shape[1] // self.tables
        bits = ((unit_vectors - self.mean) @ self.projection > 0).reshape(
            len(unit_vectors), self.tables, width
        )
        return bits @ (1 << np.arange(width, dtype=np.uint32))


def fit_binary_encoder(
    unit_vectors: np.ndarray, width: int, cosine: float, recall: float
) -> BinaryEncoder:
    """Learn rotations until tables with `width`-bit keys reach `recall` at similarity `cosine`.

    Recall is measured on sample vectors paired with copies rotated by exactly that angle. If
    `MAX_TABLES` tables are not enough, as for vectors in a narrow cone, the width is reduced.
    """
    rng = np.random.default_rng(0)
    mean = unit_vectors.mean(axis=0)
    centred = unit_vectors - mean
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -BITS_PER_ROTATION:]
    originals, rotated = (
        vectors - mean for vectors in _sample_pairs_at_cosine(unit_vectors, cosine, rng)
    )
    projection = np.empty((len(mean), 0))
    bit_diffs = np.empty((NUM_PROBE_PAIRS, 0), bool)
    n_tables = 1
    while True:
        while projection.shape[1] < n_tables * width:
            planes = principal_axes @ learn_rotation(centred @ principal_axes, rng)
            projection = np.hstack([projection, planes])
            bit_diffs = np.hstack(
                [bit_diffs, (originals @ planes > 0) != (rotated @ planes > 0)]
            )
        code_diffs = bit_diffs[:, : n_tables * width]
        if (
            code_diffs.reshape(NUM_PROBE_PAIRS, n_tables, width)
            .any(axis=2)
            .all(axis=1)
            .mean()
            <= 1 - recall
        ):
            radius = RADIUS_MARGIN * np.quantile(
                code_diffs.sum(axis=1), RADIUS_QUANTILE
            )
            return BinaryEncoder(
                mean, projection[:, : n_tables * width], n_tables, radius
            )
        if n_tables < MAX_TABLES:
            n_tables = min(MAX_TABLES, n_tables + 1 + n_tables // 8)
        else:
            width -= 1


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def to_unit_vectors(vectors: RaggedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to L2-normalised matrix rows.

    Shorter vectors are zero-padded. Longer ones are summed by index modulo `dimensions`.
    """
    row_indices = vectors.owners()
    col_indices = (
        np.arange(len(row_indices)) - vectors.bounds[row_indices]
    ) % dimensions
    matrix_size = (len(vectors.bounds) - 1) * dimensions
    flat_matrix = np.bincount(
        row_indices * dimensions + col_indices, vectors.values, matrix_size
    )
    return _normalise_rows(flat_matrix.reshape(-1, dimensions))


def _sample_pairs_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors and pair each with a rotated copy at the given cosine similarity.

    The rotation direction combines the direction towards another sample with random noise.
    """
    originals, others = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, NUM_PROBE_PAIRS))
    ]
    direction = _normalise_rows(others - originals) + _normalise_rows(
        rng.standard_normal(others.shape)
    )
    direction = _normalise_rows(
        direction - (direction * originals).sum(axis=1, keepdims=True) * originals
    )
    return originals, cosine * originals + np.sqrt(1 - cosine**2) * direction


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)
