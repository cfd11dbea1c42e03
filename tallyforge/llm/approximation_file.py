"""Vector-approximation file (VA-file; Weber, Schek and Blott, 1998) for inner product search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CELLS_PER_DIMENSION = 128
QUERY_BATCH_SIZE = 128
# Bounds are widened by this fraction of the maximum possible score to allow for rounding error.
ROUNDING_TOLERANCE = 1e-10
# Sums of integer-valued doubles are exact up to this limit.
EXACT_FLOAT_LIMIT = float(2**52)


class Page(NamedTuple):
    """A page of quantised integer vectors. Component d is bounded by `marks[cell : cell + 2, d]`."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray

    def score_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each vector, with one row per query."""
        low = np.take_along_axis(self.marks, self.cells, axis=0)
        high = np.take_along_axis(self.marks, self.cells + 1, axis=0)
        midpoint = queries @ ((low + high) / 2).T
        margin = (
            np.abs(queries)
            @ ((high - low) / 2 + ROUNDING_TOLERANCE * np.maximum(-low, high)).T
        )
        return np.ceil(midpoint - margin), np.floor(midpoint + margin)


class CandidateList(NamedTuple):
    """A page's top-k candidate `rows` for one query, sorted by descending `upper` bound.

    `assured` holds the page's highest lower bounds, each a guaranteed minimum score for one vector.
    """

    rows: np.ndarray
    upper: np.ndarray
    assured: np.ndarray


def build_page(ids: np.ndarray, vectors: np.ndarray) -> Page:
    """Quantise each dimension of the vectors into equal-frequency cells."""
    marks = np.sort(vectors, axis=0)[
        np.linspace(0, len(vectors) - 1, CELLS_PER_DIMENSION + 1).astype(int)
    ]
    cells = [
        np.searchsorted(edges[1:-1], column)
        for edges, column in zip(marks.T, vectors.T)
    ]
    return Page(ids, marks, np.array(cells, np.uint8).T)


def scan_page(
    page: Page, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[CandidateList]:
    """Yield each query's top-k candidates, pruning by score bounds and excluding self-matches."""
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        for query_id, lower, upper in zip(
            query_ids[batch], *page.score_bounds(queries[batch])
        ):
            rows = top_k = np.flatnonzero(page.ids != query_id)
            if len(rows) > k:
                threshold = np.partition(lower[rows], -k)[-k]
                top_k = rows[lower[rows] >= threshold]
                top_k = top_k[np.lexsort((page.ids[top_k], -lower[top_k]))[:k]]
                wins_tie = (upper[rows] == threshold) & (
                    page.ids[rows] <= page.ids[top_k[-1]]
                )
                rows = rows[(upper[rows] > threshold) | wins_tie]
            rows = rows[np.argsort(-upper[rows])]
            yield CandidateList(rows.astype(np.int32), upper[rows], lower[top_k])


def find_top_k(
    ids: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    candidates: CandidateList,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top `k` candidates, and the number of vectors read.

    Candidates are read by descending upper bound, which is ascending lower bound on distance when
    distance is the negated score. The scan stops once the next upper bound is below the kth score.
    """
    top_ids, scores, n_read = ids[:0], ids[:0], 0
    while n_read < len(candidates.rows) and (
        len(top_ids) < k or candidates.upper[n_read] >= scores[-1]
    ):
        batch = candidates.rows[n_read : n_read + max(k, n_read // 2)]
        top_ids = np.append(top_ids, ids[batch])
        scores = np.append(scores, exact_scores(vectors[batch], query))
        top_k = np.lexsort((top_ids, -scores))[:k]
        top_ids = top_ids[top_k]
        scores = scores[top_k]
        n_read = n_read + len(batch)
    return top_ids, scores, n_read


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products, as int64 if double precision suffices, else as Python ints."""
    if (np.abs(vectors) @ np.abs(query)).max() < EXACT_FLOAT_LIMIT:
        return (vectors @ query).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(vectors) @ to_python_int(query)
