"""Nearest-neighbor scan of a vector block with partial-distance pruning (Gao and Long, 2023; Kuffo et al., 2025).

After a random rotation, the first d of D dimensions account for about d / D of any squared distance.
A candidate whose partial distance is far above that fraction of the current bound is very unlikely
to be a nearest neighbor, and is pruned without reading its remaining dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wreckon.arrays import register_pickle_by_value
from wreckon.llm.clustering import squared_distances

# While more than this fraction of pairs is active, a matrix product is faster than per-pair computation.
DENSE_FRACTION = 0.05
INITIAL_CHUNK_ROWS = 32
MAX_GATHER_VALUES = 1 << 19

_ROUNDING_TOLERANCE = 1e-12


def split_column_blocks(vectors: np.ndarray, width: int) -> list[np.ndarray]:
    """Split the matrix into contiguous blocks of ``width`` dimensions."""
    return [
        np.ascontiguousarray(vectors[:, start : start + width])
        for start in range(0, vectors.shape[1], width)
    ]


@dataclass(frozen=True)
class VectorBlock:
    """Vector ids, the original vectors, and the rotated vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    columns: list[np.ndarray]

    def __getitem__(self, rows: slice) -> VectorBlock:
        return VectorBlock(
            self.ids[rows],
            self.originals[rows],
            [block[rows] for block in self.columns],
        )

    def squared_lengths(self) -> np.ndarray:
        return sum((block**2).sum(axis=1) for block in self.columns)


def _paired_distances(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute squared distances for the given row pairs in bounded batches."""
    distances = np.empty(len(left_rows))
    batch_size = max(MAX_GATHER_VALUES // left.shape[1], 1)
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = (
            (left[left_rows[batch]] - right[right_rows[batch]]) ** 2
        ).sum(axis=1)
    return distances


def find_candidate_pairs(
    queries: VectorBlock, vectors: VectorBlock, bounds: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query-vector pairs that remain after pruning by each query's distance bound.

    After d dimensions, the estimated distance may exceed the bound by a fraction ``margin / sqrt(d)``.
    The probability of pruning a true neighbor decays exponentially in the squared margin.
    """
    scanned_dims = np.cumsum([block.shape[1] for block in vectors.columns])
    fractions = np.minimum(
        scanned_dims / scanned_dims[-1] * (1 + margin / np.sqrt(scanned_dims)) ** 2, 1
    )
    tolerance = _ROUNDING_TOLERANCE * (queries.squared_lengths() + bounds**2)
    thresholds = (fraction * bounds**2 + tolerance for fraction in fractions)
    pruning_steps = zip(queries.columns, vectors.columns, thresholds, strict=True)

    partial_distances = 0.0
    active = queries.ids[:, None] != vectors.ids
    for left, right, threshold in pruning_steps:
        partial_distances = partial_distances + squared_distances(left, right)
        active &= partial_distances <= threshold[:, None]
        if np.count_nonzero(active) <= DENSE_FRACTION * active.size:
            break
    left_rows, right_rows = np.nonzero(active)
    partial_distances = partial_distances[left_rows, right_rows]
    for left, right, threshold in pruning_steps:
        partial_distances += _paired_distances(left, right, left_rows, right_rows)
        passed = partial_distances <= threshold[left_rows]
        left_rows = left_rows[passed]
        right_rows = right_rows[passed]
        partial_distances = partial_distances[passed]
    return left_rows, right_rows


def nearest_in_block(
    queries: VectorBlock,
    vectors: VectorBlock,
    bounds: np.ndarray,
    k: int,
    margin: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, vector ids and exact distances for each query's ``k`` nearest vectors within its bound.

    The block is scanned in chunks of increasing size, and each chunk tightens the bounds for the next.
    """
    bounds = bounds.copy()
    query_rows = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    distances = np.empty(0)
    start, end = 0, max(INITIAL_CHUNK_ROWS, 2 * k)
    while start < len(vectors.ids):
        chunk = vectors[start:end]
        left_rows, right_rows = find_candidate_pairs(queries, chunk, bounds, margin)
        exact = np.sqrt(
            _paired_distances(queries.originals, chunk.originals, left_rows, right_rows)
        )
        query_rows = np.r_[query_rows, left_rows]
        ids = np.r_[ids, chunk.ids[right_rows]]
        distances = np.r_[distances, exact]
        order = np.lexsort((ids, distances, query_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        bounds[query_rows[kth]] = distances[kth]
        query_rows = query_rows[top_k]
        ids = ids[top_k]
        distances = distances[top_k]
        start, end = end, 4 * end
    return queries.ids[query_rows], ids, distances


register_pickle_by_value(__name__)
