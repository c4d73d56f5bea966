"""Lloyd's k-means for samples that fit in memory."""

from __future__ import annotations

import numpy as np

from wreckon.arrays import register_pickle_by_value

ITERATIONS = 10
CHUNK_ROWS = 1024


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, subject to floating-point error."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center."""
    chunks = np.split(points, range(CHUNK_ROWS, len(points), CHUNK_ROWS))
    return np.concatenate(
        [squared_distances(chunk, centers).argmin(axis=1) for chunk in chunks]
    )


def k_means(
    points: np.ndarray, num_clusters: int, seed: int, on_sphere: bool = False
) -> np.ndarray:
    """Fit up to ``num_clusters`` centers, dropping empty clusters.

    ``on_sphere`` normalizes the centers (spherical k-means), which clusters unit vectors by cosine similarity.
    """
    centers = points[
        np.random.default_rng(seed).permutation(len(points))[:num_clusters]
    ]
    for _ in range(ITERATIONS):
        labels = nearest_centers(points, centers)
        centers = np.stack(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        if on_sphere:
            centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    return centers


register_pickle_by_value(__name__)
