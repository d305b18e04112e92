"""Spherical k-means (Dhillon and Modha, 2001): cluster vectors by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ITERATIONS = 6

# Approximate number of vector-to-centroid cosine similarities held in memory at once.
_COSINES_PER_BATCH = 1 << 21


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two so that squaring cannot overflow.
    """
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(
    unit_vectors: np.ndarray, max_clusters: int, link_cosine: float
) -> np.ndarray:
    """Fit at most ``max_clusters`` unit centroids. ``unit_vectors`` must be in random order.

    Every pair of centroids has a cosine similarity below ``link_cosine``. Otherwise a large group
    of near duplicates would attract many centroids, splitting linked pairs across clusters.
    """
    centroids = _deduplicate_centroids(unit_vectors[:max_clusters], link_cosine)
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        for rows, cosines in _iter_cosine_batches(unit_vectors, centroids):
            np.add.at(sums, cosines.argmax(axis=1), unit_vectors[rows])
        updated = normalize_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
        centroids = _deduplicate_centroids(updated, link_cosine)
    return centroids


def find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, top_k: int, link_cosine: float
) -> np.ndarray:
    """Return the indices of each row's ``top_k`` nearest centroids, with -1 for pruned ones.

    By the triangle inequality, the nearest centroid of any linked row is at most twice the link
    angle further from this row than its own nearest centroid. More distant centroids are pruned.
    """
    nearest = np.empty((len(unit_vectors), min(top_k, len(centroids))), np.int32)
    angles = np.empty(nearest.shape)
    for rows, cosines in _iter_cosine_batches(unit_vectors, centroids):
        row_indices = np.arange(len(cosines))
        for rank in range(nearest.shape[1]):
            best = nearest[rows, rank] = cosines.argmax(axis=1)
            angles[rows, rank] = np.arccos(cosines[row_indices, best].clip(-1, 1))
            cosines[row_indices, best] = -np.inf
    return np.where(angles <= angles[:, :1] + 2 * math.acos(link_cosine), nearest, -1)


def _deduplicate_centroids(centroids: np.ndarray, link_cosine: float) -> np.ndarray:
    keep_mask = np.ones(len(centroids), bool)
    for rows, cosines in _iter_cosine_batches(centroids, centroids):
        for i, is_similar in enumerate(cosines >= link_cosine, rows.start):
            keep_mask[i] = not np.any(is_similar[:i] & keep_mask[:i])
    return centroids[keep_mask]


def _iter_cosine_batches(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = _COSINES_PER_BATCH // len(centroids) + 1
    for start in range(0, len(unit_vectors), batch_size):
        rows = slice(start, start + batch_size)
        yield rows, unit_vectors[rows] @ centroids.T
