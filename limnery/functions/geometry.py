"""Nearest-center search and k-means initialization for an in-memory batch of vectors."""

import math

import numpy as np

# Rounding may misorder scores that differ by less than this fraction of the squared norms involved.
_ROUNDING_MARGIN = 1e-12
_SCORES_PER_STEP = 1 << 17
_LOCAL_KMEANS_ITERATIONS = 30


class NearestCenterIndex:
    """Exact nearest-neighbor search over a fixed set of centers. Ties go to the lowest index."""

    def __init__(self, centers: np.ndarray):
        self._places = np.sort(np.unique(centers, axis=0, return_index=True)[1])
        self._centers = centers[self._places]
        self._lengths = np.square(self._centers).sum(axis=1)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest center for each vector."""
        batch_size = max(1, _SCORES_PER_STEP // len(self._centers))
        indices = [
            self._search(vectors[start : start + batch_size])
            for start in range(0, len(vectors), batch_size)
        ]
        return self._places[np.concatenate(indices)]

    def _search(self, vectors: np.ndarray) -> np.ndarray:
        """Rank the centers with one matrix product. Its rounding error depends on the batch, so near ties
        are resolved by computing distances directly, which ensures identical vectors get identical results.
        """
        scores = vectors @ (-2 * self._centers.T)
        scores += self._lengths
        nearest = scores.argmin(axis=1)
        tolerance = _ROUNDING_MARGIN * (
            np.einsum("ij,ij->i", vectors, vectors) + self._lengths[nearest]
        )
        is_candidate = (
            scores <= (scores[np.arange(len(nearest)), nearest] + tolerance)[:, None]
        )
        if np.count_nonzero(is_candidate) > len(nearest):
            tied_rows = np.flatnonzero(is_candidate.sum(axis=1) > 1)
            rows, candidates = np.nonzero(is_candidate[tied_rows])
            exact_distances = np.full((len(tied_rows), len(self._centers)), np.inf)
            exact_distances[rows, candidates] = squared_distances(
                vectors[tied_rows[rows]], self._centers[candidates]
            )
            nearest[tied_rows] = exact_distances.argmin(axis=1)
        return nearest


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distances between corresponding rows."""
    differences = vectors - others
    return np.square(differences, out=differences).sum(axis=1)


def compute_cluster_sums(
    vectors: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Sum the vectors assigned to each cluster."""
    dims = vectors.shape[1]
    flat_indices = labels[:, None] * dims + np.arange(dims)
    return np.bincount(
        flat_indices.ravel(), vectors.ravel(), num_clusters * dims
    ).reshape(num_clusters, dims)


def compute_cluster_means(
    sums: np.ndarray, sizes: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Compute the mean of each cluster. Empty clusters keep their current center."""
    return np.divide(sums, sizes[:, None], out=centers.copy(), where=sizes[:, None] > 0)


def init_kmeans_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Return at most ``k`` initial centers for a small set of weighted points, and their k-means cost on that set.

    Centers are chosen by greedy k-means++ (Arthur and Vassilvitskii, 2007), then refined with Lloyd's algorithm.
    """
    squared_norms = np.square(points).sum(axis=1)
    center_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_dists = squared_distances(points, points[center_indices])
    while len(center_indices) < k and min_dists.any():
        candidates = rng.choice(
            len(points),
            2 + int(math.log(k)),
            p=weights * min_dists / (weights @ min_dists),
        )
        candidate_dists = (
            squared_norms
            + squared_norms[candidates, None]
            - 2 * points[candidates] @ points.T
        )
        center_indices.append(
            candidates[(np.minimum(min_dists, candidate_dists) @ weights).argmin()]
        )
        min_dists = np.minimum(
            min_dists, squared_distances(points, points[center_indices[-1]])
        )

    centers = points[center_indices]
    weighted_points = points * weights[:, None]
    labels = NearestCenterIndex(centers)(points)
    for _ in range(_LOCAL_KMEANS_ITERATIONS):
        sizes = np.bincount(labels, weights, len(centers))
        centers = compute_cluster_means(
            compute_cluster_sums(weighted_points, labels, len(centers)), sizes, centers
        )
        previous_labels = labels
        labels = NearestCenterIndex(centers)(points)
        if np.array_equal(previous_labels, labels):
            break
    return centers, float(weights @ squared_distances(points, centers[labels]))
