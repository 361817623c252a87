"""The inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook. A cell is a pair of centroids, so two small codebooks
form a fine grid, and the squared distance to a cell is the sum over the two halves.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

_KMEANS_ITERATIONS = 10
_CALIBRATION_VECTORS = 2_000
_BATCH_ROWS = 256


@dataclass(frozen=True)
class MultiIndex:
    """Two equal-sized codebooks and the number of cells to probe (``visits``) for ``recall``."""

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int = 1
    recall: float = 1.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, threshold: float, recall: float
    ) -> "MultiIndex":
        """Train ``num_centroids`` centroids per half and calibrate the probe count for ``recall``.

        The target must be met both for brute-force neighbours in the sample and for synthetic pairs
        exactly at the cosine ``threshold``, the worst case, which the sample may not contain.
        """
        rng = np.random.default_rng(0)
        halves = np.array_split(sample, 2, axis=1)
        index = cls(tuple(_fit_centroids(half, num_centroids, rng) for half in halves))
        calibration_sets = [
            _farthest_neighbours(sample, threshold),
            _rotate_to_threshold(sample, threshold, rng),
        ]
        results = [
            index._visits_needed(*pairs, recall)
            for pairs in calibration_sets
            if len(pairs[0])
        ]
        return replace(
            index, visits=max(n for n, _ in results), recall=min(r for _, r in results)
        )

    @property
    def dimension(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def cells(self) -> int:
        return len(self.codebooks[0]) ** 2

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, starting with the cell it belongs to."""
        batches = np.split(vectors, range(_BATCH_ROWS, len(vectors), _BATCH_ROWS))
        return np.hstack(
            [list(islice(self.traverse(batch), self.visits)) for batch in batches]
        ).T

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's next nearest cell at each step, using the multi-sequence algorithm.

        With both halves' centroids sorted by distance, each grid row is scanned from left to right,
        so the next cell is the nearest one on the frontier of the rows reached so far.
        """
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _distances(half, codebook) for half, codebook in zip(halves, self.codebooks)
        ]
        row_order, col_order = (
            np.argsort(dists, axis=1, kind="stable") for dists in distances
        )
        row_dists, col_dists = (np.sort(dists, axis=1) for dists in distances)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + col_dists[:, :1]
        next_col = np.zeros(row_dists.shape, np.int64)
        vector_ids = np.arange(len(vectors))
        for step in range(self.cells):
            row = frontier[:, : step + 1].argmin(axis=1)
            col = next_col[vector_ids, row]
            yield row_order[vector_ids, row] * row_order.shape[1] + col_order[
                vector_ids, col
            ]
            next_col[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                row_dists[vector_ids, row] + col_dists[vector_ids, col + 1]
            )

    def _visits_needed(
        self, vectors: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> tuple[int, float]:
        target_cells = next(self.traverse(neighbours))
        found = np.zeros(len(vectors), bool)
        num_probes = 0
        for cells in self.traverse(vectors):
            found |= cells == target_cells
            num_probes += 1
            if found.mean() >= recall:
                break
        return num_probes, found.mean()


def l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, avoiding overflow and underflow. All-zero rows are unchanged."""
    max_abs = abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def find_dense_cluster_centres(
    sample: np.ndarray, threshold: float, min_size: int
) -> np.ndarray:
    """Return the centres of dense clusters containing at least ``min_size`` sample vectors."""
    centres, remaining = [], sample
    while len(remaining) >= min_size:
        # With this many candidates, any cluster of ``min_size`` almost certainly contains one.
        candidates = remaining[: min(8 * len(remaining) // min_size, _BATCH_ROWS)]
        is_neighbour = candidates @ remaining.T >= threshold
        centre = l2_normalise_rows(
            remaining[is_neighbour[is_neighbour.sum(axis=1).argmax()]].sum(
                axis=0, keepdims=True
            )
        )
        in_cluster = assign_dense_clusters(remaining, centre, threshold) == 0
        if in_cluster.sum() < min_size:
            break
        centres.append(centre[0])
        remaining = remaining[~in_cluster]
    return np.reshape(centres, (-1, sample.shape[1]))


def assign_dense_clusters(
    vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of each vector's nearest centre within half the threshold angle, or -1.

    By the triangle inequality, every pair of vectors in such a cluster meets the threshold.
    """
    half_angle_cosine = np.full((len(vectors), 1), np.sqrt((1 + threshold) / 2) + 1e-9)
    return np.hstack([half_angle_cosine, vectors @ centres.T]).argmax(axis=1) - 1


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_centroids(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, num_centroids, replace=False)
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=num_centroids)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _farthest_neighbours(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each calibration vector with its least similar neighbour in the sample, if any."""
    pairs = []
    for start in range(0, min(len(sample), _CALIBRATION_VECTORS), _BATCH_ROWS):
        cosines = sample[start : start + _BATCH_ROWS] @ sample.T
        cosines[cosines < threshold] = np.inf
        matched_rows = np.flatnonzero(np.isfinite(cosines).sum(axis=1) > 1)
        pairs.append([start + matched_rows, cosines[matched_rows].argmin(axis=1)])
    query_indices, neighbour_indices = np.hstack(pairs)
    return sample[query_indices], sample[neighbour_indices]


def _rotate_to_threshold(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return calibration vectors and synthetic neighbours at a cosine of exactly ``threshold``.

    Each neighbour is made by rotating the vector towards another one from the sample.
    """
    vectors, targets = (rng.choice(sample, _CALIBRATION_VECTORS) for _ in range(2))
    targets = targets + rng.normal(0, 1e-6, targets.shape)
    orthogonal = l2_normalise_rows(
        targets - (targets * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return vectors, threshold * vectors + np.sqrt(1 - threshold**2) * orthogonal
