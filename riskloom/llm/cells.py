"""An inverted multi-index (Babenko and Lempitsky, 2012) that avoids a quadratic search.

Each half of a rotated vector has its own centroids, and a cell is a pair of centroids, one from
each half. A few thousand centroids fitted on a sample therefore give millions of cells.
"""

import math
from typing import NamedTuple

import numpy as np

from riskloom.llm.binary_codes import l2_normalize
from riskloom.model import SEED

SAMPLES_PER_CENTROID = 8
_KMEANS_ITERATIONS = 6
_CALIBRATION_PAIRS = 2_000


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's own squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(points, math.ceil(len(points) / 1_024))
        nearest = np.concatenate(
            [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = centroids.copy()
        np.add.at(sums, nearest, points)
        centroids = sums / (1 + np.bincount(nearest, minlength=k))[:, None]
    return centroids


class CellIndex(NamedTuple):
    """The centroids of both vector halves and the number of cells to probe per vector."""

    centroids: np.ndarray
    n_probes: int

    def probes(self, rotated: np.ndarray) -> np.ndarray:
        """Return each vector's nearest cells by distance. The first is its home (assigned) cell."""
        k = self.centroids.shape[1]
        depth = np.arange(min(self.n_probes, self.centroids.shape[1]))
        # A pair of the i-th and j-th nearest centroids has at least i * j - 1 nearer pairs.
        ranks = np.nonzero(np.outer(depth + 1, depth + 1) <= self.n_probes)
        cells = cell_distances = 0
        for half, centroids, rank in zip(np.hsplit(rotated, 2), self.centroids, ranks):
            distances = _centroid_distances(half, centroids)
            centroid_ids = np.argsort(distances, axis=1)[:, rank]
            cells = cells * k + centroid_ids
            cell_distances += np.take_along_axis(distances, centroid_ids, 1)
        nearest = np.argsort(cell_distances, axis=1, kind="stable")[:, : self.n_probes]
        return np.take_along_axis(cells, nearest, 1)

    def recall(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the fraction of pairs in which either vector probes the other's home cell."""
        a, b = self.probes(left), self.probes(right)
        return float(((a == b[:, :1]) | (b == a[:, :1])).any(axis=1).mean())


def fit_cell_index(
    sample: np.ndarray, n_cells: float, cosine: float, target_recall: float
) -> CellIndex:
    """Fit about ``n_cells`` cells and tune probes to ``target_recall`` at exactly ``cosine``."""
    # Measure recall on a holdout set, because the centroids overfit their training points.
    n_holdout = min(_CALIBRATION_PAIRS, len(sample) // 2)
    holdout = sample[: n_holdout or None]
    train = sample[n_holdout:]
    k = max(1, min(round(math.sqrt(n_cells)), len(train) // SAMPLES_PER_CENTROID))
    index = CellIndex(np.array([_k_means(half, k) for half in np.hsplit(train, 2)]), 1)
    rng = np.random.default_rng(SEED)
    left = rng.choice(holdout, _CALIBRATION_PAIRS)
    noise = rng.standard_normal(left.shape)
    orthogonal = l2_normalize(noise - (noise * left).sum(axis=1, keepdims=True) * left)
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    while index.n_probes < k * k and index.recall(left, right) < target_recall:
        index = index._replace(n_probes=min(math.ceil(1.25 * index.n_probes), k * k))
    return index
