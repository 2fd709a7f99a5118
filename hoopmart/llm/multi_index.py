"""An inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells from one codebook per vector half."""

from typing import NamedTuple

import numpy as np

LLOYD_PASSES = 12
BATCH_ROWS = 1024


class MultiIndex(NamedTuple):
    """A two-codebook index. ``codebooks[half, n]`` is a centroid; centroids i and j define cell ``i * size + j``."""

    codebooks: np.ndarray

    @classmethod
    def train(cls, unit_vectors: np.ndarray, codebook_size: int) -> "MultiIndex":
        """Run k-means on each half of pre-shuffled unit vectors. Imprecise centroids cost extra probes, not recall."""
        subvectors = _split_subvectors(unit_vectors, -(-unit_vectors.shape[1] // 2))
        return cls(np.stack([_fit_kmeans(half, codebook_size) for half in subvectors]))

    @property
    def size(self) -> int:
        return self.codebooks.shape[1]

    def nearest_cells(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest cells for each vector, starting with its assigned cell.

        Uses the multi-sequence algorithm: with both codebooks sorted by distance, the next cell is always
        the first unvisited one in some row of the grid. Frontier updates are vectorized across all inputs.
        """
        subvectors = _split_subvectors(unit_vectors, self.codebooks.shape[2])
        distances = np.stack(
            [
                _centroid_distances(half, codebook)
                for half, codebook in zip(subvectors, self.codebooks, strict=True)
            ]
        )
        ranking = np.argsort(distances, axis=2, kind="stable")[:, :, :num_probes]
        row_distances, column_distances = np.take_along_axis(distances, ranking, axis=2)
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )

        vector_idx = np.arange(len(unit_vectors))
        cells = np.empty((len(unit_vectors), num_probes), np.int32)
        visited = np.zeros(row_distances.shape, np.int64)
        frontier = row_distances + column_distances[:, :1]
        for step in range(num_probes):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited[vector_idx, row]
            cells[:, step] = (
                ranking[0, vector_idx, row] * self.size + ranking[1, vector_idx, column]
            )
            visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, column + 1]
            )
        return cells

    def recall_at(
        self, unit_vectors: np.ndarray, cosine: float, num_probes: int
    ) -> float:
        """Estimate recall using synthetic neighbours in random directions at exactly the given cosine similarity."""
        noise = np.random.default_rng(0).standard_normal(unit_vectors.shape)
        orthogonal = normalize_rows(
            noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
        )
        query_cells = self.nearest_cells(unit_vectors, num_probes)
        neighbour_cells = self.nearest_cells(
            normalize_rows(cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal),
            num_probes,
        )
        return float(shares_probed_cell(query_cells, neighbour_cells).mean())


def shares_probed_cell(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return, for each pair of rows, whether either probes the other's assigned cell."""
    return (cells == other_cells[:, :1]).any(axis=1) | (
        other_cells == cells[:, :1]
    ).any(axis=1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, avoiding overflow and underflow. Zero vectors stay zero."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def _split_subvectors(unit_vectors: np.ndarray, subvector_dim: int) -> list[np.ndarray]:
    """Split vectors into two halves, truncating or wrap-padding them if their dimension does not match the index."""
    return np.split(
        unit_vectors.take(np.arange(2 * subvector_dim), axis=1, mode="wrap"), 2, axis=1
    )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    batches = np.split(points, range(BATCH_ROWS, len(points), BATCH_ROWS))
    for _ in range(LLOYD_PASSES):
        assignments = np.concatenate(
            [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids
