"""An inverted multi-index (Babenko and Lempitsky, 2012) over L2-normalized vectors.

Each half of a unit vector has its own codebook, so k centroids per half form a grid of k * k
cells. The squared distance from a vector to a cell is the sum over both halves, which lets the
multi-sequence algorithm enumerate the nearest cells in order without scanning the whole grid.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

VECTORS_PER_CELL = 32
KMEANS_ITERATIONS = 12
ROWS_PER_BATCH = 1_024


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled exactly, by a power of two, so that squaring can't overflow.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of `left` and `right`."""
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of `side` centroids each. Cell `i * side + j` pairs centroids i and j."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, side: int) -> "MultiIndex":
        """Train a k-means codebook for each vector half. `sample` must be in random order."""
        subvectors = np.array_split(l2_normalize(sample), 2, axis=1)
        return cls(tuple(_kmeans(half, min(side, len(sample))) for half in subvectors))

    @property
    def side(self) -> int:
        return len(self.codebooks[0])

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's `n_probes` nearest cells in order, starting with its assigned cell.

        With both codebooks sorted by distance, each centroid in the first has a cursor into the
        second. Each step emits the nearest cell on this frontier and advances its cursor.
        """
        distances = self._distances(vectors)
        first_ids, second_ids = (
            np.argsort(d, axis=1, kind="stable")[:, :n_probes] for d in distances
        )
        first_dists, second_dists = map(
            np.take_along_axis, distances, (first_ids, second_ids), (1, 1)
        )
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        row_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), n_probes), np.int64)
        cursors = np.zeros_like(first_ids)
        frontier = first_dists + second_dists[:, :1]
        for step in range(n_probes):
            i = frontier[:, : step + 1].argmin(axis=1)
            j = cursors[row_idx, i]
            cells[:, step] = first_ids[row_idx, i] * self.side + second_ids[row_idx, j]
            cursors[row_idx, i] = j + 1
            frontier[row_idx, i] = (
                first_dists[row_idx, i] + second_dists[row_idx, j + 1]
            )
        return cells

    def visits_needed(self, query: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the cells that a search from `query` must probe to reach each of `targets`."""
        first_dists, second_dists = (d[0] for d in self._distances(query[None]))
        cells, inverse = np.unique(self.nearest_cells(targets, 1), return_inverse=True)
        radii = (
            first_dists[cells // self.side] + second_dists[cells % self.side] + 1e-12
        )
        cell_counts = np.searchsorted(
            np.sort(second_dists), radii[:, None] - first_dists, side="right"
        )
        return cell_counts.sum(axis=1)[inverse.ravel()]

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(
                _centroid_distances,
                np.array_split(l2_normalize(vectors), 2, axis=1),
                self.codebooks,
            )
        )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances minus each point's squared norm, which doesn't affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    batches = np.array_split(points, -(-len(points) // ROWS_PER_BATCH))
    for _ in range(KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
