"""Codebooks for an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors that are quantised independently. A cell is a pair of
centroids, one per subvector, so k centroids per codebook give k * k cells.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

K_MEANS_ITERATIONS = 20
VECTOR_BATCH_SIZE = 4096


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (vectors**2).sum(axis=-1, keepdims=True)
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, 1 + len(vectors) // VECTOR_BATCH_SIZE)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = vectors[rng.permutation(len(vectors))[:k]]
    for _ in range(K_MEANS_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, vectors)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


@dataclass(frozen=True)
class Codebooks:
    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, seed: int) -> "Codebooks":
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_k_means(subvectors, k, rng)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.front) * len(self.back)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        front, back = _split_subvectors(vectors)
        return _find_nearest_centroids(front, self.front) * len(
            self.back
        ) + _find_nearest_centroids(back, self.back)

    def _half_distances(self, query: np.ndarray) -> list[np.ndarray]:
        return list(
            map(_squared_distances, _split_subvectors(query), (self.front, self.back))
        )

    def cell_distances(self, query: np.ndarray) -> np.ndarray:
        """Return the sum of squared distances from the query's subvectors to each cell's centroids."""
        return np.add.outer(*self._half_distances(query)).ravel()

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in ascending order of `cell_distances` (the multi-sequence algorithm).

        With each codebook sorted by distance, the summed distances increase along the rows and columns
        of a grid. A min-heap holds the frontier, so cells are evaluated lazily.
        """
        rows, columns = (
            sorted(zip(distances.tolist(), range(len(distances))))
            for distances in self._half_distances(query)
        )
        frontier = [(rows[0][0] + columns[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(frontier, (rows[row + 1][0] + columns[0][0], row + 1, 0))
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )

    def probe(
        self, query: np.ndarray, cell_sizes: np.ndarray, entries_needed: int
    ) -> np.ndarray:
        """Return non-empty cells, nearest first, stopping once their total size reaches `entries_needed`."""
        probed_cells = []
        for cell in self.traverse(query):
            if size := cell_sizes.item(cell):
                probed_cells.append(cell)
                if (entries_needed := entries_needed - size) <= 0:
                    break
        return np.array(probed_cells)
