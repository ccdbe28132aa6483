"""An inverted multi-index whose cells are the Cartesian product of two half-vector codebooks."""

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_BATCH_ROWS = 2048


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length, in double precision."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _blocks(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, len(points) // _BATCH_ROWS + 1)


def _fit_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), size, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        codes = np.concatenate(
            [
                _relative_squared_distances(block, centroids).argmin(axis=1)
                for block in _blocks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(codes, minlength=size)[:, None]
        np.add.at(sums, codes, points)
        centroids = np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. Codes ``i`` and ``j`` map to cell ``i * size + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codebook_size: int) -> "MultiIndex":
        """Run k-means separately on each half of the unit vectors in ``sample``."""
        rng = np.random.default_rng(0)
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            *(
                _fit_codebook(half, min(codebook_size, len(sample)), rng)
                for half in halves
            )
        )

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest cells of each unit vector, primary cell first.

        Vectors are truncated or zero-padded to the codebooks' dimension for the lookup.
        """
        dim = self.first.shape[1] + self.second.shape[1]
        unit_vectors = np.pad(
            unit_vectors[:, :dim], [(0, 0), (0, max(dim - unit_vectors.shape[1], 0))]
        )
        return np.concatenate(
            [self._traverse(block, num_probes) for block in _blocks(unit_vectors)]
        )

    def _traverse(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over all input vectors.

        With each half's codes sorted by distance, the visited cells form a prefix of each grid row.
        The next nearest cell is always on the frontier, so only one candidate per row is tracked.
        """
        halves = np.split(unit_vectors, [self.first.shape[1]], axis=1)
        distances = [
            _relative_squared_distances(*pair)
            for pair in zip(halves, (self.first, self.second))
        ]
        sorted_codes = [
            np.argsort(dists, axis=1, kind="stable")[:, :num_probes]
            for dists in distances
        ]
        row_dists, column_dists = (
            np.take_along_axis(*pair, axis=1) for pair in zip(distances, sorted_codes)
        )
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        next_columns = np.zeros(row_dists.shape, np.int64)
        vector_ids = np.arange(len(unit_vectors))
        cells = np.empty((len(unit_vectors), num_probes), np.int32)
        for cell in cells.T:
            row = frontier.argmin(axis=1)
            column = next_columns[vector_ids, row]
            cell[:] = (
                sorted_codes[0][vector_ids, row] * len(self.second)
                + sorted_codes[1][vector_ids, column]
            )
            next_columns[vector_ids, row] = column + 1
            frontier[vector_ids, row] = (
                row_dists[vector_ids, row] + column_dists[vector_ids, column + 1]
            )
        return cells

    def more_visits(self, num_probes: int) -> int:
        return min(num_probes + 1 + num_probes // 4, self.cells)

    def visits_for(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate how many cells to probe to reach ``recall`` on pairs of similarity ``cosine``.

        Each vector in ``sample`` is paired with a synthetic neighbour at exactly that similarity,
        in a random direction. Most real pairs are closer, so their recall is higher.
        """
        if sample.shape[1] == 1:
            return 1
        noise = np.random.default_rng(0).normal(size=sample.shape)
        orthogonal = normalize_rows(
            noise - (noise * sample).sum(axis=1, keepdims=True) * sample
        )
        neighbours, num_probes = (
            cosine * sample + np.sqrt(1 - cosine**2) * orthogonal,
            1,
        )
        while num_probes < self.cells:
            cells = (
                self.nearest_cells(vectors, num_probes)
                for vectors in (sample, neighbours)
            )
            if is_candidate_pair(*cells).mean() >= recall:
                break
            num_probes = self.more_visits(num_probes)
        return num_probes


def probes_primary_cell(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return whether each vector's probed cells include the primary cell of its paired vector."""
    return (cells == other_cells[..., :1]).any(axis=-1)


def is_candidate_pair(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    return probes_primary_cell(cells, other_cells) | probes_primary_cell(
        other_cells, cells
    )
