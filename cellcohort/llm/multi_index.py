"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, and each pair of centroids defines a cell. Two codebooks
of K centroids partition the space into K * K cells. The squared distance to a cell is the sum of
the squared distances to its two centroids.
"""

from dataclasses import dataclass

import numpy as np

from cellcohort.llm.vectors import normalize_rows

_LLOYD_STEPS = 10
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Fit up to ``num_centroids`` centroids for each half of the sampled unit vectors."""
        return cls(
            *(
                _fit_codebook(half, num_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest cells, closest first, by multi-sequence traversal.

        With both codebooks sorted by distance, each centroid of the first defines a sequence of
        cells in ascending distance. Each step takes the nearest of the sequences' next cells.
        """
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        first_ids, first_distances = _nearest_centroids(first_half, self.first, k)
        second_ids, second_distances = _nearest_centroids(second_half, self.second, k)
        second_distances = np.pad(
            second_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )

        rows = np.arange(len(vectors))
        cursors = np.zeros_like(first_ids)
        frontier = first_distances + second_distances[:, :1]
        cells = np.empty((len(vectors), min(k, self.cells)), np.int64)
        for step in range(cells.shape[1]):
            i = frontier.argmin(axis=1)
            j = cursors[rows, i]
            cells[:, step] = first_ids[rows, i] * len(self.second) + second_ids[rows, j]
            cursors[rows, i] += 1
            frontier[rows, i] = first_distances[rows, i] + second_distances[rows, j + 1]
        return cells

    def visits_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` on worst-case neighbours.

        Each neighbour is generated at exactly the given cosine similarity to a sampled vector, in
        the direction of another sampled vector.
        """
        queries, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
        targets = targets + 1e-3 * rng.standard_normal(targets.shape)
        tangents = normalize_rows(
            targets - queries * (targets * queries).sum(axis=1, keepdims=True)
        )
        true_cells = self.nearest_cells(
            cosine * queries + np.sqrt(1 - cosine**2) * tangents, 1
        )
        num_probes = 1
        while num_probes < self.cells:
            num_probes *= 4
            hits = (
                (self.nearest_cells(queries, num_probes) == true_cells)
                .sum(axis=0)
                .cumsum()
            )
            if hits[-1] >= recall * _TRIAL_PAIRS:
                return int(np.searchsorted(hits, recall * _TRIAL_PAIRS)) + 1
        return self.cells


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _relative_distances(points, centroids)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def _fit_codebook(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with k-means++ seeding, which puts few centroids in near-duplicate clusters."""
    seeds = [points[0]]
    distances = np.full(len(points), np.inf)
    while len(seeds) < num_centroids:
        distances = np.minimum(distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        if not distances.any():
            break
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
    centroids = np.array(seeds)
    for _ in range(_LLOYD_STEPS):
        assignments = _relative_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids
