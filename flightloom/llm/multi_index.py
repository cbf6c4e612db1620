"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a cell is a pair of codewords. Two codebooks of K
entries partition the space into K^2 cells, giving fine-grained cells from a very small index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_LLOYD_STEPS = 8
_CALIBRATION_PAIRS = 20_000
_DISTANCE_BATCH_SIZE = 2**20


def _block_slices(n_rows: int, n_codewords: int) -> Iterator[slice]:
    block_size = max(_DISTANCE_BATCH_SIZE // n_codewords, 1)
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


def _excess_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to every codeword, minus that to its nearest one."""
    distances = (codebook**2).sum(axis=1) - 2 * points @ codebook.T
    return distances - distances.min(axis=1, keepdims=True)


def _fit_codebook(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with k-means++ seeding, so clusters of near-duplicates get few codewords."""
    sq_norms = (points**2).sum(axis=1)
    seeds, sq_dists = [], np.full(len(points), 4.0)
    while len(seeds) < n_codewords and sq_dists.max() > 1e-9:
        seeds.append(seed := rng.choice(len(points), p=sq_dists / sq_dists.sum()))
        sq_dists = np.clip(
            sq_norms + sq_norms[seed] - 2 * (points @ points[seed]), 0, sq_dists
        )
    codebook = points[seeds]
    for _ in range(_LLOYD_STEPS):
        sums = np.zeros_like(codebook)
        counts = np.zeros(len(codebook))
        for block in _block_slices(len(points), len(codebook)):
            nearest = _excess_distances(points[block], codebook).argmin(axis=1)
            np.add.at(sums, nearest, points[block])
            np.add.at(counts, nearest, 1)
        codebook = sums[counts > 0] / counts[counts > 0, None]
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a search margin: how far beyond its nearest cell a query probes."""

    first: np.ndarray
    second: np.ndarray
    margin: float = 0.0

    @property
    def dimension(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.first.shape[1] + self.second.shape[1]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codewords: int, cosine: float, recall: float
    ) -> MultiIndex:
        """Train on unit vectors, calibrating the margin for ``recall`` at similarity ``cosine``.

        Calibration uses synthetic worst-case pairs: each sampled vector is paired with a copy
        rotated towards another vector by exactly the threshold angle. The sample therefore does not
        need to contain any near-duplicates.
        """
        rng = np.random.default_rng(0)
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        index = cls(*(_fit_codebook(half, n_codewords, rng) for half in halves))

        margins = []
        for _ in range(0, _CALIBRATION_PAIRS, 500):
            queries, directions = sample[rng.integers(len(sample), size=(2, 500))]
            directions = directions + rng.normal(scale=1e-6, size=directions.shape)
            directions -= queries * (directions * queries).sum(axis=1, keepdims=True)
            directions /= np.maximum(
                np.linalg.norm(directions, axis=1, keepdims=True), 1e-300
            )
            neighbours = cosine * queries + np.sqrt(1 - cosine**2) * directions
            halves = zip(index._excesses(queries), index._excesses(neighbours))
            margins.append(
                sum(query[np.arange(500), nbr.argmin(axis=1)] for query, nbr in halves)
            )
        return replace(
            index, margin=float(np.quantile(margins, recall, method="higher")) + 1e-9
        )

    def _excesses(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return _excess_distances(left, self.first), _excess_distances(
            right, self.second
        )

    def _traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a vectorized multi-sequence search, yielding active rows and their next cells."""
        first, second = self._excesses(vectors)
        first_order = first.argsort(axis=1)
        second_order = second.argsort(axis=1)
        first = np.sort(first, axis=1)
        second = np.pad(
            np.sort(second, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        # For each rank in the first codebook, track the next unvisited rank in the second.
        frontier = np.zeros(first.shape, np.int64)
        rows, width = np.arange(len(vectors)), 1
        while len(rows):
            distances = (
                first[rows, :width] + second[rows[:, None], frontier[rows, :width]]
            )
            within_margin = distances.min(axis=1) <= self.margin
            rows = rows[within_margin]
            rank = distances.argmin(axis=1)[within_margin]
            codes = first_order[rows, rank], second_order[rows, frontier[rows, rank]]
            yield rows, codes[0] * len(self.second) + codes[1]
            frontier[rows, rank] += 1
            width += 1

    def nearest_cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and their cells within the margin, sorted by row and then distance."""
        probes = [np.zeros((2, 0), np.int64)]
        for block in _block_slices(
            len(vectors), max(len(self.first), len(self.second))
        ):
            for rows, cells in self._traverse(vectors[block]):
                probes.append((rows + block.start, cells))
        rows, cells = np.concatenate(probes, axis=1)
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order]
