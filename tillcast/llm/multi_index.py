"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codewords. The squared distance to a cell is the
sum of the squared distances of the two halves, so cells can be enumerated nearest first without an exhaustive scan.
"""

from dataclasses import dataclass
from math import prod

import numpy as np

from tillcast.llm.arrays import Ragged, sizes_to_offsets

KMEANS_STEPS = 10
ROUNDING_TOLERANCE = 1e-12
# Maximum number of distance or similarity values held in memory at once.
MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_codewords: int,
        rng: np.random.Generator,
        spacing: float = 0,
    ) -> "MultiIndex":
        """Train codebooks of at most `n_codewords` each, with pairwise squared distances greater than `spacing`."""
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            tuple(
                _prune_close_codewords(_k_means(half, n_codewords, rng), spacing)
                for half in halves
            )
        )

    @property
    def dimension(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.codebooks[0]), len(self.codebooks[1])

    def nearest_cells(self, vectors: np.ndarray, margin: float = np.inf) -> Ragged:
        """Return each vector's cells, nearest first, whose squared distance is within `margin` of the nearest cell's.

        Implements the multi-sequence algorithm, vectorized over all inputs. With both halves' codewords sorted by
        distance, the visited cells form a prefix of each grid row. `frontier` holds the distance of the next cell in
        each row, and every step takes the minimum. Vectors far from a cell boundary stop after their own cell; those
        near a boundary probe more cells.
        """
        gaps = self._gaps(vectors)
        first_codes, second_codes = (
            np.argsort(half_gaps, axis=1, kind="stable") for half_gaps in gaps
        )
        first_gaps, second_gaps = (np.sort(half_gaps, axis=1) for half_gaps in gaps)
        second_gaps = np.pad(second_gaps, [(0, 0), (0, 1)], constant_values=np.inf)
        active = np.arange(len(vectors))
        frontier = first_gaps.copy()
        next_column = np.zeros(first_gaps.shape, np.int64)
        visits = []
        for n_visited in range(prod(self.shape)):
            row = frontier[active, : n_visited + 1].argmin(axis=1)
            within_margin = frontier[active, row] <= margin
            active = active[within_margin]
            row = row[within_margin]
            column = next_column[active, row]
            visits.append(
                (
                    active,
                    first_codes[active, row] * self.shape[1]
                    + second_codes[active, column],
                )
            )
            next_column[active, row] += 1
            frontier[active, row] = (
                first_gaps[active, row] + second_gaps[active, column + 1]
            )
            if not len(active):
                break
        vector_idx, cells = (np.concatenate(column) for column in zip(*visits))
        return Ragged(
            cells[np.argsort(vector_idx, kind="stable")],
            sizes_to_offsets(np.bincount(vector_idx)),
        )

    def margin_needed(
        self, vectors: np.ndarray, partners: np.ndarray, recall: float
    ) -> float:
        """Return the margin needed to cover a `recall` fraction of the pairs.

        A pair is covered when the vector with the lower cell id probes the other vector's cell.
        """
        if not len(vectors):
            return 0.0
        pair_idx = np.arange(len(vectors))
        gaps = [self._gaps(side) for side in (vectors, partners)]
        codes = [[half_gaps.argmin(axis=1) for half_gaps in side] for side in gaps]
        vector_cells, partner_cells = (
            np.ravel_multi_index(side, self.shape) for side in codes
        )
        forward_gaps, reverse_gaps = (
            first_gaps[pair_idx, first_code] + second_gaps[pair_idx, second_code]
            for (first_gaps, second_gaps), (first_code, second_code) in zip(
                gaps, reversed(codes)
            )
        )
        return (
            float(
                np.quantile(
                    np.where(vector_cells <= partner_cells, forward_gaps, reverse_gaps),
                    recall,
                    method="higher",
                )
            )
            + ROUNDING_TOLERANCE
        )

    def _gaps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return the squared distance to each codeword minus that to the nearest codeword."""
        distances = map(
            _codeword_distances, np.array_split(vectors, 2, axis=1), self.codebooks
        )
        return [
            half_distances - half_distances.min(axis=1, keepdims=True)
            for half_distances in distances
        ]


def brute_force_pairs(
    queries: np.ndarray, candidates: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries that match a candidate with at least `min_cosine`, and the least similar match for each."""
    farthest = []
    for block in split_row_blocks(queries, len(candidates)):
        cosines = block @ candidates.T
        is_match = cosines >= min_cosine
        farthest.append(
            np.where(
                is_match.any(axis=1),
                np.where(is_match, cosines, np.inf).argmin(axis=1),
                -1,
            )
        )
    farthest = np.concatenate(farthest)
    return queries[farthest >= 0], candidates[farthest[farthest >= 0]]


def rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is `cosine`."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_rows(orthogonal)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def split_row_blocks(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Split rows into blocks so that a block-by-`n_columns` matrix has at most about `MAX_MATRIX_CELLS` entries."""
    return np.array_split(rows, 1 + len(rows) * n_columns // MAX_MATRIX_CELLS)


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _prune_close_codewords(codebook: np.ndarray, spacing: float) -> np.ndarray:
    keep_mask = np.ones(len(codebook), bool)
    for i in range(len(codebook)):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= ((codebook[i + 1 :] - codebook[i]) ** 2).sum(
                axis=1
            ) > spacing
    return codebook[keep_mask]


def _k_means(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), n_codewords, replace=False)]
    blocks = split_row_blocks(points, n_codewords)
    for _ in range(KMEANS_STEPS):
        nearest = np.concatenate(
            [_codeword_distances(block, codebook).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=n_codewords)[:, None]
        np.add.at(sums, nearest, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook
