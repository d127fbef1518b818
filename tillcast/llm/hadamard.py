"""Exact nearest-codeword search in the Walsh-Hadamard domain, using only integer arithmetic.

A transform of length n scales every squared distance by n. A partial sum over the leading coefficients is therefore a
lower bound on n times the squared distance, and a codeword is pruned once that sum exceeds the best full sum so far
(Lu, Pan and Sun, "Efficient codeword search algorithm based on Hadamard transform", 2000).
"""

import numpy as np

from tillcast.llm.arrays import find_runs


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad vectors to a power of two and transform them, returning one column each, in sequency order."""
    n_vectors, width = vectors.shape
    n_bits = (width - 1).bit_length()
    values = np.zeros((1 << n_bits, n_vectors), vectors.dtype)
    values[:width] = vectors.T
    for bit in range(n_bits):
        halves = values.reshape(len(values) >> (bit + 1), 2, n_vectors << bit)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    # The Walsh function with s sign changes is indexed by the bit-reversed Gray code of s.
    return values[
        [int(f"{s ^ (s >> 1):0{n_bits}b}"[::-1], 2) for s in range(len(values))]
    ]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `parts`, return the index of the nearest row of `entries` and its squared distance.

    Ties go to the lowest index. If int64 could overflow, distances are computed and returned as Python integers.
    """
    max_coeff_diff = parts.shape[1] * (
        int(np.abs(parts).max(initial=0)) + int(np.abs(entries).max())
    )
    dtype = np.int64 if 2 * max_coeff_diff**2 < 2**63 else object
    part_coeffs = walsh_hadamard(parts.astype(dtype))
    entry_coeffs = walsh_hadamard(entries.astype(dtype))

    def compute_full_sums(candidates: np.ndarray) -> np.ndarray:
        return np.square(part_coeffs - entry_coeffs[:, candidates]).sum(axis=0)

    partial_sums = np.square(part_coeffs[0][:, None] - entry_coeffs[0])
    upper_bounds = compute_full_sums(partial_sums.argmin(axis=1))
    unpruned = partial_sums <= upper_bounds[:, None]
    (part_idx, entry_idx), partial_sums = np.nonzero(unpruned), partial_sums[unpruned]
    for sequency in range(1, len(part_coeffs)):
        partial_sums += np.square(
            part_coeffs[sequency][part_idx] - entry_coeffs[sequency][entry_idx]
        )
        # Each time the number of coefficients doubles, fully evaluate the best candidate to tighten the upper bound.
        if (sequency + 1).bit_count() == 1:
            upper_bounds = np.minimum(
                upper_bounds,
                compute_full_sums(entry_idx[_argmin_per_group(part_idx, partial_sums)]),
            )
        unpruned = np.flatnonzero(partial_sums <= upper_bounds[part_idx])
        part_idx = part_idx[unpruned]
        entry_idx = entry_idx[unpruned]
        partial_sums = partial_sums[unpruned]
    return entry_idx[_argmin_per_group(part_idx, partial_sums)], upper_bounds // len(
        part_coeffs
    )


def _argmin_per_group(group_ids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the first index of each group's minimum. No group is empty: the entry that set its bound is never pruned."""
    min_indices = np.flatnonzero(
        sums == np.minimum.reduceat(sums, find_runs(group_ids)[0])[group_ids]
    )
    return min_indices[find_runs(group_ids[min_indices])[0]]
