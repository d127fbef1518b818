"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over precomputed candidate segments.

A labelling segments a sequence into labelled candidates and single outside (O) tokens. Its score is the sum of each
segment's feature weights for its label and the transition weights between adjacent labels. Label 0 is the outside
label. Outside tokens and outside-to-outside transitions score 0, and every sequence starts and ends in that state.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import find_in_sorted, find_runs

OUTSIDE_LABEL = 0
LOG_ZERO = -1e30
_BUCKET_BITS = 20
_COLLISION_BUCKET = -2


@dataclass(frozen=True)
class Lattice:
    """Candidate segments for a batch of training sequences, each with a row of feature keys and a gold label or 0."""

    sequences: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A trained semi-Markov CRF.

    `weights` has one row per sorted feature key, a final row of zeros for unknown keys, and one column per label.
    `directory` is a hash index from bucket to weight row, so only buckets with collisions need a binary search.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    directory: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        batches: Sequence[Lattice],
        n_labels: int,
        n_epochs: int = 3,
        learning_rate: float = 0.3,
        min_count: int = 3,
    ) -> "SemiMarkovCrf":
        """Maximise the conditional likelihood with AdaGrad, taking one step per batch. Rare features are dropped."""
        keys, counts = (
            pa.chunked_array([batch.features.ravel("K") for batch in batches])
            .value_counts()
            .flatten()
        )
        keys = np.sort(
            keys.to_numpy()[
                counts.to_numpy() >= min(min_count, counts.to_numpy().max())
            ]
        )
        weights = np.zeros((len(keys) + 1, n_labels))
        transitions = np.zeros((n_labels, n_labels))
        weight_sq_grads = np.full_like(weights, 0.1)
        transition_sq_grads = np.full_like(transitions, 0.1)
        encoded_batches = (
            pa.array(batch.features.ravel()).dictionary_encode() for batch in batches
        )
        lookups = [
            (find_in_sorted(keys, enc.dictionary.to_numpy()), enc.indices.to_numpy())
            for enc in encoded_batches
        ]
        for _ in range(n_epochs):
            for batch, (rows, indices) in zip(batches, lookups):
                scores = weights[rows][indices.reshape(batch.features.shape)].sum(
                    axis=1
                )
                segment_grad, transition_grad = _compute_gradients(
                    batch, scores, transitions
                )
                feature_grads = np.repeat(
                    segment_grad.T, batch.features.shape[1], axis=1
                )
                weight_grad = np.stack(
                    [np.bincount(indices, grad, len(rows)) for grad in feature_grads],
                    axis=1,
                )
                weight_grad[rows < 0] = transition_grad[
                    OUTSIDE_LABEL, OUTSIDE_LABEL
                ] = 0
                weight_sq_grads[rows] += weight_grad**2
                weights[rows] -= (
                    learning_rate * weight_grad / np.sqrt(weight_sq_grads[rows])
                )
                transition_sq_grads += transition_grad**2
                transitions -= (
                    learning_rate * transition_grad / np.sqrt(transition_sq_grads)
                )
        return cls(
            keys, weights.astype(np.float32), transitions, _build_bucket_index(keys)
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each candidate for each label."""
        scores = np.zeros((len(features), self.weights.shape[1]), self.weights.dtype)
        for keys in features.T:
            rows = self.directory.take(_hash_to_buckets(keys)).astype(np.intp)
            collisions = np.flatnonzero(rows == _COLLISION_BUCKET)
            rows[collisions] = find_in_sorted(self.features, keys[collisions])
            scores += self.weights.take(
                np.where(self.features.take(rows) == keys, rows, -1), axis=0
            )
        return scores

    def can_win(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the (candidate, label) pairs that can be on the Viterbi path.

        A pair can be pruned if it scores lower than outside tokens over the same span for all adjacent labels.
        """
        max_entry_gain = (self.transitions - self.transitions[:, [OUTSIDE_LABEL]]).max(
            axis=0
        )
        max_exit_gain = (self.transitions - self.transitions[[OUTSIDE_LABEL]]).max(
            axis=1
        )
        thresholds = np.where(
            np.arange(len(max_entry_gain)) == OUTSIDE_LABEL,
            np.inf,
            -max_entry_gain - max_exit_gain,
        )
        return scores >= thresholds.astype(scores.dtype)

    def best_segments(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> list[int]:
        """Run Viterbi decoding and return the indices of the labelled candidates on the best path, in order."""
        # Maps each pending end boundary and last label to the best path so far, as (score, linked list of candidates).
        paths_by_end: dict[int, dict[int, tuple]] = {}
        best_outside, transitions = (0.0, None), self.transitions.tolist()

        def find_best_predecessor(label: int, paths: dict[int, tuple]) -> tuple:
            extensions = (
                (score + transitions[prev_label][label], path)
                for prev_label, (score, path) in paths.items()
            )
            return max(extensions, key=lambda scored_path: scored_path[0])

        def close_paths_before(boundary: float) -> tuple:
            closed = [
                find_best_predecessor(OUTSIDE_LABEL, paths_by_end.pop(end))
                for end in list(paths_by_end)
                if end < boundary
            ]
            return max([best_outside, *closed], key=lambda scored_path: scored_path[0])

        for candidate in np.argsort(starts, kind="stable").tolist():
            start, label = int(starts[candidate]), int(labels[candidate])
            best_outside = close_paths_before(start)
            score, path = find_best_predecessor(
                label, {OUTSIDE_LABEL: best_outside} | paths_by_end.get(start, {})
            )
            score += float(scores[candidate])
            best_by_label = paths_by_end.setdefault(int(ends[candidate]), {})
            if label not in best_by_label or score > best_by_label[label][0]:
                best_by_label[label] = score, (candidate, path)
        selected, (_, path) = [], close_paths_before(np.inf)
        while path:
            candidate, path = path
            selected.append(candidate)
        return selected[::-1]


def compute_marginals(
    lattice: Lattice, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return each candidate's label marginals and the expected transition counts.

    Sequences are padded to the same length with outside tokens, which only adds outside-to-outside transitions.
    """
    seq_ids = lattice.sequences
    starts = lattice.starts
    ends = lattice.ends
    scores = np.where(np.arange(len(transitions)) == OUTSIDE_LABEL, LOG_ZERO, scores)
    length = ends.max() + 1
    potentials = np.exp(transitions)
    # Forward (alpha) and backward (beta) log-sums per boundary, indexed by the label that ends or starts there.
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, length + 1, seq_ids.max() + 1, len(transitions)), LOG_ZERO
    )
    alpha_end[0, :, OUTSIDE_LABEL] = beta_end[length, :, OUTSIDE_LABEL] = 0
    for boundary in range(length):
        alpha_start[boundary] = _log_matmul(alpha_end[boundary], potentials)
        idx = np.flatnonzero(ends == boundary + 1)
        _segment_logsumexp_into(
            alpha_end[boundary + 1],
            seq_ids[idx],
            alpha_start[starts[idx], seq_ids[idx]] + scores[idx],
        )
        alpha_end[boundary + 1, :, OUTSIDE_LABEL] = alpha_start[
            boundary, :, OUTSIDE_LABEL
        ]
    for boundary in reversed(range(length)):
        idx = np.flatnonzero(starts == boundary)
        _segment_logsumexp_into(
            beta_start[boundary],
            seq_ids[idx],
            scores[idx] + beta_end[ends[idx], seq_ids[idx]],
        )
        beta_start[boundary, :, OUTSIDE_LABEL] = beta_end[
            boundary + 1, :, OUTSIDE_LABEL
        ]
        beta_end[boundary] = _log_matmul(beta_start[boundary], potentials.T)
    log_z = alpha_end[length, :, OUTSIDE_LABEL, None]
    segment_marginals = np.exp(
        alpha_start[starts, seq_ids] + scores + beta_end[ends, seq_ids] - log_z[seq_ids]
    )
    max_alpha = alpha_end.max(axis=2, keepdims=True)
    pair_sums = np.tensordot(
        np.exp(alpha_end - max_alpha),
        np.exp(beta_start + max_alpha - log_z),
        [(0, 1), (0, 1)],
    )
    return segment_marginals, pair_sums * potentials


def _hash_to_buckets(keys: np.ndarray) -> np.ndarray:
    return (keys * 0x9E3779B97F4A7C15 >> 64 - _BUCKET_BITS).view(np.int64)


def _build_bucket_index(keys: np.ndarray) -> np.ndarray:
    rows = np.full(1 << _BUCKET_BITS, -1, np.int32)
    buckets = _hash_to_buckets(keys)
    rows[buckets] = np.where(
        np.bincount(buckets)[buckets] > 1, _COLLISION_BUCKET, np.arange(len(keys))
    )
    return rows


def _compute_gradients(
    lattice: Lattice, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment and transition gradients, computed as expected counts minus gold counts."""
    segment_grad, transition_grad = compute_marginals(lattice, scores, transitions)
    gold = np.flatnonzero(lattice.labels)
    labels = lattice.labels[gold]
    segment_grad[gold, labels] -= 1
    adjoins_next = np.zeros(len(gold), bool)
    adjoins_next[:-1] = (np.diff(lattice.sequences[gold]) == 0) & (
        lattice.ends[gold[:-1]] == lattice.starts[gold[1:]]
    )
    np.subtract.at(
        transition_grad,
        (labels, np.where(adjoins_next, np.roll(labels, -1), OUTSIDE_LABEL)),
        1,
    )
    np.subtract.at(
        transition_grad, (OUTSIDE_LABEL, labels[~np.roll(adjoins_next, 1)]), 1
    )
    return segment_grad, transition_grad


def _log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = log_values.max(axis=1, keepdims=True)
    return np.log(np.exp(log_values - row_max) @ matrix) + row_max


def _segment_logsumexp_into(
    out: np.ndarray, sorted_rows: np.ndarray, log_values: np.ndarray
) -> None:
    run_starts, _ = find_runs(sorted_rows)
    out[sorted_rows[run_starts]] = np.logaddexp.reduceat(log_values, run_starts)
