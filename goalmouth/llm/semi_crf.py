"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation covers a token sequence with labelled segments. Label 0 marks single tokens outside
any entity and has no emission score. Entities come from a bounded set of candidate spans and are
scored with span-level features. Each pair of adjacent labels adds a transition score, and every
sequence implicitly starts and ends with the outside label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from goalmouth.llm.arrays import expand_counts

OUTSIDE_LABEL = 0

_BATCH_SIZE = 64
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Lattice:
    """The candidate spans of a sequence, sorted by end position, with one feature row per span."""

    tokens: int
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A model with ``weights`` per (feature, entity label) and ``transitions`` per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @staticmethod
    def fit(
        lattices: Sequence[Lattice],
        labels: Sequence[np.ndarray],
        shape: tuple[int, int],
        epochs: int,
        seed: int,
    ) -> SemiCrf:
        """Maximise the likelihood of each lattice's span ``labels`` with AdaGrad.

        ``shape`` is the number of features and the number of entity labels.
        """
        model = SemiCrf(np.zeros(shape), np.zeros((shape[1] + 1, shape[1] + 1)))
        parameters = (model.weights, model.transitions)
        accumulators = [np.full_like(param, 1e-6) for param in parameters]
        rng = np.random.default_rng(seed)
        for order in (rng.permutation(len(lattices)) for _ in range(epochs)):
            for start in range(0, len(order), _BATCH_SIZE):
                batch = order[start : start + _BATCH_SIZE]
                gradients = model.gradient(
                    [lattices[i] for i in batch], [labels[i] for i in batch]
                )
                for param, sum_sq, gradient in zip(
                    parameters, accumulators, gradients, strict=True
                ):
                    gradient = gradient / len(batch) + _WEIGHT_DECAY * param
                    sum_sq += gradient**2
                    param -= _LEARNING_RATE * gradient / np.sqrt(sum_sq)
        return model

    def decode(self, lattice: Lattice) -> list[tuple[int, int]]:
        """Return (span index, label) per entity on the Viterbi path. Ties go to the outside label."""
        scores = self.weights[lattice.features].sum(axis=1)
        span_offsets = np.searchsorted(lattice.ends, np.arange(lattice.tokens + 2))
        best = np.full((lattice.tokens + 1, len(self.transitions)), -np.inf)
        entry_scores = best.copy()
        backpointers = np.zeros(best.shape, np.int64)
        best[0, OUTSIDE_LABEL] = 0
        for end in range(1, lattice.tokens + 1):
            entry_scores[end - 1] = (best[end - 1, :, None] + self.transitions).max(
                axis=0
            )
            best[end, OUTSIDE_LABEL] = entry_scores[end - 1, OUTSIDE_LABEL]
            spans = slice(span_offsets[end], span_offsets[end + 1])
            if spans.start < spans.stop:
                totals = entry_scores[lattice.starts[spans], 1:] + scores[spans]
                best[end, 1:], backpointers[end, 1:] = totals.max(
                    0
                ), spans.start + totals.argmax(0)

        entities = []
        end = lattice.tokens
        label = OUTSIDE_LABEL
        while end:
            label = int((best[end] + self.transitions[:, label]).argmax())
            if label == OUTSIDE_LABEL:
                end -= 1
            else:
                entities.append((int(backpointers[end, label]), label))
                end = lattice.starts[backpointers[end, label]]
        return entities[::-1]

    def gradient(
        self, lattices: Sequence[Lattice], labels: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the negative log likelihood (expected minus observed counts)."""
        features = np.concatenate([lattice.features for lattice in lattices])
        span_grad, trans_grad = self._expectations(
            lattices, self.weights[features].sum(axis=1)
        )
        span_grad -= np.concatenate(labels)[:, None] == np.arange(1, len(trans_grad))
        for lattice, gold in zip(lattices, labels, strict=True):
            path, position = [OUTSIDE_LABEL], 0
            for span in np.flatnonzero(gold):
                path += [OUTSIDE_LABEL] * (lattice.starts[span] - position) + [
                    gold[span]
                ]
                position = lattice.ends[span]
            path += [OUTSIDE_LABEL] * (lattice.tokens - position + 1)
            np.subtract.at(trans_grad, (path[:-1], path[1:]), 1)
        by_feature = np.repeat(span_grad, features.shape[1], axis=0).T
        weight_grad = [
            np.bincount(features.ravel(), row, len(self.weights)) for row in by_feature
        ]
        return np.column_stack(weight_grad), trans_grad

    def _expectations(
        self, lattices: Sequence[Lattice], scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute span label marginals and expected transition counts with forward-backward.

        ``alpha_end`` and ``alpha_start`` are the forward log scores for a label ending or starting
        at each boundary. ``beta_end`` and ``beta_start`` are the corresponding backward log scores.
        """
        lengths = np.array([lattice.tokens for lattice in lattices])
        seq_ids = expand_counts(
            np.array([len(lattice.starts) for lattice in lattices])
        )[0]
        starts = np.concatenate([lattice.starts for lattice in lattices])
        ends = np.concatenate([lattice.ends for lattice in lattices])
        shape = (4, len(lattices), lengths.max() + 2, len(self.transitions))
        alpha_end, alpha_start, beta_start, beta_end = np.full(shape, -np.inf)

        alpha_end[:, 0, OUTSIDE_LABEL] = 0
        for t in range(lengths.max() + 1):
            mask = ends == t
            forward_scores = alpha_start[seq_ids[mask], starts[mask], 1:] + scores[mask]
            np.logaddexp.at(alpha_end[:, t, 1:], seq_ids[mask], forward_scores)
            alpha_start[:, t] = np.logaddexp.reduce(
                alpha_end[:, t, :, None] + self.transitions, axis=1
            )
            alpha_end[:, t + 1, OUTSIDE_LABEL] = alpha_start[:, t, OUTSIDE_LABEL]
        for t in range(lengths.max(), -1, -1):
            mask = starts == t
            backward_scores = beta_end[seq_ids[mask], ends[mask], 1:] + scores[mask]
            np.logaddexp.at(beta_start[:, t, 1:], seq_ids[mask], backward_scores)
            beta_start[:, t, OUTSIDE_LABEL] = np.where(
                lengths == t, 0, beta_end[:, t + 1, OUTSIDE_LABEL]
            )
            beta_end[:, t] = np.logaddexp.reduce(
                self.transitions + beta_start[:, t, None, :], axis=2
            )

        log_z = beta_end[:, 0, OUTSIDE_LABEL]
        span_logp = (
            alpha_start[seq_ids, starts, 1:]
            + scores
            + beta_end[seq_ids, ends, 1:]
            - log_z[seq_ids, None]
        )
        pair_scores = alpha_end[..., None] + self.transitions + beta_start[..., None, :]
        return np.exp(span_logp), np.exp(pair_scores - log_z[:, None, None, None]).sum(
            axis=(0, 1)
        )
