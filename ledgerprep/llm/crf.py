"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in NumPy.

Sequences are processed in batches, sorted by length and packed in time-major order. Each time step
is a single vectorised operation over the active sequences, so no padding is needed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerprep.llm.batches import sizes_to_offsets, parent_indices


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with parameters ``weights[feature, label]`` and ``transitions[label, next label]``.

    Inputs are ``features``, with one row of feature ids per template and all sequences concatenated,
    and the positive sequence ``lengths``. Each sequence starts with a transition from label 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's label on the highest-scoring path, using Viterbi decoding."""
        order, steps = _time_major_order(lengths)
        scores = sum(self.weights.take(row[order], axis=0) for row in features).T.copy()
        scores[:, : len(lengths)] += self.transitions[0, :, None]
        for prev, curr in steps:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        # Backtrack by adding the score of the transition to the label chosen for the next item.
        for prev, curr in reversed(steps):
            scores[:, prev] += self.transitions.take(
                scores[:, curr].argmax(axis=0), axis=1
            )
        labels = np.empty(len(order), np.int64)
        labels[order] = scores.argmax(axis=0)
        return labels


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 60,
    l2_penalty: float = 0.05,
    learning_rate: float = 0.7,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood with AdaGrad.

    ``shape`` is the number of possible features and labels.
    """
    order, steps = _time_major_order(lengths)
    targets = np.eye(shape[1])[labels[order]]
    first_step = slice(len(lengths))
    observed_transitions = np.zeros((shape[1], shape[1]))
    observed_transitions[0] = targets[first_step].sum(axis=0)
    observed_transitions += sum(targets[prev].T @ targets[curr] for prev, curr in steps)
    # Most items share a feature pattern, so compute scores and gradients per distinct pattern.
    patterns, pattern_indices = np.unique(
        features[:, order], axis=1, return_inverse=True
    )
    used_features = np.unique(patterns)
    patterns, pattern_indices = (
        np.searchsorted(used_features, patterns),
        pattern_indices.ravel(),
    )

    parameters = np.zeros((len(used_features) + shape[1], shape[1]))
    (weights, transitions), squared_grad_sum = np.split(
        parameters, [len(used_features)]
    ), np.ones_like(parameters)
    for _ in range(epochs):
        scores = weights[patterns].sum(axis=0)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))[pattern_indices]
        marginals, expected_transitions = _forward_backward(
            potentials, np.exp(transitions), first_step, steps
        )
        errors = [
            np.bincount(pattern_indices, column) for column in (targets - marginals).T
        ]
        gradient = -l2_penalty * parameters
        np.add.at(gradient, patterns, np.transpose(errors))
        gradient[len(used_features) :] += observed_transitions - expected_transitions
        squared_grad_sum += gradient**2
        parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)

    all_weights = np.zeros(shape, np.float32)
    all_weights[used_features] = weights
    return LinearChainCRF(all_weights, transitions.astype(np.float32))


def _time_major_order(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the permutation that sorts items by time step, then by descending sequence length.

    Also return, for each step after the first, slices of the previous and current items in that order.
    """
    starts = sizes_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step = parent_indices(active_counts)
    step_offsets = sizes_to_offsets(active_counts)
    order = starts[np.arange(len(step)) - step_offsets[step]] + step
    return order, [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for (prev_start, _), (start, stop) in pairwise(pairwise(step_offsets.tolist()))
    ]


def _forward_backward(
    potentials: np.ndarray,
    exp_transitions: np.ndarray,
    first_step: slice,
    steps: list[tuple[slice, slice]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's marginal label probabilities and the expected transition counts."""

    def normalize_rows(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    forward = np.empty_like(potentials)
    forward[first_step] = normalize_rows(potentials[first_step] * exp_transitions[0])
    for prev, curr in steps:
        forward[curr] = normalize_rows(
            potentials[curr] * (forward[prev] @ exp_transitions)
        )
    marginals = forward.copy()
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        ratios = marginals[curr] / (forward[prev] @ exp_transitions)
        expected_counts += exp_transitions * (forward[prev].T @ ratios)
        marginals[prev] = forward[prev] * (ratios @ exp_transitions.T)
    expected_counts[0] += marginals[first_step].sum(axis=0)
    return marginals, expected_counts
