"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

``P(grade > k) = sigmoid(x @ weights - thresholds[k])``: all grades share the weights, and the thresholds increase.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_STEPS = 400
_LEARNING_RATE = 0.3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, vector.take(self.column) * self.value, self.shape[0]
        )

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.column, self.row, self.value, self.shape[::-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def compute_gradients(
    scores: np.ndarray,
    thresholds: np.ndarray,
    labels: np.ndarray,
    class_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the weighted negative log-likelihood with respect to the scores and the thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[labels], edges[labels + 1]
    # sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)), whose log avoids catastrophic cancellation.
    gap_term = 1 / np.expm1(upper - lower)
    grad_lower = (sigmoid(lower - scores) + gap_term) * class_weights[labels]
    grad_upper = -(sigmoid(scores - upper) + gap_term) * class_weights[labels]
    grad_edges = np.bincount(labels, grad_lower, len(edges)) + np.bincount(
        labels + 1, grad_upper, len(edges)
    )
    return -(grad_lower + grad_upper), grad_edges[1:-1]


def fit_ordinal(
    features: SparseMatrix,
    labels: np.ndarray,
    class_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. ``labels`` must include every class from 0 to the highest.

    Weights are non-negative and L1-regularised, so most end up at 0. The thresholds are parameterised
    as the first threshold plus exponentiated gaps, which keeps them ordered. The optimiser is projected Adam.
    """
    cumulative_probs = (
        np.cumsum(np.bincount(labels) * class_weights)[:-1]
        / class_weights[labels].sum()
    )
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    params = np.concatenate(
        [
            np.zeros(features.shape[1]),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights, first_threshold, log_gaps = np.split(
        params, [features.shape[1], features.shape[1] + 1]
    )

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(first_threshold, np.exp(log_gaps)))

    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _NUM_STEPS + 1):
        grad_scores, grad_thresholds = compute_gradients(
            features.times(weights), compute_thresholds(), labels, class_weights
        )
        grad_weights = features.transposed().times(grad_scores) + l1_penalty
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1]
        gradient = np.concatenate(
            [grad_weights, grad_increments[:1], grad_increments[1:] * np.exp(log_gaps)]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        params -= (
            _LEARNING_RATE
            * min(1, 2 * (1 - step / _NUM_STEPS))
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return weights, compute_thresholds()
