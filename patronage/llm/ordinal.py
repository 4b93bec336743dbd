"""Cumulative-link ordinal regression: P(grade <= k) = sigmoid(threshold_k - weights . features).

All thresholds share one weight vector (McCullagh, "Regression Models for Ordinal Data", 1980).
Weights are non-negative and sparse, so each feature either raises the score or is ignored. Fitting
only requires sums over rows, and nothing scales quadratically with the number of features.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

RIDGE = 0.02
_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def keeping(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of columns selected by a boolean mask."""
        entry_mask = column_mask[self.columns]
        columns = np.cumsum(column_mask)[self.columns[entry_mask]] - 1
        shape = (self.shape[0], column_mask.sum())
        return SparseRows(
            self.rows[entry_mask], columns, self.values[entry_mask], shape
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and threshold."""
    return sigmoid(scores[:, None] - thresholds)


def misfit(
    features: SparseRows,
    ranks: np.ndarray,
    counts: np.ndarray | float,
    point: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood, its gradient and its Hessian diagonal as one vector.

    ``point`` holds the weights followed by the thresholds, and ``counts`` gives each row's sample
    weight. Results are additive across batches of rows.
    """
    weights, thresholds = np.split(point, [features.shape[1]])
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    upper_margin = cutpoints[ranks + 1] - scores
    lower_margin = scores - cutpoints[ranks]
    loss = (
        np.logaddexp(0, -upper_margin)
        + np.logaddexp(0, -lower_margin)
        - np.log(-np.expm1(-upper_margin - lower_margin))
    )
    p_above = sigmoid(-upper_margin)
    p_below = sigmoid(-lower_margin)
    gap_grad = -1 / np.expm1(-upper_margin - lower_margin) - 1
    upper_hess = p_above * (1 - p_above)
    lower_hess = p_below * (1 - p_below)

    def sum_by_feature(row_terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        terms = values * (counts * row_terms)[features.rows]
        return np.bincount(features.columns, terms, len(weights))

    def sum_by_threshold(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        upper_sums, lower_sums = (
            np.bincount(ranks, counts * terms, len(cutpoints) - 1)
            for terms in (upper, lower)
        )
        return upper_sums[:-1] + lower_sums[1:]

    gap_hess = gap_grad * (1 + gap_grad)
    return np.concatenate(
        [
            [(counts * loss).sum()],
            sum_by_feature(p_above - p_below, features.values),
            sum_by_threshold(-p_above - gap_grad, p_below + gap_grad),
            sum_by_feature(upper_hess + lower_hess, features.values**2),
            sum_by_threshold(upper_hess + gap_hess, lower_hess + gap_hess),
        ]
    )


def fit(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    rank_counts: np.ndarray,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by penalized maximum likelihood.

    ``loss_fn`` returns ``misfit`` summed over all rows for a parameter vector, ``rank_counts`` is
    the row count for each of two or more ranks, and ``l1_penalties`` is the penalty per unit of each
    weight. The problem is convex and is solved by projected L-BFGS over the weights that are
    positive or have a negative gradient, until the improvement over the last 12 steps is negligible.
    """
    n_features = len(l1_penalties)
    cumulative_probs = np.cumsum(rank_counts)[:-1] / np.sum(rank_counts)
    point = np.append(
        np.zeros(n_features), np.log(cumulative_probs / (1 - cumulative_probs))
    )
    lower_bounds = np.append(
        np.zeros(n_features), np.full(len(cumulative_probs), -np.inf)
    )

    def evaluate_objective(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        if (np.diff(point[n_features:]) <= 0).any():
            return np.inf, point, point
        (loss,), gradient, hess_diag = np.split(loss_fn(point), [1, 1 + len(point)])
        gradient[:n_features] += l1_penalties + RIDGE * point[:n_features]
        return (
            loss + (l1_penalties + RIDGE / 2 * point[:n_features]) @ point[:n_features],
            gradient,
            hess_diag + RIDGE,
        )

    loss, gradient, hess_diag = evaluate_objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], _LBFGS_HISTORY_SIZE)
    while losses[0] - loss > _TOLERANCE * loss:
        free_indices = np.flatnonzero((point > lower_bounds) | (gradient < 0))
        direction = np.zeros(len(point))
        free_history = [(s[free_indices], y[free_indices]) for s, y in history]
        direction[free_indices] = _lbfgs_step(
            gradient[free_indices], hess_diag[free_indices], free_history
        )
        for step_size in 0.25 ** np.arange(12):
            trial_point = np.maximum(point + step_size * direction, lower_bounds)
            if (result := evaluate_objective(trial_point))[0] < loss:
                history.append((trial_point - point, result[1] - gradient))
                losses.append(loss)
                point, (loss, gradient, hess_diag) = trial_point, result
                break
        else:
            if not history:
                break
            history.clear()
    return point[:n_features], point[n_features:]


def _lbfgs_step(
    gradient: np.ndarray, hess_diag: np.ndarray, history: list[tuple]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion.

    ``history`` holds ``(s, y)`` pairs of parameter updates and the resulting gradient changes.
    """
    valid_pairs = [(s, y, s @ y) for s, y in history if s @ y > 1e-12]
    direction, alphas = -gradient, []
    for s, y, curvature in reversed(valid_pairs):
        alphas.append(s @ direction / curvature)
        direction = direction - alphas[-1] * y
    direction = direction / hess_diag
    if valid_pairs:
        _, y, curvature = valid_pairs[-1]
        direction *= curvature / (y @ (y / hess_diag))
    for s, y, curvature in valid_pairs:
        direction = direction + (alphas.pop() - y @ direction / curvature) * s
    return direction
