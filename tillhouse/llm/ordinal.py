"""Fit a cumulative-link (proportional odds) model to sparse features.

``P(label > k) = sigmoid(score - threshold[k])``, where the score is the weighted sum of a row's features. All
thresholds share the weights (McCullagh, "Regression models for ordinal data", 1980).
"""

from __future__ import annotations

from collections import deque

import numpy as np

_MAX_STEPS = 300
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-6


def fit_cumulative_link(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood, with an L2 ``penalty`` on the weights.

    Uses L-BFGS with a backtracking line search that rejects out-of-order thresholds.

    Args:
        row_idx, col_idx, values: Nonzero entries of the feature matrix in COO format.
        labels: One ordinal label per row, numbered consecutively from 0.
    """
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    scale = np.concatenate(
        [
            np.bincount(col_idx, values**2, n_features) + 1,
            np.full(len(label_cdf), len(labels)),
        ]
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        bounds = np.concatenate([[-np.inf], params[n_features:], [np.inf]])
        if (np.diff(bounds) <= 0).any():
            return np.inf, params
        score = np.bincount(row_idx, weights[col_idx] * values, len(labels))
        upper = _sigmoid(bounds[labels + 1] - score)
        lower = _sigmoid(bounds[labels] - score)
        prob = np.maximum(upper - lower, 1e-12)
        d_upper = upper * (1 - upper) / prob
        d_lower = lower * (1 - lower) / prob
        grad_bounds = np.bincount(labels, d_lower, len(bounds)) - np.bincount(
            labels + 1, d_upper, len(bounds)
        )
        grad_weights = (
            np.bincount(col_idx, (1 - upper - lower)[row_idx] * values, n_features)
            + penalty * weights
        )
        return penalty * weights @ weights / 2 - np.log(prob).sum(), np.concatenate(
            [grad_weights, grad_bounds[1:-1]]
        )

    params = np.concatenate([np.zeros(n_features), np.log(label_cdf / (1 - label_cdf))])
    (loss, gradient), history = loss_and_gradient(params), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history, scale)
        if -gradient @ step < _TOLERANCE:
            break
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params[:n_features], params[n_features:]


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, scale: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    direction = gradient / scale
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / scale))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
