"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

The probability that a label exceeds level ``k`` is ``sigmoid(x . weights - thresholds[k])``. All levels share one
weight vector, and the thresholds are increasing.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the ``row``, ``column`` and ``value`` of each non-zero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.column, self.value * row_weights[self.row], self.shape[1]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``objective``, starting from ``params``, using L-BFGS with a backtracking line search."""
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while not (trial := objective(params + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= 1e-10 * loss:
            break
    return params


def fit_cumulative_link(
    features: SparseMatrix, labels: np.ndarray, penalty: float, max_iter: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an L2 (ridge) ``penalty``.

    ``labels`` must cover consecutive integer levels starting at zero. To keep the thresholds ordered, they are
    parameterised as the first threshold followed by the logarithms of the gaps between them.
    """
    n_features = features.shape[1]
    n_thresholds = int(labels.max())

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            np.r_[params[n_features], np.exp(params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        bounds = np.r_[-np.inf, thresholds, np.inf]
        latent = features.times(weights)
        lower = bounds[labels] - latent
        upper = bounds[labels + 1] - latent
        # Express sigmoid(upper) - sigmoid(lower) as a product to avoid catastrophic cancellation.
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = sigmoid(upper) - 1 / gap_factor
        grad_lower = sigmoid(lower) - 1 + 1 / gap_factor
        grad_thresholds = (
            np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
        )
        grad_gaps = (
            np.cumsum(grad_thresholds[::-1])[::-1] * np.r_[1, np.diff(thresholds)]
        )
        grad_weights = penalty * weights - features.transposed_times(
            grad_upper + grad_lower
        )
        return loss + penalty * (weights @ weights) / 2, np.r_[grad_weights, grad_gaps]

    return unpack_params(
        _minimise_lbfgs(objective, np.zeros(n_features + n_thresholds), max_iter)
    )
