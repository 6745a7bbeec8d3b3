"""NumPy implementation of logistic regression on a sparse matrix of bounded size."""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-6


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return a new matrix with the columns of ``dense`` appended on the right."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, self.shape[1] + columns]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction from recent weight (s) and gradient (y) deltas."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    s, y = history[-1]
    direction = direction * (s @ y) / (y @ y)
    for s, y in history:
        direction = direction + s * (alphas.pop() - y @ direction / (s @ y))
    return direction


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimize L2-regularized log loss. Rows with NaN labels are ignored."""
    is_labeled = ~np.isnan(labels)
    targets = np.nan_to_num(labels)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = is_labeled @ (np.logaddexp(0, logits) - targets * logits)
        gradient = features.transposed().times(is_labeled * (sigmoid(logits) - targets))
        return loss + penalty / 2 * weights @ weights, gradient + penalty * weights

    weights, history = np.zeros(features.shape[1]), deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(MAX_ITERATIONS):
        step = _lbfgs_direction(gradient, history)
        next_loss, next_gradient = loss_and_gradient(weights + step)
        while next_loss > loss + 1e-4 * gradient @ step:
            step = step / 2
            next_loss, next_gradient = loss_and_gradient(weights + step)
        if loss - next_loss <= TOLERANCE * loss:
            break
        history.append((step, next_gradient - gradient))
        weights, loss, gradient = weights + step, next_loss, next_gradient
    return weights
