"""Brute-force reference models and metrics, using 80-digit precision where it matters."""

from decimal import Decimal, localcontext

import numpy as np


def build_design_matrix(table, columns):
    """Build an exact-integer design matrix from an Arrow table.

    The first column is the intercept, and nulls are filled with zero.
    """
    values = [
        [1] * len(table),
        *(table[name].fill_null(0).to_pylist() for name in columns),
    ]
    return np.array(values, dtype=object).T


def _solve(matrix, rhs):
    augmented = np.column_stack([matrix, rhs]) * Decimal(1)
    for i in range(len(augmented)):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, -1]


def _penalty_matrix(size, penalty):
    return np.diag(np.array([0, *[Decimal(penalty)] * (size - 1)], dtype=object))


def ridge(x, y, penalty):
    """Fit a ridge regression and return the intercept and coefficients."""
    with localcontext(prec=80):
        return _solve(x.T @ x + _penalty_matrix(x.shape[1], penalty), x.T @ y).astype(
            float
        )


def logistic(x, y):
    """Fit a logistic regression with L2 penalty 1 and return the intercept and coefficients."""
    with localcontext(prec=80):
        penalties = _penalty_matrix(x.shape[1], 1)
        weights = np.full(x.shape[1], Decimal(0))
        for _ in range(200):
            p = np.array([1 / (1 + min(-z, Decimal(500)).exp()) for z in x @ weights])
            gradient = x.T @ (p - y) + penalties @ weights
            newton_step = _solve((x.T * (p * (1 - p))) @ x + penalties, gradient)
            weights -= newton_step
            if gradient @ newton_step < Decimal("1e-30"):
                return weights.astype(float)
    raise AssertionError("no convergence")


def lasso_objective(x, y, weights, penalty):
    residuals = (y - x @ weights).astype(float)
    return residuals @ residuals / (2 * len(y)) + penalty * float(
        np.abs(weights[1:]).sum()
    )


def lasso_lower_bound(x, y, weights, penalty):
    """Return a dual lower bound on the lasso objective, tight if the weight signs are correct."""
    with localcontext(prec=80):
        active_mask = np.append(True, weights[1:] != 0)
        signs = np.append(0, np.sign(weights[1:]).astype(int)).astype(object)[
            active_mask
        ]
        scaled_penalty = Decimal(penalty) * len(y)
        x_active = x[:, active_mask]
        gram = x_active.T @ x_active + _penalty_matrix(len(signs), "1e-30")
        residuals = y - x_active @ _solve(gram, x_active.T @ y - scaled_penalty * signs)
        dual = (
            residuals * scaled_penalty / max(scaled_penalty, *np.abs(x.T @ residuals))
        )
        return float((dual @ y - dual @ dual / 2) / len(y))


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -np.asarray(log_odds, dtype=float)))


def roc_area(prob, labels):
    """Return ROC AUC: the fraction of buyer/non-buyer pairs ranked correctly, with ties as half."""
    prob = np.asarray(prob, dtype=float)
    labels = np.asarray(labels)
    return (np.sign(prob[labels == 1, None] - prob[labels == 0]).mean() + 1) / 2


def log_loss(prob, labels):
    prob = np.asarray(prob, dtype=float)
    return -np.log(
        np.maximum(np.where(np.asarray(labels) == 1, prob, 1 - prob), 1e-6)
    ).mean()
