"""Ridge, lasso and logistic regression solvers that stay accurate with extreme outliers.

Inputs are unscaled counts, and values from bots or stuck counters can be a billion times those of
other users. The normal equations square that ratio and gradient descent stalls on it. Instead, each
task reduces its rows to the small triangular R factor of a QR decomposition, which is sufficient to
solve the least-squares problem. Ridge and lasso need one pass over the data for any number of
penalties, and logistic regression needs one per Newton step.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from ordercast.errors import NothingToLearnError, require_columns
from ordercast.sources.folders import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task returns one R factor of a few kilobytes; this caps how many the driver collects.
MAX_FACTORS = 10_000
MAX_NEWTON_STEPS = 1_000
NEWTON_TOLERANCE = 5e-3
# Magnitude of the constant log odds predicted when the training data has only one class.
CERTAIN_LOG_ODDS = 40.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per input column."""

    coefficients: dict[str, float]
    intercept: float

    @classmethod
    def of(cls, inputs: Sequence[str], weights: np.ndarray) -> LinearModel:
        """Build a model from an array holding the intercept followed by the coefficients."""
        return cls(
            dict(zip(inputs, weights[1:].tolist(), strict=True)), float(weights[0])
        )

    def predict(self, df: DataFrame) -> Column:
        """Return the prediction as a column expression, treating null inputs as 0."""
        require_columns(df.columns, self.coefficients, "the feature table")
        terms = [
            f"{weight!r}D * coalesce({name}, 0)"
            for name, weight in self.coefficients.items()
        ]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))


def _build_design_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select an intercept column of ones, then ``columns`` as doubles with nulls filled with 0."""
    require_columns(df.columns, columns, "the training table")
    return df.selectExpr(
        "1D AS _one", *[f"double(coalesce({c}, 0)) AS {c}" for c in columns]
    )


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in batch.columns])


def _pack_design_matrix(design: DataFrame) -> DataFrame:
    """Serialize each batch into one binary row, which Spark passes to Python in a single copy."""

    def pack_batches(batches):
        for matrix in map(_as_matrix, filter(len, batches)):
            yield pa.record_batch(
                {"_width": [matrix.shape[1]], "_matrix": [matrix.tobytes()]}
            )

    return design.mapInArrow(pack_batches, "_width bigint, _matrix binary")


def _iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield bounded-size chunks of a packed or unpacked design matrix."""
    for batch in filter(len, batches):
        if "_matrix" in batch.column_names:
            for width, matrix in zip(*batch.columns, strict=True):
                yield np.frombuffer(matrix.as_py()).reshape(-1, width.as_py())
        else:
            yield _as_matrix(batch)


def _reduce(
    design: DataFrame, prepare: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Run a single-pass QR reduction, with ``prepare`` mapping each batch to a matrix and totals.

    Returns the R factor of the vertically stacked matrices and the element-wise sum of the totals.
    """

    def reduce_partition(batches):
        r_factor, totals = None, 0
        for matrix, batch_totals in map(prepare, _iter_matrices(batches)):
            if r_factor is None:
                r_factor = np.zeros((matrix.shape[1], matrix.shape[1]))
            r_factor = np.linalg.qr(np.vstack([r_factor, matrix]), mode="r")
            totals = totals + batch_totals
        if r_factor is not None:
            yield pa.record_batch(
                {"factor": [r_factor.tolist()], "totals": [totals.tolist()]}
            )

    schema = "factor array<array<double>>, totals array<double>"
    partials = (
        design.coalesce(MAX_FACTORS).mapInArrow(reduce_partition, schema).collect()
    )
    if not partials:
        raise NothingToLearnError()
    r_factor = np.linalg.qr(np.vstack([row.factor for row in partials]), mode="r")
    return r_factor, np.sum([row.totals for row in partials], axis=0)


def _fit_with_signs(
    x: np.ndarray, y: np.ndarray, signed_penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize half the squared error plus ``signed_penalties @ weights`` over the active set.

    Inputs with a nonzero penalty are active. Also returns each inactive input's correlation (dot
    product) with the residuals. This is computed in QR-rotated coordinates so that an outlier's
    rounding error is not amplified by its own magnitude.
    """
    active = signed_penalties != 0
    n_active = active.sum()
    rotated = np.linalg.qr(np.column_stack([x[:, active], x, y]), mode="r")
    r_factor = rotated[:n_active, :n_active]
    target = rotated[:, -1]
    shrinkage = np.linalg.solve(r_factor.T, signed_penalties[active])
    weights = np.zeros(len(signed_penalties))
    weights[active] = np.linalg.solve(r_factor, target[:n_active] - shrinkage)
    residual_corr = rotated[:, n_active:-1].T @ np.append(shrinkage, target[n_active:])
    return weights, np.where(active, 0.0, residual_corr)


class LeastSquares:
    """Least squares with an unpenalized intercept. Scans the data once, on construction."""

    def __init__(self, df: DataFrame, inputs: Sequence[str], target: str):
        self.inputs = list(inputs)
        self._factor, (self.n_rows,) = _reduce(
            _build_design_matrix(df, [*inputs, target]),
            lambda batch: (batch, np.array([float(len(batch))])),
        )
        # The first row belongs to the intercept; the rest describe the centred inputs and target.
        self._x, self._y = self._factor[1:, 1:-1], self._factor[1:, -1]

    def _model(self, coefficients: np.ndarray) -> LinearModel:
        means = self._factor[0, 1:] / self._factor[0, 0]
        intercept = means[-1] - means[:-1] @ coefficients
        return LinearModel.of(self.inputs, np.append(intercept, coefficients))

    def rmse(self, model: LinearModel) -> float:
        """Return the model's root mean squared error on the training data."""
        weights = [
            model.intercept,
            *(model.coefficients[name] for name in self.inputs),
            -1.0,
        ]
        return float(np.linalg.norm(self._factor @ weights) / np.sqrt(self.n_rows))

    def ridge(self, penalty: float) -> LinearModel:
        """Minimize the sum of squared errors plus ``penalty`` times the squared coefficients."""
        n_inputs = len(self.inputs)
        shrinkage = np.sqrt(penalty) * np.eye(n_inputs, n_inputs + 1)
        r_factor = np.linalg.qr(np.vstack([self._factor[1:, 1:], shrinkage]), mode="r")
        return self._model(
            np.linalg.solve(
                r_factor[:n_inputs, :n_inputs], r_factor[:n_inputs, n_inputs]
            )
        )

    def lasso(self, penalty: float) -> LinearModel:
        """Minimize half the mean squared error plus ``penalty`` times the coefficients' L1 norm.

        Uses an active-set method (Osborne, Presnell and Turlach, 2000): add the input most
        correlated with the residuals, solve with the current signs fixed, and drop any coefficient
        that would cross zero along the step. Inactive inputs have a coefficient of exactly 0.
        """
        n_inputs = len(self.inputs)
        threshold = penalty * self.n_rows
        # A tiny ridge penalty keeps the system solvable when inputs are collinear.
        x = np.vstack([self._x, 1e-5 * np.sqrt(self.n_rows) * np.eye(n_inputs)])
        y = np.append(self._y, np.zeros(n_inputs))
        weights = np.zeros(n_inputs)
        signs = np.zeros(n_inputs)
        residual_corr = x.T @ y
        seen_signs = set()
        while (
            np.abs(residual_corr).max() > threshold and tuple(signs) not in seen_signs
        ):
            seen_signs.add(tuple(signs))
            entering_index = np.abs(residual_corr).argmax()
            signs[entering_index] = np.sign(residual_corr[entering_index])
            candidate, residual_corr = _fit_with_signs(x, y, threshold * signs)
            while (zero_crossings := np.flatnonzero(candidate * signs < 0)).size:
                step_sizes = (
                    weights[zero_crossings] / (weights - candidate)[zero_crossings]
                )
                weights += step_sizes.min() * (candidate - weights)
                signs[zero_crossings[step_sizes.argmin()]] = 0.0
                candidate, residual_corr = _fit_with_signs(x, y, threshold * signs)
            weights = candidate
        return self._model(weights)


def fit_logistic_regression(
    df: DataFrame, inputs: Sequence[str], label_col: str, penalty: float
) -> LinearModel:
    """Minimize the summed binary log loss plus half ``penalty`` times the squared coefficients.

    Duplicate rows are first aggregated into weighted rows and materialized, so each iteration scans
    far less data. They are packed into matrices once rather than on every pass.
    """
    design = _build_design_matrix(df, [*inputs, label_col])
    weighted_design = materialize(
        design.groupBy(design.columns).agg(count("*").alias("_copies"))
    )
    penalties = np.append(0.0, [penalty] * len(inputs))
    packed_design = _pack_design_matrix(weighted_design).persist()
    try:
        return LinearModel.of(inputs, _solve_newton(packed_design, penalties))
    finally:
        packed_design.unpersist()


class _NewtonState(NamedTuple):
    """State of the logistic regression solver after evaluating one weight vector."""

    weights: np.ndarray
    objective: float
    next_step: np.ndarray
    positive_share: float
    rows_moved: float


def _evaluate_step(
    weighted_design: DataFrame,
    penalties: np.ndarray,
    start: np.ndarray,
    step: np.ndarray,
) -> _NewtonState:
    """Compute the solver state at ``start + step`` from rows of inputs, label and row count."""
    weights = start + step

    def evaluate_batch(batch):
        x = batch[:, :-2]
        y = batch[:, -2]
        counts = batch[:, -1]
        log_odds = x @ weights
        loss_pos = np.logaddexp(0, -log_odds)
        loss_neg = np.logaddexp(0, log_odds)
        prob_pos = np.exp(-loss_pos)
        prob_neg = np.exp(-loss_neg)
        loss = counts @ np.where(y == 1, loss_pos, loss_neg)
        n_unconverged = np.sum(
            np.abs(x @ step) > NEWTON_TOLERANCE * (1 + np.abs(log_odds))
        )
        gradient = x.T @ (counts * np.where(y == 1, -prob_neg, prob_pos))
        hessian_factor = x * np.sqrt(counts * prob_pos * prob_neg)[:, None]
        return hessian_factor, np.append(
            [loss, counts @ y, counts.sum(), n_unconverged], gradient
        )

    r_factor, (loss, n_positive, n_rows, n_unconverged, *gradient) = _reduce(
        weighted_design, evaluate_batch
    )
    r_factor = np.linalg.qr(
        np.vstack([r_factor, np.diag(np.sqrt(penalties))]), mode="r"
    )
    next_step = -np.linalg.solve(
        r_factor, np.linalg.solve(r_factor.T, gradient + penalties * weights)
    )
    return _NewtonState(
        weights,
        loss + penalties @ weights**2 / 2,
        next_step,
        n_positive / n_rows,
        n_unconverged,
    )


def _solve_newton(weighted_design: DataFrame, penalties: np.ndarray) -> np.ndarray:
    """Run Newton's method with backtracking, halving any step that increases the objective.

    Converges when no row's log odds change by more than the tolerance. The objective is a poor
    stopping criterion: it can plateau for many iterations while an outlier limits the step size.
    """
    zeros = np.zeros(len(penalties))
    best = _evaluate_step(weighted_design, penalties, zeros, zeros)
    if best.positive_share in (0, 1):
        return np.append(CERTAIN_LOG_ODDS * (2 * best.positive_share - 1), zeros[1:])
    step = best.next_step
    for _ in range(MAX_NEWTON_STEPS):
        candidate = _evaluate_step(weighted_design, penalties, best.weights, step)
        if not candidate.rows_moved:
            return candidate.weights + candidate.next_step
        if candidate.objective <= best.objective * (1 + 1e-9):
            best, step = candidate, candidate.next_step
        else:
            step = step / 2
    raise ArithmeticError(
        f"the logistic fit did not settle in {MAX_NEWTON_STEPS} steps"
    )
