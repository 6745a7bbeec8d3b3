"""Test that linear models reach the exact optimum despite extreme outliers and collinear features."""

import numpy as np
import pyarrow as pa
import pytest

from ordercast.errors import MissingColumnsError, NothingToLearnError
from ordercast.models.classifiers import INPUTS
from ordercast.models.forecaster import DAY_INPUTS
from ordercast.models.linear import LeastSquares, fit_logistic_regression
from ordercast.plans import training
from tests import brute_force
from tests.helpers import collect_sorted_rows, load_training_and_scoring_sets

COLUMNS = ["count", "twin", "part", "total", "constant", "absent", "noise"]


def get_model_weights(model):
    return np.array([model.intercept, *model.coefficients.values()])


def make_ill_conditioned_table(n_rows, outlier_scale, first_two_labels):
    """Build count features with duplicate, sum, constant and all-null columns and one outlier row."""
    rng = np.random.default_rng(n_rows)
    count, part, noise = rng.poisson([4, 2, 9], (n_rows, 3)).T
    bought = (
        rng.random(n_rows) < brute_force.sigmoid(0.5 * count + 0.4 * part - 3)
    ).astype(int)
    day = 30 - 2 * count - part + rng.integers(-3, 4, n_rows)
    count[0], part[0], bought[0], bought[1] = (
        9 * outlier_scale,
        2 * outlier_scale,
        *first_two_labels,
    )
    null_column = pa.nulls(n_rows, pa.int64())
    values = [
        count,
        count,
        part,
        count + part,
        [5] * n_rows,
        null_column,
        noise,
        bought,
        day,
    ]
    return pa.table(values, names=[*COLUMNS, "bought", "day"])


@pytest.fixture(
    params=[
        (300, 1, (1, 0)),
        (300, 2**31, (1, 0)),
        (300, 2**31, (0, 1)),
        (3, 1, (1, 0)),
    ],
    ids=str,
)
def problem(spark, request):
    table = make_ill_conditioned_table(*request.param)
    x, (_, bought, day) = (
        brute_force.build_design_matrix(table, c).T
        for c in (COLUMNS, ["bought", "day"])
    )
    return spark.createDataFrame(table).repartition(5), x.T, bought, day


def test_ridge_matches_exact_solution(problem):
    train_df, x, _, day = problem
    regression = LeastSquares(train_df, COLUMNS, "day")
    for penalty in (1, 1000):
        model = regression.ridge(penalty)
        expected_predictions = (x @ brute_force.ridge(x, day, penalty)).astype(float)
        assert (x @ get_model_weights(model)).astype(float) == pytest.approx(
            expected_predictions, abs=1e-4
        )
        expected_rmse = np.sqrt(
            np.mean((expected_predictions - day.astype(float)) ** 2)
        )
        assert regression.rmse(model) == pytest.approx(expected_rmse, abs=1e-5)


@pytest.mark.parametrize("penalty", [0.1, 2.0])
def test_lasso_minimizes_objective_and_drops_constant_features(problem, penalty):
    train_df, x, _, day = problem
    model = LeastSquares(train_df, COLUMNS, "day").lasso(penalty)
    objective = brute_force.lasso_objective(x, day, get_model_weights(model), penalty)
    assert objective <= brute_force.lasso_lower_bound(
        x, day, get_model_weights(model), penalty
    ) * (1 + 1e-5)
    assert model.coefficients["constant"] == model.coefficients["absent"] == 0


def test_logistic_regression_matches_exact_solution(problem):
    train_df, x, bought, _ = problem
    weights = get_model_weights(
        fit_logistic_regression(train_df, COLUMNS, "bought", penalty=1.0)
    )
    expected_probs = brute_force.sigmoid(x @ brute_force.logistic(x, bought))
    assert brute_force.sigmoid(x @ weights) == pytest.approx(expected_probs, abs=1e-5)


@pytest.mark.parametrize("label", [0, 1])
def test_logistic_probability_saturates_on_single_class_data(spark, label):
    train_df = spark.range(5).selectExpr("id", f"{label} AS bought")
    model = fit_logistic_regression(train_df, ["id"], "bought", penalty=1.0)
    assert brute_force.sigmoid(model.intercept) == pytest.approx(label, abs=1e-9)


def test_rejects_empty_training_data_and_missing_columns(spark):
    train_df = spark.range(5).selectExpr("id", "id AS day")
    with pytest.raises(NothingToLearnError):
        LeastSquares(train_df.filter("id < 0"), ["id"], "day")
    with pytest.raises(MissingColumnsError, match="other"):
        LeastSquares(train_df, ["id", "other"], "day")


@pytest.fixture(params=["awkward_dir", "small_dir"])
def months(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, *load_training_and_scoring_sets(data_dir)


def build_day_regression_data(table):
    matrix = brute_force.build_design_matrix(table, [*DAY_INPUTS, "target_day"])
    return matrix[:, :-1], matrix[:, -1]


def test_ridge_job_matches_reference(spark, months):
    data_dir, training_set, _ = months
    x, y = build_day_regression_data(training_set)
    rows = collect_sorted_rows(training.ridge_purchase_day(spark, data_dir))
    user_ids, targets, predictions = zip(*rows, strict=True)
    assert (list(user_ids), list(targets)) == (
        training_set["user_id"].to_pylist(),
        list(y),
    )
    assert predictions == pytest.approx(list(x @ brute_force.ridge(x, y, 1)), abs=1e-5)


def test_lasso_job_returns_sparse_optimal_weights(spark, months):
    data_dir, training_set, _ = months
    weights = dict(training.lasso_purchase_day(spark, data_dir).collect())
    lasso_args = (
        *build_day_regression_data(training_set),
        np.array([weights[t] for t in ("intercept", *DAY_INPUTS)]),
        0.1,
    )
    assert len(weights) == 24 and 0 in weights.values()
    assert brute_force.lasso_objective(*lasso_args) <= brute_force.lasso_lower_bound(
        *lasso_args
    ) * (1 + 1e-6)


def test_penalty_sweep_matches_reference(spark, months):
    data_dir, training_set, scoring_set = months
    x, y = build_day_regression_data(training_set)
    holdout_x, holdout_y = build_day_regression_data(
        scoring_set.filter(scoring_set["bought"].cast("bool"))
    )
    sweep = collect_sorted_rows(training.day_model_penalty_sweep(spark, data_dir))
    assert [row[0] for row in sweep] == [1, 10, 100, 1000, 10000]
    for penalty, train_rmse, holdout_mae in sweep:
        expected_weights = brute_force.ridge(x, y, penalty)
        assert train_rmse == pytest.approx(
            np.mean((x @ expected_weights - y) ** 2) ** 0.5
        )
        assert holdout_mae == pytest.approx(
            np.mean(np.abs(holdout_x @ expected_weights - holdout_y))
        )


def test_logistic_job_matches_reference(spark, months):
    data_dir, training_set, scoring_set = months
    bought = np.array(training_set["bought"].to_pylist(), dtype=object)
    expected_weights = brute_force.logistic(
        brute_force.build_design_matrix(training_set, INPUTS), bought
    )
    rows = collect_sorted_rows(training.logistic_purchase_classifier(spark, data_dir))
    assert [user_id for user_id, _, _ in rows] == scoring_set["user_id"].to_pylist()
    assert [prob for _, prob, _ in rows] == pytest.approx(
        brute_force.sigmoid(
            brute_force.build_design_matrix(scoring_set, INPUTS) @ expected_weights
        ),
        abs=1e-5,
    )
    assert all(predicted_label == (prob >= 0.5) for _, prob, predicted_label in rows)
