"""Two-stage forecaster: a classifier predicts who will order and a ridge model predicts the day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordercast.concurrency import run_concurrently
from ordercast.functions.scoring import forecast_date
from ordercast.models.classifiers import N_TREES, Classifier, classify, fit_boosted
from ordercast.models.linear import LeastSquares, LinearModel
from ordercast.sources.schemas import FEATURES

# Input columns and regularization strengths for the day models.
DAY_INPUTS = (*FEATURES, "bought")
RIDGE_PENALTY = 1.0
LASSO_PENALTY = 0.1


def build_day_regression(train_df: DataFrame) -> LeastSquares:
    """Build the regression of ``target_day`` on the features and the true ``bought`` label."""
    return LeastSquares(train_df, DAY_INPUTS, "target_day")


def fit_day_model(train_df: DataFrame) -> LinearModel:
    return build_day_regression(train_df).ridge(RIDGE_PENALTY)


@dataclass(frozen=True)
class Forecaster:
    """A fitted purchase classifier and day model."""

    classifier: Classifier
    day_model: LinearModel

    @classmethod
    def fit(cls, train_df: DataFrame, n_trees: int = N_TREES) -> Forecaster:
        """Fit both stages concurrently. Each scans ``train_df`` once, so materialize it first."""
        fit_tasks = [
            lambda: fit_boosted(train_df, n_trees),
            lambda: fit_day_model(train_df),
        ]
        return cls(*run_concurrently(train_df.sparkSession, fit_tasks))

    def forecast(self, features: DataFrame, cutoff: date) -> DataFrame:
        """Predict each user's purchase probability, class, day estimate and order date.

        The forecast covers the month starting at the cutoff. The day model is trained on the true
        ``bought`` label but receives the classifier's prediction at inference time.
        """
        classified = classify(self.classifier, features.filter("user_id IS NOT NULL"))
        return classified.withColumn(
            "day_estimate", self.day_model.predict(classified)
        ).select(
            "user_id",
            "prob",
            "bought",
            "day_estimate",
            forecast_date(col("day_estimate"), cutoff).alias("pred_date"),
        )
