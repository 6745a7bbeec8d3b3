"""Blend predictions from multiple models into one forecast per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from ordercast.functions.scoring import MAX_DAY_ESTIMATE, sigmoid, logit


def blend_scores(scores: DataFrame) -> DataFrame:
    """Average the models' log odds and absolute day estimates for each user.

    Rows are deduplicated first. Null, NaN and out-of-range values are excluded from each average,
    and ``n_models`` counts the models with a valid probability.
    """
    prob = col("prob")
    abs_days = F.abs("day_estimate")
    log_odds = when(prob.between(0, 1), logit(prob))
    return (
        scores.select("user_id", "model_name", "prob", "day_estimate")
        .distinct()
        .groupBy("user_id")
        .agg(
            count(log_odds).alias("n_models"),
            sigmoid(avg(log_odds)).alias("prob"),
            avg(when(abs_days <= MAX_DAY_ESTIMATE, abs_days)).alias("day_estimate"),
        )
    )
