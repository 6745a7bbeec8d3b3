"""Rule-based baseline jobs used to measure how much the models improve the forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordercast.operators import baselines
from ordercast.operators.labels import buyers
from ordercast.operators.lists import LIST_LENGTH
from ordercast.operators.timelines import compute_recency_and_gaps
from ordercast.periods import (
    SCORING_CUTOFF,
    TRAINING_CUTOFF,
    history_window_before_cutoff,
    outcome_window,
)
from ordercast.sources.folders import materialize
from ordercast.sources.tables import read_table


def baseline_list_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SCORING_CUTOFF,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Score three heuristic rankings: most order days, latest order and latest action.

    Uses the same metrics as ``forecast_cycle_with_restart``, so the results are comparable.
    The baselines exclude the cutoff date because its orders belong to the label window.
    """
    profiles = read_table(spark, data_dir, "user_profiles")
    orders = read_table(spark, data_dir, "user_orders")
    actions = read_table(spark, data_dir, "user_actions")
    recency = compute_recency_and_gaps(
        profiles, orders, actions, history_window_before_cutoff(cutoff)
    )
    users = recency.join(buyers(orders, outcome_window(cutoff)), "user_id", "left")
    return baselines.score_baselines(materialize(users), cutoff, list_length)


def best_forecast_days(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Find the forecast day that maximizes the date score for each order recency bucket.

    The day models predict the mean day, but the score only rewards near-exact predictions.
    """
    profiles = read_table(spark, data_dir, "user_profiles")
    return baselines.best_days(
        profiles, read_table(spark, data_dir, "user_orders"), cutoff
    )
