"""Evaluate predicted purchase probabilities against actual purchases for multiple models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from ordercast.functions.scoring import log_loss, position_decile
from ordercast.operators.labels import has_bought
from ordercast.operators.ranking import add_row_numbers_by_order, running_total

THRESHOLD_PERCENTS = range(5, 100, 5)


def label_predictions(scores: DataFrame, buyers: DataFrame) -> DataFrame:
    """Keep distinct predictions with a probability in [0, 1] and add the purchase label."""
    valid_scores = scores.filter(col("prob").between(0, 1)).select(
        "model_name", "user_id", "prob"
    )
    labelled = valid_scores.distinct().join(buyers, "user_id", "left")
    return labelled.select("model_name", "user_id", "prob", has_bought("true_date"))


def compute_confusion_counts(labelled: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix and F1 score at every threshold."""
    thresholds_met = [
        when(col("prob") >= pct / 100, pct) for pct in reversed(THRESHOLD_PERCENTS)
    ]
    bucket_counts = labelled.groupBy(
        "model_name",
        "bought",
        coalesce(*thresholds_met, lit(0)).alias("highest_reached"),
    ).count()
    predicted_pos = col("highest_reached") >= col("threshold_pct")
    actual_pos = col("bought") == 1
    outcomes = {
        "true_pos": predicted_pos & actual_pos,
        "false_pos": predicted_pos & ~actual_pos,
        "false_neg": ~predicted_pos & actual_pos,
        "true_neg": ~predicted_pos & ~actual_pos,
    }
    return (
        bucket_counts.withColumn(
            "threshold_pct", explode(lit(list(THRESHOLD_PERCENTS)))
        )
        .groupBy("model_name", "threshold_pct")
        .agg(
            *[
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in outcomes.items()
            ]
        )
        .withColumn(
            "f1", expr("try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg)")
        )
    )


def compute_ranking_metrics(
    labelled: DataFrame, sample_weight: Column | int = 1
) -> DataFrame:
    """Compute exact ROC AUC, log loss and mean squared error per model.

    ``sample_weight`` is the number of users each row represents. Users are counted per distinct
    probability. For the AUC, each buyer is credited with the non-buyers at lower probabilities,
    taken from a running total, plus half of the tied ones. This avoids a pairwise comparison.
    """
    prob, label = col("prob"), col("bought")
    totals_by_prob = labelled.groupBy("model_name", "prob").agg(
        F.sum(label * sample_weight).alias("n_buyers"),
        F.sum((1 - label) * sample_weight).alias("n_others"),
        F.sum(log_loss(prob, label) * sample_weight).alias("log_loss"),
        F.sum(F.pow(prob - label, 2) * sample_weight).alias("squared_error"),
    )
    n_buyers = F.sum("n_buyers")
    n_non_buyers = F.sum("n_others")
    n_users = n_buyers + n_non_buyers
    u_statistic = F.sum(expr("n_buyers * (running_total - n_others / 2)"))
    return (
        running_total(totals_by_prob, ["model_name"], ["prob"], "n_others")
        .groupBy("model_name")
        .agg(
            n_users.alias("n_users"),
            n_buyers.alias("n_buyers"),
            try_divide(u_statistic, n_buyers.cast("double") * n_non_buyers).alias(
                "roc_area"
            ),
            (F.sum("log_loss") / n_users).alias("log_loss"),
            (F.sum("squared_error") / n_users).alias("squared_error"),
        )
    )


def compute_decile_lift(labelled: DataFrame) -> DataFrame:
    """Compute predicted and actual purchase rates and lift by decile of descending probability."""
    deciles = (
        add_row_numbers_by_order(labelled, ["model_name"], [desc("prob"), "user_id"])
        .groupBy("model_name", position_decile("row_no", "group_size").alias("decile"))
        .agg(
            count("*").alias("n_users"),
            F.sum("bought").alias("n_buyers"),
            avg("prob").alias("mean_prob"),
            avg("bought").alias("purchase_rate"),
        )
    )
    model_window = Window.partitionBy("model_name")
    total_buyers = F.sum("n_buyers").over(model_window)
    return deciles.withColumns(
        {
            "lift": try_divide(
                "purchase_rate", total_buyers / F.sum("n_users").over(model_window)
            ),
            "captured": try_divide(
                F.sum("n_buyers").over(model_window.orderBy("decile")), total_buyers
            ),
        }
    )
