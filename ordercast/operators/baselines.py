"""Rule-based baseline forecasts used to benchmark the fitted models."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_diff,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from ordercast.functions.scoring import NO_ORDER_DAY, date_credit
from ordercast.functions.windows import (
    TRAILING_DAYS,
    WHOLE_WINDOW,
    DateWindow,
    add_months,
)
from ordercast.operators.features import listed_users
from ordercast.operators.list_scores import own_list_scores
from ordercast.operators.lists import rank_top_k
from ordercast.periods import history_window_before_cutoff, outcome_window

MID_MONTH_DAY = 15


def _ranking_rules() -> dict[str, Column]:
    """Return each rule's sort key for ranking users (ascending, nulls last)."""
    return {
        "most_order_days": -col("n_order_days"),
        "latest_order": col("days_since_order"),
        "latest_action": col("days_since_action"),
    }


def due_date(cutoff: date) -> Column:
    """Return the last order date plus the median gap, clamped to the month; mid-month if no gap."""
    due_offset = floor("median_gap").cast("int") - (col("days_since_order") + 1)
    day_offset = least(
        greatest(coalesce(due_offset, lit(MID_MONTH_DAY)), lit(0)), lit(NO_ORDER_DAY)
    )
    return date_add(lit(cutoff), day_offset)


def score_baselines(users: DataFrame, cutoff: date, k: int) -> DataFrame:
    """Build each rule's top-k list and score it with the same metrics as the model's list.

    ``users`` holds the output of ``timelines.compute_recency_and_gaps`` as of the day before the
    cutoff, plus ``true_date``. It is scanned several times.
    """
    predictions = users.withColumn("pred_date", due_date(cutoff))
    scores = [
        own_list_scores(rank_top_k(predictions, [sort_key, col("user_id")], k)).select(
            lit(rule).alias("rule"), "*"
        )
        for rule, sort_key in _ranking_rules().items()
    ]
    return reduce(DataFrame.unionByName, scores)


def _buyers_by_recency(
    profiles: DataFrame, orders: DataFrame, cutoffs: list[date]
) -> DataFrame:
    """Count buyers that have a profile, grouped by cutoff, recency window and first order day."""
    month_structs = []
    for cutoff in cutoffs:
        day_offset = date_diff("o_date", lit(cutoff))
        recency_days = -F.max(
            when(history_window_before_cutoff(cutoff).contains("o_date"), day_offset)
        )
        shortest_window = coalesce(
            *[when(recency_days <= days, days) for days in TRAILING_DAYS],
            when(recency_days.isNotNull(), WHOLE_WINDOW),
        )
        month_structs.append(
            struct(
                lit(cutoff).alias("cutoff_date"),
                shortest_window.alias("recency_window"),
                F.min(
                    when(outcome_window(cutoff).contains("o_date"), day_offset)
                ).alias("first_day"),
            )
        )
    scan_window = DateWindow.spanning(
        [history_window_before_cutoff(min(cutoffs)), outcome_window(max(cutoffs))]
    )
    return (
        orders.filter(scan_window.contains("o_date"))
        .groupBy("user_id")
        .agg(array(month_structs).alias("months"))
        .join(listed_users(profiles), "user_id", "left_semi")
        .select(inline("months"))
        .filter("first_day IS NOT NULL")
        .groupBy("cutoff_date", "recency_window", "first_day")
        .count()
    )


def best_days(profiles: DataFrame, orders: DataFrame, cutoff: date) -> DataFrame:
    """Find the day that maximizes date credit in the training month and score it on the next month.

    Buyers are grouped by the shortest trailing window containing their last order before the
    cutoff: 0 if only the full history contains it, null if they had none. Ties go to the earlier day.
    """
    buyer_counts = _buyers_by_recency(profiles, orders, [cutoff, add_months(cutoff, 1)])
    train_count = when(col("cutoff_date") == cutoff, col("count"))
    next_month_count = when(col("cutoff_date") != cutoff, col("count"))
    credit = date_credit(col("best_day") - col("first_day"))
    rank_window = Window.partitionBy("recency_window").orderBy(
        F.round("train_credit", 9).desc(), "best_day"
    )
    return (
        buyer_counts.withColumn(
            "best_day", explode(sequence(lit(0), lit(NO_ORDER_DAY)))
        )
        .groupBy("recency_window", "best_day")
        .agg(
            F.sum(train_count).alias("train_buyers"),
            (F.sum(train_count * credit) / F.sum(train_count)).alias("train_credit"),
            zeroifnull(F.sum(next_month_count)).alias("next_buyers"),
            (F.sum(next_month_count * credit) / F.sum(next_month_count)).alias(
                "next_credit"
            ),
        )
        .filter("train_buyers IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )
