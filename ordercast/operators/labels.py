"""Purchase labels: whether each user ordered in a window, and their first order date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ordercast.functions.windows import DateWindow
from ordercast.operators.features import Windows, windows_by_prefix, listed_users


def has_bought(first_date_col: str = "earliest_date") -> Column:
    """Return the ``bought`` label: 1 if the first order date is non-null, otherwise 0."""
    return col(first_date_col).isNotNull().cast("int").alias("bought")


def first_order_dates(orders: DataFrame, windows: Windows) -> DataFrame:
    """Return ``earliest_date`` per buyer, with or without a profile. Null user IDs form one row."""
    windows = windows_by_prefix(windows)
    agg_exprs = [
        F.min(when(window.contains("o_date"), col("o_date"))).alias(
            f"{prefix}earliest_date"
        )
        for prefix, window in windows.items()
    ]
    scan_window = DateWindow.spanning(windows.values())
    return (
        orders.filter(scan_window.contains("o_date")).groupBy("user_id").agg(*agg_exprs)
    )


def buyers(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Return the ground truth for evaluation: each buyer's first order date as ``true_date``."""
    valid_orders = orders.filter("user_id IS NOT NULL")
    return first_order_dates(valid_orders, window).withColumnRenamed(
        "earliest_date", "true_date"
    )


def label_users(
    users: DataFrame, first_dates: DataFrame, keep_unlisted: bool
) -> DataFrame:
    """Label each user with ``earliest_date`` and ``bought``.

    With ``keep_unlisted``, buyers not in ``users`` are grouped into one row with a null user ID.
    """
    if keep_unlisted:
        buyer_dates = first_dates.withColumnRenamed("user_id", "buyer_id")
        labels = (
            users.join(buyer_dates, col("user_id") == col("buyer_id"), "full")
            .groupBy("user_id")
            .agg(F.min("earliest_date").alias("earliest_date"))
        )
    else:
        labels = users.join(first_dates, "user_id", "left")
    return labels.select("user_id", "earliest_date", has_bought())


def purchase_labels(
    profiles: DataFrame,
    orders: DataFrame,
    window: DateWindow,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Build purchase labels for every user with a profile; see ``label_users``."""
    return label_users(
        listed_users(profiles), first_order_dates(orders, window), keep_unlisted
    )


def compute_label_updates(
    labels: DataFrame, late_orders: DataFrame, window: DateWindow
) -> DataFrame:
    """Return updated labels where late-arriving orders give a new or earlier first order date."""
    late_first_dates = first_order_dates(late_orders, {"late_": window})
    return (
        labels.join(late_first_dates, "user_id")
        .filter("earliest_date IS NULL OR late_earliest_date < earliest_date")
        .withColumns({"earliest_date": col("late_earliest_date"), "bought": lit(1)})
        .select(labels.columns)
    )
