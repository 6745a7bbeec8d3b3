"""Feature and label snapshots for multiple cutoffs, one row per cutoff and listed user.

Each table is scanned once. Facts are replicated for every cutoff whose window contains them and
aggregated map-side, so the query plan does not grow with the number of cutoffs.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_diff,
    explode,
    inline,
    lit,
    struct,
)

from ordercast.functions.windows import DateWindow
from ordercast.operators.features import feature_table, listed_users
from ordercast.operators.labels import has_bought
from ordercast.periods import history_window, outcome_window
from ordercast.sources.tables import ShopTables

KEYS = ["cutoff_date", "user_id"]


def _expand_users_by_cutoff(
    profiles: DataFrame, cutoffs: Collection[date]
) -> DataFrame:
    cutoff = explode(lit(list(cutoffs))).alias("cutoff_date")
    return listed_users(profiles).select(cutoff, "user_id")


def _expand_facts_by_cutoff(
    facts: DataFrame, date_col: str, windows: Mapping[date, DateWindow]
) -> DataFrame:
    """Replicate each fact once per cutoff whose window contains its date."""
    window_bounds = [
        struct(
            lit(cutoff).alias("cutoff_date"),
            lit(window.start).alias("first_day"),
            lit(window.last_day).alias("last_day"),
        )
        for cutoff, window in windows.items()
    ]
    return (
        facts.filter(DateWindow.spanning(windows.values()).contains(date_col))
        .withColumn(date_col, col(date_col).cast("date"))
        .select("*", inline(array(window_bounds)))
        .filter(col(date_col).between(col("first_day"), col("last_day")))
    )


def build_feature_snapshots(shop: ShopTables, cutoffs: Collection[date]) -> DataFrame:
    """Compute the 22 features as of each cutoff.

    Fact dates for earlier cutoffs are shifted forward to align with the latest cutoff, so all
    cutoffs can share one set of trailing windows.
    """
    windows = {cutoff: history_window(cutoff) for cutoff in cutoffs}
    offset_days = date_diff(lit(max(cutoffs)), "cutoff_date")

    def align_dates(facts: DataFrame, date_col: str) -> DataFrame:
        return _expand_facts_by_cutoff(facts, date_col, windows).withColumn(
            date_col, date_add(date_col, offset_days)
        )

    aligned_shop = shop._replace(
        orders=align_dates(shop.orders, "o_date"),
        actions=align_dates(shop.actions, "a_date"),
        comments=align_dates(shop.comments, "comment_create_tm"),
    )
    users = _expand_users_by_cutoff(shop.profiles, windows)
    return feature_table(
        aligned_shop, DateWindow.spanning(windows.values()), users, KEYS
    )


def build_label_snapshots(shop: ShopTables, cutoffs: Collection[date]) -> DataFrame:
    """Compute ``earliest_date`` and ``bought`` for the month starting at each cutoff."""
    windows = {cutoff: outcome_window(cutoff) for cutoff in cutoffs}
    first_order_dates = (
        _expand_facts_by_cutoff(shop.orders, "o_date", windows)
        .groupBy(KEYS)
        .agg(F.min("o_date").alias("earliest_date"))
    )
    users = _expand_users_by_cutoff(shop.profiles, windows)
    return users.join(first_order_dates, KEYS, "left").select("*", has_bought())
