"""The 22 per-user features: action sums, order quantity, home area and comment counts.

Facts are aggregated per user before any join, so skewed keys such as bots are reduced map-side.
Rows are not deduplicated, and a sum or count with no matching rows is null.

A ``windows`` argument takes either one window, or two windows to compare, keyed by output column
prefix. The windows share one scan and one shuffle. For many windows, see
``operators.snapshots``, which adds the cutoff to the grouping ``keys``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ordercast.functions.windows import DateWindow
from ordercast.sources.schemas import FEATURES, RATED_LEVELS, SUMMED_ACTION_TYPES
from ordercast.sources.tables import ShopTables

Windows = DateWindow | Mapping[str, DateWindow]
Keys = Sequence[str]

USER_KEYS: Keys = ("user_id",)


def windows_by_prefix(windows: Windows) -> Mapping[str, DateWindow]:
    return {"": windows} if isinstance(windows, DateWindow) else windows


def listed_users(profiles: DataFrame) -> DataFrame:
    """Return the distinct non-null user IDs in ``profiles``."""
    return profiles.select("user_id").filter("user_id IS NOT NULL").distinct()


def action_amount(action_type: int) -> Column:
    """Return ``a_num`` for actions of the given type, otherwise null."""
    return when(col("a_type") == action_type, col("a_num"))


def level_count(level: int, condition: Column) -> Column:
    """Count comments at the given score level that match ``condition``; null if there are none."""
    return F.sum(when(condition & (col("score_level") == level), 1))


def action_sums(actions: DataFrame, window: DateWindow) -> DataFrame:
    """Sum browse and follow amounts in the window for each user who has either."""
    return (
        actions.filter(window.contains("a_date"))
        .filter(col("a_type").isin(*SUMMED_ACTION_TYPES) & col("a_num").isNotNull())
        .groupBy("user_id")
        .agg(
            *[F.sum(action_amount(t)).alias(f"action_{t}") for t in SUMMED_ACTION_TYPES]
        )
    )


def trailing_action_sums(
    actions: DataFrame, windows: Windows, keys: Keys = USER_KEYS
) -> DataFrame:
    """Compute ``action_<type>_<days>`` over the eight trailing windows for users active in any."""
    amounts = {
        action_type: action_amount(action_type) for action_type in SUMMED_ACTION_TYPES
    }
    trailing_windows, agg_exprs = [], {}
    for prefix, window in windows_by_prefix(windows).items():
        for days, trailing_window in window.trailing().items():
            trailing_windows.append(trailing_window)
            in_window = trailing_window.contains("a_date")
            for action_type, amount in amounts.items():
                agg_exprs[f"{prefix}action_{action_type}_{days}"] = F.sum(
                    when(in_window, amount)
                )
    return (
        actions.filter(DateWindow.spanning(trailing_windows).contains("a_date"))
        .groupBy(*keys)
        .agg(*[agg_exprs[name].alias(name) for name in sorted(agg_exprs)])
    )


def comment_counts(
    comments: DataFrame, windows: Windows, keys: Keys = USER_KEYS
) -> DataFrame:
    """Count positive, neutral and negative comments for each user with at least one rating."""
    windows = windows_by_prefix(windows)
    agg_exprs = [
        level_count(level, window.contains("comment_create_tm")).alias(
            f"{prefix}score_level_{level}"
        )
        for prefix, window in windows.items()
        for level in RATED_LEVELS
    ]
    rated = rated_comments(comments, DateWindow.spanning(windows.values()))
    return rated.groupBy(*keys).agg(*agg_exprs)


def rated_comments(comments: DataFrame, window: DateWindow) -> DataFrame:
    """Filter to rated comments in the window. A score level of 0 or below means unrated."""
    return comments.filter(window.contains("comment_create_tm")).filter(
        "score_level > 0"
    )


def area_totals(
    orders: DataFrame, windows: Windows | None, keys: Keys = USER_KEYS
) -> DataFrame:
    """Aggregate order row count and quantity per user and delivery area; ``None`` uses all history.

    The null area gets a row count of 0 so that it never outranks a non-null area.
    """
    if windows is None:
        window_filters = {"": lit(True)}
    else:
        windows = windows_by_prefix(windows)
        window_filters = {
            prefix: window.contains("o_date") for prefix, window in windows.items()
        }
        orders = orders.filter(DateWindow.spanning(windows.values()).contains("o_date"))
    has_area = col("o_area").isNotNull().cast("int")
    agg_exprs = []
    for prefix, in_window in window_filters.items():
        agg_exprs.append(F.sum(when(in_window, has_area)).alias(f"{prefix}n_rows"))
        agg_exprs.append(
            F.sum(when(in_window, col("o_sku_num"))).alias(f"{prefix}quantity")
        )
    return orders.groupBy(*keys, "o_area").agg(*agg_exprs)


def aggregate_order_features(totals: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Roll up ``area_totals`` to each user's total quantity, home area and home area row count.

    The home area is the area with the most order rows; ties go to the smallest area code.
    """
    agg_exprs = []
    for prefix in (
        c.removesuffix("n_rows") for c in totals.columns if c.endswith("n_rows")
    ):
        n_rows = col(f"{prefix}n_rows")
        top_area = F.min(when(n_rows.isNotNull(), struct(-n_rows, "o_area")))
        agg_exprs += [
            F.sum(f"{prefix}quantity").alias(f"{prefix}o_sku_sum"),
            top_area["o_area"].alias(f"{prefix}o_area"),
            F.max(n_rows).alias(f"{prefix}max_count"),
        ]
    return totals.groupBy(*keys).agg(*agg_exprs)


def order_features(
    orders: DataFrame, windows: Windows | None, keys: Keys = USER_KEYS
) -> DataFrame:
    """Compute ``o_sku_sum``, ``o_area`` and ``max_count`` for each user with an order."""
    return aggregate_order_features(area_totals(orders, windows, keys), keys)


def feature_table(
    shop: ShopTables,
    windows: Windows,
    users: DataFrame | None = None,
    keys: Keys = USER_KEYS,
) -> DataFrame:
    """Left-join the features, in name order, onto ``users`` (default: all users with a profile)."""
    users = listed_users(shop.profiles) if users is None else users
    filtered_actions = shop.actions.filter(col("a_type").isin(*SUMMED_ACTION_TYPES))
    feature_cols = [
        prefix + name for prefix in windows_by_prefix(windows) for name in FEATURES
    ]
    return (
        users.join(comment_counts(shop.comments, windows, keys), list(keys), "left")
        .join(order_features(shop.orders, windows, keys), list(keys), "left")
        .join(trailing_action_sums(filtered_actions, windows, keys), list(keys), "left")
        .selectExpr(*users.columns, *feature_cols)
    )
