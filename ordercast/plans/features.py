"""Read-only jobs that each compute one feature group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercast.functions.windows import DateWindow
from ordercast.operators import features, timelines
from ordercast.operators.categories import category_features
from ordercast.operators.labels import purchase_labels
from ordercast.periods import TRAINING_FEATURES, TRAINING_LABELS
from ordercast.sources.tables import read_table


def window_action_sums(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAINING_FEATURES
) -> DataFrame:
    """Sum each user's browse and follow actions over a single window.

    Returns one row per user with at least one non-null sum, including users without a profile.
    """
    return features.action_sums(read_table(spark, data_dir, "user_actions"), window)


def all_actor_window_sums(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAINING_FEATURES
) -> DataFrame:
    """Sum browse and follow actions over eight trailing windows for all active users.

    Unlike the feature table, this includes users without a profile, whom the models exclude.
    Actions with a null user form one row, and users with only other action types have null sums.
    """
    return features.trailing_action_sums(
        read_table(spark, data_dir, "user_actions"), window
    )


def window_order_features(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAINING_FEATURES
) -> DataFrame:
    """Compute each buyer's total order quantity and most frequent delivery area in a window.

    Returns one row per user, with or without a profile. ``max_count`` is the row count for that
    area. If all of a user's areas are null, the area is null and ``max_count`` is 0.
    """
    return features.order_features(read_table(spark, data_dir, "user_orders"), window)


def window_comment_counts(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAINING_FEATURES
) -> DataFrame:
    """Count each user's positive, neutral and negative comments in a window.

    Returns one row per user with a rating, even without a profile. Zero counts are null.
    """
    return features.comment_counts(read_table(spark, data_dir, "user_comments"), window)


def first_purchase_labels(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = TRAINING_LABELS,
    keep_unlisted: bool = True,
) -> DataFrame:
    """Label each user with a purchase flag and first order date.

    By default, buyers without a profile are grouped into one null-user row.
    """
    profiles = read_table(spark, data_dir, "user_profiles")
    orders = read_table(spark, data_dir, "user_orders")
    return purchase_labels(profiles, orders, window, keep_unlisted)


def trailing_window_long_form(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAINING_FEATURES
) -> DataFrame:
    """Aggregate actions by user, action type and trailing window in long format.

    Returns the row count, total amount and distinct active days. New action types need no schema
    change, and null users and types are kept as group keys. ``window_days`` 0 is the full window.
    """
    return timelines.aggregate_actions_by_window(
        read_table(spark, data_dir, "user_actions"), window
    )


def order_comment_trailing_windows(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAINING_FEATURES
) -> DataFrame:
    """Aggregate orders and comments over the same eight trailing windows as actions.

    Returns one row per user and window with an order or a rated comment, containing the distinct
    order count, total quantity and comment count per rating level.
    """
    orders = read_table(spark, data_dir, "user_orders")
    comments = read_table(spark, data_dir, "user_comments")
    return timelines.aggregate_orders_and_comments_by_window(orders, comments, window)


def daily_trailing_action_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing action sums as of every day on which a user was active.

    Returns one row per user and day over the full history, so any day can serve as a cutoff.
    ``action_<type>_<n>`` covers the row's date and the n preceding days.
    """
    return timelines.compute_daily_trailing_sums(
        read_table(spark, data_dir, "user_actions")
    )


def order_day_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's point-in-time action sums and last activity before each order date.

    Returns one row per user and order date. To prevent leakage, the 7-, 30- and 90-day sums, last
    action and previous order use only data from before that date.
    """
    orders = read_table(spark, data_dir, "user_orders")
    actions = read_table(spark, data_dir, "user_actions")
    return timelines.build_point_in_time_features(orders, actions)


def recency_and_repurchase_gaps(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAINING_FEATURES
) -> DataFrame:
    """Compute each user's action recency, order recency and gaps between orders.

    The 22 base features capture activity volume but little about timing. Returns one row per user
    with a profile, with recency in days as of the window's end date. Gaps are measured between
    distinct order dates and require at least two.
    """
    return timelines.compute_recency_and_gaps(
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "user_orders"),
        read_table(spark, data_dir, "user_actions"),
        window,
    )


def user_category_features(
    spark: SparkSession,
    data_dir: str,
    feature_window: DateWindow = TRAINING_FEATURES,
    label_window: DateWindow = TRAINING_LABELS,
) -> DataFrame:
    """Build features and purchase labels per user and product category.

    Returns one row per user and category with an action or order in the feature window.
    ``mean_price`` is the mean list price of the order rows. Unknown products have a null category.
    """
    return category_features(
        read_table(spark, data_dir, "user_actions"),
        read_table(spark, data_dir, "user_orders"),
        read_table(spark, data_dir, "sku_catalog"),
        feature_window,
        label_window,
    )
