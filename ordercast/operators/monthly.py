"""Build and merge one-hot encoded monthly activity tables. Missing numbers are 0 here, not null."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    expr,
    inline_outer,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from ordercast.functions.encoding import age_bucket, indicator_name, one_hot
from ordercast.functions.windows import DateWindow
from ordercast.operators.features import action_amount, order_features
from ordercast.operators.skew import repeat_rows, join_with_salt
from ordercast.sources.schemas import SUMMED_ACTION_TYPES
from ordercast.sources.tables import ShopTables

Codes = Mapping[str, Collection[int]]

# Category codes to encode, by column prefix. ``operators.vocabulary`` derives them from the data.
STANDARD_CODES: Codes = {
    "age": (-1, 0, 1, 2, 3, 4, 5, 6),
    "sex": (0, 1, 2),
    "user_lv_cd": (1, 2, 3, 4, 5),
    "action": (1, 2, 3, 4),
    "score_level": (-1, 0, 1, 2, 3),
}


def profile_flags(profiles: DataFrame, codes: Codes = STANDARD_CODES) -> DataFrame:
    """One-hot encode the age bucket, sex and member level of each profile row."""
    return profiles.withColumn("age", age_bucket(col("age"))).select(
        "user_id",
        *one_hot(col("age"), "age", codes["age"]),
        *one_hot(col("sex"), "sex", codes["sex"]),
        *one_hot(col("user_lv_cd"), "user_lv_cd", codes["user_lv_cd"]),
    )


def action_totals(
    actions: DataFrame, window: DateWindow, codes: Codes = STANDARD_CODES
) -> DataFrame:
    """Pivot each user's actions by type: sum browse and follow amounts, and count other types."""
    totals = {
        a_type: (
            zeroifnull(F.sum(action_amount(a_type)))
            if a_type in SUMMED_ACTION_TYPES
            else count_if(col("a_type") == a_type)
        )
        for a_type in codes["action"]
    }
    window_actions = actions.filter(window.contains("a_date")).filter(
        "user_id IS NOT NULL"
    )
    if not totals:
        return window_actions.select("user_id").distinct()
    agg_exprs = [
        total.alias(indicator_name("action", a_type))
        for a_type, total in totals.items()
    ]
    return window_actions.groupBy("user_id").agg(*agg_exprs)


def comment_flags(
    comments: DataFrame, window: DateWindow, codes: Codes = STANDARD_CODES
) -> DataFrame:
    """One-hot encode the rating of each comment in the window."""
    return comments.filter(window.contains("comment_create_tm")).select(
        "user_id",
        "comment_create_tm",
        *one_hot(col("score_level"), "score_level", codes["score_level"]),
    )


def _get_first_order_dates_by_quantity(
    orders: DataFrame, window: DateWindow
) -> DataFrame:
    return (
        orders.filter(window.contains("o_date"))
        .filter("user_id IS NOT NULL AND o_sku_num IS NOT NULL")
        .groupBy("user_id", "o_sku_num")
        .agg(F.min("o_date").alias("o_date"))
    )


def order_days(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Sum each user's distinct order quantities by the date each first appears in the window."""
    first_dates = _get_first_order_dates_by_quantity(orders, window)
    return first_dates.groupBy("user_id", "o_date").agg(
        F.sum("o_sku_num").alias("o_sku_num")
    )


def get_modal_areas(orders: DataFrame) -> DataFrame:
    """Return each user's most frequent area across all order rows, regardless of date."""
    return order_features(orders.filter("user_id IS NOT NULL"), None).drop("o_sku_sum")


def _deduplicate_profiles_with_counts(profiles: DataFrame) -> DataFrame:
    """Deduplicate by user and count rows as ``n_profiles``. Assumes a user's rows are identical."""
    flag_exprs = [
        f"max({name}) AS {name}" for name in profiles.columns if name != "user_id"
    ]
    return profiles.groupBy("user_id").agg(
        *map(expr, flag_exprs), count("*").alias("n_profiles")
    )


def merge_feature_rows(
    profiles: DataFrame,
    actions: DataFrame,
    areas: DataFrame,
    comments: DataFrame,
    daily_orders: DataFrame,
) -> DataFrame:
    """Return each combination of a user's profile rows, comments and order days, with user totals.

    Takes the outputs of ``profile_flags``, ``action_totals``, ``get_modal_areas``,
    ``comment_flags`` and ``order_days``. During the joins, duplicates are represented as counts and
    a user's order days as an array with at most one element per day in the window. Both are
    exploded last, after the rows have been distributed across tasks.
    """
    order_day_arrays = daily_orders.groupBy("user_id").agg(
        sort_array(collect_list(struct("o_date", "o_sku_num"))).alias("days")
    )
    users = (
        _deduplicate_profiles_with_counts(profiles)
        .join(actions, "user_id", "left")
        .join(areas.select("user_id", "o_area"), "user_id", "left")
        .join(order_day_arrays, "user_id", "left")
    )
    comment_counts = (
        comments.filter("user_id IS NOT NULL")
        .groupBy(comments.columns)
        .agg(count("*").alias("n_comments"))
    )
    joined = join_with_salt(comment_counts, users, "user_id", "right").selectExpr(
        *profiles.columns,
        *actions.columns[1:],
        "o_area",
        *comments.columns[1:],
        "days",
        "n_profiles * coalesce(n_comments, 1) AS copies",
    )
    return (
        repeat_rows(joined, "copies")
        .select("*", inline_outer("days"))
        .drop("days")
        .fillna(0)
    )


def merge_features_per_user(
    tables: ShopTables, window: DateWindow, codes: Codes = STANDARD_CODES
) -> DataFrame:
    """Build one feature row per user with a profile, pre-aggregating comments and order days."""
    rating_counts = [
        count_if(col("score_level") == level).alias(
            indicator_name("score_level", level)
        )
        for level in codes["score_level"]
    ]
    comment_totals = (
        tables.comments.filter(window.contains("comment_create_tm"))
        .groupBy("user_id")
        .agg(count("*").alias("n_comments"), *rating_counts)
    )
    order_totals = (
        _get_first_order_dates_by_quantity(tables.orders, window)
        .groupBy("user_id")
        .agg(
            F.min("o_date").alias("first_o_date"), F.sum("o_sku_num").alias("o_sku_num")
        )
    )
    return (
        profile_flags(tables.profiles.dropDuplicates(["user_id"]), codes)
        .join(action_totals(tables.actions, window, codes), "user_id", "left")
        .join(get_modal_areas(tables.orders).drop("max_count"), "user_id", "left")
        .join(comment_totals, "user_id", "left")
        .join(order_totals, "user_id", "left")
        .fillna(0)
    )


def build_label_rows(
    profiles: DataFrame, daily_orders: DataFrame, window: DateWindow
) -> DataFrame:
    """Return a row with label 1 per profile row and order day; users with no orders get nulls."""
    profile_counts = profiles.groupBy("user_id").agg(count("*").alias("copies"))
    labelled = daily_orders.select(
        "user_id",
        "o_date",
        date_diff("o_date", lit(window.start)).alias("days"),
        lit(1).alias("label"),
    )
    return repeat_rows(profile_counts.join(labelled, "user_id", "left"), "copies")
