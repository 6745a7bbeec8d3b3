"""Per-user time series features.

Facts are aggregated to one row per user and day before any window function runs, so the work per
user is bounded by the number of days rather than by the user's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    date_diff,
    date_from_unix_date,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from ordercast.functions.windows import TRAILING_DAYS, DateWindow
from ordercast.operators.features import action_amount, level_count, listed_users
from ordercast.sources.schemas import RATED_LEVELS, SUMMED_ACTION_TYPES

POINT_IN_TIME_DAYS = (7, 30, 90)


def _filter_to_trailing_windows(
    facts: DataFrame, date_col: str, window: DateWindow
) -> DataFrame:
    """Keep the facts that fall in at least one trailing window."""
    return facts.filter(
        DateWindow.spanning(window.trailing().values()).contains(date_col)
    )


def assign_to_windows(df: DataFrame, date_col: str, window: DateWindow) -> DataFrame:
    """Replicate rows per matching trailing window, adding ``window_days`` and ``window_start``."""
    window_bounds = [
        struct(lit(days).alias("window_days"), lit(span.start).alias("window_start"))
        for days, span in window.trailing().items()
    ]
    expanded = _filter_to_trailing_windows(df, date_col, window).select(
        "*", inline(array(*window_bounds))
    )
    return expanded.filter(col(date_col) >= col("window_start"))


def aggregate_actions_by_window(actions: DataFrame, window: DateWindow) -> DataFrame:
    """Compute row count, total amount and active days per user, trailing window and action type."""
    daily = (
        _filter_to_trailing_windows(actions, "a_date", window)
        .groupBy("user_id", "a_type", "a_date")
        .agg(count("*").alias("n_rows"), F.sum("a_num").alias("a_num_sum"))
    )
    return (
        assign_to_windows(daily.repartition("user_id", "a_type"), "a_date", window)
        .groupBy("user_id", "window_days", "a_type", "window_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("a_num_sum").alias("a_num_sum"),
            count("*").alias("active_days"),
        )
    )


def aggregate_orders_and_comments_by_window(
    orders: DataFrame, comments: DataFrame, window: DateWindow
) -> DataFrame:
    """Aggregate distinct orders, quantity and rated comments per user and trailing window."""
    keys = ["user_id", "window_days"]
    trailing_windows = window.trailing()
    # All windows share an end date, so an order is in a window if and only if its latest line is.
    per_order = (
        _filter_to_trailing_windows(
            orders.filter("user_id IS NOT NULL"), "o_date", window
        )
        .groupBy("user_id", "o_id")
        .agg(
            F.max("o_date").alias("o_date"),
            *[
                F.sum(when(span.contains("o_date"), col("o_sku_num"))).alias(
                    f"quantity_{days}"
                )
                for days, span in trailing_windows.items()
            ],
        )
    )
    quantity = coalesce(
        *[
            when(col("window_days") == days, col(f"quantity_{days}"))
            for days in trailing_windows
        ]
    )
    windowed_orders = assign_to_windows(per_order, "o_date", window).select(
        *keys, "o_date", quantity.alias("quantity")
    )
    rated_comments = comments.filter(
        col("user_id").isNotNull() & col("score_level").isin(*RATED_LEVELS)
    )
    windowed_comments = assign_to_windows(
        rated_comments, "comment_create_tm", window
    ).select(*keys, "score_level")
    return (
        windowed_orders.unionByName(windowed_comments, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            count("o_date").alias("n_orders"),
            F.sum("quantity").alias("o_sku_sum"),
            *[
                level_count(k, lit(True)).alias(f"score_level_{k}")
                for k in RATED_LEVELS
            ],
        )
    )


def _select_action_amounts(actions: DataFrame) -> DataFrame:
    return actions.filter("user_id IS NOT NULL AND a_date IS NOT NULL").select(
        "user_id",
        col("a_date").alias("day"),
        *[
            action_amount(a_type).alias(f"amount_{a_type}")
            for a_type in SUMMED_ACTION_TYPES
        ],
    )


def _daily_amount_aggregates() -> list[Column]:
    return [
        F.sum(f"amount_{a_type}").alias(f"amount_{a_type}")
        for a_type in SUMMED_ACTION_TYPES
    ]


def _cumulative_window(through: int) -> WindowSpec:
    """Return a per-user cumulative window ending ``through`` days from the current row's date."""
    user_window = Window.partitionBy("user_id").orderBy("day_no")
    return user_window.rangeBetween(Window.unboundedPreceding, through)


def _with_rolling_sums(
    daily: DataFrame,
    window_lengths: tuple[int, ...],
    through: int,
    **extra_cols: Column,
) -> DataFrame:
    """Add rolling sums of the daily amounts, from n days back to the day offset ``through``.

    Spark recomputes a sliding frame for every row but evaluates a running total incrementally. Each
    sum is therefore the difference of two running totals, or null if its window has no amounts.
    ``extra_cols`` are additional columns over ``_cumulative_window``, computed in the same pass.
    """
    cumulative = _cumulative_window(through)
    day_no = col("day_no")
    running_cols, rolling_sums = {}, {}
    for a_type in SUMMED_ACTION_TYPES:
        amount = col(f"amount_{a_type}")
        total_col = f"total_{a_type}"
        age_col = f"age_{a_type}"
        running_cols[total_col] = F.sum(amount).over(cumulative)
        running_cols[age_col] = day_no - F.max(when(amount.isNotNull(), day_no)).over(
            cumulative
        )
        for days in window_lengths:
            expired_col = f"expired_{a_type}_{days}"
            running_cols[expired_col] = F.sum(amount).over(
                _cumulative_window(-days - 1)
            )
            window_sum = col(total_col) - zeroifnull(expired_col)
            rolling_sums[f"action_{a_type}_{days}"] = when(
                col(age_col) <= days, window_sum
            )
    return (
        daily.withColumns(running_cols | extra_cols)
        .withColumns(rolling_sums)
        .drop(*running_cols)
    )


def _sum_column_names(window_lengths: tuple[int, ...]) -> list[str]:
    return [
        f"action_{a_type}_{days}"
        for a_type in SUMMED_ACTION_TYPES
        for days in window_lengths
    ]


def compute_daily_trailing_sums(actions: DataFrame) -> DataFrame:
    """Compute trailing action sums for each day a user was active, including that day."""
    daily = (
        _select_action_amounts(actions)
        .groupBy("user_id", unix_date("day").alias("day_no"))
        .agg(*_daily_amount_aggregates())
    )
    return _with_rolling_sums(daily, TRAILING_DAYS, through=0).select(
        "user_id",
        date_from_unix_date("day_no").alias("a_date"),
        *_sum_column_names(TRAILING_DAYS),
    )


def build_point_in_time_features(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each user's features as of the day before each of their order dates.

    Order dates and action dates are unioned into one timeline per user to avoid a range join.
    """
    order_days = orders.filter("user_id IS NOT NULL AND o_date IS NOT NULL").select(
        "user_id", col("o_date").alias("day"), "o_date"
    )
    daily = (
        _select_action_amounts(actions)
        .withColumn("a_date", col("day"))
        .unionByName(order_days, allowMissingColumns=True)
        .groupBy("user_id", unix_date("day").alias("day_no"))
        .agg(
            *_daily_amount_aggregates(),
            F.max("a_date").alias("a_date"),
            F.max("o_date").alias("o_date"),
        )
    )
    latest_date_cols = {
        "last_action_date": F.max("a_date").over(_cumulative_window(through=-1)),
        "previous_order_date": F.max("o_date").over(_cumulative_window(through=-1)),
    }
    return (
        _with_rolling_sums(daily, POINT_IN_TIME_DAYS, through=-1, **latest_date_cols)
        .filter("o_date IS NOT NULL")
        .select(
            "user_id",
            "o_date",
            *_sum_column_names(POINT_IN_TIME_DAYS),
            *latest_date_cols,
        )
    )


def compute_recency_and_gaps(
    profiles: DataFrame, orders: DataFrame, actions: DataFrame, window: DateWindow
) -> DataFrame:
    """Compute days since each listed user's last order and action, and gaps between order dates."""
    # The collected set of order dates per user is bounded by the window length.
    order_stats = (
        orders.filter(window.contains("o_date"))
        .groupBy("user_id")
        .agg(sort_array(collect_set("o_date")).alias("days"))
        .withColumn("n_gaps", size("days") - 1)
        .withColumn(
            "gaps",
            expr(
                "transform(slice(days, 2, n_gaps), (day, i) -> date_diff(day, days[i]))"
            ),
        )
        .withColumn("ranked", sort_array("gaps"))
        .selectExpr(
            "user_id",
            "bigint(n_gaps + 1) AS n_order_days",
            "days[n_gaps] AS last_order",
            "get(gaps, n_gaps - 1) AS last_gap",
            "try_divide(date_diff(days[n_gaps], days[0]), n_gaps) AS mean_gap",
            "(get(ranked, int((n_gaps - 1) / 2)) + get(ranked, int(n_gaps / 2))) / 2 AS median_gap",
        )
    )
    last_actions = (
        actions.filter(window.contains("a_date"))
        .groupBy("user_id")
        .agg(F.max("a_date").alias("last_action"))
    )
    cutoff = lit(window.last_day)
    return (
        listed_users(profiles)
        .join(order_stats, "user_id", "left")
        .join(last_actions, "user_id", "left")
        .select(
            "user_id",
            zeroifnull("n_order_days").alias("n_order_days"),
            date_diff(cutoff, "last_order").alias("days_since_order"),
            date_diff(cutoff, "last_action").alias("days_since_action"),
            "last_gap",
            "mean_gap",
            "median_gap",
        )
    )
