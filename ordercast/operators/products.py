"""Product-level features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from ordercast.functions.windows import DateWindow
from ordercast.operators.features import action_amount, rated_comments
from ordercast.sources.schemas import (
    COMMENT_FEATURES,
    RATED_LEVELS,
    SUMMED_ACTION_TYPES,
)


def _aggregate_sales(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Aggregate sales per product, pre-aggregating by buyer to avoid skew from best sellers."""
    return (
        orders.filter(window.contains("o_date"))
        .groupBy("sku_id", "user_id")
        .agg(
            F.sum("o_sku_num").alias("quantity"),
            (F.min("o_date") < F.max("o_date")).alias("came_back"),
        )
        .groupBy("sku_id")
        .agg(
            F.sum("quantity").alias("o_sku_sum"),
            count("user_id").alias("n_buyers"),
            count(when(col("came_back"), col("user_id"))).alias("n_repeat_buyers"),
        )
    )


def _aggregate_ratings(
    orders: DataFrame, comments: DataFrame, window: DateWindow
) -> DataFrame:
    """Count each product's ratings by level.

    Both sides are pre-aggregated, so the join yields at most one row per order and product.
    """
    rating_counts = [
        count_if(col("score_level") == k).alias(f"score_level_{k}")
        for k in RATED_LEVELS
    ]
    order_ratings = rated_comments(comments, window).groupBy("o_id").agg(*rating_counts)
    return (
        orders.select("o_id", "sku_id")
        .distinct()
        .join(order_ratings, "o_id")
        .groupBy("sku_id")
        .agg(*[F.sum(name).alias(name) for name in COMMENT_FEATURES])
    )


def build_product_features(
    catalog: DataFrame,
    actions: DataFrame,
    orders: DataFrame,
    comments: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Aggregate action amounts, sales, buyers and ratings per catalog product in the window.

    Missing aggregates are filled with 0.
    """
    action_totals = (
        actions.filter(
            window.contains("a_date") & col("a_type").isin(*SUMMED_ACTION_TYPES)
        )
        .groupBy("sku_id")
        .agg(
            *[F.sum(action_amount(t)).alias(f"action_{t}") for t in SUMMED_ACTION_TYPES]
        )
    )
    products = catalog.select("sku_id", "cate", "price")
    features = (
        products.join(action_totals, "sku_id", "left")
        .join(_aggregate_sales(orders, window), "sku_id", "left")
        .join(_aggregate_ratings(orders, comments, window), "sku_id", "left")
    )
    return features.fillna(
        0, [name for name in features.columns if name not in products.columns]
    )
