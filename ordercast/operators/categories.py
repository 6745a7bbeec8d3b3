"""Features and labels per user and product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, lit, nanvl, when

from ordercast.functions.windows import DateWindow
from ordercast.operators.features import action_amount
from ordercast.operators.labels import has_bought
from ordercast.operators.skew import join_lookup
from ordercast.sources.schemas import SUMMED_ACTION_TYPES


def category_features(
    actions: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    feature_window: DateWindow,
    label_window: DateWindow,
) -> DataFrame:
    """Compute action sums, quantity, mean price and label for each category a user was active in.

    Unknown and uncategorized products are grouped under the null category.
    """
    in_feature_window = feature_window.contains("o_date")
    in_label_window = label_window.contains("o_date")
    action_facts = actions.filter(feature_window.contains("a_date")).select(
        "user_id", "sku_id", "a_date", "a_type", "a_num"
    )
    order_facts = orders.filter(in_feature_window | in_label_window).select(
        "user_id", "sku_id", "o_date", "o_sku_num"
    )
    facts = action_facts.unionByName(order_facts, allowMissingColumns=True).filter(
        "user_id IS NOT NULL"
    )
    products = catalog.select(
        "sku_id", "cate", nanvl("price", lit(None)).alias("price")
    )
    return (
        join_lookup(facts, products, "sku_id", "left")
        .groupBy("user_id", "cate")
        .agg(
            bool_or(col("a_date").isNotNull() | in_feature_window).alias("active"),
            *[
                F.sum(action_amount(t)).alias(f"action_{t}")
                for t in SUMMED_ACTION_TYPES
            ],
            F.sum(when(in_feature_window, col("o_sku_num"))).alias("o_sku_sum"),
            avg(when(in_feature_window, col("price"))).alias("mean_price"),
            F.min(when(in_label_window, col("o_date"))).alias("earliest_date"),
        )
        .filter("active")
        .drop("active")
        .select("*", has_bought())
    )
