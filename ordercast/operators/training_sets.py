"""Build model training sets from features and labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordercast.errors import require_columns
from ordercast.functions.scoring import target_day
from ordercast.operators.features import feature_table
from ordercast.operators.labels import purchase_labels
from ordercast.periods import (
    history_window_before_cutoff,
    history_window,
    outcome_window,
)
from ordercast.sources.schemas import FEATURE_TABLE_SCHEMA, LABEL_TABLE_SCHEMA
from ordercast.sources.tables import ShopTables

# The classifier's eight input features, mapped to their shorter aliases in training sets.
CLASSIFIER_INPUTS = {
    "score_level_1": "score_level_1",
    "score_level_2": "score_level_2",
    "score_level_3": "score_level_3",
    "o_sku_sum": "o_sku_sum",
    "action_1_0": "action_1",
    "action_2_0": "action_2",
    "o_area": "o_area",
    "max_count": "max_count",
}
_INPUT_SELECT_EXPRS = [
    f"{feature} AS {name}" for feature, name in CLASSIFIER_INPUTS.items()
]


def join_features_and_labels(
    features: DataFrame, labels: DataFrame, label_start: date
) -> DataFrame:
    """Join a feature table to its labels and add ``target_day``.

    Rows without a user or a label are dropped.
    """
    require_columns(features.columns, FEATURE_TABLE_SCHEMA, "the feature table")
    require_columns(labels.columns, LABEL_TABLE_SCHEMA, "the label table")
    joined = features.join(
        labels.select(*LABEL_TABLE_SCHEMA).filter("bought IS NOT NULL"), "user_id"
    )
    return joined.withColumn(
        "target_day", target_day(col("earliest_date"), label_start)
    )


def build_training_set(shop: ShopTables, cutoff: date) -> DataFrame:
    """Build the same rows as ``join_features_and_labels`` directly from the source tables."""
    labels = purchase_labels(shop.profiles, shop.orders, outcome_window(cutoff))
    targets = labels.withColumn("target_day", target_day(col("earliest_date"), cutoff))
    return feature_table(shop, history_window(cutoff), targets)


def select_classifier_columns(training_set: DataFrame) -> DataFrame:
    """Select the user ID, classifier inputs and both targets from a training set."""
    return training_set.selectExpr(
        "user_id", *_INPUT_SELECT_EXPRS, "bought", "target_day"
    )


def build_leak_free_training_set(shop: ShopTables, cutoff: date) -> DataFrame:
    """Build classifier inputs that exclude the cutoff date, to prevent label leakage.

    ``leaked`` flags users for whom including that date would have changed any input.
    """
    windows = {
        "": history_window_before_cutoff(cutoff),
        "shared_": history_window(cutoff),
    }
    labels = purchase_labels(shop.profiles, shop.orders, outcome_window(cutoff))
    unchanged = " AND ".join(f"{name} <=> shared_{name}" for name in CLASSIFIER_INPUTS)
    return feature_table(shop, windows, labels).selectExpr(
        "user_id", *_INPUT_SELECT_EXPRS, "bought", f"NOT ({unchanged}) AS leaked"
    )
