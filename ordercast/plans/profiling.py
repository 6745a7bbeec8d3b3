"""Jobs that profile labels and features before training a model or relying on its predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordercast import periods
from ordercast.functions.windows import DateWindow, DeliveredWindow
from ordercast.operators import profiling
from ordercast.operators.changes import NEW, OLD
from ordercast.operators.features import feature_table
from ordercast.operators.training_sets import build_training_set
from ordercast.sources.tables import read_shop_tables, read_table


def purchase_rate_by_segment(
    spark: SparkSession, data_dir: str, window: DateWindow = periods.TRAINING_LABELS
) -> DataFrame:
    """Compute the purchase rate and mean first purchase day, overall and by age, sex and level.

    Returns one row per ``dimension`` and ``segment``, including null segments, plus an ``all``
    row. Each user with a profile is counted once per dimension.
    """
    profiles_df = read_table(spark, data_dir, "user_profiles")
    return profiling.compute_segment_purchase_rates(
        profiles_df, read_table(spark, data_dir, "user_orders"), window
    )


def feature_label_statistics(
    spark: SparkSession, data_dir: str, cutoff: date = periods.TRAINING_CUTOFF
) -> DataFrame:
    """Compute each feature's null count, summary statistics and correlation with the label.

    Returns one row per feature. Min, max, mean and population standard deviation ignore nulls. The
    correlation treats nulls as 0, as the linear models do, and is null if the feature or the label
    is constant.
    """
    return profiling.compute_feature_statistics(
        build_training_set(read_shop_tables(spark, data_dir), cutoff)
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, window: DateWindow = periods.TRAINING_FEATURES
) -> DataFrame:
    """Estimate percentiles of every count feature to detect outliers and choose bin edges.

    Returns one row per feature and percentile, over the ``n_values`` users with a non-null value.
    Each estimate is an observed value with a relative rank error of at most 0.0001.
    """
    return profiling.estimate_feature_percentiles(
        feature_table(read_shop_tables(spark, data_dir), window)
    )


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    training_window: DateWindow = periods.TRAINING_FEATURES,
    scoring_window: DateWindow = periods.SCORING_FEATURES,
) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring windows.

    Returns one row per feature. ``stability_index`` is the population stability index (PSI), which
    is 0 for identical distributions and increases with drift. Values are binned by powers of two,
    with a separate bin for nulls.
    """
    comparison_df = feature_table(
        read_shop_tables(spark, data_dir), {OLD: training_window, NEW: scoring_window}
    )
    return profiling.compute_feature_drift(comparison_df)


def late_delivery_feature_gaps(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = periods.TRAINING_CUTOFF,
    wait_days: int = 1,
) -> DataFrame:
    """Count the users whose features changed because of late-arriving data.

    Models are trained on complete months but score only the data loaded by ``wait_days`` after
    the cutoff. This measures the resulting training-serving skew and the benefit of waiting longer.
    """
    window = periods.history_window(cutoff)
    deadline = cutoff + timedelta(days=wait_days + 1)
    on_time_window = DeliveredWindow(
        window.start, window.end, delivered_before=deadline
    )
    comparison_df = feature_table(
        read_shop_tables(spark, data_dir), {OLD: on_time_window, NEW: window}
    )
    return profiling.summarize_feature_changes(comparison_df)
