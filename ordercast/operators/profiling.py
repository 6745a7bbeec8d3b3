"""Label and feature profiling reports to review before training or relying on a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    date_diff,
    get,
    length,
    lit,
    ln,
    percentile_approx,
    posexplode,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from ordercast.functions.encoding import age_bucket
from ordercast.functions.windows import DateWindow
from ordercast.operators.changes import unpivot_value_pairs
from ordercast.operators.labels import first_order_dates
from ordercast.sources.literals import create_literal_df
from ordercast.sources.schemas import FEATURES

SEGMENT_DIMENSIONS = ("age_bucket", "sex", "user_lv_cd")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The rank error of a percentile is at most the number of values divided by this.
PERCENTILE_ACCURACY = 10_000
# Added to each bin count to keep the logarithm finite when a bin is empty in one dataset.
BIN_SMOOTHING = 0.5


def _add_missing_feature_rows(
    report: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a row of nulls for each feature that is missing from the report."""
    expected = create_literal_df(
        report.sparkSession, [[name] for name in feature_names], {"feature": "string"}
    )
    return expected.join(report, "feature", "left")


def compute_segment_purchase_rates(
    profiles: DataFrame, orders: DataFrame, window: DateWindow
) -> DataFrame:
    """Compute user and buyer counts, purchase rate and mean days to first order.

    Results are reported overall and by age bucket, sex and member level.
    """
    user_segments = (
        profiles.dropDuplicates(["user_id"])
        .join(first_order_dates(orders, window), "user_id", "left")
        .withColumns(
            {
                "age_bucket": age_bucket(col("age")),
                "all": lit(None).cast("int"),
                "first_day": date_diff("earliest_date", lit(window.start)),
            }
        )
        .unpivot(
            ["user_id", "first_day"],
            ["all", *SEGMENT_DIMENSIONS],
            "dimension",
            "segment",
        )
    )
    overall_placeholder = profiles.sparkSession.range(1).select(
        lit("all").alias("dimension")
    )
    return (
        user_segments.unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("dimension", "segment")
        .agg(
            count("user_id").alias("n_users"),
            count("first_day").alias("n_buyers"),
            try_divide(count("first_day"), count("user_id")).alias("purchase_rate"),
            avg("first_day").alias("mean_first_day"),
        )
    )


def compute_feature_statistics(labelled: DataFrame) -> DataFrame:
    """Compute each feature's null count, summary statistics and correlation with the label."""
    value, label = col("value"), col("bought")
    imputed = zeroifnull(value)
    both_vary = (F.min(imputed) < F.max(imputed)) & (F.min(label) < F.max(label))
    correlation = covar_pop(imputed, label) / (stddev_pop(imputed) * stddev_pop(label))
    report = (
        labelled.unpivot(["bought"], FEATURES, "feature", "value")
        .groupBy("feature")
        .agg(
            count(value).alias("n_present"),
            count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("std_value"),
            when(both_vary, correlation).alias("corr_bought"),
        )
    )
    return _add_missing_feature_rows(report).fillna(0, ["n_present", "n_missing"])


def estimate_feature_percentiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each count feature, ignoring nulls."""
    count_features = [name for name in FEATURES if name != "o_area"]
    quantiles = [pct / 100 for pct in percentiles]
    report = (
        features.unpivot([], count_features, "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return (
        _add_missing_feature_rows(report, count_features)
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .select(
            "feature",
            "pct",
            zeroifnull("n_values").alias("n_values"),
            get("estimates", "place").alias("estimate"),
        )
    )


def compute_feature_drift(paired_features: DataFrame) -> DataFrame:
    """Compute each feature's population stability index between ``old_*`` and ``new_*`` columns.

    Counts are binned by powers of two. Each area code gets its own bin, as do nulls.
    """
    value = col("value")
    bin_id = (
        when(col("feature") == "o_area", value)
        .when(value <= 0, 0)
        .otherwise(length(F.bin(value)))
    )
    bin_counts = (
        unpivot_value_pairs(paired_features)
        .selectExpr(
            "feature", "stack(2, true, old_value, false, new_value) AS (is_old, value)"
        )
        .groupBy("feature", bin_id.alias("bin"))
        .agg(count_if("is_old").alias("n_old"), count_if(~col("is_old")).alias("n_new"))
    )
    # Both datasets contain the same users, so the old and new bin proportions share a denominator.
    old_count = col("n_old") + BIN_SMOOTHING
    new_count = col("n_new") + BIN_SMOOTHING
    is_missing = col("bin").isNull()
    report = bin_counts.groupBy("feature").agg(
        count("*").cast("int").alias("n_bins"),
        F.sum(when(is_missing, col("n_old"))).alias("train_missing"),
        F.sum(when(is_missing, col("n_new"))).alias("scoring_missing"),
        (
            F.sum((new_count - old_count) * ln(new_count / old_count))
            / F.sum(old_count)
        ).alias("stability_index"),
    )
    return _add_missing_feature_rows(report).fillna(0)


def summarize_feature_changes(paired_features: DataFrame) -> DataFrame:
    """Summarize, per feature, the differences between users' ``old_*`` and ``new_*`` values.

    ``n_appeared`` counts changed users whose old value was null. ``mean_change`` averages over the
    changed users, treats nulls as 0, and is null for ``o_area``, which is categorical.
    """
    delta = zeroifnull("new_value") - zeroifnull("old_value")
    report = (
        unpivot_value_pairs(paired_features)
        .filter("NOT old_value <=> new_value")
        .groupBy("feature")
        .agg(
            count("*").alias("n_changed"),
            count_if(col("old_value").isNull()).alias("n_appeared"),
            avg(when(col("feature") != "o_area", delta)).alias("mean_change"),
        )
    )
    return _add_missing_feature_rows(report).fillna(0, ["n_changed", "n_appeared"])
