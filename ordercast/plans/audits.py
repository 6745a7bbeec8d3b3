"""Data quality jobs that audit the input tables before feature generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercast import periods
from ordercast.functions.windows import DateWindow
from ordercast.operators import audits, sketches
from ordercast.sources.tables import read_shop_tables, read_table

AUDITED_TABLES = ("user_profiles", "user_orders", "user_actions", "user_comments")
POSSIBLE_CUTOFFS = DateWindow(periods.TRAINING_FEATURES.start, periods.SCORING_CUTOFF)


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and the null, distinct and out-of-range values of each input column.

    Returns one row per table and column. ``n_repeats`` is the table's row count minus its distinct
    row count, ignoring load timestamps. ``n_invalid`` uses ``operators.audits.EXPECTED_RANGES``; a
    date is invalid if it is before the business started or after the row's load date.
    """
    tables = {name: read_table(spark, data_dir, name) for name in AUDITED_TABLES}
    return audits.profile_columns(tables)


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned facts that joins would drop because their user, product or order is unknown.

    Returns one row per foreign key, such as ``order_sku``, with counts of referencing rows, null
    keys, orphaned rows and distinct orphaned keys.
    """
    catalog = read_table(spark, data_dir, "sku_catalog")
    return audits.orphan_counts(read_shop_tables(spark, data_dir), catalog)


def approx_active_users_by_window(
    spark: SparkSession, data_dir: str, cutoffs: DateWindow = POSSIBLE_CUTOFFS
) -> DataFrame:
    """Estimate the active users in each trailing window for every candidate cutoff date.

    Returns one row per cutoff date and window length. ``n_users`` counts users who browsed or
    followed, with a standard error below 1%. A window with few users produces a sparse feature.
    """
    return sketches.estimate_active_users(
        read_table(spark, data_dir, "user_actions"), cutoffs
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = sketches.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find bots and other accounts with enough action rows to distort the models.

    Returns one row per user with at least ``share`` of the rows that have a non-null ``user_id``,
    along with the user's exact row count and share.
    """
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "user_actions"), share
    )
