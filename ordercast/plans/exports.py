"""Main batch jobs that export per-user features and labels and join them into training sets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordercast import periods
from ordercast.concurrency import run_concurrently
from ordercast.functions.windows import DateWindow, add_months
from ordercast.operators import snapshots, training_sets
from ordercast.operators.features import feature_table
from ordercast.operators.labels import purchase_labels
from ordercast.plans.ingest import ingest_shop_tables
from ordercast.sources import handover
from ordercast.sources.folders import materialize, resolve_output_folder
from ordercast.sources.header_csv import read_csv_in_order, write_csv
from ordercast.sources.schemas import FEATURE_TABLE_SCHEMA, FEATURES, LABEL_TABLE_SCHEMA
from ordercast.sources.snapshot_table import SnapshotTable
from ordercast.sources.tables import ShopTables, read_shop_tables


def export_features_and_labels(
    shop: ShopTables,
    output_dir: str,
    feature_window: DateWindow,
    label_window: DateWindow | None,
    single_file: bool = False,
) -> DataFrame:
    """Export a shop's features and, if a label window is given, its labels.

    Both outputs are selected from one materialized DataFrame, so they contain the same users.
    Returns that DataFrame, or just the features if there is no label window.
    """
    spark = shop.profiles.sparkSession
    feature_folder = handover.feature_folder(output_dir, feature_window)
    if label_window is None:
        write_csv(feature_table(shop, feature_window), feature_folder, single_file)
        return read_csv_in_order(spark, feature_folder, FEATURE_TABLE_SCHEMA)

    label_folder = handover.label_folder(output_dir, label_window)
    labels = purchase_labels(
        shop.profiles, shop.orders, label_window, keep_unlisted=True
    )
    users = materialize(feature_table(shop, feature_window, labels))
    run_concurrently(
        spark,
        [
            partial(
                write_csv,
                users.select(*FEATURE_TABLE_SCHEMA),
                feature_folder,
                single_file,
            ),
            partial(
                write_csv, users.select(*LABEL_TABLE_SCHEMA), label_folder, single_file
            ),
        ],
    )
    return users


def export_for_forecast(shop: ShopTables, output_dir: str, cutoff: date) -> list[str]:
    """Export a forecast's training features, labels and scoring features, and return their paths.

    The two feature windows are offset by one month, so one scan of the fact tables covers both.
    """
    train_cutoff = add_months(cutoff, -1)
    train_window = periods.history_window(train_cutoff)
    label_window = periods.outcome_window(train_cutoff)
    scoring_window = periods.history_window(cutoff)
    labels = purchase_labels(
        shop.profiles, shop.orders, label_window, keep_unlisted=True
    )
    users = materialize(
        feature_table(shop, {"": train_window, "scoring_": scoring_window}, labels)
    )
    scoring_exprs = [f"scoring_{name} AS {name}" for name in FEATURES]
    known_users = users.filter("user_id IS NOT NULL")
    outputs = {
        handover.feature_folder(output_dir, train_window): users.select(
            *FEATURE_TABLE_SCHEMA
        ),
        handover.label_folder(output_dir, label_window): users.select(
            *LABEL_TABLE_SCHEMA
        ),
        handover.feature_folder(output_dir, scoring_window): known_users.selectExpr(
            "user_id", *scoring_exprs
        ),
    }
    write_tasks = [partial(write_csv, df, folder) for folder, df in outputs.items()]
    run_concurrently(users.sparkSession, write_tasks)
    return list(outputs)


def feature_label_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_window: DateWindow = periods.TRAINING_FEATURES,
    label_window: DateWindow | None = periods.TRAINING_LABELS,
    single_file: bool = False,
) -> DataFrame:
    """Build each user's 22 features and purchase label, and write both as CSV with headers.

    Output goes to ``feat_<start>_<end>`` and ``label_<start>_<end>``; a rerun overwrites only the
    folders for the same windows. Buyers without a profile are grouped into one null-user row.
    """
    shop = read_shop_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    return export_features_and_labels(
        shop, output_dir, feature_window, label_window, single_file
    )


def scoring_feature_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_window: DateWindow = periods.SCORING_FEATURES,
    single_file: bool = False,
) -> DataFrame:
    """Export the unlabelled features that the trained models use to forecast the next month.

    Writes one row per user with a profile, in the same layout as ``feature_label_export``.
    """
    return feature_label_export(
        spark, data_dir, output_dir, feature_window, None, single_file
    )


def csv_exports_to_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_window: DateWindow = periods.TRAINING_FEATURES,
    label_window: DateWindow = periods.TRAINING_LABELS,
    single_file: bool = False,
) -> DataFrame:
    """Export features and labels directly from raw CSV files that may contain malformed records.

    Malformed records are kept, with unparseable fields set to null. Their count per file is
    written to ``malformed_lines``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    shop, malformed_counts = ingest_shop_tables(spark, data_dir)
    write_csv(malformed_counts, f"{output_dir}/malformed_lines")
    return export_features_and_labels(
        shop, output_dir, feature_window, label_window, single_file
    )


def training_set_from_folders(
    spark: SparkSession,
    feature_dir: str,
    label_dir: str,
    label_start: date = periods.TRAINING_CUTOFF,
) -> DataFrame:
    """Join exported features and labels, selecting the classifier's eight inputs and both targets.

    Drops rows with a null user or label. Raises an error if either input is missing a column.
    """
    features = handover.read_features(spark, feature_dir)
    labels = handover.read_labels(spark, label_dir)
    return training_sets.select_classifier_columns(
        training_sets.join_features_and_labels(features, labels, label_start)
    )


def classifier_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_window: DateWindow = periods.TRAINING_FEATURES,
    label_window: DateWindow = periods.TRAINING_LABELS,
) -> DataFrame:
    """Export features and labels, then join them into the classifier's training set.

    Returns one row per user with a profile. ``action_1`` and ``action_2`` cover the full feature
    window. ``target_day`` is the day offset of the first order in the label window, or 30 if none.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    feature_label_export(spark, data_dir, output_dir, feature_window, label_window)
    feature_dir = handover.feature_folder(output_dir, feature_window)
    label_dir = handover.label_folder(output_dir, label_window)
    return training_set_from_folders(spark, feature_dir, label_dir, label_window.start)


def leak_free_training_set(
    spark: SparkSession, data_dir: str, cutoff: date = periods.TRAINING_CUTOFF
) -> DataFrame:
    """Build a training set whose features exclude the cutoff date, and flag the affected users.

    In the standard set, orders on that date feed both features and labels, and this target leakage
    inflates model metrics. Here they feed only the label. Returns one row per user with a profile.
    """
    return training_sets.build_leak_free_training_set(
        read_shop_tables(spark, data_dir), cutoff
    )


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    feature_cutoffs: Sequence[date],
    label_cutoffs: Sequence[date],
) -> tuple[SnapshotTable, SnapshotTable]:
    """Backfill snapshots missing from ``output_dir`` and return the feature and label tables.

    The source data is not read if all snapshots already exist.
    """
    features = SnapshotTable.of_features(spark, output_dir)
    labels = SnapshotTable.of_labels(spark, output_dir)

    def build_features(missing_cutoffs: list[date]) -> DataFrame:
        return snapshots.build_feature_snapshots(
            read_shop_tables(spark, data_dir), missing_cutoffs
        )

    def build_labels(missing_cutoffs: list[date]) -> DataFrame:
        return snapshots.build_label_snapshots(
            read_shop_tables(spark, data_dir), missing_cutoffs
        )

    run_concurrently(
        spark,
        [
            partial(features.fill, feature_cutoffs, build_features),
            partial(labels.fill, label_cutoffs, build_labels),
        ],
    )
    return features, labels


def rolling_training_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = periods.SNAPSHOT_CUTOFFS,
) -> DataFrame:
    """Backfill features and labels for multiple cutoffs, skipping existing snapshots.

    Each cutoff has one partition in ``snapshots/features`` and one in ``snapshots/labels``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    features, labels = backfill_snapshots(spark, data_dir, output_dir, cutoffs, cutoffs)
    return labels.read(cutoffs).join(features.read(cutoffs), snapshots.KEYS)
