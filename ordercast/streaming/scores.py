"""Streaming jobs that update submission scores and purchase probabilities as orders arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordercast import periods
from ordercast.concurrency import run_concurrently
from ordercast.functions.windows import DateWindow, add_months
from ordercast.models import classifiers
from ordercast.models.saved import CLASSIFIER, ModelStore
from ordercast.operators import list_scores, live_scores
from ordercast.operators.features import feature_table
from ordercast.operators.labels import buyers
from ordercast.operators.training_sets import build_training_set
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.schemas import FEATURE_TABLE_SCHEMA, ORDER_FEATURES, to_ddl
from ordercast.sources.tables import read_shop_tables, read_table
from ordercast.streaming.features import create_order_features_writer
from ordercast.streaming.runner import (
    FILES_PER_BATCH,
    foreach_change_batch,
    read_stream,
    run_stream,
    initialize_table,
    stream_folder,
    get_user_keyed_table,
)


def stream_live_submission_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: DateWindow = periods.REPORT_MONTH,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update each submission's leaderboard score as the month's actual orders arrive.

    Submission entries are ranked once, on the first run, and bucketed by user. Each batch looks up
    the entries for its buyers and applies the resulting deltas to each submission's stored totals.
    """
    stream_dir = stream_folder(spark, output_dir, "list_scores", month)

    def build_deduplicated_entries() -> DataFrame:
        submissions = read_table(spark, data_dir, "submissions")
        return list_scores.first_entries(list_scores.number_entries(submissions))

    entries_table = get_user_keyed_table(
        spark, f"{stream_dir}/entries", live_scores.ENTRIES_SCHEMA, ["submission_id"]
    )
    initialize_table(entries_table, build_deduplicated_entries)
    table = KeyedTable(
        spark, f"{stream_dir}/table", live_scores.STANDINGS_SCHEMA, ["submission_id"]
    )
    initialize_table(
        table, lambda: live_scores.initialize_standings(entries_table.read())
    )
    buyers_stream = buyers(
        read_stream(spark, data_dir, "user_orders", files_per_batch), month
    )
    buyers_table = get_user_keyed_table(
        spark, f"{stream_dir}/buyers", buyers_stream.schema
    )

    def update_scores(updates: DataFrame, version: int) -> None:
        previous_rows = buyers_table.read(
            before=version, among=updates.select("user_id")
        )
        standings = table.read(before=version)
        entries = entries_table.history(near=updates)
        table.upsert(
            live_scores.update_standings(standings, entries, updates, previous_rows),
            version,
        )
        buyers_table.upsert(updates, version)

    run_stream(foreach_change_batch(buyers_stream, stream_dir, update_scores), every)
    return table.read().select(
        "submission_id", "n_hits", "user_score", "date_score", "score"
    )


def stream_purchase_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = periods.SCORING_CUTOFF,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Rescore users with a saved classifier as their orders arrive.

    Before the stream first starts, the logistic classifier is fitted on the month before the
    cutoff and saved, and the features that are not derived from orders are stored.
    """
    window = periods.history_window(cutoff)
    stream_dir = stream_folder(spark, output_dir, "purchase_chances", window)
    model_store = ModelStore(spark, stream_dir)
    static_feature_cols = [
        name for name in classifiers.INPUTS if name not in ORDER_FEATURES
    ]

    def build_schema_ddl(feature_cols: list[str]) -> str:
        return to_ddl(
            {name: FEATURE_TABLE_SCHEMA[name] for name in ["user_id", *feature_cols]}
        )

    static_features = get_user_keyed_table(
        spark, f"{stream_dir}/inputs", build_schema_ddl(static_feature_cols)
    )
    table = get_user_keyed_table(
        spark, f"{stream_dir}/table", f"{build_schema_ddl(ORDER_FEATURES)}, prob double"
    )

    def load_or_fit_classifier() -> classifiers.Classifier:
        if not model_store.has(CLASSIFIER):
            training_set = build_training_set(
                read_shop_tables(spark, data_dir), add_months(cutoff, -1)
            )
            model_store.save(CLASSIFIER, classifiers.fit_logistic(training_set))
        return model_store.load(CLASSIFIER)

    def initialize_static_features() -> None:
        initialize_table(
            static_features,
            lambda: feature_table(read_shop_tables(spark, data_dir), window),
        )

    classifier, _ = run_concurrently(
        spark, [load_or_fit_classifier, initialize_static_features]
    )
    null_order_exprs = [
        f"{FEATURE_TABLE_SCHEMA[name]}(NULL) AS {name}" for name in ORDER_FEATURES
    ]
    initialize_table(
        table,
        lambda: classifier.with_prob(
            static_features.read().selectExpr("*", *null_order_exprs)
        ),
    )

    def rescore_users(updates: DataFrame, version: int) -> None:
        model_inputs = static_features.history(near=updates).join(updates, "user_id")
        table.upsert(classifier.with_prob(model_inputs), version)

    orders = read_stream(spark, data_dir, "user_orders", files_per_batch)
    run_stream(
        create_order_features_writer(orders, window, stream_dir, rescore_users), every
    )
    return table.read()
