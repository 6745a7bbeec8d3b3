"""Streaming jobs that update features and labels incrementally.

Late data is always accepted, so there are no watermarks. State is bounded by the date window
instead: facts outside it are filtered out first, and each window has its own directory and
checkpoint. Listed users (those in ``user_profiles``) are read once, when a table is initialized.
Each micro-batch reads and writes only the buckets of the users it updates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from ordercast import periods
from ordercast.functions.windows import DateWindow
from ordercast.operators import features
from ordercast.operators.labels import first_order_dates, has_bought
from ordercast.sources import schemas
from ordercast.sources.literals import create_literal_df
from ordercast.sources.tables import read_table
from ordercast.streaming.runner import (
    FILES_PER_BATCH,
    foreach_change_batch,
    read_stream,
    run_stream,
    initialize_table,
    stream_folder,
    get_user_keyed_table,
)


def _read_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.listed_users(read_table(spark, data_dir, "user_profiles"))


def stream_action_window_sums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = periods.SCORING_FEATURES,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update each listed user's trailing action sums as actions arrive.

    The table starts with null sums for all listed users, and each batch upserts those with new
    actions. Once all input is processed, it matches the action columns of
    ``scoring_feature_export``.
    """
    stream_dir = stream_folder(spark, output_dir, "action_sums", window)
    actions = read_stream(spark, data_dir, "user_actions", files_per_batch)
    filtered_actions = actions.filter(col("a_type").isin(*schemas.SUMMED_ACTION_TYPES))
    action_sums = features.trailing_action_sums(filtered_actions, window)

    table = get_user_keyed_table(spark, f"{stream_dir}/table", action_sums.schema)
    null_sum_exprs = [f"bigint(NULL) AS {name}" for name in schemas.ACTION_FEATURES]
    initialize_table(
        table,
        lambda: _read_listed_users(spark, data_dir).selectExpr(
            "user_id", *null_sum_exprs
        ),
    )

    def upsert_listed_users(updates: DataFrame, version: int) -> None:
        listed_users = table.history(near=updates)
        table.upsert(updates.join(listed_users, "user_id", "left_semi"), version)

    run_stream(
        foreach_change_batch(action_sums, stream_dir, upsert_listed_users), every
    )
    return table.read()


def stream_first_purchase_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = periods.TRAINING_LABELS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update labels as orders arrive, grouping unlisted buyers under a null ``user_id``.

    Every listed user starts as a non-buyer. ``earliest_date`` is the minimum order date seen so
    far, so a late-arriving order can still move it earlier.
    """
    stream_dir = stream_folder(spark, output_dir, "labels", window)
    orders = read_stream(spark, data_dir, "user_orders", files_per_batch)

    table = get_user_keyed_table(
        spark, f"{stream_dir}/table", schemas.to_ddl(schemas.LABEL_TABLE_SCHEMA)
    )
    default_label_exprs = ["date(NULL) AS earliest_date", "0 AS bought"]
    initialize_table(
        table,
        lambda: _read_listed_users(spark, data_dir).selectExpr(
            "user_id", *default_label_exprs
        ),
    )

    def upsert_labels(updates: DataFrame, version: int) -> None:
        listed_users = table.history(near=updates).select("user_id")
        dates = updates.withColumnRenamed("user_id", "buyer_id")
        dates = dates.join(
            listed_users, col("buyer_id") == col("user_id"), "left"
        ).drop("buyer_id")
        null_user_label = table.read(
            among=create_literal_df(spark, [[None]], {"user_id": "bigint"})
        )
        labels = (
            dates.unionByName(null_user_label.drop("bought"))
            .groupBy("user_id")
            .agg(F.min("earliest_date").alias("earliest_date"))
        )
        table.upsert(labels.select("*", has_bought()), version)

    run_stream(
        foreach_change_batch(
            first_order_dates(orders, window), stream_dir, upsert_labels
        ),
        every,
    )
    return table.read()


def create_order_features_writer(
    orders: DataFrame,
    window: DateWindow,
    stream_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Create a stream writer that passes each batch's updated order features to ``process_batch``.

    The streaming query supports one aggregation, but finding a user's most frequent area takes
    two. The query maintains totals per user and area; the second aggregation runs per batch, over
    the stored totals of the updated users.
    """
    area_totals = features.area_totals(orders, window)
    table = get_user_keyed_table(
        orders.sparkSession, f"{stream_dir}/areas", area_totals.schema, ["o_area"]
    )

    def recompute_order_features(updates: DataFrame, version: int) -> None:
        table.upsert(updates, version)
        updated_users = table.changes(version).select("user_id")
        process_batch(
            features.aggregate_order_features(table.read(among=updated_users)), version
        )

    return foreach_change_batch(area_totals, stream_dir, recompute_order_features)


def stream_order_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = periods.SCORING_FEATURES,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update each buyer's ordered quantity and most frequent area as orders arrive.

    The result has one row per user, listed or not, and uses the same logic as
    ``window_order_features``.
    """
    stream_dir = stream_folder(spark, output_dir, "order_features", window)
    schema = {
        name: schemas.FEATURE_TABLE_SCHEMA[name]
        for name in ["user_id", *schemas.ORDER_FEATURES]
    }
    table = get_user_keyed_table(spark, f"{stream_dir}/table", schemas.to_ddl(schema))
    orders = read_stream(spark, data_dir, "user_orders", files_per_batch)
    run_stream(
        create_order_features_writer(orders, window, stream_dir, table.upsert), every
    )
    return table.read()


def stream_comment_level_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = periods.SCORING_FEATURES,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Count each user's positive, neutral and negative comments after deduplication.

    Rows that differ only in ``loaded_at`` are duplicates. The window's comments are persisted in a
    table, so deduplication also works across restarts.
    """
    stream_dir = stream_folder(spark, output_dir, "comment_counts", window)
    raw_comments = read_stream(spark, data_dir, "user_comments", files_per_batch)
    comments = features.rated_comments(raw_comments, window).select(
        *schemas.COMMENT_SCHEMA
    )
    seen_comments = get_user_keyed_table(
        spark, f"{stream_dir}/seen", comments.schema, comments.columns[1:]
    )
    schema = dict.fromkeys(["user_id", *schemas.COMMENT_FEATURES], "bigint")
    table = get_user_keyed_table(spark, f"{stream_dir}/table", schemas.to_ddl(schema))

    def count_new_comments(batch_df: DataFrame, version: int) -> None:
        new_comments = seen_comments.insert_missing(batch_df, version)
        table.add(features.comment_counts(new_comments, window), version)

    run_stream(foreach_change_batch(comments, stream_dir, count_new_comments), every)
    return table.read()
