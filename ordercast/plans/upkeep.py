"""Jobs that update stored tables incrementally. All are safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ordercast import periods
from ordercast.concurrency import run_concurrently
from ordercast.functions.windows import DateWindow
from ordercast.operators import rollup
from ordercast.operators.changes import changed_rows, changed_values
from ordercast.operators.features import feature_table
from ordercast.operators.labels import compute_label_updates, purchase_labels
from ordercast.operators.named_features import NAMED_FEATURES
from ordercast.sources import folders
from ordercast.sources.feature_store import FeatureStore
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.schemas import DAILY_ACTION_SCHEMA, FEATURE_TABLE_SCHEMA, to_ddl
from ordercast.sources.tables import read_shop_tables, read_table

EARLIER_REQUEST = (periods.REPORT_MONTH,)
LATER_REQUEST = (
    periods.REPORT_MONTH,
    DateWindow.parse("2017-02-01..<2017-04-01"),
    DateWindow.parse("2017-03-01..<2017-04-01"),
)
LABELS_PUBLISHED_ON = date(2017, 5, 3)


def request_features(
    store: FeatureStore,
    data_dir: str,
    windows: Sequence[DateWindow],
    names: Sequence[str] = tuple(NAMED_FEATURES),
) -> DataFrame:
    """Return each named feature per window and user; ``reused`` flags cache hits."""

    def compute_feature(name: str, window: DateWindow) -> DataFrame:
        feature = NAMED_FEATURES[name]
        return feature.per_user(
            read_table(store.spark, data_dir, feature.table), window
        )

    def fetch_feature(name: str, window: DateWindow) -> DataFrame:
        reused = store.has(name, window)
        return store.fetch(name, window, partial(compute_feature, name, window)).select(
            lit(name).alias("feature"),
            lit(window.start).alias("start_date"),
            lit(window.day_after).alias("end_date"),
            "user_id",
            "feature_value",
            lit(reused).alias("reused"),
        )

    feature_keys = dict.fromkeys((name, window) for name in names for window in windows)
    feature_dfs = run_concurrently(
        store.spark, [partial(fetch_feature, *key) for key in feature_keys]
    )
    return reduce(DataFrame.unionByName, feature_dfs)


def feature_store_reuse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_windows: Sequence[DateWindow] = EARLIER_REQUEST,
    windows: Sequence[DateWindow] = LATER_REQUEST,
) -> DataFrame:
    """Run two feature requests in sequence; the second computes only uncached features.

    Returns the second result: browse totals, order quantities and comment counts per window and
    user, with ``reused`` flagging values served from the store. ``end_date`` is exclusive.
    """
    store = FeatureStore(spark, output_dir)
    request_features(store, data_dir, earlier_windows)
    return request_features(store, data_dir, windows)


def daily_action_rollup_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: date = periods.TRAINING_CUTOFF,
) -> DataFrame:
    """Upsert new actions, one load at a time, into stored totals per user, day and type.

    Each table version is committed with a checkpoint of the rows it covers. Rows that arrive after
    their load timestamp has been processed are detected by row count, and the affected totals are
    recomputed. The result is therefore independent of how loads are split across runs.
    """
    actions = read_table(spark, data_dir, "user_actions")
    folder = f"{folders.resolve_output_folder(spark, output_dir)}/daily_actions"
    table = KeyedTable(spark, folder, to_ddl(DAILY_ACTION_SCHEMA), rollup.KEYS)

    def commit(
        totals: DataFrame, checkpoint: rollup.LoadCheckpoint
    ) -> rollup.LoadCheckpoint:
        table.upsert(totals, (table.latest_version() or 0) + 1, note=checkpoint)
        return checkpoint

    checkpoint = rollup.LoadCheckpoint(*table.note() or (None, {}))
    if (reconciled := rollup.reconcile_late_arrivals(actions, checkpoint)) is not None:
        checkpoint = commit(*reconciled)
    for load in rollup.get_pending_loads(
        actions, checkpoint.through, first_load_before
    ):
        checkpoint = commit(
            load.merged_into(table.history(), actions), checkpoint.with_load(load)
        )
    return table.read()


def feature_table_roll_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_cutoff: date = periods.TRAINING_CUTOFF,
    cutoff: date = periods.SCORING_CUTOFF,
) -> DataFrame:
    """Advance the stored feature table to a later cutoff and return a log of changed values.

    If the table does not exist, it is first built for ``first_cutoff``. Only changed rows are
    written. Rerunning with the same cutoff is idempotent and returns the same change log.
    """
    output_dir = folders.resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        spark, f"{output_dir}/user_features", to_ddl(FEATURE_TABLE_SCHEMA), ["user_id"]
    )
    first_version = int(f"{first_cutoff:%Y%m%d}")
    version = int(f"{cutoff:%Y%m%d}")
    current_version = table.latest_version()
    store = FeatureStore(spark, output_dir)
    window = periods.history_window(cutoff)

    def roll_forward() -> DataFrame:
        if version < (current_version or first_version):
            raise ValueError(f"the feature table is already past {cutoff}")
        shop = read_shop_tables(spark, data_dir)
        if current_version is None:
            table.upsert(
                feature_table(shop, periods.history_window(first_cutoff)), first_version
            )
        previous_df = table.read(before=version)
        table.upsert(changed_rows(previous_df, feature_table(shop, window)), version)
        return changed_values(previous_df, table.changes(version))

    return store.fetch("feature_changes", window, roll_forward)


def late_order_label_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = periods.TRAINING_LABELS,
    published_on: date = LABELS_PUBLISHED_ON,
) -> DataFrame:
    """Publish labels from orders loaded before ``published_on``, then apply late-arriving orders.

    A correction only adds a buyer or moves a date earlier, so merging an order is idempotent.
    """
    orders = read_table(spark, data_dir, "user_orders")
    is_on_time = col("loaded_at") < published_on
    published_df = purchase_labels(
        read_table(spark, data_dir, "user_profiles"), orders.filter(is_on_time), window
    ).selectExpr(
        "user_id", "earliest_date AS published_date", "earliest_date", "bought"
    )

    folder = f"{folders.resolve_output_folder(spark, output_dir)}/corrected_labels/{window.folder_name}"
    table = KeyedTable(spark, folder, published_df.schema, ["user_id"])
    table.upsert(published_df, version=0)
    corrections = compute_label_updates(
        table.read(), orders.filter(~is_on_time), window
    )
    table.upsert(corrections, table.latest_version() + 1)

    correction_type = (
        when(col("published_date").eqNullSafe(col("earliest_date")), "none")
        .when(col("published_date").isNull(), "new_buyer")
        .otherwise("earlier_date")
    )
    return table.read().withColumn("correction", correction_type)
