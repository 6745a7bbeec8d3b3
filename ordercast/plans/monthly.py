"""Jobs that build and merge a month's one-hot feature tables and generate the matching labels.

Tables are persisted in the output folder's feature store, keyed by date window, so reruns and
other jobs in this module build only the missing tables.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from ordercast.concurrency import run_concurrently
from ordercast.functions.encoding import indicator_name
from ordercast.functions.windows import DateWindow
from ordercast.operators import monthly
from ordercast.operators.products import build_product_features
from ordercast.operators.vocabulary import (
    MAX_ENCODED_COLUMNS,
    column_names,
    encode,
    build_vocabulary,
)
from ordercast.periods import REPORT_MONTH
from ordercast.sources.feature_store import FeatureStore
from ordercast.sources.folders import resolve_output_folder
from ordercast.sources.tables import read_shop_tables, read_table

ENCODED_TABLES = ("user_profiles", "user_actions", "user_comments")


def user_profile_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the profile table with one-hot encoded age bucket, sex and member level.

    Returns one row per profile row. Unknown ages go in a separate bucket, ``age_minus1``; an
    unknown sex or level is encoded as all zeros.
    """
    return FeatureStore(spark, output_dir).fetch(
        "profile_flags",
        None,
        lambda: monthly.profile_flags(read_table(spark, data_dir, "user_profiles")),
    )


def action_type_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = REPORT_MONTH,
) -> DataFrame:
    """Build and store a month's action table, with one total per user and action type.

    Browse and follow totals sum ``a_num``; types 3 and 4 count rows. Every user with an action
    gets a row, even without a profile. Totals default to 0.
    """
    return FeatureStore(spark, output_dir).fetch(
        "action_totals",
        window,
        lambda: monthly.action_totals(
            read_table(spark, data_dir, "user_actions"), window
        ),
    )


def comment_one_hot_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = REPORT_MONTH,
) -> DataFrame:
    """Build and store a month's comment table, with each comment's rating one-hot encoded.

    Rows are not aggregated. Duplicate comments and comments from unknown users are retained.
    """
    return FeatureStore(spark, output_dir).fetch(
        "comment_flags",
        window,
        lambda: monthly.comment_flags(
            read_table(spark, data_dir, "user_comments"), window
        ),
    )


def order_first_day_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = REPORT_MONTH,
) -> DataFrame:
    """Build and store a month's order table, aggregated by user and order date.

    Orders are deduplicated by user and quantity, keeping the earliest date, and ``o_sku_num`` is
    then summed per day. Days that only repeat earlier quantities produce no row.
    """
    return FeatureStore(spark, output_dir).fetch(
        "order_days",
        window,
        lambda: monthly.order_days(read_table(spark, data_dir, "user_orders"), window),
    )


def modal_area_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's most frequent delivery area across their full order history.

    Ties are broken by the smallest area code. ``max_count`` is that area's row count. Users with
    no recorded area get a null area and a count of 0.
    """
    return monthly.get_modal_areas(read_table(spark, data_dir, "user_orders"))


def merged_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = REPORT_MONTH,
) -> DataFrame:
    """Join a month's tables into one row per profile row, comment and order day, and store it.

    The joins fan out to the product of those three row counts for each user. Use
    ``merged_features_per_user`` to avoid the fan-out.
    """
    output_dir = resolve_output_folder(spark, output_dir)

    def build_merged_table() -> DataFrame:
        tasks = [
            lambda: user_profile_one_hot(spark, data_dir, output_dir),
            lambda: action_type_totals(spark, data_dir, output_dir, window),
            lambda: modal_area_all_history(spark, data_dir),
            lambda: comment_one_hot_rows(spark, data_dir, output_dir, window),
            lambda: order_first_day_rollup(spark, data_dir, output_dir, window),
        ]
        return monthly.merge_feature_rows(*run_concurrently(spark, tasks))

    return FeatureStore(spark, output_dir).fetch("merged", window, build_merged_table)


def merged_features_per_user(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORT_MONTH
) -> DataFrame:
    """Merge a month's profile flags, actions, comments and orders into one row per user.

    Comments are counted by level and only the earliest order date is kept, so join fan-out cannot
    inflate the totals. Missing numeric values are filled with 0.
    """
    return monthly.merge_features_per_user(read_shop_tables(spark, data_dir), window)


def purchase_label_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = REPORT_MONTH,
) -> DataFrame:
    """Join each profile row to the user's order dates and their day offsets within the month.

    Order dates come from ``order_first_day_rollup`` and are stored for reuse. Each produces a row
    with ``label`` 1; a user with none gets one row with a null date, offset and label.
    """
    order_days_df = order_first_day_rollup(spark, data_dir, output_dir, window)
    return monthly.build_label_rows(
        read_table(spark, data_dir, "user_profiles"), order_days_df, window
    )


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the one-hot vocabulary from the data, or reuse the stored one.

    Returns one row per category code of age bucket, sex, member level, action type and comment
    level, with its column name and index. A shared vocabulary gives training and scoring sets the
    same schema.
    """
    return FeatureStore(spark, output_dir).fetch(
        "vocabulary",
        None,
        lambda: build_vocabulary(
            *[read_table(spark, data_dir, name) for name in ENCODED_TABLES]
        ),
    )


def vocabulary_encoded_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "user_profiles",
    max_columns: int = MAX_ENCODED_COLUMNS,
) -> DataFrame:
    """One-hot encode a table with the stored vocabulary, building the vocabulary if needed.

    Later runs with the same output folder produce the same columns. A vocabulary that requires
    more than ``max_columns`` columns is rejected.
    """
    vocabulary_df = one_hot_vocabulary(spark, data_dir, output_dir)
    return encode(read_table(spark, data_dir, table), vocabulary_df, max_columns)


def merged_table_from_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = REPORT_MONTH,
    vocabulary_dir: str | None = None,
    max_columns: int = MAX_ENCODED_COLUMNS,
) -> DataFrame:
    """Build ``merged_feature_table`` with one-hot columns from the vocabulary, not a fixed list.

    The vocabulary is read from the output folder ``vocabulary_dir`` (default: ``output_dir``) and
    built if missing. Out-of-vocabulary codes contribute to no column. The stored table has one
    named column per code and is reused only for the same window and codes. The result packs these
    columns into the ``encoded`` array in this order: age, sex, level, action type, rating.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    vocabulary_df = one_hot_vocabulary(spark, data_dir, vocabulary_dir or output_dir)
    codes = column_names(vocabulary_df, max_columns)
    store = FeatureStore(spark, output_dir)
    rename_map = {
        indicator_name(prefix, code): name
        for prefix in codes
        for code, name in codes[prefix].items()
    }
    vocabulary_hash = hashlib.sha256(",".join(rename_map).encode()).hexdigest()[:16]

    def build_merged_table() -> DataFrame:
        tables = read_shop_tables(spark, data_dir)
        build_profiles = partial(monthly.profile_flags, tables.profiles, codes)
        build_actions = partial(monthly.action_totals, tables.actions, window, codes)
        build_comments = partial(monthly.comment_flags, tables.comments, window, codes)
        tasks = [
            lambda: store.fetch(
                f"profile_flags_{vocabulary_hash}", None, build_profiles
            ),
            lambda: store.fetch(
                f"action_totals_{vocabulary_hash}", window, build_actions
            ),
            lambda: monthly.get_modal_areas(tables.orders),
            lambda: store.fetch(
                f"comment_flags_{vocabulary_hash}", window, build_comments
            ),
            lambda: order_first_day_rollup(spark, data_dir, output_dir, window),
        ]
        return monthly.merge_feature_rows(
            *run_concurrently(spark, tasks)
        ).withColumnsRenamed(rename_map)

    encoded_col = array(*rename_map.values()).cast("array<bigint>").alias("encoded")
    return store.fetch(f"merged_{vocabulary_hash}", window, build_merged_table).select(
        "user_id", "o_area", "comment_create_tm", "o_date", "o_sku_num", encoded_col
    )


def product_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateWindow = REPORT_MONTH,
) -> DataFrame:
    """Build and store a month's product table: browsing, sales, repeat buyers and ratings.

    Returns one row per catalog product, with metrics defaulting to 0. A repeat buyer ordered the
    product on multiple days in the month. A comment's rating applies to every product in its
    order, regardless of the order date.
    """

    def build_product_table() -> DataFrame:
        table_names = ("sku_catalog", "user_actions", "user_orders", "user_comments")
        return build_product_features(
            *[read_table(spark, data_dir, name) for name in table_names], window
        )

    return FeatureStore(spark, output_dir).fetch(
        "products", window, build_product_table
    )
