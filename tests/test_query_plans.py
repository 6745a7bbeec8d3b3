"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from ordercast import periods
from ordercast.operators.features import feature_table
from ordercast.operators.ranking import add_row_numbers_by_order
from ordercast.operators.snapshots import build_feature_snapshots
from ordercast.operators.training_sets import build_leak_free_training_set
from ordercast.plans import audits, features, profiling
from ordercast.session import settings
from ordercast.sources.tables import read_shop_tables
from tests.helpers import get_physical_plan


@pytest.fixture(autouse=True)
def plans_as_for_large_data(spark):
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, large_data_conf):
        yield


def find_table_scans(df, table_name):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if f"{table_name}.parquet" in line
    ]


def count_shuffles(df):
    return len(re.findall(r"Exchange (hash|range|Single)", get_physical_plan(df)))


def test_feature_table_scans_each_table_once_and_joins_add_no_shuffle(spark, small_dir):
    features_df = feature_table(
        read_shop_tables(spark, small_dir), periods.TRAINING_FEATURES
    )
    assert get_physical_plan(features_df).count("FileScan") == 4
    assert count_shuffles(features_df) <= 5


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    [scan] = find_table_scans(
        features.all_actor_window_sums(spark, small_dir), "user_actions"
    )
    assert "GreaterThanOrEqual(a_date,2016-07-01), LessThan(a_date,2017-04-02)" in scan
    assert "sku_id" not in scan and "loaded_at" not in scan


def test_multiple_windows_share_one_actions_scan(spark, small_dir):
    shop_tables = read_shop_tables(spark, small_dir)
    assert (
        len(
            find_table_scans(
                build_feature_snapshots(shop_tables, periods.SNAPSHOT_CUTOFFS),
                "user_actions",
            )
        )
        == 1
    )
    assert (
        len(
            find_table_scans(
                build_leak_free_training_set(shop_tables, periods.TRAINING_CUTOFF),
                "user_actions",
            )
        )
        == 1
    )


def test_audits_scan_each_table_once(spark, small_dir):
    assert (
        get_physical_plan(audits.source_quality_report(spark, small_dir)).count(
            "FileScan"
        )
        == 4
    )
    assert (
        get_physical_plan(audits.orphan_reference_audit(spark, small_dir)).count(
            "FileScan"
        )
        == 5
    )


def test_point_in_time_features_need_no_join(spark, small_dir):
    assert "Join" not in get_physical_plan(
        features.order_day_point_in_time_features(spark, small_dir)
    )


def test_late_arriving_data_comparison_scans_each_table_once(spark, small_dir):
    assert (
        get_physical_plan(profiling.late_delivery_feature_gaps(spark, small_dir)).count(
            "FileScan"
        )
        == 4
    )


def test_row_numbering_adds_no_shuffle_after_sort(spark):
    df = spark.range(1000).selectExpr("id", "string(id % 3) AS model")
    assert count_shuffles(add_row_numbers_by_order(df, ["model"], ["id"])) == 0
