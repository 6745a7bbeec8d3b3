"""Test that skew-safe joins and rankings match their built-in equivalents and balance partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number, spark_partition_id

from ordercast.operators.ranking import (
    add_row_numbers_by_position,
    add_row_numbers_by_order,
    running_total,
)
from ordercast.operators.skew import join_lookup, repeat_rows, join_with_salt
from ordercast.session import settings
from tests.helpers import assert_tables_equal, get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def plans_as_for_large_data(spark):
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture
def facts(spark):
    skewed_key_expr = "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 7 END AS key"
    return spark.range(3000).selectExpr(skewed_key_expr, "id")


@pytest.fixture
def table(spark):
    return spark.range(0, 5000, 7).selectExpr("id AS key", "id * 2 AS value")


def get_max_partition_share(df):
    partition_ids = df.select("*", spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("slice_rows", [1, 50])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "right"])
def test_salted_join_matches_unsalted_join(facts, table, how, slice_rows):
    assert_tables_equal(
        join_with_salt(facts, table, "key", how, slice_rows),
        facts.join(table, "key", how),
    )


def test_salting_spreads_hot_key_across_partitions(facts, table):
    assert get_max_partition_share(facts.join(table, "key", "left")) > 0.8
    assert (
        get_max_partition_share(
            join_with_salt(facts, table, "key", "left", slice_rows=20)
        )
        < 0.25
    )


def test_lookup_table_is_broadcast_only_up_to_row_limit(facts, table):
    row_count = table.count()
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(facts, table, "key", "left", row_count)
    )
    over_limit_df = join_lookup(facts, table, "key", "left", row_count - 1)
    assert "SortMergeJoin" in get_physical_plan(over_limit_df)
    assert_tables_equal(over_limit_df, facts.join(table, "key", "left"))


def test_repeat_rows_produces_exact_counts_spread_across_partitions(spark):
    counts = [(1, 1), (2, 9), (3, 10), (4, 11), (None, 5000)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "key int, n bigint"), "n", slice_rows=10
    )
    assert collect_sorted_rows(repeated_df.groupBy("key").count()) == counts
    assert get_max_partition_share(repeated_df) < 0.25


def test_repeat_rows_preserves_partitioning_for_small_counts(spark):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id DIV 25 AS task", "id % 3 + 1 AS n"
    )
    repeated_df = repeat_rows(df, "n")
    assert (
        repeated_df.count() == 199
        and repeated_df.where("task != spark_partition_id()").isEmpty()
    )


def test_salting_spreads_hot_string_key_across_partitions(spark, facts):
    string_key_df = facts.selectExpr("string(key) AS key", "id")
    lookup_df = spark.range(20).selectExpr("string(id) AS key", "-id AS value")
    joined_df = join_with_salt(string_key_df, lookup_df, "key", "left", slice_rows=50)
    assert_tables_equal(joined_df, string_key_df.join(lookup_df, "key", "left"))
    assert get_max_partition_share(joined_df) < 0.3


@pytest.fixture
def ranked(spark):
    rng = random.Random(3)
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 5000), 2000)]
    rows = [
        (rng.choice("aaaaaabc"), pos, rng.choice([0, 0, 0, 1, 2])) for pos in positions
    ]
    return spark.createDataFrame(
        [*rows, ("d", 1, 1)], "list string, pos bigint, score bigint"
    )


def add_unsalted_row_numbers(df, partition_cols, *sort_keys):
    window = Window.partitionBy(*partition_cols)
    row_no = row_number().over(window.orderBy(*sort_keys)).cast("bigint")
    return df.withColumns({"row_no": row_no, "group_size": count("*").over(window)})


def test_row_numbers_by_position_match_window_function(ranked):
    numbered_df = add_row_numbers_by_position(ranked, "list", "pos", block_bits=5)
    assert_tables_equal(numbered_df, add_unsalted_row_numbers(ranked, ["list"], "pos"))
    assert get_max_partition_share(numbered_df) < 0.25


@pytest.mark.parametrize("groups", [["list"], []])
def test_row_numbers_by_order_match_window_function(ranked, groups):
    sort_keys = [desc("score"), "pos", "list"]
    assert_tables_equal(
        add_row_numbers_by_order(ranked, groups, sort_keys),
        add_unsalted_row_numbers(ranked, groups, *sort_keys),
    )


def test_running_total_matches_window_function(ranked):
    window_sum = F.sum("score").over(Window.partitionBy("list").orderBy("pos"))
    totals_df = running_total(ranked, ["list"], ["pos"], "score")
    assert_tables_equal(totals_df, ranked.withColumn("running_total", window_sum))
