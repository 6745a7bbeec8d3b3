"""Tests for reuse, upserts and restart recovery of the tables that jobs persist."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ordercast import periods
from ordercast.functions.windows import DateWindow
from ordercast.plans import exports_sql, monthly, monthly_sql, upkeep, upkeep_sql
from ordercast.sources import folders
from ordercast.sources.feature_store import FeatureStore
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.schemas import FEATURE_TABLE_SCHEMA, to_ddl
from tests import made_up_shop
from tests.helpers import (
    assert_tables_equal,
    get_file_mtimes,
    simulate_partial_write,
    collect_sorted_rows,
    run_sql,
)

MISSING_DATA_DIR = "/no/such/folder"
MARCH_WINDOW = DateWindow.parse("2017-03-01..<2017-04-01")


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, out):
        return KeyedTable(spark, out, "key int, value int", ["key"], compact_after=3)

    @staticmethod
    def upsert(table, version, values_by_key):
        return table.upsert(
            table.spark.createDataFrame(list(values_by_key.items()), table.schema),
            version,
        )

    def test_returns_latest_row_per_key_including_nulls(self, table):
        assert collect_sorted_rows(table.read()) == []
        self.upsert(table, 2, {1: 10, 2: 20, None: 30})
        self.upsert(table, 10, {2: None, None: 31, 3: 40})
        assert dict(collect_sorted_rows(table.read())) == {
            1: 10,
            2: None,
            3: 40,
            None: 31,
        }
        assert dict(collect_sorted_rows(table.read(before=10))) == {
            1: 10,
            2: 20,
            None: 30,
        }
        keys_df = table.spark.createDataFrame([(1,), (None,), (1,)], "key int")
        assert collect_sorted_rows(table.read(among=keys_df)) == [(1, 10), (None, 31)]

    def test_upsert_is_idempotent_and_ignores_partial_writes(self, table):
        assert self.upsert(table, 1, {1: 10}) and self.upsert(table, 2, {1: 11})
        assert not self.upsert(table, 2, {1: 99}) and not self.upsert(table, 1, {1: 99})
        simulate_partial_write(f"{table.folder}/changes=2")
        assert collect_sorted_rows(table.read()) == [(1, 10)]
        assert self.upsert(table, 2, {1: 12})
        assert collect_sorted_rows(table.read()) == [(1, 12)]

    def test_read_skips_versions_older_than_snapshot(self, table):
        for version in range(5):
            self.upsert(table, version, {version: 0, -1: version})
        assert dict(collect_sorted_rows(table.read())) == {
            -1: 4,
            0: 0,
            1: 0,
            2: 0,
            3: 0,
            4: 0,
        }
        scanned_dirs = {
            Path(file).parents[1].name for file in table.read().inputFiles()
        }
        assert scanned_dirs == {"snapshot=3", "changes=4"}

    def test_reads_and_compacts_only_affected_buckets(self, spark, out):
        def open_table(num_buckets):
            return KeyedTable(spark, out, "key int, value int", ["key"], 2, num_buckets)

        self.upsert(open_table(16), 0, dict.fromkeys(range(200), 0))
        table = open_table(5)
        for version in (1, 2):
            self.upsert(table, version, {7: version})

        assert dict(collect_sorted_rows(table.read())) == dict.fromkeys(
            range(200), 0
        ) | {7: 2}
        assert len(list(Path(out).glob("snapshot=*/bucket=*"))) == 1
        lookup_df = table.read(among=spark.createDataFrame([(7,)], "key int"))
        assert (
            collect_sorted_rows(lookup_df) == [(7, 2)]
            and len({Path(f).parent for f in lookup_df.inputFiles()}) == 1
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = folders.materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize(
    "job",
    [
        monthly.user_profile_one_hot,
        monthly.action_type_totals,
        monthly.comment_one_hot_rows,
        monthly.order_first_day_rollup,
        monthly.merged_feature_table,
        monthly.one_hot_vocabulary,
        monthly.merged_table_from_vocabulary,
        monthly.product_feature_table,
        upkeep.feature_table_roll_forward,
    ],
)
def test_rerun_reuses_output_without_reading_sources_or_writing(
    spark, awkward_dir, out, job
):
    first_result = job(spark, awkward_dir, out).toArrow()
    mtimes = get_file_mtimes(out)
    assert_tables_equal(job(spark, MISSING_DATA_DIR, out), first_result)
    assert get_file_mtimes(out) == mtimes


def test_merged_table_rebuilds_only_missing_inputs(spark, awkward_dir, out):
    monthly.user_profile_one_hot(spark, awkward_dir, out)
    monthly.action_type_totals(spark, awkward_dir, out)
    completed_mtimes = get_file_mtimes(out)
    monthly.order_first_day_rollup(spark, awkward_dir, out)
    simulate_partial_write(
        FeatureStore(spark, out).folder("order_days", periods.REPORT_MONTH)
    )

    merged_df = monthly.merged_feature_table(spark, awkward_dir, out)

    assert_tables_equal(
        merged_df, run_sql(monthly_sql.MERGED_FEATURE_TABLE, awkward_dir)
    )
    assert completed_mtimes.items() < get_file_mtimes(out).items()


def test_order_days_are_not_reused_across_windows(spark, awkward_dir, out):
    for other_window in (MARCH_WINDOW, DateWindow.parse("2017-02-01..2017-03-01")):
        monthly.purchase_label_rows(spark, awkward_dir, out, other_window)
    february_df = monthly.purchase_label_rows(spark, awkward_dir, out)
    assert_tables_equal(
        february_df, run_sql(monthly_sql.PURCHASE_LABEL_ROWS, awkward_dir)
    )


def test_partially_written_feature_is_recomputed(spark, awkward_dir, out):
    store = FeatureStore(spark, out)
    expected = (
        upkeep.request_features(store, awkward_dir, [MARCH_WINDOW])
        .drop("reused")
        .toArrow()
    )
    assert_tables_equal(
        upkeep.request_features(store, MISSING_DATA_DIR, [MARCH_WINDOW]).drop("reused"),
        expected,
    )
    simulate_partial_write(store.folder("browse_sum", MARCH_WINDOW))

    rerun_df = upkeep.request_features(store, awkward_dir, [MARCH_WINDOW])

    assert_tables_equal(rerun_df.drop("reused"), expected)
    assert collect_sorted_rows(
        rerun_df.filter("NOT reused").select("feature").distinct()
    ) == [("browse_sum",)]


def test_new_data_is_encoded_with_stored_vocabulary(spark, tmp_path, out):
    training_dir = made_up_shop.write(
        tmp_path / "a", user_profiles=[(1, None, 0, 3), (2, 30, 2, None)]
    )
    scoring_dir = made_up_shop.write(
        tmp_path / "b", user_profiles=[(3, 60, 2, 9), (4, None, None, 3)]
    )
    monthly.one_hot_vocabulary(spark, training_dir, out)

    encoded_df = monthly.vocabulary_encoded_table(spark, scoring_dir, out)

    assert encoded_df.columns == [
        "user_id",
        "age_-1",
        "age_3",
        "sex_0",
        "sex_2",
        "user_lv_cd_3",
    ]
    assert collect_sorted_rows(encoded_df) == [(3, 0, 0, 0, 1, 0), (4, 1, 0, 0, 0, 1)]


def test_inferred_vocabulary_matches_standard_columns_on_sample_data(spark, medium_dir):
    encoded_df = monthly.vocabulary_encoded_table(spark, medium_dir)
    expected = run_sql(monthly_sql.USER_PROFILE_ONE_HOT, medium_dir)
    assert_tables_equal(encoded_df.withColumnRenamed("age_-1", "age_minus1"), expected)


def test_rollup_applies_each_load_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, out
):
    actions = made_up_shop.to_arrow(
        "user_actions", made_up_shop.generate_edge_case_tables()["user_actions"]
    )
    initial_rows = [
        row for row in collect_sorted_rows(actions) if row[-1] < datetime(2017, 5, 15)
    ]
    expected = run_sql(upkeep_sql.DAILY_ACTION_ROLLUP_UPSERT, awkward_dir)

    upkeep.daily_action_rollup_upsert(
        spark, made_up_shop.write(tmp_path, user_actions=initial_rows), out
    )
    assert_tables_equal(
        upkeep.daily_action_rollup_upsert(spark, awkward_dir, out), expected
    )

    simulate_partial_write(max(Path(out, "daily_actions").glob("changes=*")))
    assert_tables_equal(
        upkeep.daily_action_rollup_upsert(spark, awkward_dir, out), expected
    )

    mtimes = get_file_mtimes(out)
    assert_tables_equal(
        upkeep.daily_action_rollup_upsert(spark, awkward_dir, out), expected
    )
    assert get_file_mtimes(out) == mtimes


@pytest.mark.parametrize("cut", ["within_every_delivery", "oldest_deliveries_last"])
def test_rollup_handles_partial_and_out_of_order_loads(
    spark, awkward_dir, tmp_path, out, cut
):
    actions = made_up_shop.to_arrow(
        "user_actions", made_up_shop.generate_edge_case_tables()["user_actions"]
    )
    rows = sorted(collect_sorted_rows(actions), key=lambda row: row[-1])
    initial_rows = rows[:-40:2] if cut == "within_every_delivery" else rows[500:]
    expected = run_sql(upkeep_sql.DAILY_ACTION_ROLLUP_UPSERT, awkward_dir)

    upkeep.daily_action_rollup_upsert(
        spark, made_up_shop.write(tmp_path, user_actions=initial_rows), out
    )
    assert_tables_equal(
        upkeep.daily_action_rollup_upsert(spark, awkward_dir, out), expected
    )

    mtimes = get_file_mtimes(out)
    assert_tables_equal(
        upkeep.daily_action_rollup_upsert(spark, awkward_dir, out), expected
    )
    assert get_file_mtimes(out) == mtimes


def test_rollup_retains_archived_totals_but_rejects_recompute_without_source_rows(
    spark, tmp_path, out
):
    def run_rollup(name, *load_days):
        actions = [
            (1, 1, "2017-04-01", 1, 1, f"2017-04-{day:02} 02:00:00")
            for day in load_days
        ]
        data_dir = made_up_shop.write(tmp_path / name, user_actions=actions)
        return upkeep.daily_action_rollup_upsert(spark, data_dir, out).first().n_rows

    assert run_rollup("both", 2, 3) == 2
    assert run_rollup("archived", 3, 4) == 3
    with pytest.raises(ValueError, match="2017-04-02 are no longer in the table"):
        run_rollup("regrown", 3, 3, 4)


def test_merged_table_uses_provided_vocabulary(spark, tmp_path, out):
    def write_dataset(name, user_level, action_type):
        actions = [
            (1, 1, "2017-02-05", 4, code, "2017-02-06 02:00:00")
            for code in (1, action_type)
        ]
        tables = {"user_profiles": [(1, None, 0, user_level)], "user_actions": actions}
        return made_up_shop.write(tmp_path / name, **tables)

    old_dir = write_dataset("old", 3, 4)
    new_dir = write_dataset("new", 6, 9)
    old_vocab_dir = str(tmp_path / "old_codes")
    monthly.one_hot_vocabulary(spark, old_dir, old_vocab_dir)

    old_vocab_df = monthly.merged_table_from_vocabulary(
        spark, new_dir, out, vocabulary_dir=old_vocab_dir
    )
    inferred_vocab_df = monthly.merged_table_from_vocabulary(spark, new_dir, out)

    assert old_vocab_df.first().encoded == [1, 1, 0, 4, 0]
    assert inferred_vocab_df.first().encoded == [1, 1, 1, 4, 1]
    stored_df = spark.read.parquet(*inferred_vocab_df.inputFiles())
    assert stored_df.columns[1:6] == [
        "age_-1",
        "sex_0",
        "user_lv_cd_6",
        "action_1",
        "action_9",
    ]
    with pytest.raises(ValueError, match="more than 4 columns"):
        monthly.merged_table_from_vocabulary(spark, new_dir, out, max_columns=4)


def test_rollup_merges_rows_across_extreme_date_range(spark, tmp_path):
    actions = [
        (1, 1, date(year, 6, 1), year, 1, loaded_at)
        for year in range(1, 10_000, 7)
        for loaded_at in (
            "1960-01-01 02:00:00",
            "2017-04-02 02:00:00",
            "2017-05-02 02:00:00",
        )
    ]
    data_dir = made_up_shop.write(tmp_path, user_actions=actions)
    expected = run_sql(upkeep_sql.DAILY_ACTION_ROLLUP_UPSERT, data_dir)
    assert_tables_equal(upkeep.daily_action_rollup_upsert(spark, data_dir), expected)


def test_roll_forward_updates_table_and_recovers_incomplete_change_log(
    spark, awkward_dir, out
):
    march, april = date(2017, 3, 1), date(2017, 4, 1)
    upkeep.feature_table_roll_forward(spark, awkward_dir, out, march, april)
    upkeep.feature_table_roll_forward(spark, awkward_dir, out)
    simulate_partial_write(
        FeatureStore(spark, out).folder("feature_changes", periods.SCORING_FEATURES)
    )

    change_log_df = upkeep.feature_table_roll_forward(spark, awkward_dir, out)

    assert_tables_equal(
        change_log_df, run_sql(upkeep_sql.FEATURE_TABLE_ROLL_FORWARD, awkward_dir)
    )
    table = KeyedTable(
        spark, f"{out}/user_features", to_ddl(FEATURE_TABLE_SCHEMA), ["user_id"]
    )
    assert_tables_equal(
        table.read(), run_sql(exports_sql.SCORING_FEATURE_EXPORT, awkward_dir)
    )
    upserted_df = table.changes(table.latest_version())
    assert_tables_equal(
        upserted_df.select("user_id"), change_log_df.select("user_id").distinct()
    )
    with pytest.raises(ValueError, match="already past"):
        upkeep.feature_table_roll_forward(spark, awkward_dir, out, cutoff=march)


def test_late_order_merge_is_idempotent(spark, medium_dir, out):
    first_result = upkeep.late_order_label_corrections(spark, medium_dir, out).toArrow()
    assert set(first_result["correction"].to_pylist()) == {
        "none",
        "new_buyer",
        "earlier_date",
    }
    assert_tables_equal(
        upkeep.late_order_label_corrections(spark, medium_dir, out), first_result
    )
