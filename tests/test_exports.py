"""Tests for the feature and label export, using a dataset small enough to verify by hand."""

from datetime import date
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from ordercast import periods
from ordercast.errors import MissingColumnsError
from ordercast.functions.windows import DateWindow
from ordercast.operators.training_sets import join_features_and_labels
from ordercast.plans import exports, exports_sql, features, monthly
from ordercast.sources import folders, handover
from ordercast.sources.schemas import ACTION_FEATURES, FEATURES
from ordercast.sources.snapshot_table import SnapshotTable
from ordercast.sources.tables import EXPORT_NAMES, read_shop_tables
from tests import made_up_shop
from tests.helpers import (
    assert_tables_equal,
    read_csv_files,
    get_file_mtimes,
    simulate_partial_write,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

LOADED_AT = "2017-06-01 02:00:00"
FEATURE_FOLDER = "feat_2016-07-01_2017-04-01"
LABEL_FOLDER = "label_2017-04-01_2017-05-01"


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    orders = [
        (1, "2016-06-30", 5, 9),
        (1, "2016-07-01", 5, 1),
        (1, "2017-03-31", 2, 2),
        (2, "2017-04-01", 7, 3),
        (2, "2017-03-01", 7, 1),
        (3, "2017-05-01", 4, 1),
        (9, "2017-04-10", 1, 1),
        (8, "2017-04-05", 1, 1),
    ]
    actions = [
        (1, "2017-03-31", 2, 1),
        (1, "2017-03-30", 5, 1),
        (1, "2017-04-01", 1, 2),
        (1, "2017-04-02", 100, 1),
        (2, "2016-07-01", 4, 2),
        (3, "2017-03-01", 8, 3),
    ]
    comments = [
        (1, "2017-04-01 23:59:59", 100, 1),
        (1, "2017-03-01 00:00:00", 101, 1),
        (1, "2017-03-02 00:00:00", 102, 0),
        (2, "2017-02-01 08:00:00", 103, 3),
        (2, "2017-04-02 00:00:00", 104, 2),
    ]
    return made_up_shop.write(
        tmp_path_factory.mktemp("tiny"),
        user_profiles=[(1, 1, 0, 1), (2, 15, 1, 2), (3, 26, 2, 3), (4, None, 0, 1)],
        user_orders=[(user_id, 1, 1, *rest, LOADED_AT) for user_id, *rest in orders],
        user_actions=[(user_id, 1, *rest, LOADED_AT) for user_id, *rest in actions],
        user_comments=[(*comment, LOADED_AT) for comment in comments],
    )


def test_features_and_labels_match_expected_values(spark, tiny_dir):
    rows = exports.feature_label_export(spark, tiny_dir).toArrow().to_pylist()
    non_null_by_user = {
        row.pop("user_id"): {k: v for k, v in row.items() if v is not None}
        for row in rows
    }
    action_sums = {
        name: 7 if name.startswith("action_1") else 1 for name in ACTION_FEATURES
    }
    assert non_null_by_user == {
        None: dict(earliest_date=date(2017, 4, 5), bought=1),
        1: dict(
            action_sums,
            action_1_1=2,
            bought=0,
            score_level_1=2,
            o_sku_sum=3,
            o_area=2,
            max_count=1,
        ),
        2: dict(earliest_date=date(2017, 4, 1), bought=1, action_2_0=4, score_level_3=1)
        | dict(o_sku_sum=4, o_area=7, max_count=2),
        3: dict(earliest_date=date(2017, 5, 1), bought=1),
        4: dict(bought=0),
    }


def test_user_with_only_other_action_types_has_null_features(spark, tiny_dir):
    assert collect_sorted_rows(features.all_actor_window_sums(spark, tiny_dir))[2] == (
        3,
        *[None] * 16,
    )


def test_trailing_windows_look_back_past_feature_window_start(spark, tiny_dir):
    one_day_window = DateWindow.parse("2017-04-01..2017-04-01")
    row = (
        features.all_actor_window_sums(spark, tiny_dir, one_day_window)
        .filter("user_id = 1")
        .first()
    )
    assert (row.action_1_0, row.action_1_1, row.action_1_3) == (None, 2, 7)


def test_order_first_day_rollup_matches_expected_values(spark, tiny_dir):
    window = DateWindow.parse("2016-07-01..<2017-04-01")
    assert collect_sorted_rows(
        monthly.order_first_day_rollup(spark, tiny_dir, window=window)
    ) == [
        (1, date(2016, 7, 1), 1),
        (1, date(2017, 3, 31), 2),
        (2, date(2017, 3, 1), 1),
    ]


def test_rerun_overwrites_both_outputs_and_preserves_other_windows(
    spark, awkward_dir, tiny_dir, out
):
    exports.feature_label_export(spark, awkward_dir, out)
    exports.scoring_feature_export(spark, awkward_dir, out)
    scoring_mtimes = get_file_mtimes(f"{out}/feat_2016-08-01_2017-05-01")

    exports.feature_label_export(spark, tiny_dir, out, single_file=True)

    [feature_lines] = read_csv_files(f"{out}/{FEATURE_FOLDER}")
    [label_lines] = read_csv_files(f"{out}/{LABEL_FOLDER}")
    assert (
        feature_lines[0] == ["user_id", *sorted(FEATURES)] and len(feature_lines) == 6
    )
    assert label_lines[0] == ["user_id", "earliest_date", "bought"]
    assert sorted(label_lines[1:])[:3] == [
        ["", "2017-04-05", "1"],
        ["1", "", "0"],
        ["2", "2017-04-01", "1"],
    ]
    assert (
        scoring_mtimes
        and get_file_mtimes(f"{out}/feat_2016-08-01_2017-05-01") == scoring_mtimes
    )


def test_export_is_independent_of_csv_column_order(spark, awkward_dir, tmp_path):
    for name in ("user_orders", "user_actions", "user_comments"):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet").drop_columns("loaded_at")
        pyarrow.csv.write_csv(
            table.select(table.column_names[::-1]), tmp_path / f"{name}.csv"
        )
    profiles = pq.read_table(f"{awkward_dir}/user_profiles.parquet")
    path = tmp_path / "user_profiles.csv"
    # The second GBK byte of this synthetic nickname's last character is a backslash.
    pyarrow.csv.write_csv(
        profiles.add_column(0, "nickname", [["小, 乗"] * len(profiles)]), path
    )
    path.write_bytes(path.read_text("utf-8").encode("gbk"))

    result_df = exports.feature_label_export(spark, str(tmp_path))
    assert_tables_equal(
        result_df, run_sql(exports_sql.FEATURE_LABEL_EXPORT, awkward_dir)
    )


def test_tables_are_resolved_by_export_file_name(spark, tiny_dir, tmp_path):
    for name, suffix in EXPORT_NAMES.items():
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        pyarrow.csv.write_csv(table, tmp_path / f"shop_{suffix}")
    result_df = exports.feature_label_export(spark, str(tmp_path))
    assert_tables_equal(result_df, run_sql(exports_sql.FEATURE_LABEL_EXPORT, tiny_dir))


def test_empty_input_returns_empty_training_set(spark, tmp_path):
    assert (
        exports.classifier_training_set(spark, made_up_shop.write(tmp_path)).count()
        == 0
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="user_profiles"):
        exports.feature_label_export(spark, str(tmp_path))


def test_missing_column_error_includes_column_name(spark, tmp_path):
    header = ",".join(name for name in ["user_id", *FEATURES] if name != "o_area")
    (tmp_path / "part.csv").write_text(header + "\n")
    with pytest.raises(MissingColumnsError, match="o_area"):
        handover.read_features(spark, str(tmp_path))


@pytest.mark.parametrize("line", ["2,2017-04-03,1.0", "2,2017/04/03,1", "2,2017-04-03"])
def test_malformed_record_error_includes_file_name(spark, tmp_path, line):
    # The malformed lines are synthetic test data.
    (tmp_path / "labels.csv").write_text(
        f"user_id,earliest_date,bought\n1,,0\n{line}\n"
    )
    with pytest.raises(Exception, match=r"FAILED_READ_FILE.*labels\.csv"):
        handover.read_labels(spark, str(tmp_path)).collect()


def test_forecast_exports_both_windows_in_single_scan(
    spark, awkward_dir, out, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return folders.materialize(df)

    monkeypatch.setattr(exports, "materialize", materialize_spy)
    shop = read_shop_tables(spark, awkward_dir)
    training_path, labels_path, scoring_path = exports.export_for_forecast(
        shop, out, periods.SCORING_CUTOFF
    )

    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("a_date" in scan for scan in scans) == 1
    expected = run_sql(exports_sql.FEATURE_LABEL_EXPORT, awkward_dir)
    assert_tables_equal(
        handover.read_features(spark, training_path),
        expected.select(["user_id", *FEATURES]),
    )
    assert_tables_equal(
        handover.read_labels(spark, labels_path), expected.drop_columns(FEATURES)
    )
    expected = run_sql(exports_sql.SCORING_FEATURE_EXPORT, awkward_dir)
    assert_tables_equal(handover.read_features(spark, scoring_path), expected)


def test_training_rows_require_user_id_and_label(spark, tiny_dir, out, tmp_path):
    exports.feature_label_export(spark, tiny_dir, out)
    labels_path = tmp_path / "labels.csv"
    labels_path.write_text(
        "bought,user_id,earliest_date\n0,1,\n1,2,2017-04-03\n,3,\n1,,2017-04-05\n"
    )
    training_df = join_features_and_labels(
        handover.read_features(spark, f"{out}/{FEATURE_FOLDER}"),
        handover.read_labels(spark, str(labels_path)),
        periods.TRAINING_CUTOFF,
    )
    assert collect_sorted_rows(training_df.select("user_id", "target_day")) == [
        (1, 30),
        (2, 2),
    ]


def test_backfill_builds_only_missing_or_incomplete_snapshots(spark, awkward_dir, out):
    february, march = periods.SNAPSHOT_CUTOFFS[:2]
    exports.rolling_training_snapshots(spark, awkward_dir, out, [february, march])
    incomplete_dir = SnapshotTable.of_labels(spark, out).folder(march)
    simulate_partial_write(incomplete_dir)
    completed_mtimes = {
        p: t
        for p, t in get_file_mtimes(out).items()
        if p.parent != Path(incomplete_dir)
    }

    result_df = exports.rolling_training_snapshots(spark, awkward_dir, out)

    assert_tables_equal(
        result_df, run_sql(exports_sql.ROLLING_TRAINING_SNAPSHOTS, awkward_dir)
    )
    assert completed_mtimes.items() < get_file_mtimes(out).items()


def test_month_end_cutoffs_use_correct_window_bounds(spark, awkward_dir):
    window_bounds = [
        ("2016-02-29", "2016-11-30", "2016-12-30"),
        ("2016-04-30", "2017-01-31", "2017-02-28"),
        ("2016-06-30", "2017-03-31", "2017-04-30"),
        ("2016-07-02", "2017-04-02", "2017-05-02"),
    ]
    cutoffs = [date.fromisoformat(cutoff) for _, cutoff, _ in window_bounds]
    result_df = exports.rolling_training_snapshots(spark, awkward_dir, cutoffs=cutoffs)
    for cutoff, bounds in zip(cutoffs, window_bounds, strict=True):
        expected = run_sql(exports_sql.labelled_features_sql(*bounds), awkward_dir)
        assert_tables_equal(
            result_df.filter(result_df.cutoff_date == cutoff).drop("cutoff_date"),
            expected,
        )


def test_empty_input_returns_empty_snapshots(spark, tmp_path):
    assert (
        exports.rolling_training_snapshots(spark, made_up_shop.write(tmp_path)).count()
        == 0
    )
