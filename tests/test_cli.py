"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from ordercast import cli
from ordercast.sources.folders import materialize, get_shared_folder
from tests.helpers import read_csv_files


def test_options_are_passed_to_job(spark, small_dir, out, capsys):
    window_args = [
        "--feature-window=2016-06-01..<2017-03-01",
        "--label-window=2017-03-01..2017-04-01",
    ]
    cli.main(
        [
            "feature_label_export",
            small_dir,
            "--output-dir",
            out,
            "--single-file",
            *window_args,
        ]
    )
    assert len(read_csv_files(f"{out}/feat_2016-06-01_2017-02-28")) == 1
    assert len(read_csv_files(f"{out}/label_2017-03-01_2017-04-01")) == 1
    assert "earliest_date" in capsys.readouterr().out


def test_writes_result_to_result_dir(spark, small_dir, out):
    cli.main(["orphan_reference_audit", small_dir, "--result-dir", out])
    assert spark.read.parquet(out).count() == 6


def test_parses_date_lists():
    command = [
        "rolling_training_snapshots",
        "data",
        "--cutoffs",
        "2017-01-01",
        "2017-02-01",
    ]
    assert cli.build_parser().parse_args(command).cutoffs == [
        date(2017, 1, 1),
        date(2017, 2, 1),
    ]


def test_invalid_data_dir_exits_with_concise_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="neither user_orders.parquet nor user_orders.csv"
    ):
        cli.main(["modal_area_all_history", str(tmp_path)])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for command in ([], *([name] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage:" in capsys.readouterr().out


def test_run_keeps_output_and_cleans_up_own_scratch_data(spark, small_dir, out):
    existing_df = materialize(spark.range(3))
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"), "ordercast")
    paths_before = set(shared_dir.iterdir())

    cli.main(["csv_exports_to_features", small_dir, "--output-dir", out])

    assert set(shared_dir.iterdir()) == paths_before and existing_df.count() == 3
    assert read_csv_files(f"{out}/feat_2016-07-01_2017-04-01")
