"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordercast.models import classifiers
from ordercast.plans import exports_sql
from ordercast.plans.training import logistic_purchase_classifier
from ordercast.sources.keyed_table import KeyedTable
from ordercast.streaming import (
    features,
    features_sql,
    feeds,
    feeds_sql,
    scores,
    scores_sql,
)
from tests import made_up_shop
from tests.helpers import assert_tables_equal, get_file_mtimes, run_sql

STREAMS = {
    features.stream_action_window_sums: (
        "user_actions",
        features_sql.STREAM_ACTION_WINDOW_SUMS,
    ),
    features.stream_first_purchase_labels: (
        "user_orders",
        features_sql.STREAM_FIRST_PURCHASE_LABELS,
    ),
    features.stream_order_features: ("user_orders", features_sql.STREAM_ORDER_FEATURES),
    features.stream_comment_level_counts: (
        "user_comments",
        features_sql.STREAM_COMMENT_LEVEL_COUNTS,
    ),
    feeds.stream_comment_csv_ingest: (
        "export_lines",
        feeds_sql.STREAM_COMMENT_CSV_INGEST,
    ),
    feeds.stream_daily_activity: ("user_actions", feeds_sql.STREAM_DAILY_ACTIVITY),
    scores.stream_live_submission_score: (
        "user_orders",
        scores_sql.STREAM_LIVE_SUBMISSION_SCORE,
    ),
}


class FileArrivalSimulator:
    """Copy a data directory and deliver one table incrementally as four files of shuffled rows."""

    def __init__(self, source_dir, work_dir, table_name):
        self.data_dir = str(work_dir / "data")
        shutil.copytree(
            source_dir, self.data_dir, ignore=lambda *_: [f"{table_name}.parquet"]
        )
        self.folder = Path(self.data_dir, f"{table_name}.parquet")
        self.folder.mkdir()
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(source_table)), len(source_table)
        )
        self.waiting = [source_table.take(shuffled_indices[n::4]) for n in range(4)]

    def deliver(self, num_files):
        for _ in range(num_files):
            pq.write_table(self.waiting.pop(), self.folder / ".arriving")
            (self.folder / ".arriving").rename(
                self.folder / f"{len(self.waiting)}.parquet"
            )


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a failure between write and commit."""
    for commits_dir in Path(output_dir).rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in commits_dir.iterdir():
            if path.name.lstrip(".").partition(".")[0] == last_commit.name:
                path.unlink()


@pytest.mark.parametrize("job", STREAMS)
def test_restarts_and_batch_replays_are_idempotent(
    spark, awkward_dir, tmp_path, out, job
):
    table_name, sql = STREAMS[job]
    source = FileArrivalSimulator(awkward_dir, tmp_path, table_name)

    source.deliver(2)
    assert_tables_equal(
        job(spark, source.data_dir, out, files_per_batch=1),
        run_sql(sql, source.data_dir),
    )
    delete_last_commits(out)
    source.deliver(2)
    assert_tables_equal(
        job(spark, source.data_dir, out, files_per_batch=1), run_sql(sql, awkward_dir)
    )
    assert_tables_equal(job(spark, source.data_dir, out), run_sql(sql, awkward_dir))


def test_recovers_from_failure_between_upserts_in_one_batch(
    spark, awkward_dir, tmp_path, out, monkeypatch
):
    source = FileArrivalSimulator(awkward_dir, tmp_path, "user_orders")
    source.deliver(4)
    original_upsert = KeyedTable.upsert

    def fail_on_second_batch(table, df, version):
        if table.folder.endswith("/table") and version == 2:
            raise OSError("stopped by the test")
        return original_upsert(table, df, version)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(KeyedTable, "upsert", fail_on_second_batch)
        features.stream_order_features(spark, source.data_dir, out, files_per_batch=1)

    resumed_df = features.stream_order_features(spark, source.data_dir, out)
    assert_tables_equal(
        resumed_df, run_sql(features_sql.STREAM_ORDER_FEATURES, awkward_dir)
    )


def test_every_user_has_a_label_before_any_order_arrives(
    spark, awkward_dir, quiet_dir, tmp_path
):
    source = FileArrivalSimulator(awkward_dir, tmp_path, "user_orders")
    labels_df = features.stream_first_purchase_labels(spark, source.data_dir)
    assert_tables_equal(
        labels_df, run_sql(features_sql.STREAM_FIRST_PURCHASE_LABELS, quiet_dir)
    )


def test_late_actions_are_quarantined_exactly_once(spark, awkward_dir, tmp_path, out):
    source = FileArrivalSimulator(awkward_dir, tmp_path, "user_actions")
    for _ in range(2):
        source.deliver(2)
        feeds.stream_daily_activity(spark, source.data_dir, out)
        delete_last_commits(out)
    expected = run_sql(
        "FROM user_actions WHERE loaded_at::DATE - a_date > 7", awkward_dir
    )
    assert_tables_equal(
        spark.read.parquet(f"{out}/streams/daily_activity/late_rows").drop("batch"),
        expected,
    )


def test_rescoring_matches_batch_probabilities(spark, awkward_dir):
    rescored_df = scores.stream_purchase_rescoring(spark, awkward_dir)
    batch_df = logistic_purchase_classifier(spark, awkward_dir)
    scoring_features = run_sql(exports_sql.SCORING_FEATURE_EXPORT, awkward_dir)
    order_features = scoring_features.select(
        ["user_id", "o_sku_sum", "o_area", "max_count"]
    )
    assert_tables_equal(rescored_df.drop("prob"), order_features)
    assert dict(rescored_df.select("user_id", "prob").collect()) == pytest.approx(
        dict(batch_df.select("user_id", "prob").collect()), abs=1e-6
    )


def test_rescoring_resumes_without_retraining(
    spark, awkward_dir, tmp_path, out, monkeypatch
):
    source = FileArrivalSimulator(awkward_dir, tmp_path, "user_orders")
    source.deliver(2)
    scores.stream_purchase_rescoring(spark, source.data_dir, out)
    [models_dir] = Path(out).rglob("models")
    shutil.copytree(models_dir, tmp_path / "at_once" / models_dir.relative_to(out))
    monkeypatch.setattr(classifiers, "fit_logistic", None)
    delete_last_commits(out)
    source.deliver(2)

    resumed_df = scores.stream_purchase_rescoring(
        spark, source.data_dir, out, files_per_batch=1
    )

    single_run_df = scores.stream_purchase_rescoring(
        spark, awkward_dir, str(tmp_path / "at_once")
    )
    assert_tables_equal(resumed_df, single_run_df)


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path, out):
    source = FileArrivalSimulator(awkward_dir, tmp_path, "user_comments")
    source.deliver(2)
    with ThreadPoolExecutor(1) as pool:
        job = features.stream_comment_level_counts
        future = pool.submit(job, spark, source.data_dir, out, every="1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            source.deliver(2)
            # The first call may only wait for a directory listing that began before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_tables_equal(
        future.result(), run_sql(features_sql.STREAM_COMMENT_LEVEL_COUNTS, awkward_dir)
    )


@pytest.mark.parametrize(
    "job, table, day",
    [
        (features.stream_action_window_sums, "user_actions", "2017-04-01"),
        (features.stream_first_purchase_labels, "user_orders", "2017-04-01"),
        (features.stream_order_features, "user_orders", "2017-04-01"),
        (scores.stream_purchase_rescoring, "user_orders", "2017-04-01"),
        (scores.stream_live_submission_score, "user_orders", "2017-02-01"),
        (feeds.stream_daily_activity, "user_actions", "2017-04-01"),
    ],
)
def test_single_user_batch_prunes_buckets_and_skips_static_tables(
    spark, awkward_dir, tmp_path, out, monkeypatch, job, table, day
):
    source = FileArrivalSimulator(awkward_dir, tmp_path, table)
    source.deliver(4)
    job(spark, source.data_dir, out)
    for table_path in Path(source.data_dir).glob("*.parquet"):
        if table_path.is_file():
            table_path.write_bytes(
                b"made up for the test, so that reading this table fails"
            )
    fields = [1, day, 1, 1] if table == "user_actions" else [1, 1, day, 1, 1]
    row = made_up_shop.to_arrow(
        table, [(made_up_shop.SKEWED_USER_ID, *fields, f"{day} 23:00:00")]
    )
    pq.write_table(row, source.folder / "one_more.parquet")
    mtimes_before = get_file_mtimes(out)
    original_scan = KeyedTable._scan
    scan_sizes = []

    def scan_and_record(keyed_table, parts):
        if spark.streams.active:
            scan_sizes.append(len(parts))
        return original_scan(keyed_table, parts)

    monkeypatch.setattr(KeyedTable, "_scan", scan_and_record)
    job(spark, source.data_dir, out)

    written_dirs = {
        path.parent for path in get_file_mtimes(out).keys() - mtimes_before.keys()
    }
    assert max(scan_sizes) == 1
    assert 1 <= sum(folder.name.startswith("bucket=") for folder in written_dirs) <= 2


@pytest.mark.parametrize(
    "job", [feeds.stream_daily_activity, features.stream_comment_level_counts]
)
def test_distinct_counts_read_input_once_without_state_operators(
    spark, awkward_dir, monkeypatch, job
):
    progress = []

    def run_and_record(writer, every):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        progress.extend(query.recentProgress)

    monkeypatch.setattr(f"{job.__module__}.run_stream", run_and_record)
    job(spark, awkward_dir)

    n_rows = pq.read_metadata(f"{awkward_dir}/{STREAMS[job][0]}.parquet").num_rows
    assert 0 < sum(batch.numInputRows for batch in progress) <= n_rows
    assert not any(batch.stateOperators for batch in progress)


@pytest.mark.parametrize(
    "job", [feeds.stream_daily_activity, features.stream_comment_level_counts]
)
def test_large_batch_deduplication_limits_keys_per_task(
    spark, tmp_path, out, monkeypatch, job
):
    monkeypatch.setattr(
        "ordercast.sources.keyed_table.KEYS_PER_TASK", 200, raising=False
    )
    user_ids = [*range(2_000)] * 2
    timestamp = "2017-04-01 23:00:00"
    data_dir = made_up_shop.write(
        tmp_path,
        user_actions=[
            (user_id, 1, "2017-04-01", 1, 1, timestamp) for user_id in user_ids
        ],
        user_comments=[(user_id, timestamp, 1, 1, timestamp) for user_id in user_ids],
    )

    assert_tables_equal(job(spark, data_dir, out), run_sql(STREAMS[job][1], data_dir))

    files = [
        path
        for path in Path(out).rglob("bucket=*/*.parquet")
        if "table" not in path.parts
    ]
    row_counts = [pq.read_metadata(path).num_rows for path in files]
    assert sum(row_counts) == 2_000 and max(row_counts) <= 200
