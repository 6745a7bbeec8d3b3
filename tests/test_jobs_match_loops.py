"""Test jobs against pure-Python references on a dataset with nulls, ties and boundary dates."""

import pytest

from ordercast.cli import discover_jobs
from ordercast.concurrency import run_concurrently
from ordercast.plans import baselines
from tests import by_loops, made_up_shop
from tests.helpers import assert_rows_equal, collect_sorted_rows

JOBS_WITH_PYTHON_REFERENCE = {
    name: job for name, job in discover_jobs().items() if hasattr(by_loops, name)
}


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    runs = [
        lambda job=job: job(spark, awkward_dir).toArrow()
        for job in JOBS_WITH_PYTHON_REFERENCE.values()
    ]
    return dict(
        zip(JOBS_WITH_PYTHON_REFERENCE, run_concurrently(spark, runs), strict=True)
    )


def test_discovers_all_python_references():
    assert len(JOBS_WITH_PYTHON_REFERENCE) == 25


@pytest.mark.parametrize("name", JOBS_WITH_PYTHON_REFERENCE)
def test_job_matches_python_reference(results, awkward_dir, name):
    assert_rows_equal(
        results[name], getattr(by_loops, name)(by_loops.load(awkward_dir))
    )


def test_order_on_cutoff_date_does_not_affect_recency_or_rank(spark, tmp_path):
    def write_dataset(order_date):
        orders = [(1, "2017-03-30"), (2, "2017-01-15"), (2, order_date)]
        return made_up_shop.write(
            tmp_path / order_date,
            user_profiles=[(user_id, 30, 0, 1) for user_id in (1, 2)],
            user_orders=[
                (user_id, 1, 1, day, 1, 1, "2017-06-01 02:00:00")
                for user_id, day in orders
            ],
        )

    for data_dir in map(write_dataset, ("2017-04-01", "2017-04-02")):
        best_days_df = baselines.best_forecast_days(spark, data_dir)
        assert collect_sorted_rows(
            best_days_df.select("recency_window", "train_buyers")
        ) == [(90, 1)]
        scores_df = baselines.baseline_list_scores(
            spark, data_dir, by_loops.APRIL_1, list_length=1
        )
        assert {row.n_hits for row in scores_df.collect()} == {0}
