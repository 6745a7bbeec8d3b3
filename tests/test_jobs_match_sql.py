"""Test that every job expressible in SQL exactly matches its DuckDB reference query."""

import importlib
import importlib.util

import pytest

from ordercast.cli import discover_jobs
from ordercast.concurrency import run_concurrently
from ordercast.operators import skew
from tests.helpers import assert_tables_equal, run_sql


def get_reference_sql(job):
    """Return the SQL constant named after the job from its sibling `_sql` module, or None."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}
SALTING_JOBS = (
    "merged_feature_table",
    "submission_score",
    "submission_validation",
    "date_error_distribution",
)


def test_discovers_reference_sql_for_exact_jobs():
    assert len(JOBS_WITH_SQL) >= 60


@pytest.fixture(scope="module", params=JOBS_WITH_SQL)
def job(request):
    return JOBS_WITH_SQL[request.param]


@pytest.fixture(scope="module")
def results(spark, job, awkward_dir, medium_dir, quiet_dir):
    """Return the job's result for each dataset. The runs are small, so they execute concurrently."""
    data_dirs = [awkward_dir, medium_dir, quiet_dir]
    runs = [
        lambda data_dir=data_dir: job(spark, data_dir).toArrow()
        for data_dir in data_dirs
    ]
    return dict(zip(data_dirs, run_concurrently(spark, runs), strict=True))


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir", "quiet_dir"])
def test_job_matches_sql(request, job, results, data):
    data_dir = request.getfixturevalue(data)
    assert_tables_equal(results[data_dir], run_sql(get_reference_sql(job), data_dir))


@pytest.mark.parametrize("name", SALTING_JOBS)
def test_job_matches_sql_when_hot_keys_are_salted(
    spark, awkward_dir, monkeypatch, name
):
    original_frequent_keys = skew._frequent_keys
    hot_keys_per_call = []

    def find_hot_keys_with_small_slices(facts, keys, slice_rows):
        hot_keys_per_call.append(original_frequent_keys(facts, keys, slice_rows=2))
        return hot_keys_per_call[-1]

    monkeypatch.setattr(skew, "_frequent_keys", find_hot_keys_with_small_slices)
    salting_job = JOBS_WITH_SQL[name]
    assert_tables_equal(
        salting_job(spark, awkward_dir),
        run_sql(get_reference_sql(salting_job), awkward_dir),
    )
    assert hot_keys_per_call and all(hot_keys_per_call)
