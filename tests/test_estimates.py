"""Tests that approximate aggregations stay within their stated error bounds."""

import numpy as np
import pytest

from ordercast.plans import audits, audits_sql, exports_sql, profiling
from tests.helpers import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir", "quiet_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(
        audits.approx_active_users_by_window(spark, data_dir)
    )
    exact = collect_sorted_rows(
        run_sql(audits_sql.EXACT_ACTIVE_USERS_BY_WINDOW, data_dir)
    )
    assert len(exact) == 2135
    for (*key, estimate), (*exact_key, exact_count) in zip(
        estimates, exact, strict=True
    ):
        assert key == exact_key
        assert abs(estimate - exact_count) <= (
            max(0.05 * exact_count, 2) if exact_count else 0
        ), key


def test_approx_heavy_users_match_exact_counts(spark, data_dir):
    exact = run_sql(audits_sql.HEAVY_USERS, data_dir)
    assert_tables_equal(audits.approx_heavy_users(spark, data_dir), exact)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    features = run_sql(exports_sql.TRAINING_FEATURES, data_dir)
    report = collect_sorted_rows(profiling.approx_feature_quantiles(spark, data_dir))
    assert len(report) == 21 * 7
    for feature, pct, n_values, estimate in report:
        values = features[feature].drop_null().to_numpy()
        assert n_values == len(values)
        if not n_values:
            assert estimate is None
            continue
        rank = n_values * pct / 100
        tolerance = 0.001 * n_values + 1
        assert estimate in values
        assert np.sum(values < estimate) <= rank + tolerance
        assert np.sum(values <= estimate) >= rank - tolerance
