"""Tests for date windows and scalar column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from ordercast import periods
from ordercast.functions.encoding import age_bucket
from ordercast.functions.scoring import forecast_date, sanitize_day_estimate
from ordercast.functions.windows import DateWindow, add_months
from tests.made_up_shop import INF, NAN


@pytest.mark.parametrize("text", ["2017-02-01..2017-03-01", "2017-02-01..<2017-03-01"])
def test_window_string_round_trips(text):
    assert str(DateWindow.parse(text)) == text


@pytest.mark.parametrize(
    "text", ["2017-02-01", "2017-02-02..2017-02-01", "2017-02-01..<2017-02-01"]
)
def test_parse_rejects_malformed_or_empty_window(text):
    with pytest.raises(ValueError):
        DateWindow.parse(text)


def test_add_months_crosses_years_and_clamps_to_month_end():
    assert add_months(date(2017, 4, 1), -9) == date(2016, 7, 1)
    assert add_months(date(2016, 12, 31), 2) == date(2017, 2, 28)


def test_default_windows():
    assert str(periods.TRAINING_FEATURES) == "2016-07-01..2017-04-01"
    assert str(periods.TRAINING_LABELS) == "2017-04-01..2017-05-01"
    assert str(periods.SCORING_FEATURES) == "2016-08-01..2017-05-01"


def test_trailing_windows_end_on_the_last_day_and_are_not_clipped():
    trailing_windows = DateWindow.parse("2017-03-20..<2017-04-02").trailing()
    assert str(trailing_windows[1]) == "2017-03-31..2017-04-01"
    assert str(trailing_windows[90]) == "2017-01-01..2017-04-01"


def test_age_buckets(spark):
    expected = {None: -1, 1: 0, -1: 1, 0: 1, 999: 6}
    expected |= {15: 1, 16: 2, 25: 2, 26: 3, 45: 4, 55: 5, 56: 6}
    ages_df = spark.createDataFrame([(age,) for age in expected], "age int")
    assert dict(ages_df.select("age", age_bucket(col("age"))).collect()) == expected


def test_converts_day_estimates_to_forecast_dates(spark):
    cases = [(0.9, 0), (-2.7, 2), (45.0, 45), (1e6, 10**6)]
    cases += [(2e6, 30), (None, 30), (NAN, 30), (INF, 30)]
    start = date(2017, 2, 1)
    cases_df = spark.createDataFrame(cases, "estimate double, days int")
    pred_date = forecast_date(sanitize_day_estimate(col("estimate")), start)
    for expected_days, forecast in cases_df.select("days", pred_date).collect():
        assert (forecast - start).days == expected_days


def test_forecast_date_handles_large_estimates_and_clamps_to_max_date(spark):
    start = date(2017, 5, 1)
    date_cols = [forecast_date(lit(estimate), start) for estimate in (2e6, -1e12)]
    unclamped_date, clamped_date = spark.range(1).select(date_cols).first()
    assert (unclamped_date - start).days == 2_000_000 and clamped_date == date.max
