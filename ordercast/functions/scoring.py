"""Column expressions for converting model output to dates and scoring forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_diff,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    when,
)

# Ranked-list score: the two component weights, and the squared error that halves the date credit.
USER_SCORE_WEIGHT = 0.4
DATE_SCORE_WEIGHT = 0.6
DATE_ERROR_SCALE = 10.0

# Sentinel for "no order in the month", used in targets and as the fallback for invalid estimates.
NO_ORDER_DAY = 30
MAX_DAY_ESTIMATE = 1_000_000

PURCHASE_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-6


def position_weight(position: Column) -> Column:
    """Return the weight of a rank position: 1 for the first, then discounted logarithmically."""
    return 1 / (1 + ln(position))


def date_credit(error_days: Column) -> Column:
    """Score a predicted date by its error in days: 1 for an exact match, decaying toward 0."""
    error = error_days.cast("double")
    return DATE_ERROR_SCALE / (DATE_ERROR_SCALE + error * error)


def combined_score(user_score: Column, date_score: Column) -> Column:
    return USER_SCORE_WEIGHT * user_score + DATE_SCORE_WEIGHT * date_score


def target_day(earliest_date: Column, start: date) -> Column:
    """Return the days from the label window's start to the first order, or 30 if there is none."""
    return coalesce(date_diff(earliest_date, lit(start)), lit(NO_ORDER_DAY))


def sanitize_day_estimate(day_estimate: Column) -> Column:
    """Replace an externally supplied day estimate with 30 if it is null, NaN or out of range."""
    is_valid = F.abs(day_estimate) <= MAX_DAY_ESTIMATE
    return when(is_valid, day_estimate).otherwise(NO_ORDER_DAY)


def forecast_day(day_estimate: Column) -> Column:
    """Truncate the estimate's absolute value to whole days, kept as a double to avoid overflow."""
    return F.abs(day_estimate) - F.abs(day_estimate) % 1


def forecast_date(day_estimate: Column, start: date) -> Column:
    """Add the estimate's absolute value in whole days to ``start``, capped at 9999-12-31."""
    days = least(F.abs(day_estimate), lit((date.max - start).days))
    return date_add(lit(start), days.cast("int"))


def logit(prob: Column) -> Column:
    """Return the log odds of a probability, clipped to stay finite at 0 and 1."""
    epsilon = lit(MIN_PROBABILITY)
    return ln(greatest(prob, epsilon) / greatest(1 - prob, epsilon))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def predict_purchase(prob: Column) -> Column:
    return (prob >= PURCHASE_THRESHOLD).cast("int")


def log_loss(prob: Column, label: Column) -> Column:
    """Return the per-row binary log loss, clipped to stay finite at probabilities 0 and 1."""
    likelihood = when(label == 1, prob).otherwise(1 - prob)
    return -ln(greatest(likelihood, lit(MIN_PROBABILITY)))


def position_decile(position: str, length: str) -> Column:
    """Return the decile (1 to 10) of a position in a ranked list."""
    return expr(f"int(10 * ({position} - 1) div {length}) + 1")
