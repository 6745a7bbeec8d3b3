"""Feature and label windows derived from a cutoff date, and default dates for the jobs."""

from __future__ import annotations

from datetime import date

from ordercast.functions.windows import DateWindow, add_months

FIRST_BUSINESS_DAY = date(2016, 5, 1)
HISTORY_MONTHS = 9


def history_window(cutoff: date) -> DateWindow:
    """Return the feature lookback window, including the cutoff date."""
    return DateWindow(add_months(cutoff, -HISTORY_MONTHS), cutoff)


def history_window_before_cutoff(cutoff: date) -> DateWindow:
    """Return the history window without the cutoff date, to prevent label leakage."""
    return DateWindow(history_window(cutoff).start, cutoff, end_included=False)


def outcome_window(cutoff: date) -> DateWindow:
    """Return the one-month label window. It overlaps the history window on the cutoff date."""
    return DateWindow(cutoff, add_months(cutoff, 1))


# Models are trained on April outcomes and forecast May.
TRAINING_CUTOFF = date(2017, 4, 1)
SCORING_CUTOFF = date(2017, 5, 1)
TRAINING_FEATURES = history_window(TRAINING_CUTOFF)
TRAINING_LABELS = outcome_window(TRAINING_CUTOFF)
SCORING_FEATURES = history_window(SCORING_CUTOFF)

# The month covered by the monthly tables and forecast by external lists and scores.
REPORT_MONTH = DateWindow(date(2017, 2, 1), date(2017, 3, 1), end_included=False)

SNAPSHOT_CUTOFFS = (date(2017, 2, 1), date(2017, 3, 1), TRAINING_CUTOFF, SCORING_CUTOFF)
BACKTEST_CUTOFFS = SNAPSHOT_CUTOFFS[1:]
