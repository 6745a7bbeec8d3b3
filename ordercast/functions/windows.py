"""Date windows and the trailing windows that end on their last day."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Trailing window lengths in days. Length 0 is a sentinel for the full feature window.
TRAILING_DAYS = (1, 3, 7, 15, 30, 60, 90)
WHOLE_WINDOW = 0


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def epoch_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, independent of the session time zone."""
    return expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', `{column}`)")


@dataclass(frozen=True)
class DateWindow:
    """A date range from ``start`` to ``end``, where ``end`` is inclusive or exclusive."""

    start: date
    end: date
    end_included: bool = True

    def __post_init__(self) -> None:
        if self.last_day < self.start:
            raise ValueError(f"the window {self} holds no day")

    def __str__(self) -> str:
        return f"{self.start}..{'' if self.end_included else '<'}{self.end}"

    @classmethod
    def parse(cls, text: str) -> DateWindow:
        """Read ``2017-02-01..2017-03-01``, or ``2017-02-01..<2017-03-01`` to leave the end out."""
        start, separator, end = text.partition("..")
        if not separator:
            raise ValueError(f"expected START..END or START..<END, got {text!r}")
        return cls(
            date.fromisoformat(start),
            date.fromisoformat(end.removeprefix("<")),
            end_included=not end.startswith("<"),
        )

    @classmethod
    def spanning(cls, windows: Iterable[DateWindow]) -> DateWindow:
        """Return the smallest window that covers all the given windows."""
        windows = list(windows)
        return cls(min(w.start for w in windows), max(w.last_day for w in windows))

    @property
    def last_day(self) -> date:
        return self.end if self.end_included else self.end - timedelta(days=1)

    @property
    def day_after(self) -> date:
        return self.last_day + timedelta(days=1)

    @property
    def folder_name(self) -> str:
        """Unique directory name for this window's stored data."""
        return f"from_{self.start}_{'through' if self.end_included else 'before'}_{self.end}"

    def contains(self, column: str) -> Column:
        """Check if a date or timestamp falls within the window. Return null for null input.

        The column is compared without a cast to allow predicate pushdown.
        """
        return expr(
            f"`{column}` >= DATE'{self.start}' AND `{column}` < DATE'{self.day_after}'"
        )

    def trailing(self) -> dict[int, DateWindow]:
        """Return this window and its trailing windows, keyed by length.

        A window of length n starts n days before the last day, so it spans n + 1 days. It is
        not clipped to ``start``.
        """
        end = self.last_day
        trailing_windows = {
            days: replace(
                self, start=end - timedelta(days=days), end=end, end_included=True
            )
            for days in TRAILING_DAYS
        }
        return {WHOLE_WINDOW: self, **trailing_windows}


@dataclass(frozen=True, kw_only=True)
class DeliveredWindow(DateWindow):
    """A point-in-time window that excludes records loaded on or after ``delivered_before``."""

    delivered_before: date

    def contains(self, column: str) -> Column:
        return super().contains(column) & (col("loaded_at") < self.delivered_before)
