"""Daily action totals, maintained by merging incremental loads.

A checkpoint tracks the number of rows included in the totals per load date. Late-arriving rows,
whose ``loaded_at`` has already been processed, are detected when a load date's row count exceeds
its checkpointed count.
"""

from __future__ import annotations

import operator
from collections import Counter
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    expr,
    lit,
    map_from_entries,
    max_by,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from ordercast.functions.windows import epoch_micros

# Null is a valid key value. The date comes first so that output files are sorted by it.
KEYS = ("a_date", "user_id", "a_type")
MAX_DAY_RANGES = 24

DayRanges = list[tuple[int, int]]


def _delivered_after(column: str, micros: int | None) -> Column:
    if micros is None:
        return lit(True)
    return col(column) > expr(
        f"TIMESTAMP_NTZ'1970-01-01' + INTERVAL {micros} MICROSECOND"
    )


def _in_day_ranges(day_ranges: DayRanges) -> Column:
    """Check whether ``a_date`` is null or in one of the ranges. Supports predicate pushdown."""
    action_date = col("a_date")
    in_ranges = [
        action_date.between(
            date_from_unix_date(lit(first)), date_from_unix_date(lit(last))
        )
        for first, last in day_ranges
    ]
    return reduce(operator.or_, in_ranges, action_date.isNull())


def _delivery_day() -> Column:
    return col("loaded_at").cast("date").cast("string")


class LoadCheckpoint(NamedTuple):
    """The ``loaded_at`` high-water mark and the number of rows processed per load date."""

    through: int | None
    n_rows: dict[str, int]

    def with_load(self, load: IncrementalLoad) -> LoadCheckpoint:
        return LoadCheckpoint(
            load.through, dict(Counter(self.n_rows) + Counter(load.n_rows))
        )


@dataclass(frozen=True)
class IncrementalLoad:
    """A batch of actions with ``after < loaded_at <= through``, in epoch microseconds.

    ``day_ranges`` holds inclusive ranges of epoch days covering all action dates in the load.
    ``n_rows`` holds its row count per load date.
    """

    after: int | None
    through: int
    day_ranges: DayRanges
    n_rows: dict[str, int]

    def _holds_action(self) -> Column:
        is_new = _delivered_after("loaded_at", self.after)
        return is_new & ~_delivered_after("loaded_at", self.through)

    def merged_into(self, history: DataFrame, actions: DataFrame) -> DataFrame:
        """Return updated totals for the keys affected by this load.

        ``history`` holds the totals written by earlier loads, each with its ``_version``. It is
        filtered to this load's date ranges. A single shuffle both selects each key's latest total
        and adds the new actions to it.
        """
        existing_totals = history.filter(_in_day_ranges(self.day_ranges))
        new_actions = actions.filter(self._holds_action()).select(
            *KEYS, "a_num", col("loaded_at").alias("last_loaded_at")
        )
        old_sum = max_by("a_num_sum", "_version")
        new_sum = F.sum("a_num")
        old_count = zeroifnull(max_by("n_rows", "_version"))
        return (
            new_actions.unionByName(existing_totals, allowMissingColumns=True)
            .groupBy("user_id", "a_date", "a_type")
            .agg(
                coalesce(old_sum + new_sum, old_sum, new_sum).alias("a_num_sum"),
                (old_count + count_if(col("_version").isNull())).alias("n_rows"),
                F.max("last_loaded_at").alias("last_loaded_at"),
            )
            .filter(_delivered_after("last_loaded_at", self.after))
        )


def _merge_oldest_ranges(monthly_ranges: DayRanges) -> DayRanges:
    """Merge the oldest ranges into one so that outlier dates cannot bloat the filter."""
    ranges = sorted(monthly_ranges)
    old = ranges[:-MAX_DAY_RANGES]
    recent = ranges[-MAX_DAY_RANGES:]
    return [(old[0][0], old[-1][1]), *recent] if old else recent


def _summarize_loads(actions: DataFrame, load_key: Column) -> list[Row]:
    """Collect ``through``, ``ranges`` and ``n_rows`` per load key, ordered by load time."""
    epoch_day = unix_date("a_date")
    month_range = expr(
        "if(first IS NULL OR day IS NOT NULL, NULL, struct(first, last))"
    )
    day_count = expr("if(day IS NULL, NULL, struct(day, n))")
    keyed_actions = actions.withColumns(
        {"load": load_key, "month": trunc("a_date", "month"), "day": _delivery_day()}
    )
    loads = (
        keyed_actions.groupingSets(
            [["load", "month"], ["load", "day"]], "load", "month", "day"
        )
        .agg(
            F.max("loaded_at").alias("latest"),
            F.min(epoch_day).alias("first"),
            F.max(epoch_day).alias("last"),
            count("*").alias("n"),
        )
        .groupBy("load")
        .agg(
            F.max(epoch_micros("latest")).alias("through"),
            collect_list(month_range).alias("ranges"),
            map_from_entries(collect_list(day_count)).alias("n_rows"),
        )
    )
    return sorted(loads.collect(), key=lambda load: load.through)


def get_pending_loads(
    actions: DataFrame, watermark: int | None, first_load_before: date
) -> list[IncrementalLoad]:
    """Return the loads after the watermark: an initial load, then one per calendar month."""
    loaded_at = col("loaded_at")
    load_month = when(loaded_at >= first_load_before, trunc(loaded_at, "month"))
    loads = []
    for load in _summarize_loads(
        actions.filter(_delivered_after("loaded_at", watermark)), load_month
    ):
        loads.append(
            IncrementalLoad(
                watermark, load.through, _merge_oldest_ranges(load.ranges), load.n_rows
            )
        )
        watermark = load.through
    return loads


def reconcile_late_arrivals(
    actions: DataFrame, checkpoint: LoadCheckpoint
) -> tuple[DataFrame, LoadCheckpoint] | None:
    """Recompute totals for the keys of processed load dates that have gained rows.

    Returns the totals and an updated checkpoint, or None if no load date has gained rows.

    Late rows are indistinguishable from processed ones, so the processed rows must still be in the
    table. If some are missing, this raises ``ValueError`` rather than undercount the totals.
    """
    if checkpoint.through is None:
        return None
    past_actions = actions.filter(~_delivered_after("loaded_at", checkpoint.through))
    n_rows = Counter(dict(past_actions.groupBy(_delivery_day()).count().collect()))
    added_by_day = n_rows - Counter(checkpoint.n_rows)
    missing_by_day = Counter(checkpoint.n_rows) - n_rows
    if not added_by_day:
        return None
    if missing_by_day:
        raise ValueError(
            f"more rows came for the delivery of {min(added_by_day)}, but they cannot be totalled: "
            f"rows delivered on {min(missing_by_day)} are no longer in the table"
        )
    affected_actions = past_actions.filter(_delivery_day().isin(*added_by_day))
    [summary] = _summarize_loads(affected_actions, lit(0))
    totals = (
        past_actions.filter(_in_day_ranges(_merge_oldest_ranges(summary.ranges)))
        .groupBy("user_id", "a_date", "a_type")
        .agg(
            F.sum("a_num").alias("a_num_sum"),
            count("*").alias("n_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
            bool_or(_delivery_day().isin(*added_by_day)).alias("is_touched"),
        )
    )
    return totals.filter("is_touched").drop("is_touched"), LoadCheckpoint(
        checkpoint.through, dict(n_rows)
    )
