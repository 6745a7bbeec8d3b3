"""Approximate aggregations over the action table that avoid shuffling by user."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union,
    lag,
    lit,
    sequence,
    when,
)

from ordercast.functions.windows import TRAILING_DAYS, DateWindow
from ordercast.sources.schemas import SUMMED_ACTION_TYPES

# 2^14 buckets give a standard error of 0.8%.
SKETCH_BITS = 14
HEAVY_HITTER_SHARE = 0.0015


def _extend_window_sketch(sketch: Column, length: int, target_length: int) -> Column:
    """Extend each day's trailing-window sketch to a longer window by unioning lagged sketches.

    A window of length 3 covers four days, so length 7 is its union with the same window four days
    earlier. For other lengths the windows may overlap, which does not affect the union.
    """
    date_order = Window.orderBy("cutoff_date")
    lag_days = range(target_length - length, 0, -(length + 1))
    return reduce(
        hll_union, [lag(sketch, days).over(date_order) for days in lag_days], sketch
    )


def estimate_active_users(actions: DataFrame, cutoffs: DateWindow) -> DataFrame:
    """Estimate distinct users who browsed or followed, per cutoff date and trailing window.

    Actions are aggregated into one HyperLogLog sketch per day. All later steps process one row per
    calendar day, regardless of data volume.
    """
    date_range = DateWindow(
        cutoffs.start - timedelta(days=max(TRAILING_DAYS)), cutoffs.last_day
    )
    calendar = actions.sparkSession.tvf.explode(
        sequence(lit(date_range.start), lit(date_range.end))
    )
    sketches = (
        actions.filter(
            date_range.contains("a_date") & col("a_type").isin(*SUMMED_ACTION_TYPES)
        )
        .select("a_date", "user_id")
        .unionByName(calendar.toDF("a_date"), allowMissingColumns=True)
        .groupBy(col("a_date").alias("cutoff_date"))
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("users_0"))
    )
    for length, target_length in pairwise((0, *TRAILING_DAYS)):
        sketch = _extend_window_sketch(col(f"users_{length}"), length, target_length)
        sketches = sketches.withColumn(f"users_{target_length}", sketch)
    estimates = ", ".join(f"{n}, hll_sketch_estimate(users_{n})" for n in TRAILING_DAYS)
    return sketches.filter(cutoffs.contains("cutoff_date")).selectExpr(
        "cutoff_date",
        f"stack({len(TRAILING_DAYS)}, {estimates}) AS (window_days, n_users)",
    )


def find_heavy_hitters(
    actions: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return users with at least ``min_share`` of the action rows, with their exact counts.

    A frequent-items pass finds at most ``2 / min_share`` candidates, with no false negatives. A
    second pass counts rows per candidate, combining all other users into one group.
    """
    users = actions.select("user_id").filter("user_id IS NOT NULL")
    candidates = users.freqItems(["user_id"], support=min_share / 2).first()[0]
    is_candidate = expr(f"user_id IN ({', '.join(map(str, candidates)) or 'NULL'})")
    return (
        users.groupBy(when(is_candidate, col("user_id")).alias("user_id"))
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "row_share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
        )
        .filter(col("user_id").isNotNull() & (col("row_share") >= min_share))
    )
