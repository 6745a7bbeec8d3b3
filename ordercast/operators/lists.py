"""Build ranked lists of users with forecast dates, and validate submitted lists."""

from __future__ import annotations

import itertools
import logging
import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    count,
    count_if,
    greatest,
    lit,
    nanvl,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from ordercast.functions.scoring import (
    forecast_date,
    forecast_day,
    sanitize_day_estimate,
)
from ordercast.functions.windows import DateWindow
from ordercast.operators.ranking import add_row_numbers_by_order
from ordercast.operators.skew import join_lookup, join_with_salt
from ordercast.sources.folders import materialize

LIST_LENGTH = 50_000
# Above this multiple of the list length, it is cheaper to prune by cutoff date before sorting.
FULL_SORT_THRESHOLD = 10
# Maximum rows ranked in one task, as a multiple of the larger of list length and sample size.
RANKED_AT_ONCE = 3
PIVOT_SAMPLE_SIZE = 2_000
# Maps each error count column to the failure reason it counts.
VALIDATION_ERRORS = {
    "n_null_users": "null_user",
    "n_unlisted": "unlisted_user",
    "n_repeats": "repeated_user",
    "n_bad_dates": "bad_date",
}

log = logging.getLogger(__name__)


def _ranking_order() -> list[Column]:
    """Return the sort keys: date, descending probability (nulls and NaNs last), then user ID."""
    return [
        F.col("pred_date"),
        nanvl("prob", lit(None)).desc_nulls_last(),
        F.col("user_id"),
    ]


def top_k_candidates(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """Return a bounded superset of the first ``k`` rows in ascending order, nulls last.

    Each iteration picks a pivot from a sample and verifies that at least ``k`` rows sort at or
    before it, retaining about 1% of the rows. Tied rows are kept or dropped together. The input is
    scanned repeatedly, so it should be materialized.
    """
    key_parts = [part for col in order_by for part in (col.isNull(), col)]
    sort_key = struct(
        *[part.alias(f"part_{i}") for i, part in enumerate(key_parts)]
    ).alias("key")
    n_rows, seeds = df.count(), itertools.count()
    while n_rows > RANKED_AT_ONCE * max(k, PIVOT_SAMPLE_SIZE):
        expected_rank = PIVOT_SAMPLE_SIZE * k / n_rows
        sample = df.select(sort_key).sample(PIVOT_SAMPLE_SIZE / n_rows, next(seeds))
        pivot = sample.orderBy("key").take(
            math.ceil(expected_rank + 4 * math.sqrt(expected_rank) + 4)
        )[-1]
        candidates = df.filter(
            sort_key <= struct(*map(lit, pivot.key)).cast(sample.schema[0].dataType)
        )
        if (n_candidates := candidates.count()) == n_rows:
            break
        if n_candidates >= k:
            df, n_rows = candidates, n_candidates
    return df


def rank_top_k(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows with their rank as ``list_pos``.

    Ranking runs in a single task, so the input is pruned with ``top_k_candidates`` first.
    """
    position = row_number().over(
        Window.orderBy([col.asc_nulls_last() for col in order_by])
    )
    ranked = top_k_candidates(df, order_by, k).select(
        position.cast("bigint").alias("list_pos"), "*"
    )
    return ranked.filter(F.col("list_pos") <= k)


def build_top_list(predictions: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Return the top users, ordered by forecast day, descending probability, then user ID.

    Users are ranked by their estimated day even when their forecast date is capped at ``date.max``.
    """
    users = materialize(
        predictions.select("user_id", "prob", "pred_date", "day_estimate")
    )
    if n_capped := users.filter(f"pred_date = DATE'{date.max}'").count():
        log.warning("the forecast of %d user(s) is written as %s", n_capped, date.max)
    order_by = [forecast_day(F.col("day_estimate")), -F.col("prob"), F.col("user_id")]
    return rank_top_k(users, order_by, length).drop("day_estimate")


def _prune_late_days(predictions: DataFrame, length: int) -> DataFrame:
    """Drop rows after the cutoff date at which their model's list reaches ``length`` entries.

    The join key is a hash of the model name, which keeps the lookup table fixed-width. On a hash
    collision both models get the later cutoff, which only retains more rows than necessary.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("model_name").orderBy("pred_date")
    )
    cutoff_dates = (
        predictions.distinct()
        .groupBy("model_name", "pred_date")
        .count()
        .withColumn("n_earlier", cumulative_count - F.col("count"))
        .filter(F.col("n_earlier") < length)
        .groupBy(xxhash64("model_name").alias("model_key"))
        .agg(F.max("pred_date").alias("last_day"))
    )
    keyed = predictions.withColumn("model_key", xxhash64("model_name"))
    with_cutoffs = join_lookup(keyed, materialize(cutoff_dates), "model_key", "inner")
    return with_cutoffs.filter("pred_date <= last_day").select(predictions.columns)


def build_top_list_per_model(
    scores: DataFrame, start: date, length: int = LIST_LENGTH
) -> DataFrame:
    """Build each model's ranked list and forecast dates from probabilities and day estimates."""
    pred_date = forecast_date(sanitize_day_estimate(F.col("day_estimate")), start)
    predictions = scores.select(
        "model_name", "user_id", "prob", pred_date.alias("pred_date")
    )
    if scores.count() > FULL_SORT_THRESHOLD * length:
        predictions = _prune_late_days(predictions, length)
    return (
        add_row_numbers_by_order(
            predictions.distinct(), ["model_name"], _ranking_order()
        )
        .filter(F.col("row_no") <= length)
        .select("model_name", F.col("row_no").alias("list_pos"), "user_id", "pred_date")
    )


def faulty_entries(
    submissions: DataFrame, users: DataFrame, month: DateWindow
) -> DataFrame:
    """Return the entries that fail validation, each with an array of failure ``reasons``."""
    # Only duplicate and unlisted users need to be joined back to the entries.
    flagged_users = (
        submissions.filter("user_id IS NOT NULL")
        .groupBy("submission_id", "user_id")
        .agg(F.min("list_pos").alias("first_pos"), count("*").alias("n_entries"))
        .join(users.withColumn("listed", lit(True)), "user_id", "left")
        .filter("n_entries > 1 OR listed IS NULL")
        .selectExpr(
            "submission_id", "user_id", "first_pos", "listed IS NULL AS unlisted"
        )
    )
    checks = {
        "null_user": F.col("user_id").isNull(),
        "unlisted_user": F.col("unlisted"),
        "repeated_user": F.col("list_pos") > F.col("first_pos"),
        "bad_date": ~month.contains("pred_date").eqNullSafe(True),
    }
    reasons = array_compact(
        array(*[when(failed, reason) for reason, failed in checks.items()])
    )
    return (
        join_with_salt(submissions, flagged_users, ["submission_id", "user_id"], "left")
        .select(*submissions.columns, reasons.alias("reasons"))
        .filter(size("reasons") > 0)
    )


def validate_submissions(
    submissions: DataFrame, invalid_entries: DataFrame, max_length: int = LIST_LENGTH
) -> DataFrame:
    """Count entries and errors per list, accepting error-free lists within ``max_length``."""
    error_counts = invalid_entries.groupBy("submission_id").agg(
        *[
            count_if(array_contains("reasons", reason)).alias(name)
            for name, reason in VALIDATION_ERRORS.items()
        ]
    )
    return (
        submissions.groupBy("submission_id")
        .agg(count("*").alias("n_entries"))
        .join(error_counts, "submission_id", "left")
        .fillna(0, list(VALIDATION_ERRORS))
        .withColumn(
            "accepted",
            (F.col("n_entries") <= max_length) & (greatest(*VALIDATION_ERRORS) == 0),
        )
    )
