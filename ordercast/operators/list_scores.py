"""Score ranked lists against the actual buyers and their order dates.

Entries can be skewed by both list and user, so row numbers are assigned in blocks, and entries are
pre-aggregated per user or salted before they are joined to the buyers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from ordercast.functions.scoring import (
    DATE_SCORE_WEIGHT,
    USER_SCORE_WEIGHT,
    combined_score,
    date_credit,
    position_weight,
    position_decile,
)
from ordercast.operators.ranking import (
    add_row_numbers_by_position,
    add_row_numbers_by_order,
)
from ordercast.operators.skew import join_with_salt


def number_entries(submissions: DataFrame) -> DataFrame:
    """Add a consecutive ``entry_no``, the list's ``n_entries`` and the entry's ``weight``."""
    return (
        add_row_numbers_by_position(submissions, "submission_id", "list_pos")
        .withColumnsRenamed({"row_no": "entry_no", "group_size": "n_entries"})
        .withColumn("weight", position_weight(col("entry_no")))
    )


def first_entries(entries: DataFrame) -> DataFrame:
    """Keep each user's first entry per list, summing ``weight`` over all of their entries."""
    return entries.groupBy("submission_id", "user_id").agg(
        F.min("entry_no").alias("entry_no"),
        min_by("pred_date", "entry_no").alias("pred_date"),
        F.max("n_entries").alias("n_entries"),
        F.sum("weight").alias("weight"),
    )


def _entry_date_credit() -> Column:
    return date_credit(date_diff("pred_date", "true_date"))


def _count_buyers(buyers: DataFrame) -> Column:
    return buyers.select(count("true_date")).scalar()


def _with_combined_score(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "score", combined_score(col("user_score"), col("date_score"))
    )


def positional_scores(submissions: DataFrame, buyers: DataFrame) -> DataFrame:
    """Score lists by exact position: entry i is a hit only if its user was the i-th to order.

    The date score is the mean credit over all entries that match a buyer and have a predicted date.
    """
    ground_truth = add_row_numbers_by_order(buyers, [], ["true_date", "user_id"]).drop(
        "group_size"
    )
    labelled = join_with_salt(
        number_entries(submissions), ground_truth, "user_id", "left"
    )
    hit_weight = when(col("row_no") == col("entry_no"), col("weight")).otherwise(0.0)
    return _with_combined_score(
        labelled.groupBy("submission_id").agg(
            count("*").alias("n_entries"),
            count(_entry_date_credit()).alias("n_scored"),
            (F.sum(hit_weight) / F.sum("weight")).alias("user_score"),
            avg(_entry_date_credit()).alias("date_score"),
        )
    )


def _hit_aggregates(position_col: str, weight: Column) -> list[Column]:
    """Build the ``n_hits`` and ``user_score`` aggregates, counting a buyer at any position."""
    hit_weight = when(col("true_date").isNotNull(), position_weight(col(position_col)))
    return [
        count("true_date").alias("n_hits"),
        (F.sum(hit_weight.otherwise(0.0)) / F.sum(weight)).alias("user_score"),
    ]


def membership_scores(deduped_entries: DataFrame, buyers: DataFrame) -> DataFrame:
    """Score the output of ``first_entries``, counting a buyer at any position as a hit.

    The date score is averaged over all buyers, so buyers missing from a list lower it.
    """
    totals = (
        deduped_entries.join(buyers, "user_id", "left")
        .groupBy("submission_id")
        .agg(
            *_hit_aggregates("entry_no", col("weight")),
            F.sum(_entry_date_credit()).alias("credit"),
        )
    )
    date_score = coalesce(try_divide("credit", _count_buyers(buyers)), lit(0.0))
    return _with_combined_score(
        totals.withColumn("date_score", date_score).drop("credit")
    )


def membership_score_errors(deduped_entries: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute each list's membership score and standard error, treating users as independent.

    Both score components are ratios of sums over users, so the delta method applies. A user's
    influence on a ratio is their residual divided by its denominator. The residual is
    ``hit - user_score * weight`` for the user score and ``credit - date_score`` (buyers only) for
    the date score. The variance is the sum of squared influences, expanded here so that it can be
    computed in a single pass. Entries with a null user do not count as samples.
    """
    is_buyer = col("true_date").isNotNull()
    terms = deduped_entries.join(buyers, "user_id", "left").select(
        "submission_id",
        "weight",
        when(col("user_id").isNotNull(), col("weight")).alias("drawn"),
        when(is_buyer, col("weight")).alias("bought"),
        when(is_buyer, position_weight(col("entry_no"))).alias("hit"),
        _entry_date_credit().alias("credit"),
    )
    term_exprs = [
        "weight",
        "bought",
        "hit",
        "credit",
        "hit * hit",
        "hit * drawn",
        "drawn * drawn",
    ]
    term_exprs += ["credit * credit", "hit * credit", "drawn * credit"]
    sums = (
        terms.groupBy("submission_id")
        .agg(*[zeroifnull(F.sum(F.expr(expr))).alias(expr) for expr in term_exprs])
        .withColumn("n_buyers", greatest(_count_buyers(buyers), lit(1)))
    )
    user_score = sums["hit"] / sums["weight"]
    date_score = sums["credit"] / sums["n_buyers"]
    user_scale = USER_SCORE_WEIGHT / sums["weight"]
    date_scale = DATE_SCORE_WEIGHT / sums["n_buyers"]
    user_sum_sq = sums["hit * hit"] - user_score * (
        2 * sums["hit * drawn"] - user_score * sums["drawn * drawn"]
    )
    date_sum_sq = sums["credit * credit"] - date_score * sums["credit"]
    cross_term = (
        sums["hit * credit"]
        - user_score * sums["drawn * credit"]
        - date_score * (sums["hit"] - user_score * sums["bought"])
    )
    variance = (
        user_scale**2 * user_sum_sq
        + date_scale**2 * date_sum_sq
        + 2 * user_scale * date_scale * cross_term
    )
    return sums.select(
        "submission_id",
        combined_score(user_score, date_score).alias("score"),
        sqrt(greatest(variance, lit(0.0))).alias("standard_error"),
    )


def own_list_scores(judged: DataFrame) -> DataFrame:
    """Return one row of scores for a ``build_top_list`` result labelled with ``true_date``."""
    hit_aggs = _hit_aggregates("list_pos", position_weight(col("list_pos")))
    return _with_combined_score(
        judged.agg(*hit_aggs, avg(_entry_date_credit()).alias("date_score"))
    )


def leaderboard(submissions: DataFrame, buyers: DataFrame) -> DataFrame:
    """Rank lists by their ``membership_scores``, breaking ties by ascending submission ID."""
    scores = membership_scores(first_entries(number_entries(submissions)), buyers)
    ranked = add_row_numbers_by_order(
        scores, [], [F.round("score", 9).desc(), "submission_id"]
    )
    rank = col("row_no").cast("int").alias("place")
    return ranked.select(
        "submission_id", rank, "n_hits", "user_score", "date_score", "score"
    )


def date_errors(submissions: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute each list's distribution of errors in days, with each error's score contribution."""
    complete_entries = submissions.filter(
        "user_id IS NOT NULL AND pred_date IS NOT NULL"
    )
    error_counts = (
        join_with_salt(complete_entries, buyers, "user_id", "inner")
        .groupBy(
            "submission_id", date_diff("pred_date", "true_date").alias("error_days")
        )
        .agg(count("*").alias("n_entries"))
    )
    submission_window = Window.partitionBy("submission_id")
    n_scored = F.sum("n_entries").over(submission_window)
    cumulative_count = F.sum("n_entries").over(submission_window.orderBy("error_days"))
    return error_counts.withColumns(
        {
            "cumulative_share": cumulative_count / n_scored,
            "score_part": col("n_entries") * date_credit(col("error_days")) / n_scored,
        }
    )


def metrics_by_decile(submissions: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute cumulative hits, precision, recall and user score at each decile of each list."""
    entries = number_entries(submissions)
    hits = first_entries(entries).join(buyers, "user_id", "left_semi")

    def aggregate_by_decile(
        df: DataFrame, count_col: str, weight_col: str
    ) -> DataFrame:
        return df.groupBy(
            "submission_id", position_decile("entry_no", "n_entries").alias("first")
        ).agg(
            count("*").alias(count_col),
            F.sum(position_weight(col("entry_no"))).alias(weight_col),
        )

    totals = (
        aggregate_by_decile(entries, "n_kept", "kept_weight")
        .unionByName(
            aggregate_by_decile(hits, "n_hits", "hit_weight"), allowMissingColumns=True
        )
        .withColumn("tenth", explode(sequence("first", lit(10))))
        .groupBy("submission_id", "tenth")
        .agg(
            F.sum("n_kept").alias("n_kept"),
            zeroifnull(F.sum("n_hits")).alias("n_hits"),
            (zeroifnull(F.sum("hit_weight")) / F.sum("kept_weight")).alias(
                "user_score"
            ),
        )
    )
    return totals.select(
        "submission_id",
        "tenth",
        "n_kept",
        "n_hits",
        (col("n_hits") / col("n_kept")).alias("hit_rate"),
        try_divide("n_hits", _count_buyers(buyers)).alias("recall"),
        "user_score",
    )
