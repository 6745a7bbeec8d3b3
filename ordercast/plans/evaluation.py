"""Jobs that rank, validate and evaluate external submissions and model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercast.functions.windows import DateWindow
from ordercast.operators import list_scores, lists, model_quality
from ordercast.operators.blending import blend_scores
from ordercast.operators.features import listed_users
from ordercast.operators.labels import buyers
from ordercast.periods import REPORT_MONTH
from ordercast.sources.folders import materialize, resolve_output_folder, write_table
from ordercast.sources.handover import write_submission_per_model
from ordercast.sources.tables import read_table


def _read_table_and_buyers(
    spark: SparkSession, data_dir: str, table: str, month: DateWindow
) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, data_dir, "user_orders")
    return read_table(spark, data_dir, table), buyers(orders, month)


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, month: DateWindow
) -> DataFrame:
    return model_quality.label_predictions(
        *_read_table_and_buyers(spark, data_dir, "outside_scores", month)
    )


def scores_to_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: DateWindow = REPORT_MONTH,
    list_length: int = lists.LIST_LENGTH,
) -> DataFrame:
    """Convert raw scores to ranked submissions with predicted dates and write one CSV per model.

    The predicted day is the absolute estimate truncated to whole days, or 30 if it is invalid.
    Each submission holds the top ``list_length`` users, ordered by day, then descending
    probability. Files are written to ``submissions``, overwriting those of a previous run.
    """
    scores = read_table(spark, data_dir, "outside_scores")
    entries = materialize(
        lists.build_top_list_per_model(scores, month.start, list_length)
    )
    write_submission_per_model(entries, resolve_output_folder(spark, output_dir))
    return entries


def blended_outside_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the external models' probabilities and day estimates into one forecast per user.

    No model covers every user, and their errors partly cancel out. ``prob`` is derived from the
    mean log odds of the ``n_models`` valid probabilities; ``day_estimate`` is the mean absolute
    estimate.
    """
    return blend_scores(read_table(spark, data_dir, "outside_scores"))


def submission_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: DateWindow = REPORT_MONTH,
    list_length: int = lists.LIST_LENGTH,
) -> DataFrame:
    """Validate submission lengths, users and dates, writing invalid rows to ``faulty_entries``.

    Returns one row per submission with counts of null, unknown and duplicate users and of dates
    that are null or outside the month. ``accepted`` requires no invalid entries and at most
    ``list_length`` entries in total.
    """
    submissions = read_table(spark, data_dir, "submissions")
    users = listed_users(read_table(spark, data_dir, "user_profiles"))
    invalid_entries = write_table(
        lists.faulty_entries(submissions, users, month),
        f"{resolve_output_folder(spark, output_dir)}/faulty_entries",
    )
    return lists.validate_submissions(submissions, invalid_entries, list_length)


def submission_score(
    spark: SparkSession, data_dir: str, month: DateWindow = REPORT_MONTH
) -> DataFrame:
    """Score each submission on exact position matches and date accuracy.

    The month's buyers are sorted by first order date, then user ID; entry i is a hit if it matches
    the i-th buyer. ``date_score`` is the mean over the ``n_scored`` entries that predict a date
    for an actual buyer. If there are none, ``date_score`` and ``score`` are null.
    """
    return list_scores.positional_scores(
        *_read_table_and_buyers(spark, data_dir, "submissions", month)
    )


def submission_leaderboard(
    spark: SparkSession, data_dir: str, month: DateWindow = REPORT_MONTH
) -> DataFrame:
    """Rank submissions by a score that rewards buyers at any position and penalizes missed buyers.

    A buyer's first entry is a hit; duplicates and null users are misses but keep their weight. The
    date score is normalized by the total buyer count, so a short, conservative list has no edge.
    """
    return list_scores.leaderboard(
        *_read_table_and_buyers(spark, data_dir, "submissions", month)
    )


def submission_score_errors(
    spark: SparkSession, data_dir: str, month: DateWindow = REPORT_MONTH
) -> DataFrame:
    """Estimate each leaderboard score's standard error to assess whether a lead is significant.

    The error reflects sampling variation across users from the same population. It does not
    capture month-to-month variation.
    """
    submissions, actual_buyers = _read_table_and_buyers(
        spark, data_dir, "submissions", month
    )
    first_entries = list_scores.first_entries(list_scores.number_entries(submissions))
    return list_scores.membership_score_errors(first_entries, actual_buyers)


def date_error_distribution(
    spark: SparkSession, data_dir: str, month: DateWindow = REPORT_MONTH
) -> DataFrame:
    """Break down each submission's date score by signed prediction error in days.

    Returns one row per submission and ``error_days``, which is negative for an early forecast. A
    submission's ``score_part`` values sum to its date score in ``submission_score``.
    """
    return list_scores.date_errors(
        *_read_table_and_buyers(spark, data_dir, "submissions", month)
    )


def list_length_score_curve(
    spark: SparkSession, data_dir: str, month: DateWindow = REPORT_MONTH
) -> DataFrame:
    """Compute cumulative precision, recall and user score by decile to help choose a list length.

    Returns ten rows per submission, each evaluating the top ``n_kept`` entries. Hits follow the
    leaderboard definition, and ``recall`` is hits divided by the month's total buyer count.
    """
    return list_scores.metrics_by_decile(
        *_read_table_and_buyers(spark, data_dir, "submissions", month)
    )


def threshold_confusion_counts(
    spark: SparkSession, data_dir: str, month: DateWindow = REPORT_MONTH
) -> DataFrame:
    """Compute each model's confusion matrix and F1 at probability thresholds from 5% to 95%.

    Returns one row per model and threshold. A probability at or above the threshold predicts a
    purchase. Probabilities outside [0, 1] are excluded, and each user is counted once.
    """
    return model_quality.compute_confusion_counts(
        _read_labelled_predictions(spark, data_dir, month)
    )


def model_ranking_quality(
    spark: SparkSession, data_dir: str, month: DateWindow = REPORT_MONTH
) -> DataFrame:
    """Compute exact ROC AUC, log loss and mean squared error over each model's scored users.

    Returns one row per model. ``roc_area`` is the probability that a buyer outranks a non-buyer,
    with ties counted as half. It measures ranking only; the two losses also reflect calibration.
    """
    return model_quality.compute_ranking_metrics(
        _read_labelled_predictions(spark, data_dir, month)
    )


def score_decile_lift(
    spark: SparkSession, data_dir: str, month: DateWindow = REPORT_MONTH
) -> DataFrame:
    """Compare predicted and actual purchase rates by score decile for each model.

    Decile 1 has the highest probabilities. ``lift`` is the decile's purchase rate divided by that
    of all the model's users, and ``captured`` is the cumulative share of buyers among those users.
    """
    return model_quality.compute_decile_lift(
        _read_labelled_predictions(spark, data_dir, month)
    )
