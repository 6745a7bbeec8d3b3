"""Test building, writing, validating and scoring ranked submission lists."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from ordercast.operators import lists
from ordercast.plans import evaluation, evaluation_sql
from tests import made_up_shop
from tests.helpers import (
    assert_tables_equal,
    read_csv_files,
    collect_sorted_rows,
    run_sql,
)


def orders(**first_order_days):
    return [
        (int(user[1:]), 1, 1, f"2017-02-{day:02}", 1, 1, "2017-03-01 02:00:00")
        for user, day in first_order_days.items()
    ]


def test_scores_match_hand_computed_values(spark, tmp_path):
    data_dir = made_up_shop.write(
        tmp_path,
        user_orders=orders(u1=2, u9=3, u3=4),
        submissions=[
            (1, 10, 1, "2017-02-02"),
            (1, 20, 2, "2017-02-03"),
            (1, 30, 3, "2017-02-07"),
        ],
    )
    assert tuple(evaluation.submission_score(spark, data_dir).first()) == pytest.approx(
        (1, 3, 2, 0.7142808884, 0.7631578947, 0.7436070922)
    )
    leader = evaluation.submission_leaderboard(spark, data_dir).first()
    assert (leader.user_score, leader.date_score) == pytest.approx(
        (0.7142808884, 29 / 19 / 3)
    )


def test_writes_one_file_per_model_in_rank_order(spark, awkward_dir, medium_dir, out):
    evaluation.scores_to_submission(spark, awkward_dir, out)
    entries_df = evaluation.scores_to_submission(
        spark, medium_dir, out, list_length=1500
    )

    reference_sql = (
        f"FROM ({evaluation_sql.SCORES_TO_SUBMISSION}) WHERE list_pos <= 1500"
    )
    assert_tables_equal(entries_df, run_sql(reference_sql, medium_dir))
    rows = collect_sorted_rows(entries_df)
    output_files = {
        path.name: read_csv_files(path)
        for path in Path(out, "submissions").glob("model_name=*")
    }
    assert output_files == {
        f"model_name={model}": [
            [
                ["user_id", "pred_date"],
                *([str(r[2]), str(r[3])] for r in rows if r[0] == model),
            ]
        ]
        for model in {row[0] for row in rows}
    }


@pytest.mark.parametrize("length", [1, 5, 16])
def test_top_k_list_is_prefix_of_full_ranking(spark, awkward_dir, length):
    entries_df = evaluation.scores_to_submission(spark, awkward_dir, list_length=length)
    reference_sql = (
        f"FROM ({evaluation_sql.SCORES_TO_SUBMISSION}) WHERE list_pos <= {length}"
    )
    assert_tables_equal(entries_df, run_sql(reference_sql, awkward_dir))


def test_path_unsafe_model_names_get_separate_files(spark, tmp_path, out):
    # Synthetic model names, none of which is safe to use as a directory name.
    model_names = ["", " ", "../up", "模型一", "模型二", "x" * 500, "x" * 501]
    scores = [(user_id, name, 0.5, 1.0) for user_id, name in enumerate(model_names)]
    data_dir = made_up_shop.write(tmp_path / "data", outside_scores=scores)

    entries_df = evaluation.scores_to_submission(spark, data_dir, out)

    assert [row[0] for row in collect_sorted_rows(entries_df)] == sorted(model_names)
    output_files = [
        read_csv_files(partition_dir)
        for partition_dir in Path(out, "submissions").glob("model_name=*")
    ]
    assert sorted(output_files) == [
        [[["user_id", "pred_date"], [str(user_id), "2017-02-02"]]]
        for user_id in range(len(model_names))
    ]


def test_writes_invalid_entries_with_all_failure_reasons(spark, tmp_path, out):
    valid_date = "2017-02-28"
    data_dir = made_up_shop.write(
        tmp_path,
        user_profiles=[(1, 30, 0, 1), (1, 30, 0, 1), (2, 30, 0, 1)],
        submissions=[
            *[
                (1, 1, 1, valid_date),
                (1, 2, 1, valid_date),
                (1, 3, None, valid_date),
                (1, 4, None, None),
            ],
            *[(1, 5, 9, valid_date), (1, 6, 9, "2017-03-01")],
            *[(2, 1, 1, valid_date), (3, 1, 1, valid_date), (3, 2, 2, valid_date)],
        ],
    )
    validation_df = evaluation.submission_validation(
        spark, data_dir, out, list_length=1
    )
    assert collect_sorted_rows(validation_df) == [
        (1, 6, 2, 2, 2, 2, False),
        (2, 1, 0, 0, 0, 0, True),
        (3, 2, 0, 0, 0, 0, False),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/faulty_entries").select("list_pos", "reasons")
    ) == [
        (2, ["repeated_user"]),
        (3, ["null_user"]),
        (4, ["null_user", "bad_date"]),
        (5, ["unlisted_user"]),
        (6, ["unlisted_user", "repeated_user", "bad_date"]),
    ]


def test_score_contributions_sum_to_date_score(spark, medium_dir):
    score_totals = Counter()
    for row in evaluation.date_error_distribution(spark, medium_dir).collect():
        score_totals[row.submission_id] += row.score_part
    scores_df = evaluation.submission_score(spark, medium_dir).select(
        "submission_id", "date_score"
    )
    assert score_totals == pytest.approx(dict(scores_df.dropna().collect()))


@pytest.mark.parametrize("partitions", [3, 120])
def test_top_k_candidate_count_scales_with_k_not_partition_count(spark, partitions):
    exprs_with_ties = [
        "nullif(id % 3, 0) AS day",
        "double(id % 2) AS prob",
        "id AS user_id",
    ]
    df = spark.range(400_000, numPartitions=partitions).selectExpr(*exprs_with_ties)
    sort_keys = [col("day"), -col("prob"), col("user_id")]

    assert (
        3_000
        <= lists.top_k_candidates(df, sort_keys, 3_000).count()
        <= lists.RANKED_AT_ONCE * 3_000
    )
    entries_df = lists.rank_top_k(df, sort_keys, 3_000).select("list_pos", "user_id")
    assert collect_sorted_rows(entries_df) == list(
        enumerate(range(1, 18_000, 6), start=1)
    )


def test_users_with_clamped_dates_are_ranked_by_unclamped_day(spark, caplog):
    estimates = [(1, 0.9, 5e30), (2, 0.1, -4e9), (3, 0.5, 4e9 + 0.5), (4, 0.7, 4e9 + 1)]
    scored_df = spark.createDataFrame(
        estimates, "user_id bigint, prob double, day_estimate double"
    )
    entries_df = lists.build_top_list(scored_df.withColumn("pred_date", lit(date.max)))
    assert [row[1] for row in collect_sorted_rows(entries_df)] == [3, 2, 4, 1]
    assert "4 user(s) is written as 9999-12-31" in caplog.text
