"""Test that model selection runs expensive steps once per distinct row, not per user or iteration."""

import pytest

from ordercast.models import classifiers, linear
from ordercast.plans import training
from tests import brute_force
from tests.helpers import collect_sorted_rows, load_training_and_scoring_sets


def test_duplicate_rows_are_scored_once_and_metrics_count_all_users(
    spark, awkward_dir, monkeypatch
):
    original_with_prob = classifiers.BoostedClassifier.with_prob
    scoring_calls = []

    def score_and_record(model, df):
        scoring_calls.append((model, df.count()))
        return original_with_prob(model, df)

    monkeypatch.setattr(classifiers.BoostedClassifier, "with_prob", score_and_record)
    report_df = training.classifier_model_selection(
        spark, awkward_dir, depths=[2], n_trees=3
    )

    scoring_set = load_training_and_scoring_sets(awkward_dir)[1].select(
        [*classifiers.INPUTS, "bought"]
    )
    [(model, n_scored)], metrics = (
        scoring_calls,
        report_df.filter("candidate = 'boosted_2'").first(),
    )
    assert (
        n_scored
        == len(set(collect_sorted_rows(scoring_set)))
        < len(scoring_set)
        == metrics.n_users
    )
    predictions = original_with_prob(
        model, spark.createDataFrame(scoring_set)
    ).toArrow()
    assert metrics.roc_area == pytest.approx(
        brute_force.roc_area(predictions["prob"], predictions["bought"])
    )
    assert metrics.log_loss == pytest.approx(
        brute_force.log_loss(predictions["prob"], predictions["bought"])
    )


def test_logistic_regression_iterates_over_matrix_blocks(spark, monkeypatch):
    train_df = spark.range(2_000).selectExpr(
        "id AS x", "int(id > pmod(hash(id), 2000)) AS y"
    )
    original_reduce, block_counts = linear._reduce, []

    def reduce_and_record(design, prepare):
        block_counts.append(design.count())
        return original_reduce(design, prepare)

    monkeypatch.setattr(linear, "_reduce", reduce_and_record)
    assert (
        linear.fit_logistic_regression(train_df, ["x"], "y", 1.0).coefficients["x"] > 0
    )
    assert max(block_counts) <= 8
