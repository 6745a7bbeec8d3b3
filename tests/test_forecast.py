"""Tests for the boosted classifier and the jobs that use it.

Model quality is evaluated on the following month with all 100 trees. Tests of job behaviour,
which does not depend on the number of trees, train only a few.
"""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import SparkContext

from ordercast import periods
from ordercast.concurrency import run_concurrently
from ordercast.errors import MissingColumnsError, NothingToLearnError
from ordercast.models import classifiers
from ordercast.models.classifiers import INPUTS
from ordercast.models.forecaster import DAY_INPUTS, Forecaster
from ordercast.models.saved import CLASSIFIER, ModelStore
from ordercast.operators.training_sets import build_training_set
from ordercast.plans import exports_sql, forecast, training
from ordercast.sources import folders
from ordercast.sources.tables import read_shop_tables
from tests import brute_force, made_up_shop
from tests.helpers import (
    assert_tables_equal,
    read_csv_files,
    get_file_mtimes,
    simulate_partial_write,
    collect_sorted_rows,
    run_sql,
    load_training_and_scoring_sets,
)

N_TREES = 4
SCORING_CUTOFF = periods.SCORING_CUTOFF


@pytest.fixture(scope="module")
def baselines(medium_dir):
    """Return May's labels, the ROC AUC of ranking by quantity, and a constant model's log loss."""
    training_set, scoring_set = load_training_and_scoring_sets(medium_dir)
    labels = scoring_set["bought"].to_numpy()
    baseline_auc = brute_force.roc_area(scoring_set["o_sku_sum"].fill_null(0), labels)
    return (
        labels,
        baseline_auc,
        brute_force.log_loss(np.mean(training_set["bought"]), labels),
    )


@pytest.fixture(scope="module")
def full_size(spark, medium_dir, tmp_path_factory):
    """Return job results with all 100 trees. Jobs run concurrently as a small fit uses one core."""
    boosted_dir, selection_dir = (
        str(tmp_path_factory.mktemp("models")) for _ in range(2)
    )
    jobs = {
        "calls": partial(
            training.boosted_purchase_classifier, spark, medium_dir, boosted_dir
        ),
        "selection": partial(
            training.classifier_model_selection, spark, medium_dir, selection_dir
        ),
        "curve": partial(training.boosting_learning_curve, spark, medium_dir),
        "backtest": partial(forecast.rolling_forecast_backtest, spark, medium_dir),
    }
    results = dict(zip(jobs, run_concurrently(spark, jobs.values()), strict=True))
    return SimpleNamespace(
        boosted_dir=boosted_dir, selection_dir=selection_dir, **results
    )


def test_boosted_classifier_meets_baseline_thresholds(spark, full_size, baselines):
    labels, baseline_auc, baseline_loss = baselines
    rows = collect_sorted_rows(full_size.calls)
    probs = np.array([row[1] for row in rows])
    assert brute_force.roc_area(probs, labels) >= baseline_auc - 0.01
    assert brute_force.log_loss(probs, labels) <= 0.9 * baseline_loss
    assert [row[2] for row in rows] == list(probs >= 0.5)
    assert ModelStore(spark, full_size.boosted_dir).has(CLASSIFIER)


def test_learning_curve_loss_decreases(full_size, baselines):
    curve = collect_sorted_rows(full_size.curve)
    tree_counts, train_loss, validation_loss, is_best = map(
        np.array, zip(*curve, strict=True)
    )
    assert list(tree_counts) == list(range(10, 101, 10))
    assert np.diff(train_loss).max() <= 0.001 and train_loss[-1] < train_loss[0]
    assert max(train_loss[-1], validation_loss[-1]) <= 0.9 * baselines[2]
    assert list(np.flatnonzero(is_best)) == [validation_loss.argmin()]


def test_learning_curve_loss_matches_model_with_same_tree_count(spark, awkward_dir):
    curve_df = training.boosting_learning_curve(spark, awkward_dir, n_trees=6, step=3)
    predictions = collect_sorted_rows(
        training.boosted_purchase_classifier(spark, awkward_dir, n_trees=3)
    )
    labels = load_training_and_scoring_sets(awkward_dir)[1]["bought"]
    loss = brute_force.log_loss([prob for _, prob, _ in predictions], labels)
    assert curve_df.where("n_trees = 3").first().next_loss == pytest.approx(loss)


def test_model_selection_evaluates_candidates_and_saves_best(
    spark, medium_dir, full_size, baselines
):
    labels, baseline_auc, baseline_loss = baselines
    results = full_size.selection.collect()
    assert {r.candidate for r in results} == {
        "logistic",
        "boosted_2",
        "boosted_3",
        "boosted_5",
    }
    for result in results:
        assert (result.n_users, result.n_buyers) == (len(labels), labels.sum())
        assert (
            abs(result.roc_area - baseline_auc) <= 0.05
            and result.log_loss < baseline_loss
        )
    [chosen] = [result for result in results if result.chosen]
    assert chosen.log_loss == min(result.log_loss for result in results)

    validation_df = build_training_set(
        read_shop_tables(spark, medium_dir), SCORING_CUTOFF
    )
    scored = (
        ModelStore(spark, full_size.selection_dir)
        .load(CLASSIFIER)
        .with_prob(validation_df)
        .toArrow()
    )
    assert chosen.roc_area == pytest.approx(
        brute_force.roc_area(scored["prob"], scored["bought"])
    )
    assert chosen.log_loss == pytest.approx(
        brute_force.log_loss(scored["prob"], scored["bought"])
    )


def test_feature_importance_identifies_predictive_feature(spark, tmp_path):
    loaded_at = "2017-06-01 02:00:00"
    follower_ids = range(0, 200, 2)
    data_dir = made_up_shop.write(
        tmp_path,
        user_profiles=[(user_id, 30, 0, 1) for user_id in range(200)],
        user_actions=[
            (user_id, 1, "2017-01-05", user_id % 7, 1, loaded_at)
            for user_id in range(200)
        ]
        + [(user_id, 1, "2017-01-05", 0, 2, loaded_at) for user_id in follower_ids],
        user_orders=[
            (user_id, 1, user_id, order_date, 1, 1, loaded_at)
            for user_id in follower_ids
            for order_date in ("2017-04-10", "2017-05-10")
        ],
    )
    importance_df = training.purchase_feature_importance(spark, data_dir, n_trees=10)
    first, *others = importance_df.orderBy("place").collect()
    assert {row.feature for row in (first, *others)} == set(INPUTS)
    assert first.feature == "action_2_0" and first.loss_without > 0.3
    assert first.importance == pytest.approx(1)
    assert [row.loss_without for row in others] == pytest.approx([0] * 7, abs=1e-9)


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir", "quiet_dir"])
def test_scores_and_submission_match_two_stage_reference(spark, request, out, data):
    data_dir = request.getfixturevalue(data)
    training_set, scoring_set = load_training_and_scoring_sets(data_dir)
    scores = collect_sorted_rows(
        forecast.saved_model_batch_scoring(spark, data_dir, n_trees=N_TREES)
    )
    user_ids, probs, pred_labels, day_estimates, pred_dates = zip(*scores, strict=True)

    targets = np.array(training_set["target_day"].to_pylist(), dtype=object)
    coefficients = brute_force.ridge(
        brute_force.build_design_matrix(training_set, DAY_INPUTS), targets, 1
    )
    design_matrix = np.column_stack(
        [brute_force.build_design_matrix(scoring_set, DAY_INPUTS[:-1]), pred_labels]
    )
    assert list(user_ids) == scoring_set["user_id"].to_pylist()
    assert list(pred_labels) == [p >= 0.5 for p in probs]
    assert day_estimates == pytest.approx(
        list(design_matrix @ coefficients), abs=1e-4, rel=1e-6
    )
    max_days = (date.max - SCORING_CUTOFF).days
    assert list(pred_dates) == [
        SCORING_CUTOFF + timedelta(min(int(abs(e)), max_days)) for e in day_estimates
    ]

    submission_df = forecast.purchase_forecast_submission(
        spark, data_dir, out, SCORING_CUTOFF, 100, N_TREES
    )
    top_rows = sorted(scores, key=lambda row: (row[4], -row[1], row[0]))[:100]
    assert collect_sorted_rows(submission_df) == [
        (n, r[0], r[1], r[4]) for n, r in enumerate(top_rows, start=1)
    ]
    assert read_csv_files(f"{out}/submission") == [
        [["user_id", "pred_date"], *([str(row[0]), str(row[4])] for row in top_rows)]
    ]
    assert ModelStore(spark, out).has(CLASSIFIER)


def test_saving_models_overwrites_existing_and_preserves_predictions(
    spark, awkward_dir, out
):
    training_df = build_training_set(
        read_shop_tables(spark, awkward_dir), periods.TRAINING_CUTOFF
    )
    store = ModelStore(spark, out)
    with pytest.raises(FileNotFoundError, match="no complete model"):
        forecast.score_with_saved_models(spark, awkward_dir, out)
    store.save_forecaster(
        Forecaster.fit(training_df.where("user_id % 2 = 0"), n_trees=1)
    )
    fitted = Forecaster.fit(training_df, N_TREES)
    store.save_forecaster(fitted)

    loaded = store.load_forecaster()

    assert collect_sorted_rows(
        loaded.forecast(training_df, SCORING_CUTOFF)
    ) == collect_sorted_rows(fitted.forecast(training_df, SCORING_CUTOFF))
    for required_column in ("o_area", "action_1_7"):
        with pytest.raises(MissingColumnsError, match=required_column):
            loaded.forecast(training_df.drop(required_column), SCORING_CUTOFF)


def create_labelled_df(spark, quantity_expr, label_expr):
    constant_exprs = [f"bigint(1) AS {name}" for name in INPUTS if name != "o_sku_sum"]
    columns = [
        f"bigint({quantity_expr}) AS o_sku_sum",
        f"int({label_expr}) AS bought",
        *constant_exprs,
    ]
    return spark.range(600).selectExpr(*columns)


@pytest.mark.parametrize(
    "others, buyers", [(8, 10), (1_000_000, 1_000_001), ("NULL", 0)]
)
def test_trees_separate_similar_quantities(spark, others, buyers):
    df = create_labelled_df(spark, f"if(id % 2 = 1, {buyers}, {others})", "id % 2")
    scored = classifiers.fit_boosted(df, N_TREES).with_prob(df).toArrow()
    assert brute_force.roc_area(scored["prob"], scored["bought"]) >= 0.99


def test_example_partitioning_is_independent_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "FEWEST_ROWS_PER_TASK", 100)
    df = create_labelled_df(spark, "id", "id % 2")
    layouts = []
    for n_cores in (2, 400):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        examples_df = classifiers.build_tree_examples(df)
        layouts.append(
            examples_df.selectExpr("spark_partition_id() AS task", "*").collect()
        )
    assert layouts[0] == layouts[1] and len({row.task for row in layouts[0]}) == 6


def test_example_checkpoint_is_removed_by_scratch_cleanup(spark):
    shared_dir = Path(folders.get_shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    with folders.removing_scratch(spark):
        classifiers.build_tree_examples(create_labelled_df(spark, "id", "id % 2"))
        assert set(shared_dir.rglob("rdd-*")) - existing_checkpoints
    assert not set(shared_dir.rglob("rdd-*")) - existing_checkpoints


def test_log_loss_is_clipped_for_confident_wrong_predictions(spark):
    classifier = classifiers.fit_boosted(
        create_labelled_df(spark, "id % 2", "id % 2"), 1
    )
    classifier.trees._java_obj.treeWeights()[0] = 50.0
    flipped_labels_df = create_labelled_df(spark, "id % 2", "1 - id % 2")
    assert classifier.losses_by_size(flipped_labels_df, [1]) == pytest.approx(
        {1: -np.log(1e-6)}
    )


def test_empty_training_data_raises_error(spark, tmp_path):
    with pytest.raises(NothingToLearnError):
        training.boosted_purchase_classifier(spark, made_up_shop.write(tmp_path))


def run_forecast_cycle(spark, data_dir, output_dir=None):
    return forecast.forecast_cycle_with_restart(
        spark, data_dir, output_dir, SCORING_CUTOFF, 80, N_TREES
    )


def test_forecast_cycle_scores_submission_and_resumes(spark, awkward_dir, out):
    result = run_forecast_cycle(spark, awkward_dir, out).toArrow()
    scoring_set = load_training_and_scoring_sets(awkward_dir)[1]
    true_dates = dict(
        collect_sorted_rows(scoring_set.select(["user_id", "earliest_date"]))
    )
    rows = collect_sorted_rows(result)
    assert [row[0] for row in rows] == list(range(1, 81))
    assert [row[3] for row in rows] == [true_dates[row[1]] for row in rows]
    weights = 1 / (1 + np.log(np.arange(1, 81)))
    user_score = np.average([row[3] is not None for row in rows], weights=weights)
    date_score = np.mean(
        [10 / (10 + (row[2] - row[3]).days ** 2) for row in rows if row[3]]
    )
    [scores] = {row[4:] for row in rows}
    assert scores == pytest.approx(
        (user_score, date_score, 0.4 * user_score + 0.6 * date_score)
    )

    mtimes = get_file_mtimes(out)
    assert_tables_equal(run_forecast_cycle(spark, "/no/such/folder", out), result)
    assert get_file_mtimes(out) == mtimes

    forecast_dir = f"{out}/forecast_{SCORING_CUTOFF}"
    snapshot_mtimes = get_file_mtimes(f"{out}/snapshots")
    completed_mtimes = snapshot_mtimes | get_file_mtimes(
        f"{forecast_dir}/models/classifier"
    )
    assert snapshot_mtimes and len(completed_mtimes) > len(snapshot_mtimes)
    for marker in Path(forecast_dir).rglob("_SUCCESS"):
        if marker not in completed_mtimes:
            simulate_partial_write(marker.parent)
    assert_tables_equal(run_forecast_cycle(spark, awkward_dir, out), result)
    assert completed_mtimes.items() < get_file_mtimes(out).items()
    assert not list(Path(forecast_dir).rglob("part-cut-short.parquet"))


def write_shop_as_of_cutoff(data_dir):
    """Write the edge-case dataset, dropping facts after the cutoff and reversing fact row order."""
    tables = made_up_shop.generate_edge_case_tables()
    for name, date_index in (
        ("user_actions", 2),
        ("user_orders", 3),
        ("user_comments", 1),
    ):
        as_of_rows = [
            row
            for row in tables[name]
            if str(row[date_index] or datetime.min) < "2017-05-02"
        ]
        tables[name] = as_of_rows[::-1]
    return made_up_shop.write(data_dir, **tables)


def test_rescore_evaluates_existing_submission_on_complete_month(
    spark, awkward_dir, tmp_path, out
):
    initial_row = run_forecast_cycle(
        spark, write_shop_as_of_cutoff(tmp_path), out
    ).first()
    submission_mtimes = get_file_mtimes(f"{out}/forecast_{SCORING_CUTOFF}/submission")

    rescored_df = forecast.forecast_cycle_with_restart(
        spark, awkward_dir, out, rescore=True
    )

    assert_tables_equal(rescored_df, run_forecast_cycle(spark, awkward_dir))
    assert rescored_df.first().user_score > initial_row.user_score
    assert submission_mtimes.items() < get_file_mtimes(out).items()


def test_interrupted_rescore_leaves_no_stale_scores(
    spark, awkward_dir, tmp_path, out, monkeypatch
):
    run_forecast_cycle(spark, write_shop_as_of_cutoff(tmp_path), out)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(forecast, "own_list_scores", None)
        forecast.forecast_cycle_with_restart(spark, awkward_dir, out, rescore=True)

    assert_tables_equal(
        run_forecast_cycle(spark, awkward_dir, out),
        run_forecast_cycle(spark, awkward_dir),
    )


def test_rebuilding_ranked_list_invalidates_downstream_stages(spark, awkward_dir, out):
    run_forecast_cycle(spark, awkward_dir, out)
    simulate_partial_write(f"{out}/forecast_{SCORING_CUTOFF}/list")

    rows = forecast.forecast_cycle_with_restart(
        spark, awkward_dir, out, list_length=9
    ).collect()

    weights = [1 / (1 + np.log(row.list_pos)) for row in rows]
    hits = [row.true_date is not None for row in rows]
    assert len(rows) == 9 and rows[0].user_score == pytest.approx(
        np.average(hits, weights=weights)
    )
    assert [
        len(lines)
        for lines in read_csv_files(f"{out}/forecast_{SCORING_CUTOFF}/submission")
    ] == [10]


def test_ranked_list_is_independent_of_future_data_and_row_order(
    spark, awkward_dir, tmp_path
):
    result_dfs = [
        run_forecast_cycle(spark, d)
        for d in (awkward_dir, write_shop_as_of_cutoff(tmp_path))
    ]
    assert_tables_equal(
        *[df.select("list_pos", "user_id", "pred_date") for df in result_dfs]
    )


def test_backtest_ranking_meets_baseline_auc_at_every_cutoff(medium_dir, full_size):
    backtest_pdf = full_size.backtest.toArrow().to_pandas()
    snapshots_pdf = run_sql(
        exports_sql.ROLLING_TRAINING_SNAPSHOTS, medium_dir
    ).to_pandas()
    assert set(backtest_pdf.cutoff_date) == set(periods.BACKTEST_CUTOFFS)
    for cutoff, month_pdf in backtest_pdf.merge(snapshots_pdf).groupby("cutoff_date"):
        month_pdf = month_pdf.sort_values(
            ["pred_date", "prob", "user_id"], ascending=[True, False, True]
        )
        assert list(month_pdf.list_pos) == list(
            range(1, snapshots_pdf.user_id.nunique() + 1)
        )
        assert list(month_pdf.true_date) == list(month_pdf.earliest_date)
        assert month_pdf.pred_date.min() >= cutoff
        baseline_auc = brute_force.roc_area(
            month_pdf.o_sku_sum.fillna(0), month_pdf.bought
        )
        assert (
            brute_force.roc_area(month_pdf.prob, month_pdf.bought)
            >= baseline_auc - 0.01
        )


def test_backtest_skips_completed_cutoffs(spark, awkward_dir, out):
    cycle_df = run_forecast_cycle(spark, awkward_dir, out).drop(*forecast.SCORE_COLUMNS)
    completed_mtimes = get_file_mtimes(out)

    cutoffs = [date(2017, 4, 1), SCORING_CUTOFF]
    backtest_df = forecast.rolling_forecast_backtest(
        spark, awkward_dir, out, cutoffs, 80, N_TREES
    )

    assert completed_mtimes.items() < get_file_mtimes(out).items()
    assert_tables_equal(
        backtest_df.where(f"cutoff_date = '{SCORING_CUTOFF}'").select(cycle_df.columns),
        cycle_df,
    )
    assert spark.read.parquet(f"{out}/forecast_2017-04-01/scores").first().score > 0
