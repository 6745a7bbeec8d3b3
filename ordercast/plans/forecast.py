"""Monthly forecast jobs: train both models, rank users and evaluate the ranked list.

``cutoff`` is the first day of the forecast month. The models are trained on the previous month.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordercast import periods
from ordercast.concurrency import run_concurrently
from ordercast.functions.windows import add_months
from ordercast.models.classifiers import N_TREES, fit_boosted
from ordercast.models.forecaster import Forecaster, fit_day_model
from ordercast.models.saved import CLASSIFIER, DAY_MODEL, ModelStore
from ordercast.operators.features import feature_table
from ordercast.operators.labels import buyers
from ordercast.operators.list_scores import own_list_scores
from ordercast.operators.lists import LIST_LENGTH, build_top_list
from ordercast.operators.training_sets import (
    build_training_set,
    join_features_and_labels,
)
from ordercast.periods import history_window, outcome_window
from ordercast.plans.exports import export_for_forecast, backfill_snapshots
from ordercast.sources import folders, handover
from ordercast.sources.snapshot_table import SnapshotTable
from ordercast.sources.tables import read_shop_tables, read_table

SCORE_COLUMNS = ("user_score", "date_score", "score")


def forecast_from_folders(
    spark: SparkSession,
    feature_dir: str,
    label_dir: str,
    scoring_dir: str,
    output_dir: str | None = None,
    label_start: date = periods.TRAINING_CUTOFF,
    cutoff: date = periods.SCORING_CUTOFF,
    list_length: int = LIST_LENGTH,
    n_trees: int = N_TREES,
) -> DataFrame:
    """Train on exported features and labels, score ``scoring_dir`` and write the submission.

    Both fitted models are saved under ``models``.
    """
    output_dir = folders.resolve_output_folder(spark, output_dir)
    scoring_df = handover.read_features(spark, scoring_dir)
    training_df = join_features_and_labels(
        handover.read_features(spark, feature_dir),
        handover.read_labels(spark, label_dir),
        label_start,
    )
    forecaster = Forecaster.fit(folders.materialize(training_df), n_trees)

    def score_and_write_submission() -> DataFrame:
        ranked_df = folders.materialize(
            build_top_list(forecaster.forecast(scoring_df, cutoff), list_length)
        )
        handover.write_submission(ranked_df, output_dir)
        return ranked_df

    save_models = partial(ModelStore(spark, output_dir).save_forecaster, forecaster)
    return run_concurrently(spark, [score_and_write_submission, save_models])[0]


def purchase_forecast_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = periods.SCORING_CUTOFF,
    list_length: int = LIST_LENGTH,
    n_trees: int = N_TREES,
) -> DataFrame:
    """Export the model inputs, fit both models and submit the users predicted to buy soonest.

    Returns the ranked list with ``list_pos``, ``prob`` and ``pred_date``. Writes users and dates
    in rank order to a single CSV file under ``submission``, and saves the purchase classifier and
    the purchase-day model under ``models``.
    """
    tables = read_shop_tables(spark, data_dir)
    output_dir = folders.resolve_output_folder(spark, output_dir)
    return forecast_from_folders(
        spark,
        *export_for_forecast(tables, output_dir, cutoff),
        output_dir,
        label_start=add_months(cutoff, -1),
        cutoff=cutoff,
        list_length=list_length,
        n_trees=n_trees,
    )


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cutoff: date = periods.SCORING_CUTOFF,
) -> DataFrame:
    """Score every user with the models saved in the output folder, and write ``user_scores``."""
    output_dir = folders.resolve_output_folder(spark, output_dir)
    forecaster = ModelStore(spark, output_dir).load_forecaster()
    features_df = feature_table(
        read_shop_tables(spark, data_dir), history_window(cutoff)
    )
    predictions_df = forecaster.forecast(features_df, cutoff)
    return folders.write_table(predictions_df, f"{output_dir}/user_scores/{cutoff}")


def saved_model_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = periods.SCORING_CUTOFF,
    n_trees: int = N_TREES,
) -> DataFrame:
    """Fit and save both models, then reload them to score every user.

    Returns one row per user with a profile: purchase probability, predicted class, estimated day
    and predicted date. Later runs can skip training by calling ``score_with_saved_models``.
    """
    output_dir = folders.resolve_output_folder(spark, output_dir)
    training_df = build_training_set(
        read_shop_tables(spark, data_dir), add_months(cutoff, -1)
    )
    forecaster = Forecaster.fit(folders.materialize(training_df), n_trees)
    ModelStore(spark, output_dir).save_forecaster(forecaster)
    return score_with_saved_models(spark, data_dir, output_dir, cutoff)


@dataclass(frozen=True)
class ForecastCycle:
    """Resumable forecast pipeline for one month that skips stages whose output is complete.

    Features and labels are read from the snapshots in the output folder. Results are written under
    ``forecast_<cutoff>``: ``models``, ``list``, ``submission``, ``outcomes`` and ``scores``.
    Rebuilding a stage invalidates its downstream stages.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    cutoff: date
    list_length: int = LIST_LENGTH
    n_trees: int = N_TREES

    @property
    def training_cutoff(self) -> date:
        return add_months(self.cutoff, -1)

    @property
    def folder(self) -> str:
        return f"{self.output_dir}/forecast_{self.cutoff}"

    def _make_list(self) -> DataFrame:
        features = SnapshotTable.of_features(self.spark, self.output_dir)
        labels = SnapshotTable.of_labels(self.spark, self.output_dir)
        training_cutoff = self.training_cutoff
        training_df = join_features_and_labels(
            features.read([training_cutoff]),
            labels.read([training_cutoff]),
            training_cutoff,
        )
        model_store = ModelStore(self.spark, self.folder)
        model_tasks = [
            partial(
                model_store.fetch,
                CLASSIFIER,
                lambda: fit_boosted(training_df, self.n_trees),
            ),
            partial(model_store.fetch, DAY_MODEL, lambda: fit_day_model(training_df)),
        ]
        forecaster = Forecaster(*run_concurrently(self.spark, model_tasks))
        predictions_df = forecaster.forecast(features.read([self.cutoff]), self.cutoff)
        return build_top_list(predictions_df, self.list_length)

    def _judge(self, ranked_df: DataFrame) -> DataFrame:
        orders_df = read_table(self.spark, self.data_dir, "user_orders")
        actuals_df = buyers(orders_df, outcome_window(self.cutoff))
        return ranked_df.join(actuals_df, "user_id", "left").select(
            *ranked_df.columns, "true_date"
        )

    def _stage(
        self, name: str, source: str, build: Callable[[], DataFrame], redo: bool = False
    ) -> DataFrame:
        stage_dir = f"{self.folder}/{name}"
        source = f"{self.folder}/{source}"
        folders.refresh_if_stale(
            self.spark,
            stage_dir,
            source,
            lambda: folders.write_table(build(), stage_dir),
            redo,
        )
        return self.spark.read.parquet(stage_dir)

    def run(self, rescore: bool = False) -> tuple[DataFrame, DataFrame]:
        """Run the pipeline and return the ranked list with ``true_date`` and one row of metrics."""
        ranked_df = folders.read_or_build_table(
            self.spark, f"{self.folder}/list", self._make_list
        )
        write_submission = partial(handover.write_submission, ranked_df, self.folder)
        folders.refresh_if_stale(
            self.spark,
            f"{self.folder}/submission",
            f"{self.folder}/list",
            write_submission,
        )
        outcomes_df = self._stage(
            "outcomes", "list", partial(self._judge, ranked_df), redo=rescore
        )
        return outcomes_df, self._stage(
            "scores", "outcomes", partial(own_list_scores, outcomes_df)
        )


def forecast_cycle_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = periods.SCORING_CUTOFF,
    list_length: int = LIST_LENGTH,
    n_trees: int = N_TREES,
    rescore: bool = False,
) -> DataFrame:
    """Build and evaluate one month's forecast, resuming from any previously completed stages.

    ``rescore`` re-evaluates the existing ranked list, for use after more of the month's orders
    have arrived.
    """
    output_dir = folders.resolve_output_folder(spark, output_dir)
    cycle = ForecastCycle(spark, data_dir, output_dir, cutoff, list_length, n_trees)
    training_cutoff = cycle.training_cutoff
    backfill_snapshots(
        spark,
        data_dir,
        output_dir,
        [training_cutoff, cutoff],
        label_cutoffs=[training_cutoff],
    )
    outcomes_df, metrics_df = cycle.run(rescore)
    return outcomes_df.drop("prob").withColumns(
        {name: metrics_df.select(name).scalar() for name in SCORE_COLUMNS}
    )


def rolling_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = periods.BACKTEST_CUTOFFS,
    list_length: int = LIST_LENGTH,
    n_trees: int = N_TREES,
) -> DataFrame:
    """Backtest the forecast over several months and return each ranked list with actual outcomes.

    Snapshots are backfilled once for all months, then the months run concurrently.
    """
    output_dir = folders.resolve_output_folder(spark, output_dir)
    cycles = [
        ForecastCycle(spark, data_dir, output_dir, cutoff, list_length, n_trees)
        for cutoff in sorted(set(cutoffs))
    ]
    training_cutoffs = [cycle.training_cutoff for cycle in cycles]
    backfill_snapshots(
        spark,
        data_dir,
        output_dir,
        [*training_cutoffs, *cutoffs],
        label_cutoffs=training_cutoffs,
    )
    results = run_concurrently(spark, [cycle.run for cycle in cycles])
    monthly_dfs = [
        outcomes_df.select(lit(cycle.cutoff).alias("cutoff_date"), "*")
        for cycle, (outcomes_df, _) in zip(cycles, results, strict=True)
    ]
    return reduce(DataFrame.unionByName, monthly_dfs)
