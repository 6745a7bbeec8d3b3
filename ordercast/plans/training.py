"""Jobs that fit, inspect and tune the models.

``cutoff`` is the last day of the training feature window. Models are trained on labels from the
following month and applied to features with a cutoff one month later.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from ordercast.concurrency import run_concurrently
from ordercast.functions.windows import add_months
from ordercast.models import classifiers
from ordercast.models.classifiers import N_TREES, Classifier
from ordercast.models.forecaster import (
    LASSO_PENALTY,
    RIDGE_PENALTY,
    build_day_regression,
)
from ordercast.models.saved import CLASSIFIER, ModelStore
from ordercast.operators.features import feature_table
from ordercast.operators.model_quality import compute_ranking_metrics
from ordercast.operators.training_sets import build_training_set
from ordercast.periods import TRAINING_CUTOFF, history_window
from ordercast.sources.folders import materialize
from ordercast.sources.literals import create_literal_df
from ordercast.sources.tables import ShopTables, read_shop_tables

CANDIDATE_DEPTHS = (2, 3, 5)
SWEPT_PENALTIES = (1, 10, 100, 1_000, 10_000)
CURVE_STEP = 10


def _materialize_scoring_inputs(shop: ShopTables, cutoff: date) -> DataFrame:
    features = feature_table(shop, history_window(add_months(cutoff, 1)))
    return materialize(features.select("user_id", *classifiers.INPUTS))


def _materialize_training_set(shop: ShopTables, cutoff: date) -> DataFrame:
    """Materialize the classifier's features and label, since they are read more than once."""
    return materialize(
        build_training_set(shop, cutoff).select(*classifiers.INPUTS, "bought")
    )


def _fit_and_predict(
    shop: ShopTables, cutoff: date, fit: Callable[[DataFrame], Classifier]
) -> DataFrame:
    """Fit a classifier and score next month, building the scoring features concurrently."""
    classifier, scoring_df = run_concurrently(
        shop.profiles.sparkSession,
        [
            lambda: fit(build_training_set(shop, cutoff)),
            lambda: _materialize_scoring_inputs(shop, cutoff),
        ],
    )
    return classifiers.classify(classifier, scoring_df).select(
        "user_id", "prob", "bought"
    )


def boosted_purchase_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    n_trees: int = N_TREES,
) -> DataFrame:
    """Fit and save the boosted classifier, and predict next month's purchase probabilities.

    Returns one row per user with a profile, with ``bought`` set to 1 when the probability is at
    least 0.5. The model is saved to ``models/classifier``.
    """

    def fit_and_save(train_df: DataFrame) -> Classifier:
        classifier = classifiers.fit_boosted(train_df, n_trees)
        ModelStore(spark, output_dir).save(CLASSIFIER, classifier)
        return classifier

    return _fit_and_predict(read_shop_tables(spark, data_dir), cutoff, fit_and_save)


def logistic_purchase_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit the logistic classifier and predict next month's purchase probabilities.

    Uses the boosted classifier's eight features, unscaled and with nulls filled with 0. Training
    takes a few passes, versus hundreds for the trees. Returns one row per user with a profile.
    """
    return _fit_and_predict(
        read_shop_tables(spark, data_dir), cutoff, classifiers.fit_logistic
    )


def ridge_purchase_day(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit a ridge model of the first order day and return each user's actual and fitted day.

    ``target_day`` is the offset from the cutoff, or 30 for users with no order. The inputs are the
    22 features and the true ``bought``. ``fitted_day`` is neither rounded nor clipped to the month.
    """
    train_df = materialize(
        build_training_set(read_shop_tables(spark, data_dir), cutoff)
    )
    model = build_day_regression(train_df).ridge(penalty)
    return train_df.select(
        "user_id", "target_day", model.predict(train_df).alias("fitted_day")
    )


def lasso_purchase_day(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    penalty: float = LASSO_PENALTY,
) -> DataFrame:
    """Fit a lasso model of the first order day and return its coefficients.

    Uses the same inputs and target as ``ridge_purchase_day``. Coefficients are in days per unit of
    the input, and are 0 for unused inputs. The last term is the intercept.
    """
    model = build_day_regression(
        build_training_set(read_shop_tables(spark, data_dir), cutoff)
    ).lasso(penalty)
    terms = [*model.coefficients.items(), ("intercept", model.intercept)]
    return create_literal_df(spark, terms, {"term": "string", "coefficient": "double"})


def day_model_penalty_sweep(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    penalties: Sequence[int] = SWEPT_PENALTIES,
) -> DataFrame:
    """Compare ridge penalties by training RMSE and by MAE on next month's buyers.

    All models are fitted in one pass and evaluated in a second.
    """
    shop = read_shop_tables(spark, data_dir)
    regression = build_day_regression(build_training_set(shop, cutoff))
    next_buyers = build_training_set(shop, add_months(cutoff, 1)).filter(
        "earliest_date IS NOT NULL"
    )
    results = []
    for penalty in penalties:
        model = regression.ridge(penalty)
        results.append(
            struct(
                lit(penalty).alias("penalty"),
                lit(regression.rmse(model)).alias("train_rmse"),
                avg(F.abs(model.predict(next_buyers) - col("target_day"))).alias(
                    "next_mae"
                ),
            )
        )
    return next_buyers.agg(array(results).alias("results")).select(inline("results"))


def classifier_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    n_trees: int = N_TREES,
) -> DataFrame:
    """Evaluate the logistic classifier and trees of several depths on next month; save the best.

    Selects the lowest log loss, breaking ties by name. Users with identical features and label are
    grouped and scored once.
    """
    shop = read_shop_tables(spark, data_dir)
    next_month = build_training_set(shop, add_months(cutoff, 1))
    example_counts = next_month.groupBy(*classifiers.INPUTS, "bought").count()
    train_df, validation_df = run_concurrently(
        spark,
        [
            partial(_materialize_training_set, shop, cutoff),
            partial(materialize, example_counts),
        ],
    )
    examples = classifiers.build_tree_examples(train_df)
    fit_tasks = {"logistic": partial(classifiers.fit_logistic, train_df)} | {
        f"boosted_{depth}": partial(
            classifiers.grow_trees, examples, depth=depth, n_trees=n_trees
        )
        for depth in depths
    }
    candidates = dict(
        zip(fit_tasks, run_concurrently(spark, fit_tasks.values()), strict=True)
    )
    predictions = [
        model.with_prob(validation_df).withColumn("model_name", lit(name))
        for name, model in candidates.items()
    ]
    metrics = compute_ranking_metrics(
        reduce(DataFrame.unionByName, predictions), col("count")
    )
    metrics = metrics.drop("squared_error").withColumnRenamed("model_name", "candidate")
    results = metrics.collect()
    best_name = min(
        results, key=lambda result: (result.log_loss, result.candidate)
    ).candidate
    ModelStore(spark, output_dir).save(CLASSIFIER, candidates[best_name])
    report = create_literal_df(spark, results, dict(metrics.dtypes))
    return report.withColumn("chosen", col("candidate") == best_name)


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    n_trees: int = N_TREES,
    step: int = CURVE_STEP,
) -> DataFrame:
    """Compute the boosted classifier's training and next-month log loss by number of trees.

    A single fit produces one row per ``step`` trees. ``best`` marks the lowest next-month loss;
    additional trees only overfit the training month.
    """
    shop = read_shop_tables(spark, data_dir)
    train_df = _materialize_training_set(shop, cutoff)
    classifier, validation_df = run_concurrently(
        spark,
        [
            partial(classifiers.fit_boosted, train_df, n_trees),
            partial(_materialize_training_set, shop, add_months(cutoff, 1)),
        ],
    )
    sizes = [*range(step, n_trees, step), n_trees]
    train_losses, validation_losses = run_concurrently(
        spark,
        [
            partial(classifier.losses_by_size, df, sizes)
            for df in (train_df, validation_df)
        ],
    )
    best_size = min(sizes, key=validation_losses.get)
    return create_literal_df(
        spark,
        [
            (size, train_losses[size], validation_losses[size], size == best_size)
            for size in sizes
        ],
        {
            "n_trees": "int",
            "train_loss": "double",
            "next_loss": "double",
            "best": "boolean",
        },
    )


def purchase_feature_importance(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    n_trees: int = N_TREES,
) -> DataFrame:
    """Report two importance measures for each of the boosted classifier's eight features.

    ``importance`` is the feature's share of total split gain. ``loss_without`` is the increase in
    next month's log loss when the feature is missing for all users; unlike gain, it does not
    reward features that the trees only use to fit noise.
    """
    shop = read_shop_tables(spark, data_dir)
    classifier, validation_df = run_concurrently(
        spark,
        [
            partial(classifiers.fit_boosted, build_training_set(shop, cutoff), n_trees),
            partial(_materialize_training_set, shop, add_months(cutoff, 1)),
        ],
    )
    return classifier.input_report(validation_df)
