"""Purchase classifiers: gradient-boosted trees, with logistic regression as an alternative."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from ordercast.errors import NothingToLearnError, require_columns
from ordercast.functions.scoring import predict_purchase, sigmoid, log_loss
from ordercast.models.boosting import fit_on_blocks
from ordercast.models.linear import LinearModel, fit_logistic_regression
from ordercast.operators.training_sets import CLASSIFIER_INPUTS
from ordercast.sources.folders import checkpoint, materialize

# Boosting hyperparameters, and the logistic classifier's regularization penalty.
N_TREES = 100
TREE_DEPTH = 3
LEARNING_RATE = 0.1
SEED = 123
LOGISTIC_PENALTY = 1.0

# Null sentinel, lower than every count and code so that trees can separate nulls from 0.
MISSING = -1e19
# Training runs hundreds of short passes, so avoid tiny tasks and unnecessary partitions.
FEWEST_ROWS_PER_TASK = 50_000
MOST_ROWS_PER_TASK = 2_000_000
USUAL_TASKS = 64

INPUTS = tuple(CLASSIFIER_INPUTS)


def _tree_input(name: str) -> Column:
    return coalesce(col(name).cast("double"), lit(MISSING)).alias(name)


def _as_vector(columns: Iterable[Column | str]) -> Column:
    return array_to_vector(array(*columns)).alias("features")


@dataclass(frozen=True)
class BoostedClassifier:
    """A gradient-boosted tree model and its feature columns."""

    inputs: tuple[str, ...]
    trees: GBTClassificationModel

    def _vectors(self, df: DataFrame) -> DataFrame:
        require_columns(df.columns, self.inputs, "the feature table")
        return df.select("*", _as_vector(map(_tree_input, self.inputs)))

    def with_prob(self, df: DataFrame) -> DataFrame:
        """Add ``prob``, each user's purchase probability."""
        prob = vector_to_array(col("probability"))[1].alias("prob")
        return self.trees.transform(self._vectors(df)).select(*df.columns, prob)

    def input_report(self, labelled: DataFrame) -> DataFrame:
        """Report each feature's gain importance and the increase in log loss when set to null."""
        ablations = (
            labelled.groupBy(*self.inputs, "bought")
            .count()
            .withColumn("blanked", explode(lit(["", *self.inputs])))
            .withColumns({n: when(col("blanked") != n, col(n)) for n in self.inputs})
        )
        loss = log_loss(col("prob"), col("bought"))

        def mean_loss(ablated_feature: str) -> Column:
            weight = when(col("blanked") == ablated_feature, col("count"))
            return F.sum(weight * col("loss")) / F.sum(weight)

        gains = zip(
            self.inputs, self.trees.featureImportances.toArray().tolist(), strict=True
        )
        report_rows = [
            struct(
                lit(name).alias("feature"),
                lit(rank).alias("place"),
                lit(gain).alias("importance"),
                (mean_loss(name) - mean_loss("")).alias("loss_without"),
            )
            for rank, (name, gain) in enumerate(
                sorted(gains, key=lambda g: -g[1]), start=1
            )
        ]
        losses = self.with_prob(ablations).withColumn("loss", loss)
        return losses.agg(array(report_rows).alias("rows")).select(inline("rows"))

    def first_trees(self, n_trees: int) -> BoostedClassifier:
        """Return the classifier truncated to its first ``n_trees`` boosting iterations."""
        jvm = SparkSession.active()._jvm
        java_model = self.trees._java_obj
        truncated_model = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[:n_trees],
            java_model.treeWeights()[:n_trees],
        )
        return BoostedClassifier(self.inputs, GBTClassificationModel(truncated_model))

    def losses_by_size(
        self, labelled: DataFrame, sizes: Sequence[int]
    ) -> dict[int, float]:
        """Compute the mean log loss against ``bought`` for each ensemble size in a single pass."""
        scored = labelled
        for size in sizes:
            scored = (
                self.first_trees(size)
                .with_prob(scored)
                .withColumnRenamed("prob", f"prob_{size}")
            )
        losses = [avg(log_loss(col(f"prob_{size}"), col("bought"))) for size in sizes]
        return dict(zip(sizes, scored.agg(*losses).first(), strict=True))


@dataclass(frozen=True)
class LogisticClassifier:
    """A linear model of the log odds of a purchase, with nulls treated as 0."""

    log_odds: LinearModel

    def with_prob(self, df: DataFrame) -> DataFrame:
        """Add ``prob``, each user's purchase probability."""
        return df.withColumn("prob", sigmoid(self.log_odds.predict(df)))


Classifier = BoostedClassifier | LogisticClassifier


def classify(classifier: Classifier, features: DataFrame) -> DataFrame:
    """Add ``prob`` and ``bought``, which flags whether ``prob`` reaches the purchase threshold."""
    return classifier.with_prob(features).withColumn(
        "bought", predict_purchase(col("prob"))
    )


def build_tree_examples(
    labelled: DataFrame, inputs: Sequence[str] = INPUTS
) -> DataFrame:
    """Build weighted, checkpointed training examples that can be reused across fits.

    Users with identical features are aggregated into one example per label. Spark picks split
    points from a seeded sample of each partition, so partitioning is derived from the examples
    alone: neither the input's storage layout nor the cluster size affects the model.
    """
    require_columns(labelled.columns, [*inputs, "bought"], "the training table")
    training = labelled.select(*map(_tree_input, inputs), "bought")
    examples = materialize(training.groupBy(*inputs, "bought").count())
    n_rows = examples.count()
    if not n_rows:
        raise NothingToLearnError()
    n_partitions = math.ceil(
        max(
            min(n_rows / FEWEST_ROWS_PER_TASK, USUAL_TASKS), n_rows / MOST_ROWS_PER_TASK
        )
    )
    partitioned = examples.repartition(n_partitions, *inputs).sortWithinPartitions(
        *inputs, "bought"
    )
    return checkpoint(partitioned.select(_as_vector(inputs), "bought", "count"))


def grow_trees(
    examples: DataFrame,
    inputs: Sequence[str] = INPUTS,
    depth: int = TREE_DEPTH,
    n_trees: int = N_TREES,
) -> BoostedClassifier:
    """Fit boosted trees with logistic loss to the output of ``build_tree_examples``.

    Rows and features are not subsampled. Single-partition input is trained with ``pyspark.ml``,
    which has less startup overhead per pass. Larger input is packed into blocks, which have a much
    lower cost per example.
    """
    booster = GBTClassifier(
        labelCol="bought",
        weightCol="count",
        maxIter=n_trees,
        maxDepth=depth,
        stepSize=LEARNING_RATE,
        seed=SEED,
    )
    is_single_partition = examples.rdd.getNumPartitions() == 1
    trees = (
        booster.fit(examples)
        if is_single_partition
        else fit_on_blocks(booster, examples)
    )
    return BoostedClassifier(tuple(inputs), trees)


def fit_boosted(labelled: DataFrame, n_trees: int = N_TREES) -> BoostedClassifier:
    """Fit the boosted purchase classifier on the eight features and the ``bought`` label."""
    return grow_trees(build_tree_examples(labelled), n_trees=n_trees)


def fit_logistic(
    labelled: DataFrame, penalty: float = LOGISTIC_PENALTY
) -> LogisticClassifier:
    """Fit the logistic purchase classifier on the eight features and the ``bought`` label."""
    return LogisticClassifier(
        fit_logistic_regression(labelled, INPUTS, "bought", penalty)
    )
