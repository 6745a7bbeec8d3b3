"""Tests that trees trained on packed blocks match those trained by ``pyspark.ml``."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from ordercast.models import boosting, classifiers
from ordercast.models.classifiers import INPUTS
from ordercast.models.saved import CLASSIFIER, ModelStore


def create_varied_users_df(spark, n_users):
    """Create users with constant, low- and high-cardinality features, nulls, zeros and negatives."""
    moduli = dict(zip(INPUTS, (3, 10, 40, 200, 5_000, 60, 30, 1), strict=True))
    feature_exprs = [
        f"nullif(hash(id, '{name}') % {n}, 2) AS {name}" for name, n in moduli.items()
    ]
    signal_expr = (
        "coalesce(o_sku_sum, 90) + coalesce(3 * action_2_0 - action_1_0 / 50, 0)"
    )
    label_expr = f"int({signal_expr} > hash(id) % 300) AS bought"
    return (
        spark.range(n_users)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", label_expr)
    )


@pytest.mark.parametrize("n_users, depth", [(3_000, 2), (25_000, 5)])
def test_block_training_matches_spark_ml(spark, out, monkeypatch, n_users, depth):
    monkeypatch.setattr(classifiers, "FEWEST_ROWS_PER_TASK", n_users // 3)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", n_users // 2)
    users_df = create_varied_users_df(spark, n_users)
    examples_df = classifiers.build_tree_examples(users_df)
    reference_gbt = GBTClassifier(
        labelCol="bought", weightCol="count", maxIter=7, maxDepth=depth, seed=123
    )
    expected = classifiers.BoostedClassifier(INPUTS, reference_gbt.fit(examples_df))

    monkeypatch.setattr(GBTClassifier, "_fit", None)
    store = ModelStore(spark, out)
    store.save(CLASSIFIER, classifiers.grow_trees(examples_df, depth=depth, n_trees=7))

    models = (store.load(CLASSIFIER), expected)
    probs = [model.with_prob(users_df).toArrow()["prob"].to_numpy() for model in models]
    np.testing.assert_allclose(*probs, rtol=1e-9)
    np.testing.assert_allclose(
        *[m.trees.featureImportances.toArray() for m in models], atol=1e-9
    )


def test_block_rows_scale_with_occupied_bins_not_user_count(spark):
    examples_df = classifiers.build_tree_examples(create_varied_users_df(spark, 5_000))
    split_points = [[0.0], [0.5], *[[]] * 6]
    counts = np.concatenate(
        [
            block[2]
            for block in boosting._build_blocks(examples_df, split_points, 2).collect()
        ]
    )
    assert (len(counts), counts.sum()) == (8, 5_000)
