"""Histogram-based gradient boosting that fits ``GBTClassifier`` trees on large datasets.

``pyspark.ml`` keeps objects for every example and allocates new ones for every tree. Here each task
stores its examples in columnar blocks with one byte per feature, and returns statistics per node
and bin. Split points, loss and gain match ``pyspark.ml``, so the fits differ only where splits tie.
"""

from __future__ import annotations

import json
import math
import pickle
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ordercast.sources import folders

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 500_000
# Each task returns a few kilobytes of histograms; this bounds how many the driver collects.
MAX_TASKS = 2_000
ROWS_PER_BLOCK = 30_000
# Number of trees between refreshes of the cached margins.
TREES_PER_REFRESH = 5
# The sample size that ``pyspark.ml`` uses to find split points, and the sampling seed that it
# derives from the classifier's seed of 123.
SPLIT_SAMPLE = 10_000
SPLIT_SAMPLE_SEED = 748_797_536
LEAST_GAIN = np.finfo(float).eps
TIED_GAIN = 1 - 1e-10

_SAVED_NODE = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class _Split(NamedTuple):
    node: int
    feature: int
    last_left_bin: int
    gain: float


class _Tree(NamedTuple):
    """A regression tree in which split n creates child nodes 2n + 1 and 2n + 2.

    ``totals`` holds each node's user count, sum of targets and sum of squared targets.
    """

    splits: list[_Split]
    totals: np.ndarray
    weight: float


class _Block(NamedTuple):
    """A block of examples: a row of bins per feature, +1/-1 labels, user counts and margins."""

    bins: np.ndarray
    signs: np.ndarray
    counts: np.ndarray
    margins: np.ndarray | None = None

    def nodes(self, splits: Sequence[_Split]) -> np.ndarray:
        """Return the leaf node index of each example."""
        nodes = np.zeros(len(self.signs), np.min_scalar_type(2 * len(splits)))
        for n, split in enumerate(splits):
            is_right = (self.bins[split.feature] > split.last_left_bin).astype(
                nodes.dtype
            )
            nodes += (nodes == split.node) * (is_right + (2 * n + 1 - split.node))
        return nodes.astype(np.intp)

    def after(self, trees: Sequence[_Tree]) -> _Block:
        margins = self.margins
        for tree in trees:
            updates = (tree.totals[:, 1] / tree.totals[:, 0] * tree.weight)[
                self.nodes(tree.splits)
            ]
            margins = updates if margins is None else margins + updates
        return self._replace(margins=margins)

    def targets(self) -> np.ndarray:
        """Return the labels for the first tree, and the negative loss gradient for later trees."""
        if self.margins is None:
            return self.signs
        return 4.0 * self.signs / (1 + np.exp(2.0 * self.signs * self.margins))


def _find_split_points(
    values: np.ndarray, counts: np.ndarray, expected_count: float, n_bins: int
) -> list:
    """Return midpoints that split a sampled feature into bins with roughly equal user counts.

    ``expected_count`` is the expected number of sampled users; those not observed with a nonzero
    value are treated as zeros.
    """
    distinct, inverse = np.unique(np.append(values, 0.0), return_inverse=True)
    user_counts = np.bincount(inverse, np.append(counts, 0))
    user_counts[inverse[-1]] = expected_count - counts[values != 0].sum()
    distinct = distinct[user_counts > 0]
    cum_counts = np.cumsum(user_counts[user_counts > 0])
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(midpoints) < n_bins:
        return midpoints
    points, target_count = [], expected_count / n_bins
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts[:-1], cum_counts[1:], strict=True
    ):
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            points.append(midpoint)
            target_count += expected_count / n_bins
    return points


def _as_arrays(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", vector_to_array("features"))


def _sample_split_points(
    examples: DataFrame, fraction: float, n_users: int, n_bins: int
) -> list[list]:
    """Compute each feature's split points from a sample.

    Samples the Java RDD because ``DataFrame.sample`` would draw different rows than ``pyspark.ml``.
    """
    spark, jdf = examples.sparkSession, examples._jdf
    sampled_rdd = jdf.javaRDD().sample(False, fraction, SPLIT_SAMPLE_SEED)
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
    )
    sample = _as_arrays(sample).toArrow()
    counts = sample["count"].to_numpy()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return [
        _find_split_points(values, counts, fraction * n_users, n_bins)
        for values in features.T
    ]


def _build_blocks(
    examples: DataFrame, points: list[list], n_partitions: int
) -> RDD[tuple]:
    """Bin the examples and pack them into blocks, as plain tuples that any executor can unpickle.

    Examples with the same bins and label are merged, since no tree can distinguish them.
    """
    features = {f"input_{n}": col("features")[n] for n in range(len(points))}
    bin_cols = [f"{name}_bin" for name in features]
    # Bins are right-inclusive, and ``Bucketizer`` requires two bins even for a constant feature.
    edges = [
        [-np.inf, *np.nextafter(thresholds, np.inf), sys.float_info.max, np.inf]
        for thresholds in points
    ]
    merged = (
        Bucketizer(splitsArray=edges, inputCols=list(features), outputCols=bin_cols)
        .transform(_as_arrays(examples).withColumns(features))
        .repartition(n_partitions, *bin_cols)
        .groupBy(*bin_cols, "bought")
        .agg(F.sum("count"))
        .sortWithinPartitions(xxhash64(*bin_cols, "bought"))
    )

    def pack_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        *bins, bought, counts = (column.to_numpy() for column in table.columns)
        if not np.isin(bought, (0, 1)).all():
            raise ValueError("bought must be 0 or 1")
        block = (
            np.array(bins, np.uint8),
            (2 * bought - 1).astype(np.int8),
            counts.astype(float),
        )
        return pa.record_batch({"block": [pickle.dumps(block)]})

    def pack_partition(batches):
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
                yield pack_block(buffer)
                buffer = []
        if buffer:
            yield pack_block(buffer)

    packed = merged.mapInArrow(pack_partition, "block binary")
    return packed.rdd.map(lambda row: pickle.loads(row.block))


def _compute_histograms(
    blocks: RDD[tuple],
    pending_trees: list[_Tree],
    splits: list[_Split],
    first_node: int,
    n_bins: int,
) -> np.ndarray:
    """Aggregate target statistics by node, feature and bin in one pass, from ``first_node`` on."""
    n_nodes = 2 * len(splits) + 1

    def compute_block_histograms(block_tuple: tuple) -> np.ndarray:
        block = _Block(*block_tuple)
        targets = block.after(pending_trees).targets()
        offsets = block.nodes(splits) * n_bins
        weighted_targets = block.counts * targets
        stats = (block.counts, weighted_targets, weighted_targets * targets)
        indices = (offsets + bins for bins in block.bins)
        sums = np.array(
            [
                [np.bincount(idx, stat, n_nodes * n_bins) for stat in stats]
                for idx in indices
            ]
        )
        return sums.reshape(-1, len(stats), n_nodes, n_bins).transpose(2, 0, 3, 1)[
            first_node:
        ]

    return blocks.map(compute_block_histograms).reduce(np.add)


def _grow_tree(
    blocks: RDD[tuple],
    pending_trees: list[_Tree],
    depth: int,
    n_bins: int,
    weight: float,
) -> _Tree:
    """Grow a tree level by level, maximizing variance reduction; ties go to the first split."""
    splits, totals, first_node = [], [], 0
    for _ in range(depth):
        cum_histograms = _compute_histograms(
            blocks, pending_trees, splits, first_node, n_bins
        ).cumsum(axis=2)
        totals = totals or [cum_histograms[0, 0, -1]]
        for node, left in enumerate(cum_histograms, first_node):
            right = left[:, -1:] - left
            n_left, n_right = left[..., 0], right[..., 0]
            mean_diff = left[..., 1] / np.maximum(n_left, 1) - right[
                ..., 1
            ] / np.maximum(n_right, 1)
            gains = n_left * n_right * (mean_diff / (n_left + n_right)) ** 2
            if (gain := float(gains.max())) > LEAST_GAIN:
                feature, last_bin = np.argwhere(gains >= gain * TIED_GAIN)[0].tolist()
                splits.append(_Split(node, feature, last_bin, gain))
                totals += [left[feature, last_bin], right[feature, last_bin]]
        first_node += len(cum_histograms)
        if first_node == len(totals):
            break
    return _Tree(splits, np.array(totals), weight)


def _serialize_nodes(tree: _Tree, points: list[list]) -> list[tuple]:
    splits_by_node = {
        node: (gain, 2 * n + 1, 2 * n + 2, (feature, [points[feature][last_bin]], -1))
        for n, (node, feature, last_bin, gain) in enumerate(tree.splits)
    }
    nodes = []
    for node, (n_users, total, sum_squares) in enumerate(tree.totals.tolist()):
        mean = total / n_users
        split = splits_by_node.get(node, (-1.0, -1, -1, (-1, [], -1)))
        variance = sum_squares / n_users - mean**2
        nodes.append(
            (node, mean, variance, [n_users, total, sum_squares], int(n_users), *split)
        )
    return nodes


def _to_spark_model(
    spark: SparkSession, booster: GBTClassifier, trees: list[_Tree], points: list[list]
) -> GBTClassificationModel:
    """Write the trees in the ``pyspark.ml`` persistence format and load them as a model."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        metadata = {
            "uid": booster.uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
            **extra_fields,
        }
        metadata |= {
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
        }
        return json.dumps({"class": f"org.apache.spark.ml.{class_name}", **metadata})

    params = {param.name: value for param, value in booster.extractParamMap().items()}
    sizes = {"numFeatures": len(points), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [(n, tree_metadata, tree.weight) for n, tree in enumerate(trees)]
    node_rows = [
        (n, node)
        for n, tree in enumerate(trees)
        for node in _serialize_nodes(tree, points)
    ]
    model_path = folders.new_scratch_path(spark)
    folders.write_text(spark, f"{model_path}/metadata/part-00000", model_metadata)
    for name, rows, schema in (
        ("treesMetadata", tree_rows, "treeID int, metadata string, weights double"),
        ("data", node_rows, _SAVED_NODE),
    ):
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
        df.write.parquet(f"{model_path}/{name}")
    return GBTClassificationModel.read().session(spark).load(model_path)


def fit_on_blocks(
    booster: GBTClassifier, examples: DataFrame
) -> GBTClassificationModel:
    """Fit boosted trees to ``features`` with label ``bought`` and weight ``count``.

    The number of trees, depth, learning rate and maximum number of bins come from ``booster``.
    """
    n_rows, n_users = examples.selectExpr("count(*)", "sum(count)").first()
    points = _sample_split_points(
        examples, min(SPLIT_SAMPLE / n_rows, 1.0), n_users, booster.getMaxBins()
    )
    n_bins = max(map(len, points)) + 1
    n_partitions = min(math.ceil(n_rows / ROWS_PER_TASK), MAX_TASKS)
    cached_rdds = [
        _build_blocks(examples, points, n_partitions).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    ]
    trees, pending_trees = [], []
    try:
        for _ in range(max(booster.getMaxIter(), 1)):
            if len(pending_trees) == TREES_PER_REFRESH:
                refreshed = cached_rdds[-1].map(
                    lambda block, new_trees=pending_trees: tuple(
                        _Block(*block).after(new_trees)
                    )
                )
                cached_rdds.append(refreshed.persist(StorageLevel.MEMORY_AND_DISK))
                pending_trees = []
            weight = booster.getStepSize() if trees else 1.0
            trees.append(
                _grow_tree(
                    cached_rdds[-1],
                    pending_trees,
                    booster.getMaxDepth(),
                    n_bins,
                    weight,
                )
            )
            pending_trees.append(trees[-1])
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return _to_spark_model(examples.sparkSession, booster, trees, points)
