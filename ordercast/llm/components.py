"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from ordercast.operators.skew import join_with_salt
from ordercast.sources.folders import materialize


def _relabel_nodes(df: DataFrame, node_col: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    joined_df = join_with_salt(df, parents.toDF(node_col, "_leader"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).select(
        df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from a two-column edge list.

    Returns ``node`` and ``component_id``, the smallest node ID in its component. Nodes with no edge
    to another node are omitted.

    Each iteration contracts every node into its minimum neighbour until no edges remain. Iterations
    alternate between ordering by ID, which collapses a star in one step, and by hash, which shrinks
    a chain by a constant factor. The iteration count is logarithmic in the component size.
    """
    edges = materialize(edges.toDF("node", "other").filter("node != other").distinct())
    levels = []
    while not edges.isEmpty():
        sort_key = (
            xxhash64(lit(len(levels)), "other") if len(levels) % 2 else col("other")
        )
        endpoints = array("node", "other")
        parents = materialize(
            edges.select(explode(endpoints).alias("node"), endpoints.alias("ends"))
            .select("node", explode("ends").alias("other"))
            .groupBy("node")
            .agg(min_by("other", sort_key).alias("leader"))
        )
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "other", parents), "node", parents
        )
        edges = materialize(contracted_edges.filter("node != other").distinct())
        levels.append(parents)
    if not levels:
        return edges.toDF("node", "component_id")

    roots = levels.pop()
    for parents in reversed(levels):
        roots = materialize(_relabel_nodes(parents, "leader", roots))
    component_ids = materialize(
        roots.groupBy("leader").agg(F.min("node").alias("smallest"))
    )
    return _relabel_nodes(roots, "leader", component_ids).toDF("node", "component_id")
