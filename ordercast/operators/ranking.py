"""Exact row numbers and running totals for groups that are too large for one task.

A window function sorts each group in a single task. To avoid that, groups are split into ordered
blocks. Rows are numbered within each block, and only the block totals are combined in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from ordercast.operators.skew import join_lookup
from ordercast.sources.folders import materialize

POSITION_BLOCK_BITS = 14


def _with_offsets(
    blocked_df: DataFrame,
    group_cols: Sequence[str],
    size_agg: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Add ``_before``, the total of the group's preceding blocks, and ``_whole``, the group total."""
    group_window = Window.partitionBy(*group_cols)
    block_offsets = (
        blocked_df.groupBy(*group_cols, "_block")
        .agg(size_agg.alias("_size"), *extra_aggs)
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_block")) - col("_size"),
        )
        .withColumn("_whole", F.sum("_size").over(group_window))
    )
    return join_lookup(
        blocked_df, materialize(block_offsets), [*group_cols, "_block"], "inner"
    )


def add_row_numbers_by_position(
    df: DataFrame,
    group_col: str,
    position_col: str,
    block_bits: int = POSITION_BLOCK_BITS,
) -> DataFrame:
    """Add a 1-based ``row_no`` and ``group_size``, ordered by an integer unique within the group.

    Each block is a fixed range of positions. When positions are dense, this avoids the global sort
    in ``add_row_numbers_by_order``. The input is scanned twice. The group and position columns must
    not contain nulls.
    """
    blocked_df = df.withColumn("_block", shiftright(position_col, block_bits))
    block_row_no = row_number().over(
        Window.partitionBy(group_col, "_block").orderBy(position_col)
    )
    return _with_offsets(blocked_df, [group_col], count("*")).select(
        *df.columns,
        (col("_before") + block_row_no).alias("row_no"),
        col("_whole").alias("group_size"),
    )


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally and materialize, since partition boundaries can change on recomputation."""
    return materialize(
        df.orderBy(*order_by).withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def add_row_numbers_from_blocks(
    blocked_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``row_no`` and ``group_size`` to rows that are already assigned to blocks.

    The input must be materialized, with consecutive ``_serial`` values within each block.
    """
    data_cols = [
        name for name in blocked_df.columns if name not in ("_block", "_serial")
    ]
    return _with_offsets(
        blocked_df, group_cols, count("*"), F.min("_serial").alias("_first")
    ).select(
        *data_cols,
        expr("_before + _serial - _first + 1").alias("row_no"),
        col("_whole").alias("group_size"),
    )


def add_row_numbers_by_order(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``row_no`` and ``group_size`` using an arbitrary sort order.

    The ordering must have no ties, and the group columns must not contain nulls.
    """
    return add_row_numbers_from_blocks(
        _sort_into_blocks(df, [*group_cols, *order_by]), group_cols
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_col`` within each group."""
    blocked_df = _sort_into_blocks(df, [*group_cols, *order_by])
    block_cumsum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "_block").orderBy("_serial")
    )
    return _with_offsets(blocked_df, group_cols, F.sum(value_col)).select(
        *df.columns, (col("_before") + block_cumsum).alias("running_total")
    )
