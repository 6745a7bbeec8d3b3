"""Data quality checks for the input tables: values, duplicates and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    stack,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from ordercast.functions.windows import epoch_micros
from ordercast.periods import FIRST_BUSINESS_DAY
from ordercast.sources.literals import create_literal_df
from ordercast.sources.tables import ShopTables

# Inclusive (min, max) expected for each column; None means unbounded.
EXPECTED_RANGES = {
    "user_id": (0, None),
    "sku_id": (0, None),
    "o_id": (0, None),
    "age": (1, 120),
    "sex": (0, 2),
    "user_lv_cd": (1, 5),
    "a_type": (1, 2),
    "a_num": (1, None),
    "o_area": (0, None),
    "o_sku_num": (1, None),
    "score_level": (-1, 3),
}

# Each entry is (relationship name, child table, key column, parent table).
FOREIGN_KEYS = (
    ("action_user", "actions", "user_id", "profiles"),
    ("order_user", "orders", "user_id", "profiles"),
    ("comment_user", "comments", "user_id", "profiles"),
    ("action_sku", "actions", "sku_id", "catalog"),
    ("order_sku", "orders", "sku_id", "catalog"),
    ("comment_order", "comments", "o_id", "orders"),
)


def _is_out_of_range(col_name: str) -> Column:
    value, (min_value, max_value) = col(col_name), EXPECTED_RANGES[col_name]
    return (
        value < min_value if max_value is None else ~value.between(min_value, max_value)
    )


def _is_invalid_date(col_name: str, df: DataFrame) -> Column:
    """Flag dates or timestamps before the first business day or after the row's load date."""
    day = to_date(col_name)
    too_early = day < FIRST_BUSINESS_DAY
    return (
        too_early | (day > to_date("loaded_at"))
        if "loaded_at" in df.columns
        else too_early
    )


def _encode_as_bigint(col_name: str, dtype: str) -> Column:
    """Encode each distinct value as a distinct bigint so that all columns can share one shuffle."""
    if dtype == "date":
        return unix_date(col_name).cast("bigint")
    if dtype == "timestamp_ntz":
        return epoch_micros(col_name)
    return col(col_name).cast("bigint")


def _unpivot_cells(df: DataFrame, col_indices: Mapping[str, int]) -> DataFrame:
    """Unpivot to one row per distinct row and column, with occurrence and invalid counts."""
    dtypes = dict(df.dtypes)
    # Duplicate rows may differ in loaded_at, so validate dates before deduplicating.
    date_cols = [name for name in col_indices if name not in EXPECTED_RANGES]
    distinct_rows = df.groupBy(*col_indices).agg(
        count("*").alias("copies"),
        *[
            count_if(_is_invalid_date(name, df)).alias(f"{name}_invalid")
            for name in date_cols
        ],
    )
    stack_args = []
    for name, index in col_indices.items():
        if name in date_cols:
            n_invalid = col(f"{name}_invalid")
        else:
            n_invalid = when(_is_out_of_range(name), col("copies"))
        stack_args += [lit(index), _encode_as_bigint(name, dtypes[name]), n_invalid]
    stacked = stack(lit(len(col_indices)), *stack_args).alias(
        "column_no", "value", "n_invalid"
    )
    return distinct_rows.select("copies", stacked)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, duplicate rows, nulls, exact distinct values and invalid values per column.

    Each table is scanned once. ``loaded_at`` is excluded from profiling and duplicate detection.
    """
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        col_names = df.drop("loaded_at").columns
        col_indices = {
            name: index for index, name in enumerate(col_names, start=len(columns))
        }
        columns += [(index, table_name, name) for name, index in col_indices.items()]
        unpivoted_dfs.append(_unpivot_cells(df, col_indices))
    value_counts = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(col("copies") - 1).alias("n_repeats"),
            F.sum("n_invalid").alias("n_invalid"),
        )
    )
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_repeats").alias("n_repeats"),
        F.sum(when(col("value").isNull(), col("n_rows"))).alias("n_null"),
        count("value").alias("n_distinct"),
        F.sum("n_invalid").alias("n_invalid"),
    )
    column_lookup = create_literal_df(
        column_stats.sparkSession,
        columns,
        {"column_no": "int", "table_name": "string", "column_name": "string"},
    )
    return (
        column_lookup.join(column_stats, "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def orphan_counts(shop: ShopTables, catalog: DataFrame) -> DataFrame:
    """For each foreign key, count child rows whose key is null or missing from the parent table.

    Each table is scanned once and all its keys are counted in one shuffle, with no join.
    """
    tables = {**shop._asdict(), "catalog": catalog}
    id_columns = sorted({column for _, _, column, _ in FOREIGN_KEYS})
    key_dfs = []
    for table_index, (name, df) in enumerate(tables.items()):
        key_cols = sorted(
            {
                column
                for _, child, column, parent in FOREIGN_KEYS
                if name in (child, parent)
            }
        )
        stack_args = ", ".join(
            f"{id_columns.index(column)}, {column}" for column in key_cols
        )
        key_dfs.append(
            df.selectExpr(
                f"stack({len(key_cols)}, {stack_args}) AS (kind, id)",
                f"{table_index} AS source",
            )
        )
    key_counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("kind", "id")
        .agg(
            *[count_if(col("source") == i).alias(name) for i, name in enumerate(tables)]
        )
    )

    def build_fk_stats(fk_name: str, child: str, column: str, parent: str) -> Column:
        in_child = (col("kind") == id_columns.index(column)) & (col(child) > 0)
        is_orphan = in_child & col("id").isNotNull() & (col(parent) == 0)
        conditions = {
            "n_rows": in_child,
            "n_null": in_child & col("id").isNull(),
            "n_orphan_rows": is_orphan,
        }
        return struct(
            lit(fk_name).alias("link"),
            *[
                zeroifnull(F.sum(when(c, col(child)))).alias(n)
                for n, c in conditions.items()
            ],
            count_if(is_orphan).alias("n_orphan_keys"),
        )

    fk_stats = key_counts.agg(
        array(*[build_fk_stats(*fk) for fk in FOREIGN_KEYS]).alias("links")
    )
    return fk_stats.select(inline("links"))
