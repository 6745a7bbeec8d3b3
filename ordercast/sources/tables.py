"""Readers for the input tables in a data directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordercast.sources import folders
from ordercast.sources.header_csv import read_csv
from ordercast.sources.schemas import TABLE_SCHEMAS, to_ddl

# The feature jobs do not use these columns, so CSV files may omit them.
OPTIONAL_CSV_COLUMNS = ("sku_id", "o_id", "loaded_at", "title")
# File name suffixes that shops use when exporting each table as CSV.
EXPORT_NAMES = {
    "user_profiles": "user_basic_info.csv",
    "user_orders": "user_order.csv",
    "user_actions": "user_action.csv",
    "user_comments": "user_comment_score.csv",
    "sku_catalog": "sku_basic_info.csv",
}


class ShopTables(NamedTuple):
    """The four tables that features are built from."""

    profiles: DataFrame
    orders: DataFrame
    actions: DataFrame
    comments: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a file or directory using its declared schema.

    The lookup order is ``NAME.parquet``, ``NAME.csv``, then files with the table's export suffix.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if folders.exists(spark, parquet_path):
        return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(parquet_path)
    if folders.exists(spark, csv_path):
        return read_csv(spark, csv_path, TABLE_SCHEMAS[name], OPTIONAL_CSV_COLUMNS)
    if name in EXPORT_NAMES:
        export_glob = f"{data_dir}/*{EXPORT_NAMES[name]}"
        if folders.has_glob_match(spark, export_glob):
            return read_csv(
                spark, export_glob, TABLE_SCHEMAS[name], OPTIONAL_CSV_COLUMNS
            )
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_shop_tables(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the profiles, orders, actions and comments from a data directory."""
    return ShopTables(
        profiles=read_table(spark, data_dir, "user_profiles"),
        orders=read_table(spark, data_dir, "user_orders"),
        actions=read_table(spark, data_dir, "user_actions"),
        comments=read_table(spark, data_dir, "user_comments"),
    )
