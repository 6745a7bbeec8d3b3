"""Helpers shared by the operators for reading corpus tables and handling null or duplicate ids.

Each operator selects only the columns it needs and returns a new table, so extra input columns
never cause name conflicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from ordercast.errors import require_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def column(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def typed(df: DataFrame, **types: str) -> DataFrame:
    """Select the named columns and cast them to the given types."""
    require_columns(df.columns, types, "the table")
    return df.select(
        [col(name).cast(dtype).alias(name) for name, dtype in types.items()]
    )


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Keeps the row with the greatest ``order_col``, ranking nulls lowest and breaking ties on the
    other columns. Duplicate ids are rare, so ids are checked first and full rows are shuffled only
    if needed.
    """
    non_null_df = df.filter(col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return non_null_df
    row = struct(*map(column, df.columns))
    max_row = max_by(row, struct(order_col, row.cast("string")))
    return non_null_df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def document_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ``doc_id``."""
    return deduplicate_by_id(
        typed(documents, doc_id="bigint", text="string"), "doc_id", "text"
    )
