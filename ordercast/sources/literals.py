"""DataFrames embedded in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType

from ordercast.sources.schemas import Schema, to_ddl


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from a plan literal, so reading it needs no Python worker."""
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    return spark.tvf.inline(
        from_json(lit(rows_json), f"array<struct<{to_ddl(schema)}>>")
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter(lit(False))
