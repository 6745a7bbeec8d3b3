"""Read and write well-formed CSV with a header. Use ``operators.raw_csv`` for malformed exports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ordercast.errors import require_columns
from ordercast.sources.folders import create_overwrite_writer
from ordercast.sources.schemas import Schema, to_ddl

# Quotes inside a field are escaped by doubling; backslashes are literal.
CSV_OPTIONS = {"header": "true", "escape": '"'}


def read_csv(
    spark: SparkSession, path: str, schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Read the schema's columns by name, regardless of their order in the header.

    There is no schema inference, so only the header is read up front. A missing column is an error
    unless it is ``optional``, as is a file whose header differs from the others. A value that does
    not match its type, such as ``2.0`` for a count, fails the job with an error naming the file
    instead of becoming null.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    require_columns(header, [name for name in schema if name not in optional], path)
    rows = read_csv_in_order(
        spark, path, {name: schema.get(name, "string") for name in header}
    )
    return rows.select(*[name for name in schema if name in header])


def read_csv_in_order(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files whose header is known to match the schema's column names and order."""
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema="false", mode="FAILFAST")
    return reader.schema(to_ddl(schema)).csv(path)


def write_csv(rows: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write the rows as CSV, overwriting the folder.

    With ``single_file`` the rows are still computed in parallel, but one task writes them all.
    """
    create_overwrite_writer(rows.repartition(1) if single_file else rows).options(
        **CSV_OPTIONS
    ).csv(folder)
