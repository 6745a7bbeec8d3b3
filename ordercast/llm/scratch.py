"""Run multi-step operators with a small disk footprint."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordercast.session import settings
from ordercast.sources import folders

LOW_FOOTPRINT_SETTINGS = {
    # Each step materializes a table, so its shuffle files are never needed again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap, in both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    # Rows are full texts or shingle sets, so the default of 4,096 would take tens of megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly and return a scan of its materialized result.

    Intermediate results are written to tables in the shared directory, so losing an executor only
    recomputes part of the current step. Those tables are deleted once the result is written.
    """

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        result_path = folders.new_scratch_path(spark)
        with folders.removing_scratch(spark), settings(spark, LOW_FOOTPRINT_SETTINGS):
            return folders.write_table(operator(df, *args, **kwargs), result_path)

    return wrapper
