"""Persistent cache of computed tables, keyed by name and window for reuse across runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordercast.functions.windows import DateWindow
from ordercast.sources import folders


class FeatureStore:
    """A cache with one Parquet folder per entry. Partially written entries count as missing.

    Entries are not invalidated when their source data changes.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = f"{folders.resolve_output_folder(spark, output_dir)}/store"

    def folder(self, name: str, window: DateWindow | None) -> str:
        return f"{self.root}/{name}/{window.folder_name if window else 'all_time'}"

    def has(self, name: str, window: DateWindow | None) -> bool:
        return folders.is_complete(self.spark, self.folder(name, window))

    def read(self, name: str, window: DateWindow | None) -> DataFrame:
        if not self.has(name, window):
            raise FileNotFoundError(f"no complete entry in {self.folder(name, window)}")
        return self.spark.read.parquet(self.folder(name, window))

    def write(self, name: str, window: DateWindow | None, df: DataFrame) -> DataFrame:
        """Write or overwrite an entry and return it."""
        return folders.write_table(df, self.folder(name, window))

    def fetch(
        self, name: str, window: DateWindow | None, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the entry. ``build`` is called, and its sources read, only on a cache miss."""
        return folders.read_or_build_table(self.spark, self.folder(name, window), build)
