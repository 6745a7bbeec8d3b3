"""Snapshot tables with one partition per cutoff date."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordercast.sources import folders
from ordercast.sources.schemas import (
    FEATURE_TABLE_SCHEMA,
    LABEL_TABLE_SCHEMA,
    Schema,
    to_ddl,
)

log = logging.getLogger(__name__)


class SnapshotTable:
    """A Parquet table partitioned by ``cutoff_date``. Incomplete partitions count as missing."""

    def __init__(self, spark: SparkSession, root: str, schema: Schema):
        self.spark = spark
        self.root = root
        self.schema = {"cutoff_date": "date", **schema}

    @classmethod
    def of_features(cls, spark: SparkSession, output_dir: str) -> SnapshotTable:
        return cls(spark, f"{output_dir}/snapshots/features", FEATURE_TABLE_SCHEMA)

    @classmethod
    def of_labels(cls, spark: SparkSession, output_dir: str) -> SnapshotTable:
        return cls(spark, f"{output_dir}/snapshots/labels", LABEL_TABLE_SCHEMA)

    def folder(self, cutoff: date) -> str:
        return f"{self.root}/cutoff_date={cutoff}"

    def missing(self, cutoffs: Collection[date]) -> list[date]:
        return sorted(
            {c for c in cutoffs if not folders.is_complete(self.spark, self.folder(c))}
        )

    def fill(
        self,
        cutoffs: Collection[date],
        build_snapshots: Callable[[list[date]], DataFrame],
    ) -> None:
        """Backfill the missing cutoff partitions with a single call to ``build_snapshots``."""
        missing_cutoffs = self.missing(cutoffs)
        if not missing_cutoffs:
            return
        log.info("building %s for %s", self.root, ", ".join(map(str, missing_cutoffs)))
        writer = (
            build_snapshots(missing_cutoffs)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("cutoff_date").parquet(self.root)
        for cutoff in missing_cutoffs:
            folders.mark_complete(self.spark, self.folder(cutoff))

    def read(self, cutoffs: Collection[date]) -> DataFrame:
        """Read the given cutoff partitions without opening any others."""
        if missing_cutoffs := self.missing(cutoffs):
            raise FileNotFoundError(
                f"no complete snapshot in {self.folder(missing_cutoffs[0])}"
            )
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.root
        )
        return reader.parquet(*map(self.folder, sorted(set(cutoffs)))).select(
            *self.schema
        )
