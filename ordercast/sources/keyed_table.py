"""Upserts into plain Parquet folders."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, first, lit, max_by, pmod
from pyspark.sql.types import StructType

from ordercast.sources import folders
from ordercast.sources.literals import create_empty_df

COMPACTION_THRESHOLD = 16
MANIFEST_FILE = "_contents.json"
# Each task compares its keys in memory, so the task count scales with the row count.
KEYS_PER_TASK = 500_000

log = logging.getLogger(__name__)


class _Manifest(NamedTuple):
    """Metadata for a table version, mapping each bucket to its data subfolders."""

    version: int | None
    buckets: int
    parts: dict[str, list[str]]
    note: object = None


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    condition = " AND ".join(f"rows.{key} <=> others.{key}" for key in keys)
    return left.alias("rows").join(right.alias("others"), expr(condition), how)


class KeyedTable:
    """A versioned, single-writer, merge-on-read table with one current row per key.

    Each upsert writes only its own rows to a new folder and commits by marking that folder complete.
    An interrupted write leaves the table unchanged, and replaying a version is a no-op. Reads
    return the latest row per key. Null is a valid key.

    Rows are hash-bucketed by the first key column, with the bucket count fixed by the first write.
    Key lookups scan only the matching buckets. After ``compact_after`` changes, a bucket is
    compacted into a snapshot and its older files are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        buckets: int = 1,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.buckets = buckets
        self._last_written: int | None = None

    def _versions(self) -> Iterable[int]:
        """Yield versions newest first, starting with the cached last write to avoid a listing."""
        if self._last_written is not None:
            yield self._last_written
        yield from reversed(
            folders.list_partition_numbers(self.spark, self.folder, "changes")
        )

    def _contents(self, before: int | None = None) -> _Manifest:
        for version in self._versions():
            path = f"{self.folder}/changes={version}"
            if (before is None or version < before) and folders.is_complete(
                self.spark, path
            ):
                return _Manifest(
                    **json.loads(
                        folders.read_text(self.spark, f"{path}/{MANIFEST_FILE}")
                    )
                )
        return _Manifest(None, self.buckets, {})

    def _bucket(self, manifest: _Manifest) -> Column:
        key = col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)
        return pmod(F.hash(key), lit(manifest.buckets)).alias("bucket")

    def _scan(self, parts: dict[str, list[str]]) -> DataFrame:
        paths = [
            f"{self.folder}/{part}/bucket={b}"
            for b, subdirs in parts.items()
            for part in subdirs
        ]
        schema = f"{self.schema.toNullable().toDDL()}, _version bigint"
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, part: str, manifest: _Manifest) -> None:
        """Write bucketed files, sorted by key to enable data skipping on the first key column."""
        bucketed_df = df.select("*", self._bucket(manifest)).sortWithinPartitions(
            "bucket", *self.keys
        )
        writer = folders.create_overwrite_writer(bucketed_df, marked=False).partitionBy(
            "bucket"
        )
        writer.parquet(f"{self.folder}/{part}")

    def _written(self, part: str) -> dict[str, list[str]]:
        buckets = folders.list_partition_numbers(
            self.spark, f"{self.folder}/{part}", "bucket"
        )
        return {str(bucket): [part] for bucket in buckets}

    def _parts(
        self, before: int | None, near: DataFrame | None
    ) -> dict[str, list[str]]:
        manifest = self._contents(before)
        if near is None or len(manifest.parts) < 2:
            return manifest.parts
        bucket_ids = {
            str(b) for [b] in near.select(self._bucket(manifest)).distinct().collect()
        }
        return {
            bucket: subdirs
            for bucket, subdirs in manifest.parts.items()
            if bucket in bucket_ids
        }

    def _latest(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            max_by(c, "_version").alias(c) for c in df.columns if c not in self.keys
        ]
        return df.groupBy(self.keys).agg(*agg_exprs)

    def latest_version(self) -> int | None:
        return self._contents().version

    def note(self) -> object:
        """Return the commit metadata of the latest version."""
        return self._contents().note

    def upsert(self, df: DataFrame, version: int, note: object = None) -> bool:
        """Upsert rows, at most one per key, unless the table is already at or past ``version``.

        ``note`` is a small JSON value stored as commit metadata. Returns whether a commit was made.
        """
        manifest, changes, snapshot = (
            self._contents(),
            f"changes={version}",
            f"snapshot={version}",
        )
        if manifest.version is not None and version <= manifest.version:
            log.info("%s already holds version %d", self.folder, version)
            return False
        log.info("writing version %d of %s", version, self.folder)
        version_col = lit(version).cast("bigint").alias("_version")
        self._write(df.select(*self.schema.names, version_col), changes, manifest)
        updated = {
            b: [*manifest.parts.get(b, []), changes] for b in self._written(changes)
        }
        if to_compact := {
            b: subdirs
            for b, subdirs in updated.items()
            if len(subdirs) > self.compact_after
        }:
            self._write(self._latest(self._scan(to_compact)), snapshot, manifest)
            updated |= self._written(snapshot)

        manifest = _Manifest(version, manifest.buckets, manifest.parts | updated, note)
        path = f"{self.folder}/{changes}"
        folders.write_text(
            self.spark, f"{path}/{MANIFEST_FILE}", json.dumps(manifest._asdict())
        )
        folders.mark_complete(self.spark, path)
        self._last_written = version
        return True

    def insert_missing(self, df: DataFrame, version: int) -> DataFrame:
        """Insert one row per new key and return the inserted rows, even when replaying a version.

        Rows are deduplicated and checked against existing keys in range partitions of bounded size,
        regardless of the session's shuffle partition count. Ranges are ordered by bucket, so each
        task writes few files.
        """
        manifest = self._contents()
        existing_keys = self.history(near=df).select(self.keys)
        incoming_df = df.select(*self.schema.names, lit(True).alias("_new"))
        combined_df = incoming_df.unionByName(
            existing_keys.withColumn("_new", lit(False)), allowMissingColumns=True
        )
        n_partitions = max(math.ceil(combined_df.count() / KEYS_PER_TASK), 1)
        agg_exprs = [first(c).alias(c) for c in self.schema.names if c not in self.keys]
        deduplicated_df = (
            combined_df.select("*", self._bucket(manifest))
            .repartitionByRange(n_partitions, "bucket", *self.keys)
            .groupBy("bucket", *self.keys)
            .agg(every("_new").alias("_new"), *agg_exprs)
        )
        self.upsert(deduplicated_df.filter("_new"), version)
        return self.changes(version)

    def add(self, df: DataFrame, version: int) -> bool:
        """Increment each key's stored values by those in ``df``; a sum of only nulls stays null."""
        combined_df = df.unionByName(self.read(among=df.select(self.keys)))
        sums = [F.sum(c).alias(c) for c in self.schema.names if c not in self.keys]
        return self.upsert(combined_df.groupBy(self.keys).agg(*sums), version)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        return self._scan(self._written(f"changes={version}")).drop("_version")

    def history(self, near: DataFrame | None = None) -> DataFrame:
        """Return the stored rows with their ``_version``, including superseded rows.

        If given, ``near`` must contain the first key column; only matching buckets are scanned.
        """
        return self._scan(self._parts(None, near))

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table state prior to version ``before``.

        ``among`` restricts the read to its keys. It must contain the first key column and may
        contain other key columns.
        """
        parts = self._parts(before, among)
        df = self._scan(parts)
        if among is not None:
            df = _join_on_keys(df, among, among.columns, "left_semi")
        if any(len(subdirs) > 1 for subdirs in parts.values()):
            df = self._latest(df)
        return df.select(self.schema.names)
