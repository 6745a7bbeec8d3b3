"""Shuffle large numbers of small entries into buckets that each fit in a task's memory.

A corpus has one shingle per word. To reduce shuffle overhead, each task packs the entries for a
bucket into a single row of arrays, and Spark groups the rows by bucket.

A large corpus has more buckets than a task has entries, which would leave one entry per row. In
that case, adjacent buckets are shuffled together as a *bundle*. The receiving task repacks the
bundle by bucket, and Spark sorts those rows within partitions, so only one shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from ordercast.llm import arrays
from ordercast.llm.worker_memory import map_batches, releasing_memory

# Maximum packed rows per batch, raised to the number of shuffle partitions if that is larger.
MAX_PACKS = 8_192
# An entry's bucket offset within its bundle must fit in a smallint.
MAX_BUNDLE_BITS = 15

BucketFunction = Callable[[pa.Table], pa.Table]


def _apply_per_bucket(
    batches: Iterator[pa.RecordBatch], work: BucketFunction
) -> Iterator[pa.RecordBatch]:
    """Call ``work`` once for each group of consecutive rows with the same ``bucket``."""
    runs = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(
            [*arrays.run_starts(batch["bucket"].to_numpy()), len(batch)]
        )
    )
    for _, bucket_batches in groupby(runs, key=lambda run: run["bucket"][0].as_py()):
        yield from work(pa.Table.from_batches(list(bucket_batches))).to_batches()


@dataclass(frozen=True)
class Buckets:
    """A bucketing scheme with ``n_buckets`` buckets, grouped ``2 ** bundle_bits`` per bundle."""

    n_buckets: int
    bundle_bits: int

    @classmethod
    def of_bytes(cls, n_bytes: int, n_partitions: int) -> Buckets:
        """Choose enough buckets for ``n_bytes`` of text to keep the size of each bounded."""
        max_bucket_id = n_bytes // arrays.TEXT_BYTES_AT_ONCE
        bundle_bits = (max_bucket_id // max(MAX_PACKS, n_partitions)).bit_length()
        return cls(max_bucket_id + 1, min(bundle_bits, MAX_BUNDLE_BITS))

    @classmethod
    def of_texts(cls, texts: DataFrame) -> Buckets:
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls.of_bytes(n_bytes, n_partitions)

    def schema(self, columns: str) -> str:
        """Return the DDL schema for packed rows with the given array columns."""
        return f"bucket bigint, {columns}" + (
            ", place array<smallint>" if self.bundle_bits else ""
        )

    def pack(
        self, buckets: np.ndarray, **columns: np.ndarray | pa.DataType
    ) -> pa.RecordBatch:
        """Pack entries for the shuffle. A column may only be null for an entire bundle."""
        if self.bundle_bits:
            columns["place"] = (buckets % (1 << self.bundle_bits)).astype(np.int16)
        return arrays.pack(buckets >> self.bundle_bits, **columns)

    def _unbundle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bundle_ids = batch["bucket"].to_numpy()
            for bundle_id in np.unique(bundle_ids):
                rows = batch.filter(bundle_ids == bundle_id).drop_columns("bucket")
                columns = {
                    name: (
                        array.type.value_type
                        if array.null_count
                        else array.flatten().to_numpy()
                    )
                    for name, array in zip(rows.column_names, rows.columns, strict=True)
                }
                yield arrays.pack(
                    (bundle_id << self.bundle_bits) + columns.pop("place"), **columns
                )

    def apply(
        self, packed_df: DataFrame, work: BucketFunction, schema: str
    ) -> DataFrame:
        """Shuffle packed rows and call ``work`` once per bucket with all of its rows."""

        def process_bucket(table: pa.Table) -> pa.Table:
            with releasing_memory():
                return work(table)

        if not self.bundle_bits:
            return packed_df.groupBy("bucket").applyInArrow(process_bucket, schema)
        n_bundles = ((self.n_buckets - 1) >> self.bundle_bits) + 1
        # Hash partitioning would give some tasks several bundles and leave a third of them empty.
        partition_id = pmod("bucket", lit(n_bundles)).cast("int")
        bundles = packed_df.repartitionById(n_bundles, partition_id)
        unbundled_df = map_batches(
            bundles, self._unbundle, packed_df.drop("place").schema
        )
        sorted_df = unbundled_df.sortWithinPartitions("bucket")
        return map_batches(sorted_df, partial(_apply_per_bucket, work=work), schema)
