"""Release Python worker memory to the operating system when a task finishes.

Spark reuses Python workers, and allocators retain freed memory. Without an explicit release, a
worker stays at its peak memory usage, even during later stages that run no Python code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, and release unused pages on exit.

    NumPy cannot reuse memory retained by Arrow's default pool, so their peaks would add up.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        # release_unused() always acts on the active pool, so call it before switching back.
        system_pool.release_unused()
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()


def map_batches(
    df: DataFrame, work: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``, wrapping each task in ``releasing_memory``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with releasing_memory():
            yield from work(batches)

    return df.mapInArrow(process_partition, schema)
