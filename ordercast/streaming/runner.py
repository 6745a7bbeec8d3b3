"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ordercast.functions.windows import DateWindow
from ordercast.sources import folders
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.schemas import TABLE_SCHEMAS, to_ddl

FILES_PER_BATCH = 1_000
# The version of a table's initial load. Micro-batch n writes version n + 1.
INITIAL_VERSION = 0

log = logging.getLogger(__name__)


def stream_folder(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    window: DateWindow | None = None,
) -> str:
    """Return the directory for a stream's checkpoint and tables. Windows never share state."""
    stream_dir = f"{folders.resolve_output_folder(spark, output_dir)}/streams/{name}"
    return f"{stream_dir}/{window.folder_name}" if window else stream_dir


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream ``NAME.parquet``, a growing directory or a single file, with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    # The default maxFileAge would skip files more than a week older than the newest file.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def get_user_keyed_table(
    spark: SparkSession,
    table_dir: str,
    schema: StructType | str,
    extra_keys: Sequence[str] = (),
) -> KeyedTable:
    """Return a keyed table bucketed by ``user_id``, with one bucket per shuffle partition."""
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return KeyedTable(
        spark, table_dir, schema, ["user_id", *extra_keys], buckets=num_buckets
    )


def initialize_table(
    table: KeyedTable, build_initial_df: Callable[[], DataFrame]
) -> None:
    """Populate a new table. Later runs neither call ``build_initial_df`` nor read its sources."""
    if table.latest_version() is None:
        table.upsert(
            build_initial_df().repartition(table.buckets, table.keys[0]),
            INITIAL_VERSION,
        )


def with_checkpoint(writer: DataStreamWriter, stream_dir: str) -> DataStreamWriter:
    return writer.option("checkpointLocation", f"{stream_dir}/checkpoint")


def foreach_change_batch(
    stream_df: DataFrame,
    stream_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch's updated rows and version to ``process_batch``.

    After a restart, the last batch may be replayed with the same version.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as the batch is evaluated, so evaluate it fully and exactly once,
        # whether ``process_batch`` reads it several times or, on a replay, not at all.
        batch_df.persist()
        try:
            log.info(
                "batch %d of %s changed %d rows", batch_id, stream_dir, batch_df.count()
            )
            process_batch(batch_df, INITIAL_VERSION + 1 + batch_id)
        finally:
            batch_df.unpersist()

    return with_checkpoint(
        stream_df.writeStream.outputMode("update").foreachBatch(on_batch), stream_dir
    )


def run_stream(writer: DataStreamWriter, every: str | None = None) -> None:
    """Process all data that has arrived since the last checkpoint, then stop.

    If ``every`` is set to a trigger interval, such as ``"5 minutes"``, poll for new files until
    the query is stopped externally.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
