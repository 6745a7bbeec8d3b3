"""Utilities for inspecting folders and writing tables on the cluster's shared file system."""

from __future__ import annotations

import hashlib
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

log = logging.getLogger(__name__)
_scratch_to_remove: ContextVar[list[str] | None] = ContextVar(
    "scratch_to_remove", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a success marker, which partial writes lack."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(bytearray(text, "utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the success marker to a folder populated by multiple writes."""
    write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def _list_children(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_partition_numbers(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the integer values of the ``column=n`` partition folders in ascending order."""
    matches = (
        re.fullmatch(rf"{column}=(-?\d+)", name)
        for name in _list_children(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def refresh_if_stale(
    spark: SparkSession,
    folder: str,
    source: str,
    write: Callable[[], object],
    force: bool = False,
) -> None:
    """Call ``write`` to rebuild a folder if it is incomplete or stale, or if ``force`` is set.

    The source folder is fingerprinted by its file names, which Spark changes on every write.
    Rewriting the source therefore invalidates all derived folders, even if the run stops right after.
    """
    fingerprint = hashlib.sha256(
        "/".join(_list_children(spark, source)).encode()
    ).hexdigest()[:16]
    marker = f"{folder}/_FROM_{fingerprint}"
    if not force and is_complete(spark, folder) and exists(spark, marker):
        log.info("reusing %s", folder)
        return
    log.info("building %s", folder)
    write()
    write_text(spark, marker, "")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it is then given a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ordercast-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/ordercast/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    folder = new_shared_path(spark, "output")
    log.info("no output folder was named; writing to %s", folder)
    return folder


def create_overwrite_writer(rows: DataFrame, marked: bool = True) -> DataFrameWriter:
    """Create a full-overwrite writer, overriding cluster defaults; ``marked`` enables ``_SUCCESS``."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", marked)
    )


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame backed by the written files."""
    create_overwrite_writer(rows).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_or_build_table(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table in a folder, calling ``build`` only if it is missing or incomplete."""
    if is_complete(spark, folder):
        log.info("reusing %s", folder)
        return spark.read.parquet(folder)
    log.info("building %s", folder)
    return write_table(build(), folder)


def _register_scratch_folder(folder: str) -> str:
    if (scratch_folders := _scratch_to_remove.get()) is not None:
        scratch_folders.append(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, cleaned up by any enclosing ``removing_scratch`` block."""
    return _register_scratch_folder(new_shared_path(spark, "scratch"))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and write them to the shared folder so they survive executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def removing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables and checkpoints created inside the block.

    A job's result may depend on them, so it must be consumed or written inside the block.
    """
    scratch_folders: list[str] = []
    token = _scratch_to_remove.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_to_remove.reset(token)
        for folder in scratch_folders:
            file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows. Unlike ``materialize``, this preserves partitioning and row order."""
    context = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    checkpointed_df = rows.checkpoint()
    _register_scratch_folder(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df
