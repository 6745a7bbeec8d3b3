"""Read raw CSV exports as numbered lines, from a line table or directly from the files.

Files in a directory are identified by name and content. A copy of a loaded file is skipped
regardless of its location, while a file with the same name but different content counts as new.
A file's *source* is its path, size and modification time; sources already read are not reopened.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, expr, when, xxhash64

from ordercast.operators.ranking import add_row_numbers_from_blocks
from ordercast.operators.skew import join_lookup
from ordercast.sources import folders
from ordercast.sources.landing import LandingZone
from ordercast.sources.tables import EXPORT_NAMES, read_table

FACT_FEEDS = ("action", "order", "comment")
FEEDS = (*FACT_FEEDS, "profile")
FILES_PER_LOAD = 10_000
# Approximate limit on the lines parsed per task while cores are idle. Lines are repartitioned in
# contiguous blocks, because adjacent lines are usually written to the same month partition.
MOST_LINES_PER_TASK = 100_000
LINES_PER_BLOCK = 10_000

_SOURCE_METADATA_EXPRS = [
    "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    " AS source_id",
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    "_metadata.file_size AS n_bytes",
]


def _infer_feed(file_name: Column) -> Column:
    """Infer a file's feed from its shop export suffix, falling back to its name prefix."""
    suffix_matches = [
        when(file_name.endswith(EXPORT_NAMES[f"user_{f}s"]), f) for f in FEEDS
    ]
    prefix_matches = [when(file_name.like(f"{feed}%.csv"), feed) for feed in FEEDS]
    return coalesce(*suffix_matches, *prefix_matches)


def _line_table_name(feed: str | None) -> str:
    return "profile_export_lines" if feed == "profile" else "export_lines"


def _has_line_table(spark: SparkSession, data_dir: str, feed: str | None) -> bool:
    return folders.exists(spark, f"{data_dir}/{_line_table_name(feed)}.parquet")


def _read_all_files(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    if not folders.exists(spark, data_dir):
        raise FileNotFoundError(f"there is no folder {data_dir}")
    return spark.read.load(
        data_dir, file_format, recursiveFileLookup=True, lineSep="\n"
    )


def _list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the non-hidden, non-empty files in a directory, with their ``feed``."""
    files = _read_all_files(spark, data_dir, "binaryFile").selectExpr(
        _SOURCE_METADATA_EXPRS
    )
    return files.withColumn("feed", _infer_feed(col("file_name")))


def unknown_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``path`` of each file that matches no feed (its name, for a line table)."""
    if not _has_line_table(spark, data_dir, None):
        return _list_files(spark, data_dir).filter("feed IS NULL").select("path")
    unmatched_lines = read_table(spark, data_dir, _line_table_name(None)).filter(
        ~col("feed").isin(*FACT_FEEDS)
    )
    return (
        unmatched_lines.groupBy("file_id")
        .agg(F.min("file_name").alias("path"))
        .select("path")
    )


def number_lines(
    text_df: DataFrame, loaded_files: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of text files as bytes, numbered from 1 per file, and their source metadata.

    A large file is split across tasks. Each task numbers its own lines, which are then offset by
    the line counts of earlier splits. Duplicate files and those in ``loaded_files`` add no lines.
    """
    raw_lines = text_df.selectExpr(
        *_SOURCE_METADATA_EXPRS,
        "binary(value) AS line_bytes",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _serial",
    )
    numbered_lines = add_row_numbers_from_blocks(
        folders.materialize(raw_lines), ["source_id"]
    )
    content_hash = bit_xor(xxhash64("row_no", "line_bytes"))
    sources = folders.materialize(
        numbered_lines.groupBy("source_id", "path", "file_name", "n_bytes").agg(
            xxhash64("file_name", "n_bytes", content_hash).alias("file_id")
        )
    )
    sources_to_load = sources.groupBy("file_id").agg(
        F.min("source_id").alias("source_id")
    )
    if loaded_files is not None:
        sources_to_load = sources_to_load.join(loaded_files, "file_id", "left_anti")
    lines = join_lookup(numbered_lines, sources_to_load, "source_id", "inner")
    return (
        lines.selectExpr("file_id", "file_name", "row_no AS line_no", "line_bytes"),
        sources,
    )


def _to_line_table_schema(lines: DataFrame, feed: str | None) -> DataFrame:
    """Cast lines to strings, except for profile lines, which are GBK-encoded and stay binary."""
    if feed == "profile":
        return lines
    return lines.withColumn("line_text", col("line_bytes").cast("string")).drop(
        "line_bytes"
    )


def _read_line_table(
    spark: SparkSession,
    data_dir: str,
    feed: str | None,
    loaded_files: DataFrame | None = None,
) -> DataFrame:
    """Read new lines from a line table, with enough partitions to parse on all cores.

    Lines compress so well that Spark may assign millions of them to one task. A large table
    already has enough partitions, so it is neither counted nor shuffled.
    """
    table = read_table(spark, data_dir, _line_table_name(feed))
    lines = table.filter(col("feed") == feed) if feed in FACT_FEEDS else table
    if loaded_files is not None:
        lines = join_lookup(lines, loaded_files, "file_id", "left_anti")
    num_partitions = table.rdd.getNumPartitions()
    parallelism = spark.sparkContext.defaultParallelism
    if (
        num_partitions >= parallelism
        or table.count() <= num_partitions * MOST_LINES_PER_TASK
    ):
        return lines
    return lines.repartition(
        parallelism, "file_id", expr(f"line_no div {LINES_PER_BLOCK}")
    )


def read_feed_lines(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Read one feed, or all three fact feeds, from the line table, falling back to raw files."""
    if _has_line_table(spark, data_dir, feed):
        return _read_line_table(spark, data_dir, feed)
    matches_feed = _infer_feed(col("_metadata.file_name")).isin(
        [feed] if feed else [*FACT_FEEDS]
    )
    lines, sources = number_lines(
        _read_all_files(spark, data_dir, "text").filter(matches_feed)
    )
    if sources.isEmpty():
        raise FileNotFoundError(f"{data_dir} holds no {feed or 'export'} files")
    return _to_line_table_schema(lines, feed)


def iter_new_line_batches(
    spark: SparkSession, data_dir: str, feed: str, landing_zone: LandingZone
) -> Iterator[tuple[DataFrame, dict[str, DataFrame]]]:
    """Yield batches of lines not yet in the feed's landing zone, each with the reports to store.

    Each batch covers a bounded number of files and must be added to the landing zone before the
    next one is requested.
    """
    if _has_line_table(spark, data_dir, feed):
        lines = _read_line_table(spark, data_dir, feed, landing_zone.loaded_files())
        if not landing_zone.loads() or not lines.isEmpty():
            yield lines, {}
        return
    unread_files = _list_files(spark, data_dir).filter(col("feed") == feed)
    if (seen_sources := landing_zone.seen_sources()) is not None:
        unread_files = unread_files.join(seen_sources, "source_id", "left_anti")
    path_rows = folders.materialize(
        unread_files.select("path").orderBy("path")
    ).toLocalIterator()
    for batch in batched(path_rows, FILES_PER_LOAD):
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in batch]
        text_df = spark.read.text(escaped_paths, lineSep="\n")
        lines, sources = number_lines(text_df, landing_zone.loaded_files())
        yield _to_line_table_schema(lines, feed), {"sources": sources}
