"""Landing zone for a feed: a typed table, a quarantine table and a file manifest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, trunc

from ordercast.functions.windows import DateWindow
from ordercast.sources import folders
from ordercast.sources.literals import create_empty_df
from ordercast.sources.schemas import Schema, to_ddl

_COUNT_COLUMNS = ["n_rows", "n_malformed", "n_users"]
_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    **dict.fromkeys(["n_lines", *_COUNT_COLUMNS], "bigint"),
    "first_date": "date",
    "last_date": "date",
}

log = logging.getLogger(__name__)


def count_lines_per_file(parsed_df: DataFrame) -> DataFrame:
    """Count the parsed lines and malformed lines in each file."""
    return parsed_df.groupBy("file_id", "file_name").agg(
        count("*").alias("n_lines"), count_if("malformed").alias("n_malformed")
    )


class LandingZone:
    """A feed's ``rows``, ``quarantine`` and ``files`` tables, partitioned by load number.

    The ``files`` partition is written last and commits the load. An interrupted load is ignored by
    readers, and the next load reuses its number and overwrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        month_of: str | None = None,
    ):
        """``month_of`` names the date column used to partition the typed rows by month."""
        self.spark = spark
        self.folder = folder
        self.schema = {
            "file_id": "bigint",
            "line_no": "bigint",
            **schema,
            "malformed": "boolean",
        }
        self.month_of = month_of

    def _path(self, table: str, load: int) -> str:
        return f"{self.folder}/{table}/load={load}"

    def _is_loaded(self, load: int) -> bool:
        return folders.is_complete(self.spark, self._path("files", load))

    def _read(self, table: str, schema: Schema) -> DataFrame:
        paths = [self._path(table, load) for load in self.loads()]
        if not paths:
            return create_empty_df(self.spark, to_ddl(schema))
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", f"{self.folder}/{table}"
        )
        return reader.parquet(*paths).select(*schema)

    def loads(self) -> list[int]:
        """Return the committed load numbers."""
        load_ids = folders.list_partition_numbers(
            self.spark, f"{self.folder}/files", "load"
        )
        return (
            load_ids if not load_ids or self._is_loaded(load_ids[-1]) else load_ids[:-1]
        )

    def loaded_files(self) -> DataFrame | None:
        """Return each distinct ``file_id`` in committed loads, or None before the first load."""
        return self.files().select("file_id").distinct() if self.loads() else None

    def seen_sources(self) -> DataFrame | None:
        """Return the ``source_id`` of each source-folder file read by a committed load, or None."""
        paths = [self._path("sources", load) for load in self.loads()]
        paths = [path for path in paths if folders.exists(self.spark, path)]
        return (
            self.spark.read.schema("source_id bigint").parquet(*paths)
            if paths
            else None
        )

    def _ledger(self, parsed_df: DataFrame, lines: DataFrame) -> DataFrame:
        date_columns = [
            name
            for name, dtype in self.schema.items()
            if dtype.startswith(("date", "time"))
        ]
        event_date = (col(date_columns[0]) if date_columns else lit(None)).cast("date")
        row_stats = parsed_df.groupBy("file_id").agg(
            count("*").alias("n_rows"),
            count_if("malformed").alias("n_malformed"),
            count_distinct("user_id").alias("n_users"),
            F.min(event_date).alias("first_date"),
            F.max(event_date).alias("last_date"),
        )
        by_file = lines.groupBy("file_id", "file_name").count().groupBy("file_id")
        line_counts = by_file.agg(
            F.min("file_name").alias("file_name"), F.sum("count").alias("n_lines")
        )
        return line_counts.join(row_stats, "file_id", "left").fillna(0, _COUNT_COLUMNS)

    def add(
        self,
        parsed_df: DataFrame,
        load: int | None = None,
        lines: DataFrame | None = None,
        **reports: DataFrame,
    ) -> None:
        """Write parsed lines as the next load, or as ``load`` unless it is already committed.

        Lines are parsed only once: the quarantine and counts are derived from the stored rows.
        If the raw ``lines`` are given, the file manifest also covers headers, blank lines and files
        without rows. ``reports`` are extra per-load tables, each written to a folder named after it.
        """
        load = max(self.loads(), default=-1) + 1 if load is None else load
        if self._is_loaded(load):
            return
        log.info("writing load %d of %s", load, self.folder)
        if self.month_of:
            by_month = parsed_df.withColumn("month", trunc(self.month_of, "month"))
            writer = folders.create_overwrite_writer(by_month).partitionBy("month")
        else:
            writer = folders.create_overwrite_writer(parsed_df)
        writer.parquet(self._path("rows", load))
        stored_df = self.spark.read.schema(parsed_df.schema).parquet(
            self._path("rows", load)
        )

        malformed_df = stored_df.filter("malformed").select(
            "file_id", "file_name", "line_no", "raw_line"
        )
        for table, df in {"quarantine": malformed_df, **reports}.items():
            folders.create_overwrite_writer(df).parquet(self._path(table, load))
        manifest_df = self._ledger(stored_df, stored_df if lines is None else lines)
        folders.create_overwrite_writer(manifest_df).parquet(self._path("files", load))

    def files(self) -> DataFrame:
        """Return the file manifest: line, row and user counts and date range per load and file."""
        return self._read("files", _FILES_SCHEMA)

    def rows(self) -> DataFrame:
        """Return the typed rows from all committed loads."""
        return self._read("rows", self.schema)

    def rows_in(self, window: DateWindow) -> DataFrame:
        """Return the typed rows in a date window, pruning month partitions outside it."""
        if not self.month_of:
            raise ValueError(f"the rows in {self.folder} are not divided by month")
        months = DateWindow(window.start.replace(day=1), window.last_day)
        df = self._read("rows", {**self.schema, "month": "date"})
        return df.filter(
            months.contains("month") & window.contains(self.month_of)
        ).drop("month")
