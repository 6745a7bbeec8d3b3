"""Jobs that ingest raw CSV exports into typed tables and quarantine malformed lines.

The data folder contains either tables of raw lines or the CSV files themselves; see
``sources.raw_lines``. Each feed has its own landing zone, described in ``sources.landing``.
Ingestion is idempotent: a previously loaded file adds no rows.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordercast.concurrency import run_concurrently
from ordercast.operators import raw_csv
from ordercast.sources import raw_lines, schemas
from ordercast.sources.folders import materialize, resolve_output_folder, write_table
from ordercast.sources.landing import LandingZone, count_lines_per_file
from ordercast.sources.raw_lines import read_feed_lines
from ordercast.sources.tables import ShopTables

FEED_SCHEMAS = {
    "profile": schemas.EXPORTED_PROFILE_SCHEMA,
    "order": schemas.ORDER,
    "action": schemas.ACTION_SCHEMA,
    "comment": schemas.COMMENT_SCHEMA,
}
NOT_NEEDED_FOR_FEATURES = ("line_no", "raw_line", "nickname", "sku_id", "o_id")

log = logging.getLogger(__name__)


def get_landing_zone(spark: SparkSession, output_dir: str, feed: str) -> LandingZone:
    """Return a feed's landing zone in the output folder. Actions are partitioned by month."""
    partition_date_col = "a_date" if feed == "action" else None
    return LandingZone(
        spark, f"{output_dir}/{feed}s", FEED_SCHEMAS[feed], partition_date_col
    )


def _parse_feed(lines: DataFrame, feed: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Parse a feed's lines and return the typed rows and any file-level reports."""
    schema = FEED_SCHEMAS[feed]
    if feed == "profile":
        return raw_csv.parse_gbk_lines(lines, schema), {}
    if feed == "order":
        headers_df = materialize(raw_csv.extract_headers(lines))
        drift_df = raw_csv.header_drift(headers_df, schema)
        return raw_csv.parse_lines_by_header(lines, headers_df, schema), {
            "header_drift": drift_df
        }
    return raw_csv.parse_lines(lines, schema), {}


def _load_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: str
) -> LandingZone:
    landing_zone = get_landing_zone(
        spark, resolve_output_folder(spark, output_dir), feed
    )
    for lines, sources in raw_lines.iter_new_line_batches(
        spark, data_dir, feed, landing_zone
    ):
        parsed_df, reports = _parse_feed(lines, feed)
        landing_zone.add(parsed_df, lines=lines, **sources, **reports)
    return landing_zone


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    landing_zone = _load_feed(spark, data_dir, output_dir, feed)
    if not landing_zone.loads():
        raise FileNotFoundError(f"{data_dir} holds no {feed} files")
    return landing_zone.rows()


def export_folder_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all four feeds, loading each file once, and record per-file audit statistics.

    Files are matched to a feed by suffix, such as ``user_action.csv``, or else by prefix, as in
    ``action_7.csv``. Subfolders are included. Unmatched files are listed in ``unknown_files``.
    Writes and returns the cumulative ``ledger``, with one row per feed and file: counts of lines,
    typed rows, malformed rows and distinct users, plus the first and last date.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    unknown_files_df = write_table(
        raw_lines.unknown_files(spark, data_dir), f"{output_dir}/unknown_files"
    )
    if n_unknown_files := unknown_files_df.count():
        log.warning(
            "%d file(s) belong to no feed; see %s/unknown_files",
            n_unknown_files,
            output_dir,
        )

    def load_and_summarize(feed: str) -> DataFrame:
        file_stats_df = _load_feed(spark, data_dir, output_dir, feed).files()
        return file_stats_df.select(lit(feed).alias("feed"), "*")

    feed_ledgers = run_concurrently(
        spark, [partial(load_and_summarize, feed) for feed in FEED_SCHEMAS]
    )
    ledger_df = write_table(
        reduce(DataFrame.unionByName, feed_ledgers), f"{output_dir}/ledger"
    )
    return ledger_df.drop("file_name")


def action_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load action files into a typed table, partitioned by month to allow partition pruning.

    Returns all loaded rows with their source file and line number. Unparseable fields become null.
    Lines with an unparseable field or the wrong field count are flagged as ``malformed`` and
    copied to ``actions/quarantine``.
    """
    return _ingest(spark, data_dir, output_dir, "action")


def order_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order files with varying headers into one typed table, resolving columns by name.

    Files with missing or extra header columns are listed in ``orders/header_drift``.
    """
    return _ingest(spark, data_dir, output_dir, "order")


def profile_gbk_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load GBK-encoded user files into a typed Unicode table; the quarantine keeps raw bytes.

    A line that is not valid GBK produces a malformed row of nulls. All other lines follow the same
    parsing rules as action lines.
    """
    return _ingest(spark, data_dir, output_dir, "profile")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values to detect schema drift.

    Returns one row per file and header column, with the narrowest type (int, bigint, double, date,
    timestamp or string) that fits all ``n_values`` non-empty values. Repeated headers are skipped.
    """
    lines = read_feed_lines(spark, data_dir)
    return raw_csv.infer_types(lines, materialize(raw_csv.extract_headers(lines)))


def ingest_shop_tables(
    spark: SparkSession, data_dir: str
) -> tuple[ShopTables, DataFrame]:
    """Parse all four feeds once for this run. Return the shop tables and per-file line counts."""

    def parse_and_materialize(feed: str) -> DataFrame:
        parsed_df, _ = _parse_feed(read_feed_lines(spark, data_dir, feed), feed)
        return materialize(parsed_df.drop(*NOT_NEEDED_FOR_FEATURES))

    feed_dfs = run_concurrently(
        spark, [partial(parse_and_materialize, feed) for feed in FEED_SCHEMAS]
    )
    lineage_dfs = [df.select("file_id", "file_name", "malformed") for df in feed_dfs]
    return ShopTables(*feed_dfs), count_lines_per_file(
        reduce(DataFrame.unionByName, lineage_dfs)
    )
