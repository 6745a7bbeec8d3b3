"""Streaming jobs that ingest and monitor the incoming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, when

from ordercast.operators.raw_csv import parse_lines
from ordercast.sources import folders, schemas
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.landing import LandingZone
from ordercast.streaming.runner import (
    FILES_PER_BATCH,
    with_checkpoint,
    foreach_change_batch,
    read_stream,
    run_stream,
    stream_folder,
)

LATE_AFTER_DAYS = 7
# Large enough to make hash collisions between days rare; unused buckets cost nothing.
DAY_BUCKETS = 1 << 20


def stream_comment_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming comment lines into a typed table exactly once, quarantining malformed ones.

    Lines are parsed as in ``action_csv_ingest``. Each batch is written as one load in
    ``streams/comments``, with its own quarantine output.
    """
    stream_dir = stream_folder(spark, output_dir, "comments")
    lines = read_stream(spark, data_dir, "export_lines", files_per_batch).filter(
        "feed = 'comment'"
    )
    landing_zone = LandingZone(spark, stream_dir, schemas.COMMENT_SCHEMA)
    parsed_lines = parse_lines(lines, schemas.COMMENT_SCHEMA)
    run_stream(
        with_checkpoint(
            parsed_lines.writeStream.foreachBatch(landing_zone.add), stream_dir
        ),
        every,
    )
    return landing_zone.rows()


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update daily totals and exact distinct user counts per action type as actions arrive.

    Rows loaded more than a week after their event date count only as late and are copied to
    ``late_rows``. The streaming query is stateless: users already counted for each day are tracked
    in a table, and each batch reads only the buckets of the days it contains.
    """
    stream_dir = stream_folder(spark, output_dir, "daily_activity")
    is_late = date_diff("loaded_at", "a_date") > LATE_AFTER_DAYS
    key_schema = {"a_date": "date", "a_type": "int"}
    metric_schema = dict.fromkeys(
        ["n_rows", "n_users", "a_num_sum", "n_late"], "bigint"
    )
    visitor_schema = key_schema | {"user_id": "bigint"}
    visitors_table = KeyedTable(
        spark,
        f"{stream_dir}/visitors",
        schemas.to_ddl(visitor_schema),
        list(visitor_schema),
        buckets=DAY_BUCKETS,
    )
    table = KeyedTable(
        spark,
        f"{stream_dir}/table",
        schemas.to_ddl(key_schema | metric_schema),
        list(key_schema),
    )

    def update_daily_totals(actions: DataFrame, version: int) -> None:
        late_rows_dir = f"{stream_dir}/late_rows/batch={version}"
        if not folders.is_complete(spark, late_rows_dir):
            folders.create_overwrite_writer(actions.filter(is_late)).parquet(
                late_rows_dir
            )
        batch_visitors = actions.filter(~is_late & col("user_id").isNotNull()).select(
            visitors_table.keys
        )
        new_visitors = visitors_table.insert_missing(batch_visitors, version)
        flagged_actions = actions.filter("a_date IS NOT NULL").select(
            *key_schema, "a_num", is_late.alias("late")
        )
        is_on_time = ~col("late")
        totals = (
            flagged_actions.unionByName(new_visitors, allowMissingColumns=True)
            .groupBy(*key_schema)
            .agg(
                count_if(is_on_time).alias("n_rows"),
                count("user_id").alias("n_users"),
                F.sum(when(is_on_time, col("a_num"))).alias("a_num_sum"),
                count_if("late").alias("n_late"),
            )
        )
        table.add(totals, version)

    actions = read_stream(spark, data_dir, "user_actions", files_per_batch)
    run_stream(foreach_change_batch(actions, stream_dir, update_daily_totals), every)
    return table.read()
