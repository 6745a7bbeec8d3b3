"""CSV I/O for features, labels and submissions shared between jobs and with external consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, left, lit, regexp_replace, sha2, when

from ordercast.functions.windows import DateWindow
from ordercast.sources.folders import create_overwrite_writer
from ordercast.sources.header_csv import CSV_OPTIONS, read_csv, write_csv
from ordercast.sources.schemas import FEATURE_TABLE_SCHEMA, LABEL_TABLE_SCHEMA

MAX_FOLDER_NAME_LENGTH = 80


def feature_folder(output_dir: str, window: DateWindow) -> str:
    return f"{output_dir}/feat_{window.start}_{window.last_day}"


def label_folder(output_dir: str, window: DateWindow) -> str:
    return f"{output_dir}/label_{window.start}_{window.last_day}"


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read a feature folder, raising an error if a column is missing."""
    return read_csv(spark, folder, FEATURE_TABLE_SCHEMA)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read a label folder, raising an error if a column is missing."""
    return read_csv(spark, folder, LABEL_TABLE_SCHEMA)


def write_submission(entries: DataFrame, output_dir: str) -> None:
    """Write a size-limited list to ``submission`` as a single file sorted by ``list_pos``."""
    sorted_df = entries.repartition(1).sortWithinPartitions("list_pos")
    write_csv(sorted_df.select("user_id", "pred_date"), f"{output_dir}/submission")


def _sanitize_folder_name(name: Column) -> Column:
    """Return path-safe names unchanged; sanitize others and append a hash to avoid collisions."""
    sanitized = regexp_replace(
        left(name, lit(MAX_FOLDER_NAME_LENGTH)), "[^A-Za-z0-9_.-]", "_"
    )
    digest = left(sha2(name, 256), lit(16))
    return when((sanitized == name) & (name != ""), name).otherwise(
        concat_ws("~", sanitized, digest)
    )


def write_submission_per_model(entries: DataFrame, output_dir: str) -> None:
    """Write size-limited lists to ``submissions``, one file per model, sorted by ``list_pos``."""
    sanitized_df = entries.withColumn(
        "model_name", _sanitize_folder_name(col("model_name"))
    )
    sorted_df = sanitized_df.repartition("model_name").sortWithinPartitions(
        "model_name", "list_pos"
    )
    writer = create_overwrite_writer(
        sorted_df.select("model_name", "user_id", "pred_date")
    )
    writer.partitionBy("model_name").options(**CSV_OPTIONS).csv(
        f"{output_dir}/submissions"
    )
