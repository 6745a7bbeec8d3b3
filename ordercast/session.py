"""Spark session creation and temporary configuration overrides."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS_LOCK = threading.RLock()


def start_session(job_name: str) -> SparkSession:
    """Get or create the session for a batch job, with the Spark UI disabled.

    Master, memory, partitions and the event log are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(f"ordercast {job_name}")
    return builder.config("spark.ui.enabled", "false").getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, holding a lock for the duration of the block."""
    with _SETTINGS_LOCK:
        previous_values = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
