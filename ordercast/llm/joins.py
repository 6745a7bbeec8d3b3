"""Helpers for joining a corpus to lookup tables that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from ordercast.operators.skew import join_with_salt

BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size, including string data, is within the broadcast limit."""
    row_bytes = octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_side_table(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, broadcasting the lookup table if it fits or salting hot keys."""
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), join_key, how)
    return join_with_salt(fact_df, lookup_df, join_key, how)
