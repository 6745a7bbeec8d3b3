"""Skew-resistant joins and row replication for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ordercast.sources.literals import create_literal_df

BROADCAST_ROWS = 1_000_000
SLICE_ROWS = 100_000
# Rows sampled per salt bucket to estimate a key's row count, accurate to about 10%.
SIGHTINGS_PER_SLICE = 100
# Maximum number of keys to salt. Any other key has under 1/10,000 of the rows and joins unsalted.
MAX_SPLIT_KEYS = 10_000
COPIES_MADE_IN_PLACE = 8


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: str,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join facts to a lookup table with a few fixed-width columns and one row per key.

    Counts the lookup table first, then uses a broadcast join if it is small, else a salted join.
    """
    if lookup.count() <= max_broadcast_rows:
        return facts.join(broadcast(lookup), key, how)
    return join_with_salt(facts, lookup, key, how)


def _hash_non_integer_keys(df: DataFrame, keys: list[str]) -> list[Column]:
    """Return the key columns, replacing each non-integer column with its hash."""
    return [
        (
            col(name)
            if isinstance(df.schema[name].dataType, IntegralType)
            else xxhash64(name)
        )
        for name in keys
    ]


def _frequent_keys(facts: DataFrame, keys: list[str], slice_rows: int) -> list[Row]:
    """Return the hot keys that need more than one salt bucket, with their bucket counts.

    The counts are estimates. They affect only how a join is partitioned, never its result.
    """
    sample_fraction = min(1.0, SIGHTINGS_PER_SLICE / slice_rows)
    return (
        facts.select(_hash_non_integer_keys(facts, keys))
        .toDF(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(keys)
        .agg(ceil(count("*") / (sample_fraction * slice_rows)).alias("_slices"))
        .filter("_slices > 1")
        .orderBy(desc("_slices"))
        .take(MAX_SPLIT_KEYS)
    )


def join_with_salt(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Join facts to a lookup table with one row per key, salting the hot keys.

    Only lookup rows with hot keys are replicated, once per salt bucket. The salt is a hash of the
    fact row, so it is deterministic across task retries. Duplicate facts get the same salt and
    should be pre-aggregated. ``how`` is inner, left, left_anti or right.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hot_keys = _frequent_keys(facts, keys, slice_rows)
    if not hot_keys:
        return facts.join(lookup, keys, how)

    schema = dict.fromkeys(
        [*(f"_frequent_{name}" for name in keys), "_slices"], "bigint"
    )
    hot_keys_df = broadcast(create_literal_df(facts.sparkSession, hot_keys, schema))
    is_hot_key = [
        value.eqNullSafe(col(f"_frequent_{name}"))
        for name, value in zip(keys, _hash_non_integer_keys(facts, keys), strict=True)
    ]
    n_buckets = coalesce("_slices", lit(1))
    salted_facts = facts.join(hot_keys_df, is_hot_key, "left").select(
        *facts.columns,
        (pmod(xxhash64(*facts.columns), n_buckets) + 1).alias("_slice"),
        lit(True).alias("_is_fact"),
    )
    replicated_lookup = lookup.join(hot_keys_df, is_hot_key, "left").select(
        *lookup.columns, "_slices", explode(sequence(lit(1), n_buckets)).alias("_slice")
    )
    joined = salted_facts.join(replicated_lookup, [*keys, "_slice"], how)
    if how == "right":
        # A hot key always has facts, so its empty salt buckets must not appear as unmatched rows.
        joined = joined.filter("_is_fact OR _slices IS NULL")
    return joined.drop("_slice", "_slices", "_is_fact")


def repeat_rows(
    df: DataFrame, count_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``.

    Only rows with high counts are shuffled, to distribute their replication across tasks.
    """
    output_cols = [name for name in df.columns if name != count_col]
    is_low_count = col(count_col) <= COPIES_MADE_IN_PLACE
    chunks = df.filter(~is_low_count).select(
        *output_cols,
        explode(sequence(col(count_col), lit(1), lit(-slice_rows))).alias(count_col),
    )
    repartitioned = chunks.repartition(*output_cols, count_col).withColumn(
        count_col, least(count_col, lit(slice_rows))
    )
    copies = explode(array_repeat(lit(True), col(count_col).cast("int")))
    return (
        df.filter(is_low_count)
        .unionByName(repartitioned)
        .withColumn("_copy", copies)
        .select(output_cols)
    )
