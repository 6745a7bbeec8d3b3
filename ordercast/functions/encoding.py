"""Age bucketing and one-hot encoding."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import when

# Age 1 is a separate category. The limits are exclusive upper bounds for buckets 1 to 5, and
# bucket 6 covers all higher ages.
OWN_CLASS_AGE = 1
AGE_BUCKET_LIMITS = (16, 26, 36, 46, 56)
UNKNOWN_AGE_BUCKET = -1


def age_bucket(age: Column) -> Column:
    """Map an age to its bucket: -1 for null, 0 for age 1, otherwise 1 to 6 by increasing age."""
    bucket = when(age.isNull(), UNKNOWN_AGE_BUCKET).when(age == OWN_CLASS_AGE, 0)
    for bucket_id, upper_bound in enumerate(AGE_BUCKET_LIMITS, start=1):
        bucket = bucket.when(age < upper_bound, bucket_id)
    return bucket.otherwise(len(AGE_BUCKET_LIMITS) + 1)


def indicator_name(prefix: str, category: int) -> str:
    """Build a column name that needs no quoting, such as ``sex_2`` or ``age_minus1``."""
    return f"{prefix}_minus{-category}" if category < 0 else f"{prefix}_{category}"


def indicator(value: Column, category: int) -> Column:
    """Return 1 if the value equals ``category`` and 0 otherwise, including for nulls."""
    return value.eqNullSafe(category).cast("int")


def one_hot(value: Column, prefix: str, categories: Iterable[int]) -> list[Column]:
    """Return one indicator column per category. Null and unknown values encode as all zeros."""
    return [
        indicator(value, code).alias(indicator_name(prefix, code))
        for code in categories
    ]
