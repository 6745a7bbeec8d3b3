"""Change detection between two snapshots of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordercast.sources.schemas import FEATURES

OLD, NEW = "old_", "new_"


def _join_snapshots(old_df: DataFrame, new_df: DataFrame, how: str) -> DataFrame:
    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        feature_exprs = [f"{name} AS {prefix}{name}" for name in FEATURES]
        return df.selectExpr("user_id", f"true AS {prefix}row", *feature_exprs)

    return prefix_columns(old_df, OLD).join(prefix_columns(new_df, NEW), "user_id", how)


def unpivot_value_pairs(joined_df: DataFrame) -> DataFrame:
    """Unpivot the ``old_*`` and ``new_*`` feature columns into one row per user and feature."""
    stack_args = ", ".join(
        f"'{name}', bigint({OLD}{name}), bigint({NEW}{name})" for name in FEATURES
    )
    return joined_df.selectExpr(
        "user_id",
        f"stack({len(FEATURES)}, {stack_args}) AS (feature, old_value, new_value)",
    )


def changed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the new rows for inserted or updated users. Deleted users get null features."""
    is_unchanged = " AND ".join(f"{OLD}{name} <=> {NEW}{name}" for name in FEATURES)
    return (
        _join_snapshots(old_df, new_df, "full")
        .filter(f"{OLD}row IS NULL OR NOT ({is_unchanged})")
        .selectExpr("user_id", *[f"{NEW}{name} AS {name}" for name in FEATURES])
    )


def changed_values(old_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return the old and new value of each changed feature, using null-safe comparison."""
    return unpivot_value_pairs(_join_snapshots(old_df, changed_df, "right")).filter(
        "NOT old_value <=> new_value"
    )
