"""One-hot encoding with a shared vocabulary, so that different datasets get the same columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count

from ordercast.functions.encoding import age_bucket, indicator
from ordercast.operators.ranking import add_row_numbers_by_position
from ordercast.sources.folders import materialize

# Maps each one-hot column prefix to its source field.
CATEGORICAL_FIELDS = {
    "age": "age",
    "sex": "sex",
    "user_lv_cd": "user_lv_cd",
    "action": "a_type",
    "score_level": "score_level",
}
MAX_ENCODED_COLUMNS = 2_000


def _codes(df: DataFrame) -> dict[str, Column]:
    """Return the category code expression for each categorical field in ``df``, keyed by prefix."""
    return {
        prefix: age_bucket(col(field)) if prefix == "age" else col(field)
        for prefix, field in CATEGORICAL_FIELDS.items()
        if field in df.columns
    }


def build_vocabulary(*tables: DataFrame) -> DataFrame:
    """Return each category code in the tables with its column name, column index and row count."""
    occurrences = []
    for table in tables:
        codes = [code.alias(prefix) for prefix, code in _codes(table).items()]
        occurrences.append(table.select(codes).unpivot([], None, "prefix", "code"))
    counts = (
        reduce(DataFrame.unionByName, occurrences)
        .filter("code IS NOT NULL")
        .groupBy("prefix", "code")
        .agg(count("*").alias("n_rows"))
    )
    return add_row_numbers_by_position(materialize(counts), "prefix", "code").select(
        "prefix",
        "code",
        concat_ws("_", "prefix", "code").alias("column_name"),
        (col("row_no") - 1).cast("int").alias("column_no"),
        "n_rows",
    )


def column_names(
    vocabulary: DataFrame, max_columns: int = MAX_ENCODED_COLUMNS
) -> dict[str, dict[int, str]]:
    """Map each prefix's category codes to their one-hot column names, in column order."""
    columns = vocabulary.orderBy("column_no").take(max_columns + 1)
    if len(columns) > max_columns:
        raise ValueError(f"the vocabulary asks for more than {max_columns} columns")
    return {
        p: {c.code: c.column_name for c in columns if c.prefix == p}
        for p in CATEGORICAL_FIELDS
    }


def encode(
    df: DataFrame, vocabulary: DataFrame, max_columns: int = MAX_ENCODED_COLUMNS
) -> DataFrame:
    """Replace the categorical fields in ``df`` with the vocabulary's one-hot columns.

    Nulls and out-of-vocabulary codes are encoded as all zeros.
    """
    codes = _codes(df)
    names = column_names(vocabulary.filter(col("prefix").isin(*codes)), max_columns)
    one_hot_cols = {
        name: indicator(codes[p], code)
        for p in codes
        for code, name in names[p].items()
    }
    return df.withColumns(one_hot_cols).drop(
        *[CATEGORICAL_FIELDS[prefix] for prefix in codes]
    )
