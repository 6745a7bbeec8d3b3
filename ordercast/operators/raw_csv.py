"""Parse numbered lines from possibly malformed CSV files into typed rows.

Input has ``file_id``, ``file_name``, ``line_no`` and the line itself. Headers and blank lines are
skipped; every other line produces one row. A field that fails to parse is null and does not affect
the others. ``malformed`` flags lines with such a field or with the wrong number of fields, and
``raw_line`` preserves their original content.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    bit_and,
    coalesce,
    col,
    count,
    decode,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    replace,
    sha2,
    transform,
    when,
    zeroifnull,
)

from ordercast.functions.csv_fields import (
    drop_carriage_return,
    unquote_field,
    is_blank,
    matches_type_pattern,
    parse_as,
    split_fields,
)
from ordercast.operators.skew import join_lookup
from ordercast.session import settings
from ordercast.sources.schemas import Schema

HEADER_LINE = 1
# Candidate types for schema inference, narrowest first. The fallback is string.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp")
_LINEAGE_COLUMNS = ["file_id", "file_name", "line_no"]

# Spark needs these settings to support GBK and to replace invalid bytes instead of failing.
_GBK_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
# Java's decoder is more lenient than the standard. It maps non-GBK bytes to the replacement
# character, a private-use character or the euro sign, and the circled plus to an earth sign.
_INVALID_GBK_PATTERN = r"[\x{FFFD}\p{Co}€]"
_EARTH_SIGN, _CIRCLED_PLUS = "♁", "⊕"


def _extract_line_text(lines: DataFrame) -> DataFrame:
    raw = col("line_text")
    return lines.select(
        *_LINEAGE_COLUMNS,
        raw.alias("raw_line"),
        drop_carriage_return(raw).alias("text"),
    )


def _decode_gbk_lines(lines: DataFrame) -> DataFrame:
    """Like ``_extract_line_text``, but decode GBK bytes. ``text`` is null for invalid GBK."""
    raw, text = col("line_bytes"), col("text")
    with settings(lines.sparkSession, _GBK_SETTINGS):
        decoded = lines.select(
            *_LINEAGE_COLUMNS, raw.alias("raw_line"), decode(raw, "GBK").alias("text")
        )
    normalized = replace(
        drop_carriage_return(text), lit(_EARTH_SIGN), lit(_CIRCLED_PLUS)
    )
    return decoded.withColumn(
        "text", when(~text.rlike(_INVALID_GBK_PATTERN), normalized)
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_no") != HEADER_LINE) & ~is_blank(col("raw_line")))


def _parse_fields(
    lines: DataFrame, schema: Schema, positions: Mapping[str, Column], n_fields: Column
) -> DataFrame:
    """Parse each schema column from the field at its zero-based position."""
    parsed = (
        _filter_data_lines(lines)
        .withColumn("fields", split_fields(col("text")))
        .select(
            *_LINEAGE_COLUMNS,
            "raw_line",
            coalesce(array_size("fields") != n_fields, lit(True)).alias("miscounted"),
            *[
                unquote_field(get("fields", positions[name])).alias(f"{name}_text")
                for name in schema
            ],
        )
        .withColumns(
            {
                name: parse_as(col(f"{name}_text"), dtype)
                for name, dtype in schema.items()
            }
        )
    )
    parse_failures = [
        expr(f"{name} IS NULL AND {name}_text IS NOT NULL") for name in schema
    ]
    malformed = reduce(operator.or_, parse_failures, col("miscounted"))
    return parsed.select(
        *_LINEAGE_COLUMNS,
        *schema,
        malformed.alias("malformed"),
        when(malformed, col("raw_line")).alias("raw_line"),
    )


def _parse_in_schema_order(lines: DataFrame, schema: Schema) -> DataFrame:
    positions = {name: lit(position) for position, name in enumerate(schema)}
    return _parse_fields(lines, schema, positions, lit(len(schema)))


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse ``line_text`` with fields in schema order. Also supports streaming DataFrames."""
    return _parse_in_schema_order(_extract_line_text(lines), schema)


def parse_gbk_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse GBK ``line_bytes``. An undecodable line is flagged malformed, with every field null."""
    return _parse_in_schema_order(_decode_gbk_lines(lines), schema)


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return the header ``text`` and column ``names`` of each file that has a header.

    This scans all lines, so materialize the result before using it downstream.
    """
    header_lines = _extract_line_text(lines).filter(
        (col("line_no") == HEADER_LINE) & ~is_blank(col("raw_line"))
    )
    names = transform(
        split_fields(col("text")), lambda f: coalesce(unquote_field(f), lit(""))
    )
    return header_lines.select("file_id", "file_name", "text", names.alias("names"))


def parse_lines_by_header(
    lines: DataFrame, file_headers: DataFrame, schema: Schema
) -> DataFrame:
    """Parse ``line_text``, resolving columns by name from each file's header."""
    layouts = file_headers.select(
        "file_id",
        array_size("names").alias("n_fields"),
        *[
            (array_position("names", n) - 1).cast("int").alias(f"{n}_place")
            for n in schema
        ],
    )
    positions = {name: col(f"{name}_place") for name in schema}
    lines_with_layout = join_lookup(
        _extract_line_text(lines), layouts, "file_id", "left"
    )
    return _parse_fields(lines_with_layout, schema, positions, col("n_fields"))


def header_drift(file_headers: DataFrame, schema: Schema) -> DataFrame:
    """Return the files whose header has missing or extra columns relative to the schema."""
    expected_columns = lit(list(schema))
    return file_headers.select(
        "file_id",
        "file_name",
        array_except(expected_columns, "names").alias("missing_columns"),
        array_except("names", expected_columns).alias("added_columns"),
    ).filter("size(missing_columns) + size(added_columns) > 0")


def _build_type_mask(*dtypes: str) -> int:
    return sum(1 << INFERRED_TYPES.index(dtype) for dtype in dtypes)


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types that can hold a value, checking the most common case first."""
    number = value.try_cast("bigint")
    integer_mask = (
        when(
            number.between(-(2**31), 2**31 - 1),
            _build_type_mask("int", "bigint", "double"),
        )
        .when(number.isNotNull(), _build_type_mask("bigint", "double"))
        .otherwise(_build_type_mask("double"))
    )
    return (
        when(matches_type_pattern(value, "bigint"), integer_mask)
        .when(parse_as(value, "date").isNotNull(), _build_type_mask("date"))
        .when(
            parse_as(value, "timestamp_ntz").isNotNull(), _build_type_mask("timestamp")
        )
        .when(matches_type_pattern(value, "double"), _build_type_mask("double"))
        .otherwise(0)
    )


def infer_types(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column."""
    text, value = col("text"), col("value")
    # Identify headers by length and digest to keep the lookup table fixed-width.
    header_fingerprints = file_headers.select(
        "file_id", octet_length(text).alias("n_bytes"), sha2(text, 256).alias("digest")
    )
    column_stats = (
        join_lookup(_extract_line_text(lines), header_fingerprints, "file_id", "inner")
        .filter(
            (octet_length(text) != col("n_bytes")) | (sha2(text, 256) != col("digest"))
        )
        .select("file_id", posexplode(split_fields(text)).alias("place", "field"))
        .select("file_id", "place", unquote_field(col("field")).alias("value"))
        .groupBy("file_id", "place")
        .agg(
            count(value).alias("n_values"),
            bit_and(when(value.isNotNull(), _compatible_type_mask(value))).alias(
                "fitting"
            ),
        )
    )
    compatible_types = [
        when(col("fitting").bitwiseAND(_build_type_mask(dtype)) != 0, dtype)
        for dtype in INFERRED_TYPES
    ]
    return (
        file_headers.select("file_id", posexplode("names").alias("place", "col_name"))
        .join(column_stats, ["file_id", "place"], "left")
        .select(
            "file_id",
            (col("place") + 1).alias("col_no"),
            "col_name",
            coalesce(*compatible_types, lit("string")).alias("inferred_type"),
            zeroifnull("n_values").alias("n_values"),
        )
    )
