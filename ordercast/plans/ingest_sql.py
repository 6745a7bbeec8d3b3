"""DuckDB SQL equivalents of the ``plans.ingest`` jobs. DuckDB cannot decode the GBK user files."""

_TYPE_PATTERNS = {
    "INT": r"[+-]?\d+",
    "BIGINT": r"[+-]?\d+",
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}

# Split each non-blank line into ``cells``, a list of unquoted, trimmed fields.
_LINES = r"""(
    SELECT file_id, feed, line_no, line,
           [trim(if(trim(f) LIKE '"%"', replace(trim(f)[2:-2], '""', '"'), f))
            FOR f IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS cells
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM export_lines)
    WHERE trim(line, ' ') <> ''
)"""


def _read(field: str, sql_type: str) -> str:
    has_valid_format = f"regexp_full_match({field}, '{_TYPE_PATTERNS[sql_type]}') AND {field} NOT LIKE '0000-%'"
    return f"if({has_valid_format}, TRY_CAST({field} AS {sql_type}), NULL)"


def _typed_columns_sql(
    column_types: dict[str, str], fields: list[str], field_count_mismatch: str
) -> str:
    cast_exprs = [
        _read(field, sql_type)
        for field, sql_type in zip(fields, column_types.values(), strict=True)
    ]
    aliased_exprs = [
        f"{expr} AS {name}" for expr, name in zip(cast_exprs, column_types, strict=True)
    ]
    parse_error_conditions = [
        f"coalesce({field}, '') <> '' AND {expr} IS NULL"
        for field, expr in zip(fields, cast_exprs, strict=True)
    ]
    is_malformed = " OR ".join([field_count_mismatch, *parse_error_conditions])
    return f"l.file_id, l.line_no, {', '.join(aliased_exprs)}, ({is_malformed}) AS malformed"


def parse_in_schema_order_sql(feed: str, **column_types: str) -> str:
    """Build a query that parses a feed into typed rows, mapping fields to columns by position."""
    fields = [f"cells[{index + 1}]" for index in range(len(column_types))]
    return f"""
    SELECT {_typed_columns_sql(column_types, fields, f"len(cells) <> {len(column_types)}")}
    FROM {_LINES} l WHERE feed = '{feed}' AND line_no <> 1
    """


def _parse_by_header_sql(feed: str, **column_types: str) -> str:
    fields = [f"l.cells[list_position(h.cells, '{name}')]" for name in column_types]
    return f"""
    SELECT {_typed_columns_sql(column_types, fields, "len(l.cells) IS DISTINCT FROM len(h.cells)")}
    FROM {_LINES} l
    LEFT JOIN (FROM {_LINES} WHERE feed = '{feed}' AND line_no = 1) h USING (file_id)
    WHERE l.feed = '{feed}' AND l.line_no <> 1
    """


ACTION_CSV_INGEST = parse_in_schema_order_sql(
    "action",
    user_id="BIGINT",
    sku_id="BIGINT",
    a_date="DATE",
    a_num="INT",
    a_type="INT",
)

ORDER_CSV_INGEST = _parse_by_header_sql(
    "order",
    user_id="BIGINT",
    sku_id="BIGINT",
    o_id="BIGINT",
    o_date="DATE",
    o_area="INT",
    o_sku_num="INT",
)

CSV_SCHEMA_INFERENCE = rf"""
WITH cells AS (
    SELECT file_id, line_no, line, unnest(cells) AS cell,
           generate_subscripts(cells, 1)::INT AS col_no
    FROM {_LINES}
)
SELECT h.file_id, h.col_no, h.cell AS col_name,
       CASE WHEN count(v.cell) = 0 THEN 'string'
            WHEN count({_read("v.cell", "INT")}) = count(v.cell) THEN 'int'
            WHEN count({_read("v.cell", "BIGINT")}) = count(v.cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v.cell, '[+-]?\d+(\.\d+)?')) THEN 'double'
            WHEN count({_read("v.cell", "DATE")}) = count(v.cell) THEN 'date'
            WHEN count({_read("v.cell", "TIMESTAMP")}) = count(v.cell) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(v.cell) AS n_values
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE cell <> '') v
  ON v.file_id = h.file_id AND v.col_no = h.col_no AND v.line <> h.line
GROUP BY h.file_id, h.col_no, h.cell
"""
