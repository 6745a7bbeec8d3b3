"""Column expressions for strict CSV field parsing.

Spark's CSV reader parses numbers and dates leniently and does not report a line's field count.
Detecting malformed records requires both strict parsing and the field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    trim,
    when,
)

# A quoted or unquoted field and its comma. Possessive quantifiers prevent backtracking on long
# fields.
_FIELD = r'( *+"[^"]*+(?:""[^"]*+)*+" *+|[^,]*+),'

_INTEGER = r"[+-]?\d++"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _INTEGER + r"(\.\d++)?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def drop_carriage_return(line: Column) -> Column:
    """Strip a single trailing carriage return from a line."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check if a string or binary line is empty except for spaces and a final carriage return."""
    return ltrim(line.cast("string")).isin("", "\r")


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes and spaces."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote a field and trim spaces inside and outside the quotes. Return null if empty."""
    trimmed = trim(field)
    unquoted = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return nullif(when(trimmed.like('"%"'), trim(unquoted)).otherwise(trimmed), lit(""))


def matches_type_pattern(text: Column, data_type: str) -> Column:
    """Check if the text matches the format of ``data_type``, without validating its range."""
    return text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")


def parse_as(text: Column, data_type: str) -> Column:
    """Cast the text to ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    return when(matches_type_pattern(text, data_type), text.try_cast(data_type))
