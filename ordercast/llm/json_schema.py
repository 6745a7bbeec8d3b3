"""Column expressions that parse JSON and validate it against a JSON Schema, both as variants.

Supported keywords are ``type``, ``enum``, ``const``, ``required``, ``properties``, ``items``,
``additionalProperties``, ``uniqueItems``, ``allOf``, ``anyOf``, ``oneOf`` and the limits below.
Boolean schemas are also supported. A schema with a local ``$ref`` such as ``#/$defs/stop`` is
replaced by its target. Other keywords and external references are ignored.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    left,
    length,
    lit,
    map_entries,
    map_keys,
    md5,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

MAX_DEPTH = 5
# Maps each limit keyword to the type it applies to and the comparison that signals a violation.
LIMITS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
# A combinator is violated when op(number of matching subschemas, 1) is true.
COMBINATORS = {"anyOf": operator.lt, "oneOf": operator.ne}
# Maps the first character of a JSON value to its type. Any other character starts a number.
TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "n": "null",
} | dict.fromkeys("tf", "boolean")


def parse_json(text: Column) -> Column:
    """Parse text as a variant; null unless it is exactly one JSON value with no duplicate keys."""
    # Spark stops parsing after the first value. Append a sentinel that cannot occur in the text
    # to check that the whole input was consumed.
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return when(
        try_variant_get(wrapped, "$[1]", "string") == sentinel, try_parse_json(text)
    )


def _or_empty_array(values: Column) -> Column:
    return coalesce(values, array())


def _members(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _to_json_strings(values: Column) -> Column:
    return transform(values.try_cast("array<variant>"), lambda x: to_json(x))


def _format_violations(path: Column, conditions: dict[str, Column]) -> Column:
    """Return ``PATH:KEYWORD`` for each true condition. An absent keyword's condition is null."""
    violations = (
        when(failed, concat(path, lit(f":{name}")))
        for name, failed in conditions.items()
    )
    return array_compact(array(*violations))


def _resolve_ref(schema: Column, root: Column) -> Column:
    """Resolve a local ``$ref`` against the root, or return the schema as is if it has none."""
    pointer = try_variant_get(schema, "$['$ref']", "string")
    segments = regexp_extract_all(pointer, lit("/([^/]*)"), 1)
    target = aggregate(
        segments, root, lambda parent, segment: _members(parent)[segment]
    )
    return when(pointer.startswith("#"), target).otherwise(schema)


def _make_constraint(
    path: Column, value: Column, schema: Column, combinator: str = ""
) -> Column:
    """Build a struct of a path, its value, a schema and the enclosing combinator, if any."""
    return struct(
        path.alias("path"),
        value.alias("value"),
        schema.alias("schema"),
        lit(combinator).alias("via"),
    )


def _build_node(constraint: Column, root: Column) -> Column:
    """Build a validation node from a constraint, precomputing the fields that its checks reuse."""
    value = constraint["value"]
    schema = _resolve_ref(constraint["schema"], root)
    type_map = create_map(
        *(lit(part) for entry in TYPE_BY_FIRST_CHAR.items() for part in entry)
    )
    return struct(
        *(constraint[name].alias(name) for name in ("path", "value", "via")),
        coalesce(type_map[left(to_json(value), lit(1))], lit("number")).alias("kind"),
        schema.try_cast("boolean").alias("is_allowed"),
        _members(schema).alias("keywords"),
    )


def _keyword_violations(node: Column) -> Column:
    """Return the value's own keyword violations, without recursing into its children."""
    value = node["value"]
    json_type = node["kind"]
    keywords = node["keywords"]
    measures = {
        "number": value.try_cast("double"),
        "string": length(value.try_cast("string")),
        "array": size(value.try_cast("array<variant>")),
    }
    types = keywords["type"]
    allowed_types = coalesce(
        types.try_cast("array<string>"), array(types.try_cast("string"))
    )
    narrowed_type = when(
        (json_type == "number") & (measures["number"] % 1 == 0), "integer"
    ).otherwise(json_type)
    has_duplicates = size(array_distinct(_to_json_strings(value))) < measures["array"]
    conditions = {
        "not_allowed": ~node["is_allowed"],
        "type": ~arrays_overlap(allowed_types, array(json_type, narrowed_type)),
        "enum": ~array_contains(_to_json_strings(keywords["enum"]), to_json(value)),
        "const": to_json(keywords["const"]) != to_json(value),
        "uniqueItems": when(
            keywords["uniqueItems"].try_cast("boolean"), has_duplicates
        ),
    }
    for name, (target_type, violates) in LIMITS.items():
        limit = keywords[name].try_cast("double")
        conditions[name] = (json_type == target_type) & violates(
            measures[target_type], limit
        )
    return _format_violations(node["path"], conditions)


def _combine_results(node: Column, results: Column) -> Column:
    """Merge a node's child violations. For ``anyOf`` and ``oneOf``, only the match count is used."""

    def count_matches(name: str) -> Column:
        return size(
            F.filter(results, lambda x: (x["via"] == name) & (size(x["faults"]) == 0))
        )

    conditions = {
        name: node["keywords"][name].isNotNull() & violates(count_matches(name), 1)
        for name, violates in COMBINATORS.items()
    }
    mandatory_results = F.filter(results, lambda x: ~x["via"].isin(*COMBINATORS))
    return concat(
        _format_violations(node["path"], conditions),
        flatten(mandatory_results["faults"]),
    )


def _child_constraints(node: Column) -> Column:
    """Return the constraints for a node's properties, array items and combinator subschemas."""
    path = node["path"]
    value = node["value"]
    keywords = node["keywords"]
    properties = _members(keywords["properties"])

    def make_property_constraint(entry: Column) -> Column:
        schema = coalesce(properties[entry["key"]], keywords["additionalProperties"])
        return _make_constraint(
            concat_ws(".", path, entry["key"]), entry["value"], schema
        )

    def make_item_constraint(item: Column, index: Column) -> Column:
        return _make_constraint(
            concat(path, lit("["), index, lit("]")), item, keywords["items"]
        )

    def expand_combinator(name: str) -> Column:
        schemas = keywords[name].try_cast("array<variant>")
        return _or_empty_array(
            transform(
                schemas, lambda schema: _make_constraint(path, value, schema, name)
            )
        )

    nested_constraints = coalesce(
        transform(map_entries(_members(value)), make_property_constraint),
        transform(value.try_cast("array<variant>"), make_item_constraint),
        array(),
    )
    constraints = concat(
        nested_constraints, *map(expand_combinator, ["allOf", *COMBINATORS])
    )
    return F.filter(constraints, lambda constraint: constraint["schema"].isNotNull())


def _evaluate_constraints(constraints: Column, root: Column, depth: int) -> Column:
    """Return the combinator (``via``) and violations (``faults``) for each constraint."""

    def evaluate_node(node: Column) -> Column:
        return struct(
            node["via"].alias("via"), _validate_node(node, root, depth).alias("faults")
        )

    return transform(
        transform(constraints, lambda x: _build_node(x, root)), evaluate_node
    )


def _validate_node(node: Column, root: Column, depth: int) -> Column:
    path = node["path"]
    if depth < 0:
        return array(concat(path, lit(":too_deep")))
    required = node["keywords"]["required"].try_cast("array<string>")
    missing = array_except(required, map_keys(_members(node["value"])))
    # Wrap the results in a single-element array so they are evaluated once, not per reference.
    child_results = array(
        _evaluate_constraints(_child_constraints(node), root, depth - 1)
    )
    return concat(
        _keyword_violations(node),
        transform(
            _or_empty_array(missing),
            lambda name: format_string("%s.%s:required", path, name),
        ),
        flatten(
            transform(child_results, lambda results: _combine_results(node, results))
        ),
    )


def find_violations(
    value: Column, schema: Column, path: Column, depth: int = MAX_DEPTH
) -> Column:
    """Return an array with one ``PATH:KEYWORD`` per violation, such as ``$.stops[1]:type``.

    A value that has a schema but is nested more than ``depth`` levels is reported as ``too_deep``,
    and an ``anyOf`` or ``oneOf`` branch that reaches it does not match. Each combinator counts as
    one level.
    """
    return flatten(
        _evaluate_constraints(
            array(_make_constraint(path, value, schema)), schema, depth
        )["faults"]
    )
