"""Convert chat logs with tool calls to validated, canonical JSON using only the DataFrame API.

A message is a row of ``conv_id``, ``turn``, ``role`` and ``text``. A message that calls tools has
``tool_calls``, structs of ``id``, ``name``, ``arguments`` (JSON text) and optionally ``depends_on``
(ids of calls whose results it needs). A tool result references its call in ``tool_call_id``.

Validation errors never drop a message. They are reported in ``faults`` as ``CALL_ID:FAULT``:

=====================  ==========================================================================
``missing_id``         the call has no id; ``repeated_id``: an earlier call has the same id
``missing_result``     the call has no result; ``repeated_result``: it has an earlier result
``orphan_result``      the result references a call that is not in the conversation
``unknown_tool``       no schema matches the call's name; ``invalid_json``: malformed arguments
``$.PATH:KEYWORD``     the arguments violate this keyword of the tool's schema
``unmet_dependency``   the call depends on an unknown call, or on one made in a later message
``dependency_cycle``   the call is part of, or downstream of, a dependency cycle
=====================  ==========================================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    coalesce,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    format_string,
    from_json,
    isnull,
    json_array_length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ordercast.llm.joins import join_side_table
from ordercast.llm.json_schema import parse_json, find_violations
from ordercast.llm.scratch import stored
from ordercast.llm.tables import typed
from ordercast.llm.text import or_empty
from ordercast.operators.ranking import add_row_numbers_by_order
from ordercast.operators.skew import join_with_salt
from ordercast.sources.folders import materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_PER_PART = 256

_CALL = ["conv_id", "call_id"]
_MESSAGE = ["conv_id", "place"]
_PART = ["conv_id", "part"]
_LAST_TURN = (1 << 63) - 1


def _with_sort_key(messages: DataFrame) -> DataFrame:
    """Add ``place``, a sort key within the conversation that is equal only for duplicates."""
    optional_columns = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    for name, data_type in optional_columns.items():
        if name not in messages.columns:
            messages = messages.withColumn(name, lit(None).cast(data_type))
    typed_df = typed(
        messages.withColumn("tool_calls", to_json("tool_calls")),
        conv_id="bigint",
        turn="bigint",
        **dict.fromkeys(["role", "text", *optional_columns], "string"),
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [col for name in typed_df.columns for col in (isnull(name), name)]
    digest = [xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low")]
    sort_key = struct(coalesce("turn", lit(_LAST_TURN)).alias("turn"), *digest)
    return typed_df.filter("conv_id IS NOT NULL").withColumn("place", sort_key)


def _topological_order(calls: Column) -> Column:
    """Run Kahn's algorithm on a message's calls: ``placed`` are sorted, ``waiting`` are blocked."""

    def place_ready_calls(state: Column, _: Column) -> Column:
        pending = state["waiting"]

        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call["depends_on"], pending["id"]).eqNullSafe(True)

        ready = F.filter(pending, lambda call: ~is_blocked(call))
        return struct(
            concat(state["placed"], ready).alias("placed"),
            F.filter(pending, is_blocked).alias("waiting"),
        )

    initial_state = struct(F.slice(calls, 1, 0).alias("placed"), calls.alias("waiting"))
    return aggregate(calls, initial_state, place_ready_calls)


def _explode_ordered_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call; ``slot`` holds its message's sort key and its position within it."""
    # The JSON round trip resolves struct fields by name, regardless of their order or number.
    calls = array_compact(from_json("tool_calls", TOOL_CALLS_SCHEMA))
    ordered_calls = concat("order.placed", "order.waiting")
    return materialize(
        messages.filter("tool_calls IS NOT NULL")
        .withColumn("calls", calls)
        .withColumn("order", _topological_order(F.col("calls")))
        .select(
            "conv_id",
            "place",
            size("order.placed").alias("n_placed"),
            posexplode(ordered_calls),
        )
        .select(
            "conv_id",
            F.col("col.id").alias("call_id"),
            struct("place", (F.col("pos") + 1).alias("step")).alias("slot"),
            "col.name",
            "col.arguments",
            "col.depends_on",
            (F.col("pos") >= F.col("n_placed")).alias("in_cycle"),
        )
    )


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash-join the first call for each call id to its first result."""
    calls_with_id = calls.filter("call_id IS NOT NULL")
    first_calls = calls_with_id.groupBy(_CALL).agg(F.min("slot").alias("call_slot"))
    first_results = results.groupBy(_CALL).agg(F.min("place").alias("result_place"))
    return materialize(
        first_calls.join(first_results.hint("shuffle_hash"), _CALL, "left")
    )


def _format_errors(
    checks: dict[str, Column], extra_errors: Column | None = None
) -> Column:
    """Return the error codes of failed checks plus ``extra_errors``, prefixed with the call id."""
    codes = array_compact(
        array(*(when(failed, code) for code, failed in checks.items()))
    )
    codes = (
        codes
        if extra_errors is None
        else concat(codes, coalesce(extra_errors, array()))
    )
    return transform(codes, lambda code: concat_ws(":", or_empty("call_id"), code))


def _validate_calls(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    """Return the ordered ``calls`` as JSON text and their ``faults`` for each calling message."""
    dependencies = calls.select(
        "conv_id", "slot", explode("depends_on").alias("call_id")
    )
    unmet_deps = (
        join_with_salt(dependencies, links, _CALL, "left")
        .filter("call_slot IS NULL OR call_slot.place > slot.place")
        .select("conv_id", "slot", lit(True).alias("is_unmet"))
        .distinct()
    )
    schemas = (
        typed(tools, name="string", parameters="string")
        .groupBy("name")
        .agg(parse_json(F.max("parameters")).alias("schema"))
    )
    linked = join_with_salt(calls, links, _CALL, "left").join(
        unmet_deps, ["conv_id", "slot"], "left"
    )
    value, schema = F.col("value"), F.col("schema")
    is_first = F.col("slot") == F.col("call_slot")
    errors = _format_errors(
        {
            "missing_id": F.col("call_id").isNull(),
            "repeated_id": ~is_first,
            "missing_result": is_first & F.col("result_place").isNull(),
            "unmet_dependency": F.col("is_unmet"),
            "dependency_cycle": F.col("in_cycle"),
            "unknown_tool": schema.isNull(),
            "invalid_json": value.isNull(),
        },
        when(
            value.isNotNull() & schema.isNotNull(),
            find_violations(value, schema, lit("$")),
        ),
    )
    call = struct(
        coalesce(value, F.col("arguments").cast("variant")).alias("arguments"),
        when(size("depends_on") > 0, array_sort("depends_on")).alias("depends_on"),
        F.col("call_id").alias("id"),
        "name",
    )
    validated_call = struct(
        "slot.step", to_json(call).alias("json"), errors.alias("faults")
    )
    return (
        join_side_table(linked, schemas, "name", "left")
        .withColumn("value", parse_json(F.col("arguments")))
        .select("conv_id", "slot.place", validated_call.alias("checked"))
        .groupBy("conv_id", "place")
        .agg(sort_array(collect_list("checked")).alias("checked"))
        .select(
            "conv_id",
            "place",
            format_string("[%s]", array_join("checked.json", ",")).alias("calls"),
            flatten("checked.faults").alias("faults"),
        )
    )


def _match_results_to_calls(results: DataFrame, links: DataFrame) -> DataFrame:
    """Return the matching call's ``slot``, or a validation error, for each result message."""
    is_first = F.col("place") == F.col("result_place")
    errors = _format_errors(
        {"orphan_result": F.col("call_slot").isNull(), "repeated_result": ~is_first}
    )
    return join_with_salt(results, links, _CALL, "left").select(
        "conv_id",
        "place",
        when(is_first, F.col("call_slot")).alias("slot"),
        errors.alias("result_faults"),
    )


@stored
def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Order and validate all messages, omitting their text.

    Returns one row per message: ``conv_id``, ``place``, its 1-based ``position``, its ``calls`` as
    JSON text, and its ``faults``.
    """
    deduplicated = materialize(_with_sort_key(messages).drop("text", "turn").distinct())
    calls = _explode_ordered_calls(deduplicated)
    results = deduplicated.filter(
        "tool_call_id IS NOT NULL OR role = 'tool'"
    ).selectExpr("conv_id", "tool_call_id AS call_id", "place")
    links = _links(calls, results)
    validated = materialize(
        deduplicated.join(_validate_calls(calls, links, tools), _MESSAGE, "left")
        .join(_match_results_to_calls(results, links), _MESSAGE, "left")
        .select(
            *_MESSAGE,
            coalesce("slot", struct("place", lit(0).alias("step"))).alias("slot"),
            "calls",
            flatten(array_compact(array("faults", "result_faults"))).alias("faults"),
        )
    )
    return add_row_numbers_by_order(validated, ["conv_id"], ["slot"]).selectExpr(
        *_MESSAGE, "row_no AS position", "calls", "faults"
    )


def _serialize_message(content: Column, link: Column) -> Column:
    message = struct(
        content["text"].alias("content"),
        content["role"].alias("role"),
        content["tool_call_id"].alias("tool_call_id"),
        F.parse_json(link["calls"]).alias("tool_calls"),
    )
    return struct(
        link["position"].alias("position"),
        to_json(message).alias("json"),
        link["faults"].alias("faults"),
    )


def build_transcripts(
    messages: DataFrame, tools: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Serialize conversations as ``{"messages":[...]}``.

    Each row of ``tools`` has a ``name`` and a JSON schema in ``parameters``.

    Messages are ordered by turn. Within a message, calls follow their dependencies and otherwise
    keep their input order. Results immediately follow the calling message, in call order,
    regardless of where they were logged. The JSON has sorted keys, no whitespace and no null
    fields; unparseable arguments are kept as a string.

    Returns ``conv_id``, a 0-based ``part``, ``n_messages``, ``n_calls``, ``is_valid``, ``faults``
    and ``json``. Conversations longer than ``part_messages`` are split into multiple parts to bound
    the row size.

    Identical rows are deduplicated. Null turns sort last, and ties are broken by a content hash.
    Rows with a null ``conv_id`` are dropped. Text is never truncated. For duplicate tool names the
    maximum schema string is used; a tool whose schema is not valid JSON is treated as unknown. The
    two tool columns are optional, extra columns are ignored, and empty input gives empty output.
    """
    part = expr(f"(position - 1) DIV {part_messages:d}")
    linked = link_tool_calls(messages, tools).withColumn("part", part)
    link = struct("place", "position", "calls", "faults")
    links = linked.groupBy(_PART).agg(
        sort_array(collect_list(link)).alias("links"),
        zeroifnull(F.sum(json_array_length("calls"))).alias("n_calls"),
    )
    # Few messages overflow the first part, so the text is usually shuffled only once.
    overflow = linked.filter("part > 0").select(*_MESSAGE, "part")
    content = struct("place", "text", "role", "tool_call_id")
    contents = (
        join_side_table(
            _with_sort_key(messages).drop("tool_calls"), overflow, _MESSAGE, "left"
        )
        .fillna(0, "part")
        .groupBy(_PART)
        .agg(sort_array(array_distinct(collect_set(content))).alias("contents"))
    )
    errors = flatten("messages.faults")
    return (
        contents.join(links, _PART)
        .withColumn(
            "messages", sort_array(zip_with("contents", "links", _serialize_message))
        )
        .select(
            *_PART,
            size("messages").alias("n_messages"),
            "n_calls",
            (size(errors) == 0).alias("is_valid"),
            errors.alias("faults"),
            format_string('{"messages":[%s]}', array_join("messages.json", ",")).alias(
                "json"
            ),
        )
    )
