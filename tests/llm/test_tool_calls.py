"""Tests for tool call linking, ordering, validation and serialization. All turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ordercast.llm.json_schema import parse_json, find_violations
from ordercast.llm.tool_calls import TOOL_CALLS_SCHEMA, build_transcripts
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import create_df, add_conflicting_columns

BASE_TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROUTE_TOOL_SCHEMA = {
    "type": "object",
    "required": ["to"],
    "additionalProperties": False,
    "properties": {
        "to": {"type": "string", "minLength": 2},
        "seats": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "by": {"enum": ["bus", 7, None]},
        "stops": {
            "maxItems": 2,
            "items": {"required": ["at"], "properties": {"at": True}},
        },
    },
}


def make_tool_call(call_id, *depends_on, name="route", arguments='{"to": "Rome"}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_user_turn(conv_id, turn, text):
    return conv_id, turn, "user", text, None, None


def calls(conv_id, turn, *tool_calls):
    return conv_id, turn, "assistant", None, list(tool_calls), None


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"answer {turn}", None, call_id


def create_tools_df(spark):
    rows = [
        ("route", json.dumps(ROUTE_TOOL_SCHEMA)),
        ("route", None),
        (None, "{}"),
        ("broken", "{"),
    ]
    return create_df(spark, rows, "name string, parameters string")


def link(spark, rows):
    messages = create_df(
        spark,
        rows,
        f"{BASE_TURN_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string",
    )
    return build_transcripts(add_conflicting_columns(messages), create_tools_df(spark))


def test_calls_are_topologically_sorted_and_followed_by_their_results(spark):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id in range(60):
        ids = [f"c{n}" for n in range(rng.randint(1, 8))]
        tool_calls = [
            make_tool_call(call_id, *rng.sample(ids[:n], rng.randint(0, n)))
            for n, call_id in enumerate(ids)
        ]
        rng.shuffle(tool_calls)
        turns = rng.sample([-1, *range(3, 12)], len(ids))
        rows += [
            make_user_turn(conv_id, 0, "go"),
            calls(conv_id, 1, *tool_calls),
            make_user_turn(conv_id, 2, "thanks"),
        ]
        rows += [
            result(conv_id, turn, call_id)
            for turn, call_id in zip(turns, ids, strict=True)
        ]
        order = expected[conv_id] = []
        while pending := [call for call in tool_calls if call["id"] not in order]:
            order += [
                call["id"] for call in pending if set(call["depends_on"]) <= set(order)
            ]

    transcripts = link(spark, rng.sample(rows * 2, 2 * len(rows))).collect()

    assert len(transcripts) == len(expected)
    for row in transcripts:
        parsed = json.loads(row.json)
        first, assistant_message, *results, last = parsed["messages"]
        assert [call["id"] for call in assistant_message["tool_calls"]] == expected[
            row.conv_id
        ]
        assert [message["tool_call_id"] for message in results] == expected[row.conv_id]
        assert (first["content"], last["content"], row.n_calls) == (
            "go",
            "thanks",
            len(results),
        )
        assert row.is_valid and row.json == json.dumps(
            parsed, sort_keys=True, separators=",:"
        )


def test_reports_all_faults_without_dropping_messages(spark):
    cases = [
        (
            [make_tool_call("a", "b"), make_tool_call("b", "a")],
            ["a:dependency_cycle", "b:dependency_cycle"],
        ),
        ([make_tool_call("a", "nowhere")], ["a:unmet_dependency"]),
        ([make_tool_call("a"), make_tool_call("a")], ["a:repeated_id"]),
        (
            [make_tool_call("a", name="broken"), make_tool_call("b", name=None)],
            ["a:unknown_tool", "b:unknown_tool"],
        ),
        *[
            ([make_tool_call("a", arguments=text)], ["a:invalid_json"])
            for text in ("{", None)
        ],
        (
            [None, make_tool_call("a", arguments='{"seats": 0}')],
            ["a:$.to:required", "a:$.seats:minimum"],
        ),
    ]
    rows = [calls(n, 0, *tool_calls) for n, (tool_calls, _) in enumerate(cases)]
    rows += {
        result(n, 1, call["id"])
        for n, (tool_calls, _) in enumerate(cases)
        for call in tool_calls
        if call
    }
    rows += [
        calls(10, 0, make_tool_call(None), make_tool_call("a")),
        result(11, 0, "a"),
        result(11, 1, None),
    ]
    rows += [calls(12, 0, make_tool_call("a")), result(12, 1, "a"), result(12, 2, "a")]
    rows += [
        calls(13, 0, make_tool_call("a", "b")),
        calls(13, 1, make_tool_call("b")),
        calls(13, 2, make_tool_call("c", "b")),
    ]
    rows += [result(13, 3, call_id) for call_id in "abc"]

    transcripts = link(spark, rows).collect()

    assert sum(row.n_messages for row in transcripts) == len(rows)
    assert {row.conv_id: row.faults for row in transcripts} == {
        **{n: faults for n, (_, faults) in enumerate(cases)},
        10: [":missing_id", "a:missing_result"],
        11: ["a:orphan_result", ":orphan_result"],
        12: ["a:repeated_result"],
        13: ["a:unmet_dependency"],
    }


def test_arguments_are_serialized_as_canonical_json(spark):
    json_variants = [
        '{"to":"Köln","seats":2}',
        ' {\n "seats": 2.0, "to": "K\\u00f6ln" }',
    ]
    rows = [
        calls(n, 0, make_tool_call("a", arguments=text))
        for n, text in enumerate(json_variants)
    ]
    assert {row.json for row in link(spark, rows).collect()} == {
        '{"messages":[{"role":"assistant","tool_calls":'
        '[{"arguments":{"seats":2,"to":"Köln"},"id":"a","name":"route"}]}]}'
    }


def test_validates_values_against_json_schema_keywords(spark):
    cases = {
        '{"to": "Rome", "seats": 9.0, "by": null, "stops": [{"at": null}, 3]}': [],
        '{"to": "Rome", "seats": null, "by": 7}': [],
        '{"to": 12, "seats": "2"}': ["$.seats:type", "$.to:type"],
        '{"to": "R", "seats": 9.5}': [
            "$.seats:type",
            "$.seats:maximum",
            "$.to:minLength",
        ],
        '{"to": "Rome", "by": "7", "To": 1}': ["$.To:not_allowed", "$.by:enum"],
        '{"to": "Rome", "stops": [1, {}, 3]}': [
            "$.stops:maxItems",
            "$.stops[1].at:required",
        ],
        "[true]": ["$:type"],
        **dict.fromkeys(
            ["", "{} {}", '{"to": 1}] x', '{"to": 1, "to": 2}', "{'to': 1}", "1, 2"]
        ),
    }
    value = parse_json(col("text"))
    schema = parse_json(lit(json.dumps(ROUTE_TOOL_SCHEMA)))
    parsed = create_df(spark, zip(cases), "text string").select(
        "text", value.alias("value")
    )
    value = col("value")
    actual = parsed.select(
        "text", when(value.isNotNull(), find_violations(value, schema, lit("$")))
    )
    assert dict(actual.collect()) == cases
    [depth_limited_violations] = parsed.select(
        find_violations(value, schema, lit("$"), depth=1)
    ).first()
    assert "$.stops[0]:too_deep" in depth_limited_violations


def test_validates_schema_refs_and_combinators(spark):
    stop_schema = {
        "type": "object",
        "required": ["at"],
        "properties": {"next": {"$ref": "#/$defs/stop"}},
    }
    any_of_schema = {
        "$defs": {"stop": stop_schema},
        "anyOf": [{"$ref": "#/$defs/stop"}, {"type": "null"}],
    }
    ref_schema = {"$defs": {"stop": stop_schema}, "$ref": "#/$defs/stop"}
    one_of_schema = {"items": {"oneOf": [{"type": "integer"}, {"minimum": 5}]}}
    all_of_schema = {
        "items": {"allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 1}]}
    }
    cases = [
        (any_of_schema, None, []),
        (any_of_schema, {"at": 1, "next": {"at": 2}}, []),
        (any_of_schema, {"at": 1, "next": {}}, ["$:anyOf"]),
        (
            ref_schema,
            {"at": 1, "next": {"next": 3}},
            ["$.next.at:required", "$.next.next:type"],
        ),
        (one_of_schema, [1, 5.5, 7, 0.5], ["$[2]:oneOf", "$[3]:oneOf"]),
        (
            all_of_schema,
            [0, 0.5, 1],
            ["$[0]:exclusiveMinimum", "$[2]:exclusiveMaximum"],
        ),
        (
            {"items": {"const": {"a": 1, "b": 2}}},
            [{"b": 2.0, "a": 1}, 1],
            ["$[1]:const"],
        ),
        ({"items": {"const": None}}, [None, 0], ["$[1]:const"]),
        (
            {"items": {"uniqueItems": True}},
            [[1, "1"], [1, 1.0], "aa"],
            ["$[1]:uniqueItems"],
        ),
        ({"$ref": "#/nowhere"}, 1, []),
        ({"$ref": "other.json", "type": "string"}, 1, ["$:type"]),
        ({"allOf": [{"$ref": "#"}]}, 1, ["$:too_deep"]),
    ]
    rows = [(n, *map(json.dumps, case[:2])) for n, case in enumerate(cases)]
    actual = create_df(spark, rows, "n int, schema string, value string").select(
        "n", find_violations(F.parse_json("value"), F.parse_json("schema"), lit("$"))
    )
    assert collect_sorted_rows(actual) == [
        (n, violations) for n, (*_, violations) in enumerate(cases)
    ]


def test_handles_edge_case_rows_and_splits_long_conversations(spark, request):
    long_text = 'é"\n' * 300_000
    edge_cases = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", ""),
        (1, 5, None, long_text),
    ]
    rows = [
        *edge_cases,
        edge_cases[1],
        (None, 0, "user", "lost"),
        *((2, n, "user", str(n)) for n in range(25)),
    ]

    def collect_parts(rows):
        transcripts = build_transcripts(
            add_conflicting_columns(create_df(spark, rows, BASE_TURN_SCHEMA)),
            create_tools_df(spark),
            part_messages=10,
        )
        return collect_sorted_rows(transcripts.select("conv_id", "part", "json"))

    parts = collect_parts(rows)
    first_part, *other_parts = (json.loads(row[2])["messages"] for row in parts)
    assert {message["content"] for message in first_part[:2]} == {"", "b"}
    assert first_part[2:] == [{"content": long_text}, {}]
    assert [len(part) for part in other_parts] == [10, 10, 5]
    assert [message["content"] for part in other_parts for message in part] == list(
        map(str, range(25))
    )
    request.getfixturevalue("no_broadcast")
    assert collect_parts(rows[::-1]) == parts


@pytest.mark.parametrize("n_rows", [0, 1])
def test_handles_empty_input_and_missing_or_reordered_call_fields(spark, n_rows):
    schema = f"{BASE_TURN_SCHEMA}, tool_calls array<struct<name: string, arguments: string, id: string>>"
    rows = [(1, 0, "assistant", None, [("route", '{"to": "Rome"}', "a")])] * n_rows
    transcripts = build_transcripts(
        create_df(spark, rows, schema), create_tools_df(spark)
    )
    assert [row.faults for row in transcripts.collect()] == [
        ["a:missing_result"]
    ] * n_rows
