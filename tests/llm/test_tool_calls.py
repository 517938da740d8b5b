"""Tests for tool call linking and validation. All conversations are synthetic."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql.functions import col, to_json

from depotlens.llm.json_schema import parse_json, schema_violations
from depotlens.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls, build_transcripts
from tests.llm.corpus import get_executed_plan, table, with_conflicting_columns

BOOKING_SCHEMA = {
    "type": "object",
    "description": "Book a room.",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5, "pattern": "^[A-Z]"},
        "nights": {"type": "integer", "minimum": 1, "exclusiveMaximum": 30},
        "view": {"enum": ["sea", 1, None]},
        "note": {"anyOf": [{"type": ["null", "boolean"]}, {"const": {"a": 1, "b": 2}}]},
        "guests": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["age"], "additionalProperties": {"type": "number"}},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"book": BOOKING_SCHEMA, "ping": {}}


def make_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def call(call_id, *depends_on, name="ping", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on or None,
    }


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, None, list(calls)


def make_tool_result_message(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, call_id, None


def get_sorted_events(spark, rows):
    events = link_tool_calls(
        with_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA)), TOOLS
    )
    return events.orderBy("conv_id", "turn", "step", "json")


def test_json_is_parsed_strictly_and_serialized_canonically(spark):
    cases = {
        ' {"b": [1.50, 2.0, {"z": null, "y": true}],\n"a": "\\u00e9\\/"} ': (
            '{"a":"é/","b":[1.5,2,{"y":true,"z":null}]}'
        ),
        "null": "null",
        **dict.fromkeys([None, "", "{", '{"a": 1} x', "1, 2", "1]"]),
        **dict.fromkeys(['{"a": 1, "a": 2}', "{'a': 1}"]),
    }
    texts = table(spark, list(zip(cases)), "text string")
    assert (
        dict(texts.select("text", to_json(parse_json(col("text")))).collect()) == cases
    )


def test_validates_json_schema_keywords(spark):
    cases = {
        '{"city": "Rome", "nights": 2.0, "view": null, "note": {"b": 2, "a": 1}}': [],
        '{"city": "Rome", "view": 1.0, "note": false, "guests": [{"age": 3}]}': [],
        '{"city": "r", "nights": 30}': [
            "$.city: minLength",
            "$.city: pattern",
            "$.nights: exclusiveMaximum",
        ],
        '{"city": 12345678, "nights": "2"}': ["$.city: type", "$.nights: type"],
        '{"city": "Ravenna", "nights": 0.5, "view": "1", "note": 0}': [
            "$.city: maxLength",
            "$.nights: type",
            "$.nights: minimum",
            "$.view: enum",
            "$.note: anyOf",
        ],
        '{"guests": [{}, {"age": "old"}, {}], "pets": 1}': [
            "$.guests: maxItems",
            "$.guests[*]: required",
            "$.guests[*].*: type",
            "$: required",
            "$: additionalProperties",
        ],
        "[]": ["$: type"],
    }
    texts = table(spark, list(zip(cases)), "text string")
    value = parse_json(col("text"))
    assert (
        dict(texts.select("text", schema_violations(value, BOOKING_SCHEMA)).collect())
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(value, {"oneOf": []})


def test_validates_deeply_nested_schema(spark):
    schema, value = {"type": "string"}, 7
    for _ in range(15):
        schema = {"type": "object", "properties": {"a": schema}}
        value = {"a": value}
    texts = table(spark, [(json.dumps(value),)], "text string")
    violations = texts.select(
        schema_violations(parse_json(col("text")), schema)
    ).first()[0]
    assert violations == ["$" + ".a" * 15 + ": type"]


def test_results_follow_their_calls_in_topological_order(strained):
    booking = call(
        "d", "b", "c", name="book", arguments='{ "nights": 2, "city": "Rome" }'
    )
    rows = [
        make_message(1, 0, "Book me a room."),
        make_tool_call_message(
            1, 1, booking, call("c", "a"), call("b", "a", "a"), call("a")
        ),
        *(
            make_tool_result_message(1, turn, call_id)
            for turn, call_id in enumerate("bac", 3)
        ),
        make_tool_result_message(1, 2, "d", '{"room": 7, "paid": false}'),
        make_tool_call_message(1, 6, call("e", "d")),
        make_tool_result_message(1, 7, "e"),
    ]
    events = get_sorted_events(strained, rows * 2)
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_executed_plan(events)
    )
    assert [row.call_id or "-" for row in events.collect()] == list("--aaccbbdd-ee")

    first, second = (
        build_transcripts(events, turns_per_record=6).orderBy("part").collect()
    )
    assert (first.n_problems, second.n_problems, len(json.loads(second.json))) == (
        0,
        0,
        3,
    )
    assert first.json.startswith(
        '[{"role":"user","text":"Book me a room.","type":"message"},'
    )
    assert first.json.endswith(
        '{"arguments":{"city":"Rome","nights":2},"depends_on":["b","c"],"id":"d","name":"book",'
        '"type":"call"},{"content":{"paid":false,"room":7},"id":"d","name":"book","type":"result"}]'
    )


def test_reports_all_problems_without_dropping_events(strained):
    rows = [
        make_tool_call_message(
            1,
            0,
            call("x", "y"),
            call("y", "x"),
            call("z", "y"),
            call("w", "later", "never"),
        ),
        make_tool_call_message(
            1, 1, call("later", name="dance"), call("w", arguments="{oops"), None
        ),
        make_tool_result_message(1, 2, "w"),
        make_tool_result_message(1, 3, "w", "again"),
        make_tool_result_message(1, 4, None),
        make_tool_result_message(2, 0, "w"),
        make_tool_call_message(None, None, call("a", name="book")),
        make_tool_result_message(None, 5, "a", "long " * 200_000),
        make_message(None, 5, None, None),
    ]
    actual = (
        get_sorted_events(strained, rows)
        .select("conv_id", "kind", "call_id", "problems")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (None, "message", None, []),
        (None, "call", "a", ["$: required"]),
        (None, "result", "a", []),
        (None, "message", None, []),
        (1, "message", None, []),
        (1, "call", "w", ["unknown_dependency"]),
        (1, "result", "w", []),
        *(
            (1, "call", call_id, ["unanswered", "dependency_cycle"])
            for call_id in "xyz"
        ),
        (1, "message", None, []),
        (1, "call", "later", ["unanswered", "unknown_tool"]),
        (1, "call", "w", ["duplicate_id", "malformed_arguments"]),
        (1, "call", None, ["missing_id", "malformed_arguments", "unknown_tool"]),
        (1, "result", "w", ["duplicate_result"]),
        (1, "result", None, ["orphan_result"]),
        (2, "result", "w", ["orphan_result"]),
    ]


def test_duplicate_call_ids_do_not_fan_out(strained):
    rows = [
        (
            make_tool_result_message(1, turn, "a")
            if turn % 2
            else make_tool_call_message(1, turn, call("a"))
        )
        for turn in range(600)
    ]
    problems = [
        tuple(row.problems) for row in get_sorted_events(strained, rows).collect()
    ]
    assert len(problems) == 900
    assert (
        problems.count(("duplicate_id",))
        == problems.count(("duplicate_result",))
        == 299
    )


def test_empty_input_returns_no_events(spark):
    assert get_sorted_events(spark, []).count() == 0


def test_input_without_tool_columns_returns_only_messages(spark):
    chat = table(
        spark, [(1, 0, "user", "Hi")], "conv_id int, turn int, role string, text string"
    )
    (event,) = link_tool_calls(chat, {}).collect()
    assert event.json == '{"role":"user","text":"Hi","type":"message"}'
