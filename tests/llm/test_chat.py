"""Tests for linking and formatting chat logs. All messages, tool calls and results are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from itertools import product

import pytest

from postlens.llm import chat, json_values
from postlens.llm.chat import MESSAGE_TYPES, link_messages, build_transcripts
from postlens.operators import ordering
from tests.llm.corpus import table

MESSAGES_SCHEMA = "conv_id long, turn long, " + ", ".join(
    map(" ".join, MESSAGE_TYPES.items())
)
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "maxItems": 2,
        },
        "unit": {"anyOf": [{"enum": [1, None]}, {"type": "string", "pattern": "^k"}]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}


def make_tool_call(
    call_id: str | None, arguments: str | None = '{"terms": []}', name: str = "add"
) -> dict:
    return {"id": call_id, "name": name, "arguments": arguments}


def make_message(conv_id, turn, text, *calls, role="assistant") -> tuple:
    return conv_id, turn, role, text, list(calls) or None, None


def result(conv_id, turn, call_id: str, text: str) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def collect_formatted_parts(spark, rows, **options) -> dict:
    parts_df = build_transcripts(
        link_messages(table(spark, rows, MESSAGES_SCHEMA), {"add": ADD_TOOL_SCHEMA}),
        **options,
    )
    return {(row.conv_id, row.part): row for row in parts_df.collect()}


def get_message_contents(part) -> list:
    return [message["content"] for message in json.loads(part.json)["messages"]]


def test_canonical_json_normalizes_key_order_numbers_and_escapes():
    text = '{"～": [1.0, -0.0, 1e21, 1e-7, 0.000001, 12.50], "😀": "\\u00e9\\n\\u001f", "a": 1e20}'
    expected = '{"a":100000000000000000000,"😀":"é\\n\\u001f","～":[1,0,1e+21,1e-7,0.000001,12.5]}'
    assert json_values.canonical(json_values.parse(text)) == expected


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"terms": [1, 2.0], "unit": "kg"}', []),
        ("[]", ["$ breaks type"]),
        ('{"unit": true}', ["$.terms is missing", "$.unit breaks anyOf"]),
        (
            '{"terms": [true, -1]}',
            ["$.terms[0] breaks type", "$.terms[1] breaks minimum"],
        ),
        (
            '{"terms": [1, 1, 1], "x": 0}',
            ["$.terms breaks maxItems", "$.x is not allowed"],
        ),
    ],
)
def test_schema_violations_include_json_path(arguments, expected):
    violations = json_values.iter_violations(
        json_values.parse(arguments), ADD_TOOL_SCHEMA, lambda _: False
    )
    assert list(violations) == expected


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.check_schema({"properties": {"a": {"oneOf": []}}})


def test_tool_calls_are_ordered_linked_and_validated(spark):
    def make_dependent_arguments(call_id: str) -> str:
        return json.dumps({"terms": [{"$result": call_id}]})

    malformed_arguments = [
        None,
        '{"a": 1, "a": 2}',
        "[NaN]",
        '"\\ud800"',
        "[" * 100_000,
    ]
    rows = [
        result(1, 0, "b", "second"),
        make_message(
            1,
            1,
            "ask",
            make_tool_call("b", make_dependent_arguments("a")),
            make_tool_call("a", '{ "unit": 1.0, "terms": [] }'),
        ),
        make_message(1, 2, "thanks", role="user"),
        result(1, 9, "a", "first"),
        result(1, 9, "a", "first"),
        make_message(2, None, "last", role=None),
        make_message(
            2,
            0,
            None,
            make_tool_call("a", make_dependent_arguments("b")),
            make_tool_call("b", make_dependent_arguments("a")),
            make_tool_call("c", name="other"),
        ),
        result(2, 1, "lost", "stray"),
        result(2, 2, "c", "answer"),
        result(2, 3, "c", "again"),
        make_message(
            2, 4, "x" * 200_000, make_tool_call("c"), make_tool_call(None), None
        ),
        make_message(
            None,
            0,
            "",
            *(make_tool_call("m", arguments) for arguments in malformed_arguments),
        ),
        result(None, 0, "m", "tied"),
    ]
    parts = collect_formatted_parts(spark, rows)
    assert parts[1, 0].json == (
        '{"messages":[{"content":"ask","role":"assistant","tool_calls":['
        '{"arguments":{"terms":[],"unit":1},"id":"a","name":"add"},'
        '{"arguments":{"terms":[{"$result":"a"}]},"id":"b","name":"add"}]},'
        '{"content":"first","role":"tool","tool_call_id":"a"},'
        '{"content":"second","role":"tool","tool_call_id":"b"},'
        '{"content":"thanks","role":"user"}]}'
    )
    assert parts[1, 0][3:] == (4, 2, [])
    assert get_message_contents(parts[2, 0]) == [
        None,
        "answer",
        "again",
        "stray",
        "x" * 200_000,
        "last",
    ]
    assert sorted(parts[2, 0].problems) == [
        "?: no call id",
        "a: circular dependency",
        "a: unanswered call",
        "b: circular dependency",
        "b: unanswered call",
        "c: repeated result",
        "c: reused call id",
        "c: unknown tool",
        "lost: result without call",
    ]
    assert get_message_contents(parts[None, 0]) == ["", "tied"]
    assert parts[None, 0].problems.count("m: malformed arguments") == len(
        malformed_arguments
    )


def test_validates_call_dependencies_across_messages(spark):
    def make_exchange(conv_id, turn, call_id: str, *dependency_ids: str) -> list[tuple]:
        tool_call = make_tool_call(
            call_id,
            json.dumps(
                {
                    "terms": [
                        {"$result": dependency_id} for dependency_id in dependency_ids
                    ]
                }
            ),
        )
        return [
            make_message(conv_id, turn, call_id, tool_call),
            result(conv_id, 9, call_id, call_id.upper()),
        ]

    backward = make_exchange(1, 0, "a") + make_exchange(1, 1, "b", "a")
    forward = make_exchange(2, 0, "a", "b") + make_exchange(2, 1, "b")
    circular = make_exchange(3, 0, "a", "b") + make_exchange(3, 1, "b", "a")
    dangling = make_exchange(None, 0, "c", "a", "gone")
    parts = collect_formatted_parts(spark, backward + forward + circular + dangling)
    assert {conv_id: part.problems for (conv_id, _), part in parts.items()} == {
        1: [],
        2: ["a: uses later call b"],
        3: ["a: uses later call b"],
        None: ["c: uses unknown call a", "c: uses unknown call gone"],
    }
    assert all(
        get_message_contents(parts[conv_id, 0]) == ["a", "A", "b", "B"]
        for conv_id in (1, 2, 3)
    )


def test_splits_long_conversation_into_ordered_parts(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 20)
    rows = [
        make_message(1, turn, f"ask {turn}", make_tool_call(str(turn)))
        for turn in range(100)
    ]
    rows += [result(1, -turn, str(turn), f"answer {turn}") for turn in range(100)]
    parts = collect_formatted_parts(spark, rows, part_exchanges=32)
    texts = [text for part in range(4) for text in get_message_contents(parts[1, part])]
    assert texts == [
        f"{kind} {turn}" for turn in range(100) for kind in ("ask", "answer")
    ]


def test_call_at_part_boundary_stays_with_its_results(spark):
    rows = [
        make_message(1, 0, "hello"),
        make_message(1, 1, "ask", make_tool_call("a"), make_tool_call("b")),
        make_message(1, 5, "bye"),
    ]
    rows += [
        result(1, 2, "a", "A"),
        result(1, 3, "a", "A again"),
        result(1, 9, "b", "B"),
    ]
    parts = collect_formatted_parts(spark, rows, part_exchanges=2)
    assert get_message_contents(parts[1, 0]) == ["hello", "ask", "A", "A again", "B"]
    assert get_message_contents(parts[1, 1]) == ["bye"]


def test_splits_excess_results_for_one_call_across_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "FLOOD_RESULTS", 5)
    rows = [
        make_message(1, 0, "ask", make_tool_call("a")),
        *(result(1, turn, "a", "A") for turn in range(1, 31)),
    ]
    parts = collect_formatted_parts(spark, rows, part_exchanges=10)
    assert [parts[1, part].n_messages for part in range(3)] == [11, 10, 10]
    assert parts[1, 2].problems == ["a: repeated result"] * 10


def test_restores_message_order_from_shuffled_log(spark):
    rng = random.Random(6)
    rows = []
    expected = defaultdict(list)
    for conv_id, turn in product(range(5), range(30)):
        call_ids = [f"{turn}.{call_index}" for call_index in range(rng.randrange(4))]
        arguments = [
            '{"terms": []}',
            *(json.dumps({"terms": [{"$result": call_id}]}) for call_id in call_ids),
        ]
        chained_calls = [make_tool_call(*pair) for pair in zip(call_ids, arguments)]
        rows.append(
            make_message(
                conv_id, turn, str(turn), *rng.sample(chained_calls, len(chained_calls))
            )
        )
        rows += [
            result(conv_id, rng.randrange(99), call_id, call_id) for call_id in call_ids
        ]
        expected[conv_id, turn // 7] += [str(turn), *call_ids]
    parts = collect_formatted_parts(
        spark, rng.sample(rows, len(rows)), part_exchanges=7
    )
    assert {key: get_message_contents(part) for key, part in parts.items()} == expected
    assert not any(part.problems for part in parts.values())


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "hello")]])
def test_handles_empty_log_and_missing_tool_columns(spark, rows):
    linked_df = link_messages(table(spark, rows, "conversations"), tools={})
    expected = '{"content":"hello","role":"user"}'
    assert [row.json for row in linked_df.collect()] == [expected] * len(rows)
