"""Tests for linking, ordering, validating and serialising tool calls. All chats, calls and arguments are synthetic."""

import json
import random
from collections import defaultdict
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from remitwatch.llm.chat_format import format_messages, build_transcripts
from remitwatch.llm.json_schema import schema_violations
from remitwatch.session import create_local_df
from remitwatch.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import collect_by_key, collect_records, collect_sorted_tuples

TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    },
    "any": {},
}
INPUT_SCHEMAS = (
    "conv_id bigint, turn bigint, role string, text string",
    "conv_id bigint, turn bigint, call_id string, name string, arguments string, depends_on array<string>",
    "conv_id bigint, call_id string, content string",
)
TIDY, FAULTY, TANGLED = 1, 2, 3
TEXTS = [*EDGE_CASE_TEXTS, '["\\/\x1b\x7f \\u001B]']


def call(conv_id, call_id, depends_on=None, turn=1, name="any", arguments="{}"):
    return conv_id, turn, call_id, name, arguments, depends_on


def to_canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module")
def graph():
    rng = random.Random(1)
    call_ids = [f"c{number:02d}" for number in rng.sample(range(40), 40)]
    return {
        call_id: rng.sample(call_ids[: i // 10 * 10], i // 10)
        for i, call_id in enumerate(call_ids)
    }


@pytest.fixture(scope="module")
def messages(spark, graph):
    turns = [
        (TIDY, 2, "assistant", "3"),
        (TIDY, 1, "assistant", "Adding."),
        *[(TIDY, 0, "user", "Sum?")] * 2,
    ]
    turns += [
        (None, None, None, "last"),
        *((None, turn, "user", text) for turn, text in enumerate(TEXTS)),
    ]
    calls = [
        call(
            TIDY,
            "a",
            ["z"],
            name="add",
            arguments='{ "b": {"y": [1.50, null], "x": "\\u00e9\\u001b"},\n "a": 2.0 }',
        ),
        *[call(TIDY, "z")] * 2,
        call(FAULTY, "a", ["b"]),
        call(FAULTY, "b", ["a"]),
        call(FAULTY, "behind", ["b"]),
        call(FAULTY, "early", ["late", "absent", None]),
        call(FAULTY, "late", ["early"], turn=2, name="add", arguments='{"a": "1"}'),
        call(FAULTY, "twice", arguments='{"a": '),
        call(FAULTY, "twice", turn=2, name="other"),
        call(FAULTY, None, arguments=None),
        call(None, "a", turn=None),
        *(
            call(TANGLED, call_id, dependencies)
            for call_id, dependencies in graph.items()
        ),
    ]
    results = [
        (TIDY, "a", "3"),
        (TIDY, "z", None),
        (None, "a", "ok"),
        *((TANGLED, call_id, "ok") for call_id in graph),
    ]
    results += [
        (FAULTY, call_id, "ok")
        for call_id in ("a", "b", "early", "late", "twice", "stray", None)
    ]
    results += [(FAULTY, "twice", "again")]
    input_dfs = (
        create_local_df(spark, rows, schema)
        for rows, schema in zip((turns, calls, results), INPUT_SCHEMAS)
    )
    return materialize(
        format_messages(*map(with_clashing_columns, input_dfs), TOOL_SCHEMAS)
    )


@pytest.fixture(scope="module")
def conversations(messages):
    by_conv_id = defaultdict(list)
    for conv_id, position, role, message, problems in collect_sorted_tuples(messages):
        assert position == len(
            by_conv_id[conv_id]
        ) + 1 and message == to_canonical_json(json.loads(message))
        assert role == json.loads(message)["role"]
        by_conv_id[conv_id].append((json.loads(message), problems))
    return by_conv_id


def summarize_tool_messages(conversation):
    return [
        (
            ("call", message["tool_call"]["id"], *problems)
            if "tool_call" in message
            else ("result", message["tool_call_id"], *problems)
        )
        for message, problems in conversation
    ]


def test_formats_valid_conversation(conversations):
    arguments = {"a": 2, "b": {"x": "é\x1b", "y": [1.5, None]}}
    assert conversations[TIDY] == [
        ({"role": "user", "content": "Sum?"}, []),
        ({"role": "assistant", "content": "Adding."}, []),
        (
            {
                "role": "assistant",
                "tool_call": {"id": "z", "name": "any", "arguments": {}},
            },
            [],
        ),
        ({"role": "tool", "tool_call_id": "z", "content": None}, []),
        (
            {
                "role": "assistant",
                "tool_call": {"id": "a", "name": "add", "arguments": arguments},
            },
            [],
        ),
        ({"role": "tool", "tool_call_id": "a", "content": "3"}, []),
        ({"role": "assistant", "content": "3"}, []),
    ]


def test_reports_all_validation_errors_without_dropping_messages(conversations):
    assert summarize_tool_messages(conversations[FAULTY]) == [
        ("call", "early", "unmet_dependency"),
        ("call", "twice", "reused_id", "malformed_arguments"),
        ("call", None, "missing_id", "no_result", "malformed_arguments"),
        ("result", "early"),
        *[("result", "twice", "several_results")] * 2,
        ("call", "a", "dependency_cycle"),
        ("call", "b", "dependency_cycle"),
        ("call", "behind", "no_result", "dependency_cycle"),
        ("result", "a"),
        ("result", "b"),
        ("call", "late", "$.a: type"),
        ("call", "twice", "reused_id", "unknown_tool"),
        ("result", "late"),
        ("result", "stray", "no_call"),
        ("result", None, "no_call"),
    ]
    assert conversations[FAULTY][1][0]["tool_call"]["arguments"] == '{"a": '


def test_orders_calls_by_topological_level(graph, conversations):
    sorter, expected = TopologicalSorter(graph), []
    sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        expected += [
            (kind, call_id) for kind in ("call", "result") for call_id in ready
        ]
        sorter.done(*ready)
    assert summarize_tool_messages(conversations[TANGLED]) == expected


def test_preserves_nulls_and_edge_case_texts(conversations):
    *text_messages, last_call, last_result = conversations[None]
    assert [message["content"] for message, _ in text_messages] == [*TEXTS, "last"]
    assert summarize_tool_messages([last_call, last_result]) == [
        ("call", "a"),
        ("result", "a"),
    ]


def test_splits_long_conversation_into_parts(messages, conversations):
    transcripts = collect_by_key(
        build_transcripts(messages, part_messages=30), "conv_id", "part"
    )
    for part in range(3):
        expected = [
            message for message, _ in conversations[TANGLED][30 * part : 30 * part + 30]
        ]
        assert transcripts[TANGLED, part]["transcript"] == to_canonical_json(
            {"conv_id": TANGLED, "part": part, "messages": expected}
        )
    assert [
        transcripts[TIDY, 0][name] for name in ("n_messages", "n_results", "problems")
    ] == [7, 2, []]
    assert transcripts[FAULTY, 0]["problems"][:2] == [
        "1: unmet_dependency",
        "2: reused_id",
    ]


def test_validates_arguments_against_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 9},
            "a.b": {"enum": ["x", 2.5, None]},
            "tags": {
                "type": "array",
                "maxItems": 2,
                "items": {"type": "string", "minLength": 2, "pattern": "^t"},
            },
            "more": {"required": ["k"], "additionalProperties": {"type": "boolean"}},
        },
    }
    expected = {
        '{"n": 2.0, "a.b": 2.50, "tags": ["to"], "more": {"k": true}}': [],
        '{"n": null, "a.b": null, "more": 5}': [],
        "[]": ["$: type"],
        '{"N": 1}': ["$.n: required", "$.N: additionalProperties"],
        '{"n": "0"}': ["$.n: type"],
        '{"n": 0.5}': ["$.n: type", "$.n: minimum"],
        '{"n": 9, "a.b": "2.5"}': ["$.n: exclusiveMaximum", "$.a.b: enum"],
        '{"n": 1, "tags": ["t", "no", null]}': [
            *(
                "$.tags: maxItems",
                "$.tags[0]: minLength",
                "$.tags[1]: pattern",
                "$.tags[2]: type",
            )
        ],
        '{"n": 1, "more": {"j": "true"}}': ["$.more.k: required", "$.more.j: type"],
    }
    df = create_local_df(spark, [(text,) for text in expected], "text string")
    validated_df = df.withColumn(
        "found", schema_violations(F.parse_json("text"), schema, F.lit("$"))
    )
    assert {
        row["text"]: row["found"] for row in collect_records(validated_df)
    } == expected
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(F.parse_json("text"), {"items": {"oneOf": []}}, F.lit("$"))


def test_empty_input_returns_no_transcripts(spark):
    assert build_transcripts(
        format_messages(
            *(create_local_df(spark, [], schema) for schema in INPUT_SCHEMAS), {}
        )
    ).isEmpty()
