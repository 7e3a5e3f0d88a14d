"""Tests for linking tool calls to their results. All chat turns are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from productlake.llm.json_values import parse_strictly, find_schema_violations
from productlake.llm.tool_calls import (
    CALLS_TYPE,
    RESULT_REFERENCE_PATTERN,
    link_tool_calls,
)
from productlake.session import TASK_ROWS_SETTING
from tests.llm.made_up import with_clashing_columns
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    settings,
)

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "number"}},
        "required": ["x"],
    },
    "any": {},
}


def run_link_tool_calls(spark, rows):
    return link_tool_calls(
        with_clashing_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA)), TOOLS
    )


def test_steps_are_ordered_linked_validated_and_canonicalized(spark):
    long_text = "word " * 300_000
    calls = [
        ("b", "add", '{"x": {"$result" : "a"}}'),
        ("a", "add", '{"y": {"b": "\\u00e9", "a": null}, "x": 1.50}'),
    ]
    invalid_calls = [
        ("loop", "add", '{"x": {"$result": "loop"}}'),
        ("early", "add", '{"x": {"$result": "later"}}'),
        (None, "add", '{"x": 1} trailing'),
        ("c", "subtract", "{}"),
        None,
    ]
    rows = [
        (1, 0, "user", long_text, None, None),
        (1, 0, "user", long_text, None, None),
        (1, 1, "assistant", "", calls, None),
        (1, 2, "tool", "not JSON", None, "b"),
        (1, 3, "tool", '{"z": 1, "a": [1, 2]}', None, "a"),
        (1, 4, "tool", "again", None, "a"),
        (1, 5, "assistant", "Once more.", [("a", "add", '{"x": "1"}')], None),
        (1, 6, "tool", "2", None, "a"),
        (None, None, None, None, [], None),
        (None, 1, "assistant", None, invalid_calls, None),
        (None, 2, "tool", None, None, None),
        (None, 3, "assistant", None, [("later", "any", "[]")], None),
    ]
    steps_df = run_link_tool_calls(spark, rows)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(steps_df))
    assert_rows_equal(
        steps_df.select("conv_id", "position", "kind", "call_id", "errors"),
        [
            (1, 0, "message", None, []),
            (1, 1, "call", "a", []),
            (1, 2, "call", "b", []),
            (1, 3, "stray_result", "a", ["stray_result"]),
            (1, 4, "message", None, []),
            (1, 5, "call", "a", ["type:$.x"]),
            (None, 0, "message", None, []),
            (None, 1, "call", "early", ["missing_result", "unknown_reference"]),
            (None, 2, "call", None, ["malformed_arguments", "missing_result"]),
            (None, 3, "call", "c", ["missing_result", "unknown_tool"]),
            (None, 4, "call", None, ["malformed_arguments", "missing_result"]),
            (None, 5, "call", "loop", ["cycle", "missing_result"]),
            (None, 6, "stray_result", None, ["stray_result"]),
            (None, 7, "call", "later", ["missing_result"]),
        ],
    )
    assert [
        text
        for _, text in sorted(
            collect_rows(steps_df.where("conv_id = 1").select("position", "json"))
        )
    ] == [
        f'{{"content":"{long_text}","role":"user"}}',
        '{"arguments":{"x":1.5,"y":{"a":null,"b":"é"}},"id":"a","name":"add","result":{"a":[1,2],"z":1}}',
        '{"arguments":{"x":{"$result":"a"}},"id":"b","name":"add","result":"not JSON"}',
        '{"id":"a","result":"again"}',
        '{"content":"Once more.","role":"assistant"}',
        '{"arguments":{"x":"1"},"id":"a","name":"add","result":2}',
    ]


def test_skewed_conversation_matches_reference_topological_sort(spark):
    rng, rows, expected = random.Random(0), [], []
    for turn in range(40):
        call_ids = rng.sample("abcdefg", 7)
        deps = {
            call_id: rng.sample(call_ids[:n], min(n, rng.randint(0, 2)))
            for n, call_id in enumerate(call_ids)
        }
        calls = [
            (call_id, "any", json.dumps([{"$result": dep} for dep in deps[call_id]]))
            for call_id in sorted(call_ids)
        ]
        rows += [
            (1, turn, "assistant", None, calls, None),
            *((1, turn, "tool", f"{turn}", None, call_id) for call_id in call_ids),
        ]
        sorter = TopologicalSorter(deps)
        sorter.prepare()
        while ready := sorted(sorter.get_ready()):
            expected += [(call_id, str(turn), []) for call_id in ready]
            sorter.done(*ready)
    with settings(spark, {TASK_ROWS_SETTING: 11}):
        steps_df = run_link_tool_calls(spark, rows).selectExpr(
            "position", "call_id", "get_json_object(json, '$.result')", "errors"
        )
    assert_rows_equal(
        steps_df, [(position, *step) for position, step in enumerate(expected)]
    )


def test_random_conversations_match_sequential_reference(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(12):
        steps = []
        pending_calls = {}
        seen_call_ids = set()
        for turn in range(25):
            text, call_id = f"text {turn}", rng.choice("abcd")
            if (role := rng.choice(["user", "assistant", "tool", "tool"])) == "user":
                rows.append((conv_id, turn, role, text, None, None))
                steps.append(("message", [], {"role": role, "content": text}))
            elif role == "assistant":
                referenced_id = rng.choice("abcdef".replace(call_id, ""))
                cases = [
                    ({"x": 1}, []),
                    ({}, ["required:$.x"]),
                    ({"x": "1"}, ["type:$.x"]),
                ]
                cases.append(
                    (
                        {"x": {"$result": referenced_id}},
                        ["unknown_reference"] * (referenced_id not in seen_call_ids),
                    )
                )
                arguments, errors = rng.choice(cases)
                rows.append(
                    (
                        conv_id,
                        turn,
                        role,
                        None,
                        [(call_id, "add", json.dumps(arguments))],
                        None,
                    )
                )
                pending_calls[call_id] = {
                    "id": call_id,
                    "name": "add",
                    "arguments": arguments,
                    "result": None,
                }
                steps.append(("call", errors, pending_calls[call_id]))
                seen_call_ids.add(call_id)
            else:
                rows.append((conv_id, turn, role, text, None, call_id))
                if call_id in pending_calls:
                    pending_calls.pop(call_id)["result"] = text
                else:
                    steps.append(
                        (
                            "stray_result",
                            ["stray_result"],
                            {"id": call_id, "result": text},
                        )
                    )
        for position, (kind, errors, content) in enumerate(steps):
            errors = ["missing_result"] * (
                kind == "call" and content["result"] is None
            ) + errors
            canonical_json = json.dumps(content, sort_keys=True, separators=(",", ":"))
            expected.append((conv_id, position, kind, errors, canonical_json))
    rng.shuffle(rows)
    assert_rows_equal(
        run_link_tool_calls(spark, rows + rows[:20]).select(
            "conv_id", "position", "kind", "errors", "json"
        ),
        expected,
    )


def test_json_schema_validation(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "tags": {
                "type": "array",
                "maxItems": 2,
                "items": {"type": "string", "pattern": "^[a-z]+$", "minLength": 2},
            },
            "units": {"additionalProperties": {"enum": ["m", 1]}},
        },
    }
    cases = {
        '{"n": 2.0, "tags": ["ab"], "units": {"a": "m", "b": 1}}': [],
        '{"n": null, "tags": {"$result": "a"}}': [],
        '{"n": 9.5}': ["maximum:$.n", "type:$.n"],
        '{"n": "3", "other": 1}': ["additionalProperties:$", "type:$.n"],
        '{"tags": [1, "A", "ok"]}': [
            "maxItems:$.tags",
            "minLength:$.tags[]",
            "pattern:$.tags[]",
            "required:$.n",
            "type:$.tags[]",
        ],
        '{"n": 0, "units": {"a": "1"}}': ["enum:$.units.*", "minimum:$.n"],
        "null": ["type:$"],
    }
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows_equal(
        texts_df.select(
            "text",
            F.sort_array(
                find_schema_violations(
                    parse_strictly("text"), schema, RESULT_REFERENCE_PATTERN
                )
            ).alias("found"),
        ),
        cases.items(),
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(
            parse_strictly("text"), {"oneOf": []}, RESULT_REFERENCE_PATTERN
        )


def test_empty_input_returns_no_steps(spark):
    assert run_link_tool_calls(spark, []).isEmpty()
