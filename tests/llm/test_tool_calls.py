"""Linking of tool calls. All calls, schemas and arguments here are made up for the tests."""
import json
import random

import pytest

from gymstar.llm import tool_calls

CALLS = "conv_id long, call_id string, turn long, name string, arguments string, after {}"
RESULTS = "conv_id long, call_id string, turn long, content string"


def levels_by_hand(needs):
    """Peel off the calls whose needs are all met, level by level of longest chain."""
    level = {}
    while ready := [c for c, n in needs.items() if c not in level and all(m in level for m in n if m in needs)]:
        for c in ready:
            level[c] = max((level[m] + 1 for m in needs[c] if m in needs), default=0)
    return {c: level.get(c) for c in needs}


def test_levels_of_calls_with_several_needs(spark):
    r = random.Random(3)
    needs = {(1, f"c{i}"): {(1, f"c{r.randrange(i)}") for _ in range(r.randint(0, 3))} for i in range(1, 60)}
    needs |= {(2, f"c{i}"): {(2, f"c{i - 1}")} for i in range(100)}  # a long chain; c-1 doesn't exist
    needs |= {(3, "a"): {(3, "b"), (3, "d")}, (3, "b"): {(3, "a")}, (3, "c"): {(3, "b")}, (3, "d"): set(), (3, "e"): {(3, "e")}}
    calls = spark.createDataFrame([(*c, 1, "t", None, [m[1] for m in n] or None) for c, n in needs.items()], CALLS.format("array<string>"))
    found = {(row["conv_id"], row["call_id"]): row["level"] for row in tool_calls.call_levels(calls).collect()}
    assert found == levels_by_hand(needs)


@pytest.mark.parametrize("schema, arguments, status", [
    ('{"properties":{"a":{"type":["string","null"]}}}', '{"a":null}', "ok"),
    ('{"properties":{"a":{"type":["string","null"]}}}', '{"a":1}', "bad arguments: $.a is no string or null"),
    ("true", '{"a":1}', "ok"),
    ("false", "{}", "bad arguments: $ is not allowed"),
    ('{"type":"text"}', "{}", "bad arguments: $ has the unknown type text"),
    ('{"properties":{"a":{"enum":[1]}}}', '{"a":true}', "bad arguments: $.a is none of the allowed values"),
    ('{"properties":{"a":{"enum":[1]}}}', '{"a":1.0}', "ok"),
    ('{"properties":{"a":{"type":"integer"}}}', '{"a":2.0}', "ok"),
    ('{"additionalProperties":{"type":"integer"}}', '{"a":"x"}', "bad arguments: $.a is no integer"),
    ("{}", '{"a":NaN}', "bad arguments: no JSON"),
    ("{}", '{"a":1e999}', "bad arguments: no JSON"),
    ("{}", '{"a":"\\ud800"}', "ok"),
    ('{"additionalProperties":false}', '{"\\ud800":1}', "bad arguments: $.\\ud800 is unknown"),
    ('{"required":5}', "{}", "bad schema"),
    ("[1", "{}", "bad schema"),
    ("{}", "[" * 100_000, "bad arguments: no JSON"),
])
def test_odd_schemas_and_arguments_give_a_status(spark, schema, arguments, status):
    calls = spark.createDataFrame([(1, "c", 1, "t", arguments, None)], CALLS.format("string")).coalesce(1)
    results = spark.createDataFrame([(1, "c", 2, "done")], RESULTS).coalesce(1)
    row = tool_calls.link_tool_calls(calls, results, spark.createDataFrame([("t", schema)], "name string, schema string")).first()
    assert row["status"] == status
    message = json.loads(row["message"])
    assert message["arguments"] == (arguments if "no JSON" in status else json.loads(arguments))
