"""Tool calls linked with results, ordered by need, checked and serialised."""

from __future__ import annotations

import json
import random

import pytest

from aspectlens.llm.tool_calls import call_levels, link_tool_calls

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, level string"
RESULTS = "conv_id long, turn long, call_id string, content string"
RULES = "name string, parameter string, type string, required boolean"


def _linked(spark, calls, results=(), rules=()):
    rows = link_tool_calls(spark.createDataFrame([(*c, None) for c in calls], CALLS),
                           spark.createDataFrame(list(results), RESULTS), spark.createDataFrame(list(rules), RULES)).collect()
    return {(r["conv_id"], r["call_id"], r["turn"]): r for r in rows}


def test_order_status_and_canonical_json(spark):
    # The calls are made up for the test.
    calls = [(1, 5, "c", "add", '{ "b": {"$result": "b"},  "a": 1.50 }'), (1, 3, "b", "add", '{"b": {"$result":"a"}, "a": 2}'),
             (1, 9, "a", "add", '{"a": 3}'), (2, 1, "a", "add", '{"a": 4, "b": {"$result": "elsewhere"}}')]
    got = _linked(spark, calls, [(1, 10, "a", 'said "é"'), (1, 11, "a", "late"), (2, 2, "x", "lost")],
                  [("add", "a", "number", True), ("add", "b", "object", False)])
    assert [got[key]["level"] for key in ((1, "a", 9), (1, "b", 3), (1, "c", 5), (2, "a", 1))] == [0, 1, 2, 0]
    assert {key: r["status"] for key, r in got.items()} == {
        (1, "a", 9): "answered", (1, "b", 3): "unanswered", (1, "c", 5): "unanswered", (2, "a", 1): "unanswered",
        (2, "x", 2): "unasked"}
    assert not any(r["problems"] for r in got.values())
    assert got[1, "c", 5]["message"] == '{"arguments":{"a":1.5,"b":{"$result":"b"}},"call_id":"c","name":"add"}'
    assert json.loads(got[1, "a", 9]["message"])["result"] == 'said "é"'


def test_argument_problems(spark):
    rules = [("f", "n", "integer", True), ("f", "s", "string", False), ("f", "l", "array", None), ("f", None, "string", True)]
    arguments = {'{"n": 1, "s": "x", "l": []}': [], '{"s": 5, "z": 1}': ["missing: n", "unknown: z", "wrong type: s"],
                 '{"n": 1.5}': ["wrong type: n"], '{"n": null}': ["wrong type: n"], "[1]": ["arguments are not a JSON object"],
                 "{oops": ["arguments are not a JSON object"], '{"n":1,"n":2}': ["arguments are not a JSON object"],
                 "": ["arguments are not a JSON object"]}
    got = _linked(spark, [(1, i, str(i), "f", x) for i, x in enumerate(arguments)] + [(1, 99, "99", "g", "{}")], (), rules)
    assert [list(got[1, str(i), i]["problems"]) for i in range(len(arguments))] == list(arguments.values())
    assert list(got[1, "99", 99]["problems"]) == ["unknown tool"]


def test_circles_missing_ids_and_repeated_rows(spark):
    calls = [(1, 1, "a", "f", '{"x":{"$result":"b"}}'), (1, 2, "b", "f", '{"x":{"$result":"a"}}'),
             (1, 3, "c", "f", '{"x":{"$result":"c"}}'), (1, 4, "d", "f", "{}"), (1, 4, "d", "f", "{}"), (1, 7, "d", "f", "{}"),
             (1, 5, None, None, None), (None, None, "e", "f", "x" * 100_000)]
    got = _linked(spark, calls, [(None, 1, None, None)])
    assert len(got) == 7
    assert all(got[1, x, i + 1]["level"] is None and "circular" in got[1, x, i + 1]["problems"] for i, x in enumerate("abc"))
    assert got[1, "d", 4]["level"] == 0 and got[1, None, 5]["status"] == "unanswered"


def test_empty_tables(spark):
    assert _linked(spark, []) == {}


def _plain_levels(needs):
    """Levels by going over all calls until nothing changes."""
    levels, changed = {}, True
    while changed:
        ready = {call: 1 + max([levels[n] for n in wanted if n in needs], default=-1) for call, wanted in needs.items()
                 if call not in levels and all(n in levels for n in wanted if n in needs)}
        levels.update(ready)
        changed = bool(ready)
    return levels


@pytest.mark.parametrize("seed", [1, 2])
def test_levels_equal_a_plain_search(spark, seed):
    # Made-up needs: a long chain, several needs a call, some circles and some missing calls.
    draw = random.Random(seed)
    needs = {(1, f"c{i}"): [(1, f"c{i - 1}")] if i else [] for i in range(200)}
    for i in range(150):
        needs[2, f"c{i}"] = [(2, f"c{draw.randrange(max(0, i - 12), i + (draw.random() < 0.03) + 1)}")
                             for _ in range(draw.choice([0, 1, 1, 1, 2, 3]))]
        needs[2, f"c{i}"] = [n for n in needs[2, f"c{i}"] if n != (2, f"c{i}") or i % 40 == 39] + [(2, "missing")] * (i % 7 == 0)
    rows = [(conv, call, [n for _, n in wanted]) for (conv, call), wanted in needs.items()]
    got = call_levels(spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")).collect()
    assert len(got) == len({(r["conv_id"], r["call_id"]) for r in got})
    assert {(r["conv_id"], r["call_id"]): r["level"] for r in got} == _plain_levels(needs)
