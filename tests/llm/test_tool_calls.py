import json

from aerolake.llm.tool_calls import format_tool_calls


def test_links_orders_and_checks(spark):
    """The conversations, calls and identifiers are made up for the test."""
    use = lambda *ids: json.dumps({"q": "é \"x\"", "from": [f"$call:{i}" for i in ids]}, ensure_ascii=False)
    calls = [(1, 1, "a", "find", '{"q": "x", "n": 2}'), (1, 2, "b", "find", use("a")), (1, 3, "c", "find", use("a", "b")), (1, 4, "d", "find", use("zz")),
             (1, 9, "a", "find", '{"q": "later"}'), (2, 1, "a", "find", use("b")), (2, 2, "b", "find", use("a")), (2, 3, "e", "find", use("b")),
             (3, 1, "a", "none", "{}"), (3, 2, "b", "find", "{broken"), (3, 3, "c", "find", None), (3, 4, "d", "find", '{"n": "2", "z": 1}'), (None, 1, "a", "find", "{}"), (3, 5, None, "find", "{}"), (3, 6, "f", None, "[1]")]
    results = [(1, 2, "a", "one"), (1, 3, "a", "two"), (1, 3, "b", None), (1, 5, "c", "tab\t"), (1, 5, "d", ""), (9, 1, "a", "stray")]
    schemas = [("find", "q", "string", True), ("find", "n", "number", False), ("find", "from", "array", None)]
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    frames = (make([(*c, "x") for c in calls], "conv_id long, turn long, call_id string, tool string, arguments string, level string"),
              make(results, "conv_id long, turn long, call_id string, content string"), make(schemas, "tool string, parameter string, type string, required boolean"))
    got = {(r.conv_id, r.call_id): r for r in format_tool_calls(*frames).collect()}
    assert {k: (r.level, r.problems) for k, r in got.items()} == {
        (1, "a"): (0, []), (1, "b"): (0, []), (1, "c"): (0, []), (1, "d"): (0, ["unknown reference"]),
        (2, "a"): (None, ["no result", "circle"]), (2, "b"): (None, ["no result", "circle"]), (2, "e"): (None, ["no result", "circle"]),
        (3, "a"): (0, ["unknown tool", "no result"]), (3, "b"): (0, ["arguments are not an object", "no result"]), (3, "c"): (0, ["arguments are not an object", "no result"]),
        (3, "d"): (0, ["missing q", "type of n", "unknown z", "no result"]), (3, "f"): (0, ["unknown tool", "no result"]),
        (9, "a"): (0, ["no call"])}
    assert (got[9, "a"].turn, got[9, "a"].record) == (1, '{"arguments":null,"id":"a","name":null,"result":"stray"}')
    assert got[1, "a"].record == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"one"}'
    record = json.loads(got[1, "b"].record)
    assert record == {"arguments": {"q": "é \"x\"", "from": ["$call:a"]}, "id": "b", "name": "find", "result": None}
    assert json.dumps(record, sort_keys=True, separators=(",", ":"), ensure_ascii=False) == got[1, "b"].record
    assert format_tool_calls(*(f.where("false") for f in frames)).count() == 0


def test_every_call_follows_those_it_needs(spark):
    """Made-up conversations: two whose turns are no valid order, one with a long chain in order."""
    needs = {(1, 1, "x"): "yz", (1, 2, "y"): "z", (1, 3, "z"): "", (1, 4, "w"): "x", (2, 1, "b"): "c", (2, 1, "c"): "a", (2, 1, "a"): ""}
    needs |= {(3, i, f"n{i}"): [f"n{i - 1}"] if i else [] for i in range(60)}
    rows = [(*k, "find", json.dumps([f"$call:{n}" for n in v])) for k, v in needs.items()]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, tool string, arguments string")
    none = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string, tool string, parameter string, type string, required boolean")
    got = format_tool_calls(calls, none, none).orderBy("conv_id", "level", "turn", "call_id").collect()
    assert {(r.conv_id, r.call_id): r.level for r in got} == {
        (1, "z"): 0, (1, "y"): 1, (1, "x"): 2, (1, "w"): 3, (2, "a"): 0, (2, "c"): 1, (2, "b"): 2, **{(3, f"n{i}"): 0 for i in range(60)}}
    seen = set()
    for r in got:
        assert {(r.conv_id, n) for n in needs[r.conv_id, r.turn, r.call_id]} <= seen
        seen.add((r.conv_id, r.call_id))
    assert len(seen) == len(needs)
