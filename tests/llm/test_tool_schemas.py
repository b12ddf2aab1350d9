"""Arguments of tool calls against nested schemas."""

import pytest

from shoplens.llm.tool_calls import link_tool_calls

PARAMETERS = [
    ("sort", "string", None, None, None, ["up", "down"]),
    ("limit", "integer", None, None, None, ["5", "10"]),
    ("tags", "array", None, None, "string", None),
    ("range", "object", None, None, None, None),
    ("from", "integer", True, ["range"], None, None),
    ("unit", "object", None, ["range"], None, None),
    ("name", "string", True, ["range", "unit"], None, None),
    ("extra", "object", None, None, None, None),
]

# Arguments made up for the test.
CASES = {
    "{}": True,
    "[]": False,
    "null": False,
    '"sort"': False,
    '{"sort":"up","limit":5}': True,
    '{"sort":"sideways"}': False,
    '{"limit":"5"}': False,
    '{"limit":7}': False,
    '{"tags":[]}': True,
    '{"tags":["a","b"]}': True,
    '{"tags":["a",1]}': False,
    '{"tags":[null]}': False,
    '{"tags":"a"}': False,
    '{"range":{"from":1}}': True,
    '{"range":{}}': False,
    '{"range":{"from":"1"}}': False,
    '{"range":{"from":1,"to":2}}': False,
    '{"range":3}': False,
    '{"range":{"from":1,"unit":{"name":"m"}}}': True,
    '{"range":{"from":1,"unit":{}}}': False,
    '{"from":1}': False,
    '{"extra":{"anything":[1,{"at":"all"}]}}': True,
    '{"extra":null}': False,
}


@pytest.fixture(scope="module")
def judged(spark):
    kind = "tool string, parameters array<struct<name: string, type: string, required: boolean, inside: array<string>, items: string, allowed: array<string>>>"
    calls = spark.createDataFrame([(1, i, str(i), "f", text, None) for i, text in enumerate(CASES)], "chat int, turn int, call string, tool string, arguments string, needs string")
    results = spark.createDataFrame([], "chat int, call string, content string")
    found = link_tool_calls(calls, results, spark.createDataFrame([("f", PARAMETERS)], kind)).collect()
    return {list(CASES)[row.turn]: row.valid for row in found}


@pytest.mark.parametrize("arguments", CASES)
def test_nested_schemas(judged, arguments):
    assert judged[arguments] is CASES[arguments]
