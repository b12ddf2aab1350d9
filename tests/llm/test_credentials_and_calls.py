from pyspark.sql import functions as F

from shoplens.llm.secrets import find_secrets, mask_secrets
from shoplens.llm.tool_calls import link_tool_calls


def test_repositories_tell_examples_from_live_credentials(spark):
    # All credentials are made up for the test.
    example, live, copied = ("password = " + x for x in ("correcthorsebattery", "hunter2hunter2", "swordfish-swordfish"))
    rows = [(i, "one", f"{i} {example}") for i in range(30)] + [(100 + i, "one", f"{i} {live}") for i in range(9)] + [(200 + i, "one", copied) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.secrets for r in find_secrets(docs, max_repositories=10).collect()}
    assert [(s.n_owners, s.n_repositories, s.live) for i in (0, 100, 200) for s in found[i]] == [(1, 30, False), (1, 9, True), (1, 1, True)]
    masked = mask_secrets(docs, max_repositories=10).where(F.contains("text", F.lit("[SECRET]")))
    assert masked.count() == 9 + 30


def test_equal_numbers_have_one_form(spark):
    # Calls made up for the test.
    sent = ['{"x":100,"s":"1.0,"}', '{"s":"1.0,","x":1e2}', '{"x":100.0,"s":"1.0,"}', '{"x":1.5,"s":"a\\\\\\".0]"}']
    calls = spark.createDataFrame([(1, i, str(i), "f", text, None) for i, text in enumerate(sent)], "chat int, turn int, call string, tool string, arguments string, needs string")
    results = spark.createDataFrame([], "chat int, call string, content string")
    tools = spark.createDataFrame([], "tool string, parameters array<struct<name: string, type: string, required: boolean>>")
    found = [r.json for r in link_tool_calls(calls, results, tools).orderBy("turn").collect()]
    arguments = [text.split(',"call"')[0] for text in found]
    assert arguments[:3] == ['{"arguments":{"s":"1.0,","x":100}'] * 3
    assert arguments[3] == '{"arguments":{"s":"a\\\\\\".0]","x":1.5}'
