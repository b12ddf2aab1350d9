import json

from shoplens.llm.html_text import extract_main_text, main_text
from shoplens.llm.sharding import number_slots, rendezvous_shard
from shoplens.llm.tool_calls import link_tool_calls
from shoplens.llm.url_rules import LANGUAGE_RULES, UrlRule, judge_urls


def test_shards_follow_weights_and_grow_without_moves(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 3 = 0, NULL, id) AS id")
    placed = rows.select("id", rendezvous_shard("id", [1, 3]).alias("shard"), rendezvous_shard("id", [1, 3, 2]).alias("grown"))
    assert placed.where("grown != 2 AND grown != shard").isEmpty()
    share = placed.where("id IS NOT NULL AND shard = 1").count() / placed.where("id IS NOT NULL").count()
    assert abs(share - 0.75) < 0.02
    slots = number_slots(placed).groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert all(r["max(slot)"] + 1 == r["count(1)"] for r in slots)
    assert number_slots(placed.limit(0)).count() == 0


def test_longest_rule_wins(spark):
    urls = [None, "", "no address", "http://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://example.com/en", "https://x.net/es/a#b", "http://net", "http://example.com.evil.org/en/"]
    rows = judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, rule string"), LANGUAGE_RULES).collect()
    rules = [None, None, None, "www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None]
    assert [r.address.rule for r in rows] == rules
    partial = judge_urls(spark.createDataFrame([("http://a.b/english",)], "url string"), [UrlRule("block", "b", "/en")])
    assert partial.first().address.verdict == "block"


def test_template_of_a_host_is_left_out(spark):
    def page(i):
        return f"<div>Our shop</div><div class=x><p>Text {i} &amp; more<p>Second  <b>line</b> {i}</div><form>f</form><script>'</p>'</script>"

    rows = [(i, "http://h.org/", page(i)) for i in range(6)] + [(6, "http://other.org/", page(6)), (7, None, None), (8, "http://h.org/", "")]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows[:7] + rows[7:8], "page_id int, url string, html string")).collect()}
    assert texts[0] == "Text 0 & more\nSecond line 0"
    assert texts[6] == "Our shop\nText 6 & more\nSecond line 6"
    assert texts[7] == ""
    assert main_text("<nav>menu</nav><article><h1>T</h1><p>a<br>b<aside>ad</aside></article><footer>f</footer>") == "T\na b"


def test_odd_pages_do_not_wipe_the_template(spark):
    def page(i):
        return f"<div>Our shop</div><div class=x><p>Text {i}</div><section>Call us</section>"

    pages = [page(i) for i in range(60)] + ["", "<table><tr><td>other", "<div class=x>broken"] + [page(0)] * 200
    rows = spark.createDataFrame([(i, "http://h.org/", p) for i, p in enumerate(pages)], "page_id int, url string, html string").repartition(5)
    texts = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert [texts[i] for i in range(63)] == [f"Text {i}" for i in range(60)] + ["", "other", "broken"]
    assert {texts[i] for i in range(63, 263)} == {"Text 0"}


def test_containers_of_the_article_stay():
    text = "<p>A long enough story.</p>"
    assert main_text(f'<form id="aspnetForm"><div>{text}</div><select><option>x</select><button>Go</button></form>') == "A long enough story."
    assert main_text(f'<article class="post has-sidebar">{text}</article><div>b</div>') == "A long enough story."
    assert main_text(f'<div class="content with-comments">{text}</div><div class="cookie-notice">b</div>') == "A long enough story."
    assert main_text(f'<div class="comments"><main>{text}</main></div><div>{text * 3}</div>') == "A long enough story."
    assert main_text(f'<div class="related"><article>Teaser</article></div><div>{text}</div>') == "A long enough story."
    assert main_text(f"<nav>{'menu ' * 20}</nav>{text}") == "A long enough story."


def test_calls_are_linked_ordered_and_checked(spark):
    # Calls and results made up for the test.
    calls = [(1, 0, "a", "f", '{"y":1, "x":"q"}', None), (1, 1, "b", "f", '{"x":3}', "a"), (1, 2, "c", "f", "oops", "b"), (1, 3, "d", "f", None, "e"), (1, 4, "e", "f", "{}", "d")]
    calls = spark.createDataFrame(calls + calls[:1], "chat int, turn int, call string, tool string, arguments string, needs string")
    results = spark.createDataFrame([(1, "a", "R"), (1, "a", "R")], "chat int, call string, content string")
    tools = spark.createDataFrame([("f", [("x", "string", True), ("y", "integer", False)])], "tool string, parameters array<struct<name: string, type: string, required: boolean>>")
    rows = {r.call: r for r in link_tool_calls(calls, results, tools).collect()}
    assert [rows[c].step for c in "abcde"] == [0, 1, 2, None, None]
    assert [rows[c].status for c in "abd"] == ["linked", "no result", "cycle"]
    assert [rows[c].valid for c in "abcde"] == [True, False, False, False, False]
    assert rows["a"].json == '{"arguments":{"x":"q","y":1},"call":"a","result":"R","tool":"f"}'
    assert json.loads(rows["c"].json)["arguments"] == "oops"
    assert link_tool_calls(calls.limit(0), results, tools).count() == 0
