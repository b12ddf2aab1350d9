import time

from shoplens.llm.html_text import extract_main_text, main_text, matched_children, outline, parse_page


def test_headings_that_all_articles_share_stay(spark):
    def recipe(i, tag):
        body = f"<h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>{i} eggs</ul><h2>Method</h2><p>Stir {i} times.</p><p>Serves four.</p>"
        return f"<div class=top>Our kitchen</div><{tag}>{body}</{tag}><div>Call us</div>"

    pages = [(10 * k + i, f"http://{tag}.org/{i}", recipe(i, tag)) for k, tag in enumerate(("article", "div")) for i in range(8)]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    for i in range(8):
        assert texts[i] == texts[10 + i] == f"Dish {i}\nIngredients\n{i} eggs\nMethod\nStir {i} times.\nServes four."


def test_boxes_beside_the_article_go():
    story = "<div><p>A story that is longer than all that is around it, by far.</p></div>"
    for name in ("comments-list", "commentlist", "user-comments", "sidebar-left", "ad-slot", "ad-1", "post-comments", "cookie_notice"):
        assert main_text(f'{story}<div class="{name}">Box</div>') == "A story that is longer than all that is around it, by far."
    for name in ("addresses", "list", "main-post", "sharepoint", "advanced", "has-menu"):
        assert main_text(f'{story}<div class="{name}">Box</div>').endswith("\nBox")


def test_deep_and_wide_pages():
    started = time.monotonic()
    assert main_text("<div>" * 100_000 + "deep" + "</div>" * 100_000 + "<p>after") == "deep\nafter"
    assert main_text("<b>" * 5_000 + "bold" + "</b>" * 5_000) == "bold"
    wide = [outline([parse_page("".join(f"<h2>{i}</h2><p>{i}</p>" for i in range(n)) + end)]) for n, end in ((10_000, "<hr>x"), (9_000, "<table><td>y"))]
    assert matched_children(*wide)[0] >= 18_000
    assert time.monotonic() - started < 30


def test_matching_keeps_the_order():
    one, other = (outline([parse_page(page)]) for page in ("<h1>a</h1><div><p>b</p></div><ul><li>c</ul>", "<h1>a</h1><table><td>x</table><div><p>b</p></div><p>d</p><ul><li>e</ul>"))
    size, pairs = matched_children(one, other)
    assert [a[0] for a, _ in pairs] == ["h1", "div", "ul"] and size == 5
