"""Extract the main text of web pages with a wrapper learned for each host.

Pages of one host come from the same template. Aligning their DOM trees by simple tree
matching, which maximises the number of matched nodes in order, shows which nodes have the
same text on most pages: those are template, and the varying ones are slots for content. If no
article or main element tells where the main text is, it is the smallest element around all slots.
Everything in that element stays, also what all pages have in it, such as the same headings.
Elements that are never main text (menus, forms, adverts and so on) are left out by their tag,
role or class, unless they hold the page's article, main element or most of its text.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sinks.locations import shared_work_dir

# A host needs this many different pages before constant nodes count as template.
LEAST_PAGES = 5
# A node with the same text on this share of a host's pages is template.
TEMPLATE_SHARE = 0.5
# Each time a wrapper has seen so many more pages, its counts lose 1 and those at 0 go. This bounds its size, and
# a count is too low by at most the pages divided by this number.
PAGES_PER_LOSS = 20
# Elements nested deeper than this belong to the element at this depth, as in browsers.
DEEPEST = 200
# Longer lists of unlike children are aligned in parts of this length, so that the work grows with their length only.
ALIGNED_CHILDREN = 64
# Wrappers of a host are merged in so many tasks first.
HOST_PARTS = 64
# Up to this number of pages with exact copies, their keys are broadcast; beyond, pages are joined with them.
BROADCAST_COPIES = 1 << 19
# Up to this size in characters all wrappers are broadcast; beyond, pages are joined with them by host.
BROADCAST_CHARACTERS = 32 << 20

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = set("aside button dialog footer form head menu nav select".split())
# Of these, the ones that stay left out even with most of a page's text: short pages can have long menus.
NEVER_TEXT = NOT_TEXT - {"form", "head"}
NOISE_WORDS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus"
    " footer masthead menu modal nav navbar navigation newsletter notice popup promo related search share sidebar social sponsored subscribe".split()
)
# Words that say where or what kind of box something is, in names like sidebar-left or comments-list.
BOX_WORDS = set("area article bar block body bottom box container inner left list main page panel post primary right secondary section site slot top unit user widget wrap wrapper".split())
_BOX_ENDING = re.compile("(?<=[a-z]{2})(?:area|box|list|section|wrap|wrapper)$")
# Elements that hold others; the main text is never only one paragraph or heading of a page.
CONTAINERS = set("article body center div form main section table tbody td tr".split())
# An element that opens closes these open ones, up to the nearest of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}


def _names_noise(hints: str) -> bool:
    """Whether a name in ``hints`` consists of noise words and words for boxes: ``ad-slot`` and ``commentlist`` do, ``has-sidebar`` doesn't."""
    for name in hints.lower().split():
        words = {_BOX_ENDING.sub("", word) if word not in BOX_WORDS else word for word in re.split(r"[_\d-]+", name)} - {""}
        if words & NOISE_WORDS and words <= NOISE_WORDS | BOX_WORDS:
            return True
    return False


class Node:
    """An element with its texts and elements in order."""

    __slots__ = ("children", "noise", "tag", "label")

    def __init__(self, tag: str, hints: str = ""):
        self.tag, self.children = tag, []
        self.noise = tag in NOT_TEXT or bool(hints) and _names_noise(hints)
        self.label = f"{tag}.{hints}" if hints else tag


def parse_page(page: str) -> Node:
    """DOM tree of a page, however broken; scripts, styles and comments are left out."""
    root = Node("body")
    open_nodes, at = [root], 0
    too_deep: Counter[str] = Counter()
    for match in _TAG.finditer(page):
        if match.start() > at:
            open_nodes[-1].children.append(page[at : match.start()])
        at = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if match[2]:
            if too_deep[tag]:
                too_deep[tag] -= 1
                open_nodes[-1].children.append(Node(tag))
            else:
                _close(open_nodes, {tag}, set())
        elif tag not in ("html", "body"):
            if tag not in INLINE:
                _close(open_nodes, {"p"}, {"table", "td", "button"})
            if tag in CLOSES:
                _close(open_nodes, *CLOSES[tag])
            hints = " ".join(a or b or c for a, b, c in _HINTS.findall(match[4])) if match[4] else ""
            node = Node(tag, hints)
            open_nodes[-1].children.append(node)
            if tag not in VOID and not match[4].endswith("/"):
                if len(open_nodes) < DEEPEST:
                    open_nodes.append(node)
                else:
                    too_deep[tag] += 1
    open_nodes[-1].children.append(page[at:])
    _spare_main_text(root)
    return root


def _spare_main_text(root: Node) -> None:
    """Elements around the main element, the article or most of the page's text are no noise.

    The article is the longest one, if it's at least as long as all text outside noise; a shorter one
    within noise is a teaser or a comment.
    """
    marked: list[Node] = []  # open elements that are noise
    sizes, regions, outside = [], [], 0

    def measure(node: Node) -> int:
        nonlocal outside
        size = 0
        if node.noise:
            marked.append(node)
        for child in node.children:
            if isinstance(child, Node):
                size += measure(child)
            else:
                length = len(child.strip())
                size += length
                outside += 0 if marked else length
        if marked and node.tag in ("article", "main"):
            regions.append((size, node.tag, marked[:]))
        if node.noise:
            sizes.append((size, marked.pop()))
        return size

    total = measure(root)
    for size, node in sizes:
        if 2 * size > total and node.tag not in NEVER_TEXT:
            node.noise = False
    longest = max((size for size, tag, _ in regions if tag == "article"), default=0)
    for size, tag, around in regions:
        if size and (tag == "main" or size == longest >= outside):
            for node in around:
                node.noise = False


def _close(open_nodes: list[Node], tags: set[str], bounds: set[str]) -> None:
    for depth in range(len(open_nodes) - 1, 0, -1):
        if open_nodes[depth].tag in tags:
            del open_nodes[depth:]
            return
        if open_nodes[depth].tag in bounds:
            return


def _articles(node: Node, tag: str) -> list[Node]:
    """The outermost elements with ``tag`` that aren't noise."""
    found = []
    for child in node.children:
        if isinstance(child, Node) and not child.noise:
            found += [child] if child.tag == tag else _articles(child, tag)
    return found


def text_blocks_of(node: Node, in_article: bool) -> list[str]:
    """Text of each block below ``node``, without noise."""
    blocks: list[list[str]] = [[]]

    def walk(node: Node) -> None:
        for child in node.children:
            if isinstance(child, str):
                blocks[-1].append(child)
            elif child.noise or child.tag == "header" and not in_article:
                blocks.append([])
            elif child.tag in INLINE:
                blocks[-1].append(" " if child.tag == "br" else "")
                walk(child)
            else:
                blocks.append([])
                walk(child)
                blocks.append([])

    walk(node)
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return [text for text in texts if text]


def outline(nodes: list[Node]) -> list:
    """``[label, text hash, children, nodes, shape]`` of one element, or of like neighbours such as paragraphs, which count as one slot.

    Nodes with equal shapes have the same labels at the same places below them.
    """
    text = "\n".join(line for node in nodes for line in text_blocks_of(node, True))
    children: list[list[Node]] = []
    for child in nodes[0].children if len(nodes) == 1 else []:
        if isinstance(child, Node) and not child.noise and child.tag not in INLINE:
            if children and children[-1][0].label == child.label and child.tag not in ("div", "section"):
                children[-1].append(child)
            else:
                children.append([child])
    below = [outline(x) for x in children]
    return [nodes[0].label, zlib.crc32(text.encode()) if text else None, below, nodes, _shape(nodes[0].label, below)]


def _shape(label: str, children: list[list]) -> int:
    return zlib.crc32(" ".join([label, *(str(child[-1]) for child in children)]).encode())


def matched_children(one: list, other: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching: size of the largest ordered match below two nodes, and the pairs of their children in it.

    Children of equal shape at both ends belong to a largest match, so only those between are compared
    with each other, in parts if they are many.
    """
    a, b = one[2], other[2]
    first = sum(1 for _ in takewhile(lambda x: x[0][-1] == x[1][-1], zip(a, b, strict=False)))
    last = sum(1 for _ in takewhile(lambda x: x[0][-1] == x[1][-1], zip(a[first:][::-1], b[first:][::-1], strict=False)))
    ends = list(zip(a[:first], b[:first], strict=True)), list(zip(a[len(a) - last :], b[len(b) - last :], strict=True))
    size, pairs = sum(_size(x) for x, _ in ends[0] + ends[1]), ends[0]
    a, b = a[first : len(a) - last], b[first : len(b) - last]
    for at in range(0, min(len(a), len(b)), ALIGNED_CHILDREN):
        more, found = _matched_lists(a[at : at + ALIGNED_CHILDREN], b[at : at + ALIGNED_CHILDREN])
        size, pairs = size + more, pairs + found
    return size, pairs + ends[1]


def _size(node: list) -> int:
    return 1 + sum(map(_size, node[2]))


def _matched_lists(a: list[list], b: list[list]) -> tuple[int, list[tuple[list, list]]]:
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            weight = 1 + matched_children(x, y)[0] if x[0] == y[0] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((a[i], b[j]))
    return best[-1][-1], pairs[::-1]


def page_wrapper(tree: list, weight: float) -> dict:
    """Wrapper of one page, from its outline: each node is ``[label, {text hash: pages}, children, pages, shape]``."""

    def counted(node: list) -> list:
        return [node[0], {} if node[1] is None else {str(node[1]): weight}, [counted(x) for x in node[2]], weight, node[-1]]

    return {"pages": weight, "lost": 0, "tree": counted(tree)}


def _added(one: list, other: list) -> list:
    """Both nodes' counts; children that only one of them has stay, in order."""
    children: list[list] = []
    left, right = iter(one[2]), iter(other[2])
    for x, y in matched_children(one, other)[1]:
        children += takewhile(lambda node, x=x: node is not x, left)
        children += takewhile(lambda node, y=y: node is not y, right)
        children.append(_added(x, y))
    texts = {text: one[1].get(text, 0) + other[1].get(text, 0) for text in one[1] | other[1]}
    children += [*left, *right]
    return [one[0], texts, children, one[3] + other[3], _shape(one[0], children)]


def _lowered(node: list, by: int) -> list:
    texts = {text: pages - by for text, pages in node[1].items() if pages > by}
    children = [_lowered(x, by) for x in node[2] if x[3] > by]
    return [node[0], texts, children, node[3] - by, _shape(node[0], children)]


def merge_wrappers(one: dict, other: dict) -> dict:
    """Wrapper of all pages behind two wrappers."""
    pages, lost, tree = one["pages"] + other["pages"], one["lost"] + other["lost"], _added(one["tree"], other["tree"])
    due = int(pages / PAGES_PER_LOSS) - lost
    return {"pages": pages, "lost": lost + max(due, 0), "tree": _lowered(tree, due) if due > 0 else tree}


def template_of(wrapper: dict) -> list:
    """``[label, text hashes, children, shape]`` of the nodes and texts that enough pages have."""
    least = TEMPLATE_SHARE * wrapper["pages"] - wrapper["lost"] - 1e-6

    def common(node: list) -> list:
        children = [common(x) for x in node[2] if x[3] >= least]
        return [node[0], [int(text) for text, pages in node[1].items() if pages >= least], children, _shape(node[0], children)]

    return common(wrapper["tree"])


def _template_nodes(page: list, template: list) -> set[int]:
    if page[1] in template[1]:
        return {id(node) for node in page[3]}
    return {x for a, b in matched_children(page, template)[1] for x in _template_nodes(a, b)}


def _slot_region(root: Node, template: set[int]) -> list[Node]:
    """The smallest element around all text outside ``template``. In the body itself, what stands before and after that text goes."""

    def varies(child: Node | str) -> bool:
        if isinstance(child, str):
            return bool(child.strip())
        return not child.noise and id(child) not in template and any(map(varies, child.children))

    node = root
    while True:
        slots = [i for i, child in enumerate(node.children) if varies(child)]
        if len(slots) != 1 or getattr(node.children[slots[0]], "tag", "") not in CONTAINERS:
            break
        node = node.children[slots[0]]
    if node is root:
        region = Node("body")
        region.children = root.children[slots[0] : slots[-1] + 1] if slots else []
        return [region]
    return [node]


def main_text(page: str, host_template: list | None = None) -> str:
    """The page's main text, a line for each block: its articles, else its main element, else the element around the host's slots."""
    root = parse_page(page)
    regions = _articles(root, "article") or _articles(root, "main")
    in_article = bool(regions)
    if not regions:
        regions = _slot_region(root, _template_nodes(outline([root]), host_template)) if host_template else [root]
    return "\n".join(line for region in regions for line in text_blocks_of(region, in_article))


def _page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, dict] = {}
    for batch in batches:
        for host, page, copies in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            own = page_wrapper(outline([parse_page(page)]), 1 / copies)
            known[host] = merge_wrappers(known[host], own) if host in known else own
        if len(known) > 10_000:
            yield _as_rows(known)
            known = {}
    yield _as_rows(known)


def _merged_wrappers(finish: bool):
    """Merges the wrappers of each host; rows come sorted by host. With ``finish``, returns the templates of hosts with enough pages."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, merged = None, None

        def finished() -> Iterator[pa.RecordBatch]:
            if merged and not finish:
                yield _as_rows({host: merged})
            elif merged and merged["pages"] > LEAST_PAGES - 0.5:  # sums of fractions
                yield _as_rows({host: template_of(merged)})

        for batch in batches:
            for name, wrapper in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = json.loads(wrapper)
                if name == host:
                    merged = merge_wrappers(merged, own)
                else:
                    yield from finished()
                    host, merged = name, own
        yield from finished()

    return merge


def _as_rows(wrappers: dict[str, dict | list]) -> pa.RecordBatch:
    texts = [json.dumps(x, separators=(",", ":")) for x in wrappers.values()]
    return pa.record_batch({"host": pa.array(wrappers.keys(), pa.string()), "wrapper": pa.array(texts, pa.string())})


def _texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    rows = zip(pages.to_pylist(), wrappers.to_pylist(), strict=True)
    return pa.array([main_text(page or "", json.loads(wrapper) if wrapper else None) for page, wrapper in rows], pa.string())


def host_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, wrapper)`` with the template of every host with ``LEAST_PAGES`` different pages or more.

    Tasks merge the pages of each host before the shuffle, so a large host sends a row per task, and
    these are merged in ``HOST_PARTS`` parts first. Each of n exact copies of a page counts as 1/n.
    """
    kind = "host string, wrapper string"
    known = pages.select(_host(url_col).alias("host"), F.col(html_col).alias("html")).where("host != '' AND html IS NOT NULL")
    known = known.withColumn("key", F.xxhash64("html"))
    copied = known.groupBy("host", "key").agg(F.count("*").alias("copies")).where("copies > 1").checkpoint()
    if copied.count() <= BROADCAST_COPIES:
        copied = F.broadcast(copied)
    weighed = known.join(copied, ["host", "key"], "left").select("host", "html", F.coalesce("copies", F.lit(1)).alias("copies"))
    wrappers = weighed.mapInArrow(_page_wrappers, kind).repartition("host", F.pmod(F.xxhash64("wrapper"), F.lit(HOST_PARTS)))
    wrappers = wrappers.sortWithinPartitions("host").mapInArrow(_merged_wrappers(finish=False), kind).repartition("host")
    return wrappers.sortWithinPartitions("host").mapInArrow(_merged_wrappers(finish=True), kind)


def _host(url_col: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), "://([^/?#]*)", 1))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with their main text in ``out_col``; empty if a page has none, or a NULL ``html_col``.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line breaks. Nothing is cut or capped. Elements nested more than ``DEEPEST`` deep count as
    text of the one at that depth. Pages without a host, or of a host with few pages, are read by tags alone. Repeated rows get equal texts and count once as pages of their host. An
    existing column named ``out_col`` is replaced; all others stay.
    """
    shared_work_dir(pages.sparkSession)
    wrappers = host_templates(pages, url_col, html_col).toDF("__host", "__wrapper").checkpoint()
    if (wrappers.agg(F.sum(F.length("__wrapper"))).first()[0] or 0) <= BROADCAST_CHARACTERS:
        wrappers = F.broadcast(wrappers)
    joined = pages.withColumn("__key", _host(url_col)).join(wrappers, F.col("__key") == F.col("__host"), "left")
    return joined.withColumn(out_col, F.arrow_udf(_texts, "string")(html_col, "__wrapper")).drop("__key", "__host", "__wrapper")


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    found = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
