"""Judge URLs by allow and block entries for hosts and paths.

The entries form a trie over host labels from the right, then over path segments. A lookup
walks down once and keeps the last entry it passes, which is the longest that fits.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries go to the tasks in portions of this many; further portions are further passes.
PORTION_ENTRIES = 200_000

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class UrlRule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_address(url: str | None) -> tuple[str, str]:
    """Host with lower-case A-Z, and path, of a URL; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class RuleTrie:
    """Finds the longest rule for an address: most host labels first, then the longest path."""

    def __init__(self, rules: Sequence[UrlRule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.translate(_UPPER).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("/", {})  # "/" is in no host label
            *whole, rest = re.findall(r"[^/]*/|[^/]+$|^$", rule.path) or [""]
            if rest.endswith("/"):
                whole, rest = [*whole, rest], ""
            for segment in whole:
                node = node.setdefault(segment, {})
            # The text after the last slash needs only to start a segment. The later of two equal rules loses to "block".
            ends = node.setdefault("", {})
            if rest not in ends or rule.verdict == "block":
                ends[rest] = rule

    def longest(self, host: str, path: str) -> UrlRule | None:
        found, node = None, self.root
        for label in reversed(host.split(".") if host else []):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                found = self._in_path(node["/"], path) or found
        return found

    @staticmethod
    def _in_path(node: dict, path: str) -> UrlRule | None:
        found, at = None, 0
        while node is not None:
            ends = node.get("", {})
            for size in sorted({len(rest) for rest in ends}):
                found = ends.get(path[at : at + size], found)
            slash = path.find("/", at)
            if slash < 0:
                break
            node, at = node.get(path[at : slash + 1]), slash + 1
        return found


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", out_col: str = "address", otherwise: str = "allow") -> DataFrame:
    """``pages`` with the struct ``out_col``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the host and path of the longest rule that fits, NULL if none does; ``verdict`` is its
    verdict, or ``otherwise``. Of equal rules the one that blocks wins. A NULL URL, or one
    without ``://``, has an empty host and path, and no rule. Each row is judged by itself. An existing
    column named ``out_col`` is replaced; all others stay.
    """
    kind = "struct<host: string, path: string, rule: string, verdict: string>"
    judged: Column = F.lit(None).cast(kind)
    for at in range(0, max(len(rules), 1), PORTION_ENTRIES):
        pages = pages.withColumn(out_col, _judge(RuleTrie(rules[at : at + PORTION_ENTRIES]), kind)(pages[url_col], judged))
        judged = F.col(out_col)
    verdict = F.coalesce(F.col(out_col)["verdict"], F.lit(otherwise))
    return pages.withColumn(out_col, F.col(out_col).withField("verdict", verdict))


def _judge(trie: RuleTrie, kind: str):
    def judge(urls: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for url, earlier in zip(urls.to_pylist(), before.to_pylist(), strict=True):
            host, path = split_address(url)
            rule = trie.longest(host, path)
            row = {"host": host, "path": path, "rule": rule and rule.host + rule.path, "verdict": rule and rule.verdict}
            if earlier and earlier["rule"] and (not rule or _length(earlier) >= _length(row)):
                row = earlier
            rows.append(row)
        return pa.array(rows, before.type)

    return F.arrow_udf(judge, kind)


def _length(row: dict) -> tuple[int, int, bool]:
    host, _, path = row["rule"].partition("/")
    return len(host), len(path), row["verdict"] == "block"


LANGUAGE_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Every page's host and path, and the verdict of ``LANGUAGE_RULES`` on them."""
    judged = judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), LANGUAGE_RULES)
    return judged.select("page_id", "address.*")
