"""Find and remove passages of test sets in training documents.

Each task takes its documents in shards of bounded size, builds an FM-index of the shard's
words and searches all test phrases in it. Documents aren't shuffled, and nothing about them
leaves the task but the findings. Test phrases go to the tasks in portions of bounded size;
further portions are further passes over the documents, which are stored between passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.fm_index import FMIndex
from shoplens.llm.words import ALPHANUMERIC, Words, split_words, text_blocks
from shoplens.sinks.locations import shared_work_dir

SHARD_BYTES = 1 << 20
PORTION_BYTES = 8 << 20

_FINDINGS = "struct<n_words: bigint, n_hit: bigint, items: array<string>, word_spans: array<struct<first: int, last: int>>, spans: array<struct<start: int, end: int>>, rest: string>"


def test_phrases(items: list[tuple[str, str]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Phrases of test items as word hashes aligned at the end, their lengths, and pairs (phrase, number of the item)."""
    rows, owners = [], []
    for data, offsets in text_blocks(pa.array([text for _, text in items], pa.string())):
        words = split_words(data, offsets, ALPHANUMERIC)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            size = min(window, b - a)
            own = np.zeros((b - a - size + 1 if b > a else 0, window + 1), np.uint64)
            for i in range(size if b > a else 0):
                own[:, window - size + i] = words.hash[a + i : b - size + i + 1]
            own[:, window] = size
            owners.append(np.full(len(own), len(owners)))
            rows.append(own)
    if not rows or not sum(map(len, rows)):
        return np.zeros((0, window), np.uint64), np.zeros(0, np.int64), np.zeros((0, 2), np.int64), []
    phrases, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)], axis=1), axis=0)
    return phrases[:, :window], phrases[:, window].astype(np.int64), pairs, [name for name, _ in items]


def _runs(covered: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last numbers of the runs of covered words, cut at text bounds."""
    inside = np.concatenate(([False], covered, [False]))
    start, end = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    bounds = first[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(covered))]
    start[bounds], end[bounds - 1] = covered[bounds], covered[bounds - 1]
    return np.flatnonzero(start), np.flatnonzero(end)


def _findings(words: Words, phrases: tuple, before: list[dict | None]) -> list[dict]:
    hashes, lengths, pairs, names = phrases
    n, texts = len(words.hash), len(words.counts)
    items: list[set[str]] = [set(x["items"]) if x else set() for x in before]
    change = np.zeros(n + 1, np.int64)
    for text, found in enumerate(before):
        for span in found["word_spans"] if found else []:
            change[words.first[text] + span["first"]] += 1
            change[words.first[text] + span["last"] + 1] -= 1
    if n and len(hashes):
        phrase, position = FMIndex(words.hash, words.first).find(hashes, lengths)
        change += np.bincount(position, minlength=n + 1) - np.bincount(position + lengths[phrase], minlength=n + 1)
        for text, number in np.unique(np.stack([words.text[position], phrase], axis=1), axis=0).tolist():
            for _, item in pairs[slice(*np.searchsorted(pairs[:, 0], [number, number + 1]))]:
                items[text].add(names[item])
    start, end = _runs(np.cumsum(change)[:-1] > 0, words.first)
    runs_before = np.searchsorted(start, words.first)
    out = []
    for text in range(texts):
        row = {"n_words": int(words.counts[text]), "n_hit": 0, "items": sorted(items[text]), "word_spans": [], "spans": [], "rest": None}
        runs = slice(runs_before[text], runs_before[text + 1])
        if runs.stop > runs.start:
            a, b, base = start[runs], end[runs], words.offsets[text]
            row["n_hit"] = int((b - a + 1).sum())
            row["word_spans"] = [{"first": int(x), "last": int(y)} for x, y in zip(a - words.first[text], b - words.first[text], strict=True)]
            data = words.data[base : words.offsets[text + 1]]
            character = np.cumsum(np.concatenate(([0], (data & 0xC0) != 0x80)))
            kept, at = [], 0
            for x, y in zip((words.start[a] - base).tolist(), (words.end[b] - base).tolist(), strict=True):
                row["spans"].append({"start": int(character[x]), "end": int(character[y])})
                kept.append(data[at:x].tobytes())
                at = y
            row["rest"] = b"".join([*kept, data[at:].tobytes()]).decode()
        out.append(row)
    return out


def _search(phrases: tuple):
    @F.arrow_udf(_FINDINGS)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            at = 0
            for data, offsets in text_blocks(texts, SHARD_BYTES):
                to = at + len(offsets) - 1
                words = split_words(data, offsets, ALPHANUMERIC)
                yield pa.array(_findings(words, phrases, before[at:to].to_pylist()), before.type)
                at = to

    return search


def find_test_passages(docs: DataFrame, tests: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10, out_col: str = "leaks") -> DataFrame:
    """``docs`` with the struct ``out_col``: where each text holds ``window`` successive words of a test item.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared without ASCII case.
    An item with fewer words than ``window`` is searched as a whole; one without words never occurs.

    * ``n_words``, and ``n_hit``: words inside any occurrence
    * ``items``: sorted ids of the items found (as strings; a NULL id is an empty one)
    * ``spans``: merged passages to remove, in code points with an exclusive end; ``word_spans`` in words
    * ``rest``: the text without these passages; NULL if there are none

    A NULL text has no words. Every row is searched by itself, so repeated rows get equal findings.
    Repeated items count once. An existing column named ``out_col`` is replaced; all others stay.
    """
    items = tests.select(F.coalesce(tests[item_col].cast("string"), F.lit("")).alias("item"), tests[item_text_col].alias("text")).where("text IS NOT NULL").distinct()
    shared_work_dir(docs.sparkSession)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = size // PORTION_BYTES + 1
    found: Column = F.lit(None).cast(_FINDINGS)
    for portion in range(portions):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(portions)) == portion)
        phrases = test_phrases([(row.item, row.text) for row in part.toLocalIterator()], window)
        docs = docs.withColumn(out_col, _search(phrases)(docs[text_col], found))
        if portions > 1:  # else a task would hold all portions at once
            docs = docs.checkpoint()
        found = F.col(out_col)
    return docs


def remove_test_passages(docs: DataFrame, tests: DataFrame, text_col: str = "text", length_col: str | None = "n_chars", window: int = 10) -> DataFrame:
    """``docs`` without the passages of :func:`find_test_passages`; ``length_col``, if any, follows the new text."""
    columns = docs.columns
    found = find_test_passages(docs, tests, text_col, window=window, out_col="__leaks")
    cleaned = found.withColumn(text_col, F.coalesce("__leaks.rest", text_col))
    if length_col in columns:
        cleaned = cleaned.withColumn(length_col, F.when(F.col("__leaks.rest").isNotNull(), F.length(text_col)).otherwise(F.col(length_col)))
    return cleaned.select(*columns)


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and a digest of the items they come from."""
    docs, tests = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_test_passages(docs, tests)
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaks.items"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )
