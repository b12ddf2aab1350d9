"""Remove passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

A passage is at least ``window`` words long. To compare every text with all others, texts that
may share a passage are brought together in reference blocks of bounded size:

* Of each window of words, the run of ``RUN_WORDS`` words with the lowest hash is marked. Equal
  windows have equal marked runs, so only windows around marked runs that recur can recur.
* The place of a recurring run with the lowest hash is its home. All texts with the run bring the
  words around it to the block of the home. Runs that follow each other in two texts mostly have
  homes that follow each other too, so a shared passage comes as one piece.

In a block, a suffix array gives the longest match elsewhere from any word on. Each piece is
parsed into factors, greedily: a factor ends where its match does. A passage may start inside one
factor and go on after it, so the parse goes on with the first window that reaches past the end.

Runs with more than ``COMMON`` places would make a block too large. Windows around them are
counted by their hash instead, in partial aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.filters import split_by_keys
from shoplens.llm.fm_index import suffix_order
from shoplens.llm.words import BLOCK_BYTES, NON_SPACE, SAME_CASE, mixed, split_words, text_blocks
from shoplens.sinks.locations import fresh_location, shared_work_dir

RUN_WORDS = 17
COMMON = 256
BLOCK_WORDS = 500_000
# Homes are parts of texts with so many words (a power of two).
HOME_WORDS = 1 << 10
_BASE = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for the ``size`` words from each word on; the last ones stand for fewer words."""
    hashes = np.zeros(len(words), np.uint64)
    for i in range(min(size, len(words))):
        hashes[: len(words) - i] += mixed(words[i:] + np.uint64(i + 1))
    return mixed(hashes)


def marked_runs(hashes: np.ndarray, first: np.ndarray, window: int, size: int = RUN_WORDS) -> np.ndarray:
    """Words at which the run with the lowest of ``hashes`` begins in any window of one text; ``first`` bounds the texts."""
    lowest, width = np.arange(len(hashes)), 1
    while width < window - size + 1:
        step = min(width, window - size + 1 - width)
        left, right = lowest[:-step], lowest[step:]
        lowest = np.where(hashes[right] < hashes[left], right, left)
        width += step
    ends = np.repeat(first[1:], np.diff(first))[: len(lowest)]
    return np.unique(lowest[np.arange(len(lowest)) + window <= ends])


def longest_matches(words: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """For each word, how many words from there on also occur elsewhere; 0 if fewer than ``window``.

    ``ends`` has the end of the piece that each word is in; matches don't go beyond one.
    """
    n = len(words)
    bounds = np.unique(ends)
    _, symbols = np.unique(words, return_inverse=True)
    text = np.insert(symbols + len(bounds), bounds, np.arange(len(bounds)))  # each piece has an end mark of its own
    word = np.insert(np.arange(n), bounds, -1)
    order = word[suffix_order(text)]
    order = order[order >= 0]

    powers = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n, _BASE))))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(words + np.uint64(1)) * powers[:-1], dtype=np.uint64)))

    def equal(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        return (sums[a + size] - sums[a]) * powers[b] == (sums[b + size] - sums[b]) * powers[a]

    a, b = order[:-1], order[1:]
    room = np.minimum(ends[a] - a, ends[b] - b)
    a, b, room = a[room >= window], b[room >= window], room[room >= window]
    same = equal(a, b, window)
    a, b, room, length = a[same], b[same], room[same], np.full(same.sum(), window)
    for step in 1 << np.arange(int(n).bit_length())[::-1]:
        fits = np.flatnonzero(length + step <= room)
        length[fits[equal(a[fits] + length[fits], b[fits] + length[fits], step)]] += step
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, length)
    np.maximum.at(longest, b, length)
    return longest


def long_factors(longest: np.ndarray, window: int) -> np.ndarray:
    """First words and ends of factors of at least ``window`` words, as rows; the same words are in them as in all such matches."""
    starts = np.flatnonzero(longest)
    factors, at = [], 0
    while at < len(starts):
        end = starts[at] + longest[starts[at]]
        factors.append((starts[at], end))
        at = max(at + 1, np.searchsorted(starts, end - window + 1))
    return np.array(factors, np.int64).reshape(-1, 2)


def _find_runs(window: int):
    """Column function: hashes and places of a text's marked runs. Within a task only the first of equal texts has any."""

    @F.arrow_udf("struct<runs: array<bigint>, places: array<int>>")
    def find_runs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        seen: set[int] = set()
        for texts, keys in batches:
            at, keys = 0, keys.to_pylist()
            for data, offsets in text_blocks(texts):
                words = split_words(data, offsets, NON_SPACE, SAME_CASE)
                new = np.zeros(len(offsets) - 1, bool)
                for i, key in enumerate(keys[at : at + len(new)]):
                    new[i] = key not in seen
                    seen.add(key)
                at += len(new)
                hashes = run_hashes(words.hash, RUN_WORDS)
                marked = marked_runs(hashes, words.first, window)
                marked = marked[new[words.text[marked]]]
                bounds = pa.array(np.searchsorted(marked, words.first).astype(np.int32))
                places = (marked - words.first[words.text[marked]]).astype(np.int32)
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (hashes[marked].view(np.int64), places)], ["runs", "places"])

    return find_runs


def _cut_pieces(window: int):
    """Column function: the words around a text's recurring runs, for each block, and the windows around common ones."""

    def around(places: np.ndarray, before: int, after: int, end: int) -> np.ndarray:
        """Merged ranges from ``before`` each place to ``after`` it, as rows."""
        low, high = np.maximum(places - before, 0), np.minimum(places + after, end)
        new = np.concatenate(([True], low[1:] > high[:-1]))
        return np.stack((low[new], high[np.concatenate((new[1:], [True]))]), axis=1)

    def cut(hashes: np.ndarray, found: list[dict]) -> dict:
        place, block, common = (np.array([x[name] for x in found]) for name in ("place", "block", "common"))
        pieces, windows = [], []
        for number in np.unique(block[~common]):
            for low, high in around(np.sort(place[~common & (block == number)]), window - RUN_WORDS, window, len(hashes)).tolist():
                pieces.append({"block": number, "start": low, "words": hashes[low:high].tobytes()})
        if common.any():
            whole = run_hashes(hashes, window).view(np.int64)
            for low, high in around(np.sort(place[common]), window - RUN_WORDS, 1, len(hashes) - window + 1).tolist():
                windows += [{"window": x, "start": low + i} for i, x in enumerate(whole[low:high].tolist())]
        return {"pieces": pieces, "windows": windows}

    @F.arrow_udf("struct<pieces: array<struct<block: bigint, start: int, words: binary>>, windows: array<struct<window: bigint, start: int>>>")
    def cut_pieces(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct({"pieces": pa.list_(pa.struct({"block": pa.int64(), "start": pa.int32(), "words": pa.binary()})), "windows": pa.list_(pa.struct({"window": pa.int64(), "start": pa.int32()}))})
        for texts, found in batches:
            at = 0
            for data, offsets in text_blocks(texts):
                words = split_words(data, offsets, NON_SPACE, SAME_CASE)
                own = [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                yield pa.array([cut(hashes, x) for hashes, x in zip(own, found[at : at + len(own)].to_pylist(), strict=True)], kind)
                at += len(own)

    return cut_pieces


def _parse_block(window: int):
    def parse_block(pieces: pa.Table) -> pa.Table:
        words = [np.frombuffer(x.as_buffer(), np.uint64) for x in pieces["words"].combine_chunks()]
        sizes = np.array([len(x) for x in words])
        ends = np.cumsum(sizes)
        factors = long_factors(longest_matches(np.concatenate(words), np.repeat(ends, sizes), window), window)
        piece = np.searchsorted(ends, factors[:, 0], "right")
        shift = pieces["start"].to_numpy()[piece] - (ends - sizes)[piece]
        columns = {"text_key": pieces["text_key"].to_numpy()[piece], "first": (factors[:, 0] + shift).astype(np.int32), "end": (factors[:, 1] + shift).astype(np.int32)}
        return pa.table(columns)

    return parse_block


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """For each text with words in a repeated window, its ``text_key`` and ``spans``: ranges of word numbers that may overlap.

    ``texts`` has the columns ``text`` and ``text_key``, a hash of the text.
    """
    spark = texts.sparkSession
    location = fresh_location(spark, "marked-runs")
    texts.select("text_key", _find_runs(window)("text", "text_key").alias("r")).select("text_key", "r.*").write.parquet(location)
    marked = spark.read.parquet(location)
    runs = marked.select("text_key", F.explode(F.arrays_zip("runs", "places")).alias("r")).select("text_key", F.col("r.runs").alias("run"), F.col("r.places").alias("place"))
    home = F.xxhash64("text_key", F.floor(F.col("place") / HOME_WORDS))
    where = F.shiftleft(home, HOME_WORDS.bit_length() - 1).bitwiseOR(F.col("place") % HOME_WORDS)
    places = runs.groupBy("run").agg(F.min(where).alias("low"), F.max(where).alias("high"), (F.count("*") > COMMON).alias("common")).where("low != high")
    recurring = places.select("run", F.shiftright("low", HOME_WORDS.bit_length() - 1).alias("home"), "common").checkpoint()
    found = runs.join(recurring, "run").groupBy("text_key").agg(F.collect_set(F.struct("place", "home", "common")).alias("found")).checkpoint()

    most = found.agg(F.sum(F.size("found"))).first()[0] or 0
    blocks = most * (2 * window - RUN_WORDS) // BLOCK_WORDS + 1
    dealt = F.transform("found", lambda x: F.struct(x["place"].alias("place"), F.pmod(F.xxhash64(x["home"]), F.lit(blocks)).alias("block"), x["common"].alias("common")))
    some, _ = split_by_keys(texts.select("text", "text_key"), "text_key", found.select("text_key"))
    location = fresh_location(spark, "recurring-pieces")
    cut = some.dropDuplicates(["text_key"]).join(found, "text_key").select("text_key", _cut_pieces(window)("text", dealt).alias("c"))
    cut.select("text_key", "c.*").write.parquet(location)
    cut = spark.read.parquet(location)

    pieces = cut.select("text_key", F.explode("pieces").alias("p")).select("text_key", "p.*")
    factors = pieces.groupBy("block").applyInArrow(_parse_block(window), "text_key bigint, first int, end int")
    windows = cut.select("text_key", F.explode("windows").alias("w")).select("text_key", "w.*")
    where = F.xxhash64("text_key", "start")
    counted = windows.groupBy("window").agg(F.min(where).alias("low"), F.max(where).alias("high")).where("low != high").select("window").checkpoint()
    common = windows.join(counted, "window").select("text_key", F.col("start").alias("first"), (F.col("start") + window).alias("end"))
    copied = marked.groupBy("text_key").count().where("count > 1").select("text_key", F.lit(0).alias("first"), F.lit((1 << 31) - 1).alias("end"))
    return factors.union(common).union(copied).groupBy("text_key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def _keep_rest(window: int) -> Column:
    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, rest: string>")
    def keep_rest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "rest": pa.string()})
        for texts, spans in batches:
            rows, size = [], 0
            for text, found in zip(texts, spans, strict=True):
                words = (text.as_py() or "").encode().split()  # bytes are split at ASCII white space
                kept = words
                if found.is_valid and len(words) >= window:
                    ranges = np.minimum([(x["first"], x["end"]) for x in found.as_py()], len(words))
                    change = np.bincount(ranges[:, 0], minlength=len(words) + 1) - np.bincount(ranges[:, 1], minlength=len(words) + 1)
                    kept = list(compress(words, np.cumsum(change)[:-1] == 0))
                rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "rest": b" ".join(kept).decode()})
                size += len(rows[-1]["rest"])
                if size >= BLOCK_BYTES:
                    yield pa.array(rows, kind)
                    rows, size = [], 0
            yield pa.array(rows, kind)

    return keep_rest


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = 35, out_col: str = "unique") -> DataFrame:
    """``docs`` with the struct ``out_col``: each text without the words in any ``window`` words that occur more than once.

    Words end at ASCII white space and compare exactly. Windows lie in one text each; they may recur
    in the same text, overlapping or not. All occurrences go, the first too, so repeated rows with
    enough words lose all of them.

    * ``n_words`` and ``n_removed``: the words of the text, and how many of them go
    * ``rest``: the words that stay, joined by single spaces

    A NULL text is like an empty one. Passages compare as 64-bit hashes. An existing column named
    ``out_col`` is replaced; all others stay.
    """
    if window <= RUN_WORDS:
        raise ValueError(f"a window needs more than {RUN_WORDS} words")
    shared_work_dir(docs.sparkSession)
    keyed = docs.withColumn("__text_key", F.xxhash64(F.coalesce(docs[text_col], F.lit(""))))
    long = keyed.select(F.col(text_col).alias("text"), F.col("__text_key").alias("text_key")).where(F.length("text") >= 2 * window - 1)
    spans = repeated_spans(long, window).select(F.col("text_key").alias("__key"), F.col("spans").alias("__spans")).checkpoint()
    some, untouched = split_by_keys(keyed, "__text_key", spans.select("__key"))
    joined = some.join(spans, F.col("__text_key") == F.col("__key"), "left").drop("__key")
    no_spans = F.lit(None).cast(spans.schema["__spans"].dataType)
    rows = joined.unionByName(untouched.withColumn("__spans", no_spans))
    return rows.withColumn(out_col, _keep_rest(window)(F.col(text_col), F.col("__spans"))).drop("__text_key", "__spans")


def unrepeated_documents(spark, tables_dir: str) -> DataFrame:
    """Words of each document that lie in repeated passages of 35 words or more, and a digest of those that don't."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = remove_repeated_passages(docs)
    return found.select("doc_id", "unique.n_words", "unique.n_removed", F.sha2("unique.rest", 256).alias("kept_sha256"))
