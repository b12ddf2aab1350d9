"""Quality rules for documents: counts that reveal junk, and distance from ordinary language.

Two histograms describe a text: how its characters fall into classes, and how often the
commonest words of each language occur. A language's reference is the mean histogram of the
corpus documents in that language that pass the base rules, where copies and near copies of a
text count once: however often a text is repeated, it can't shift the reference. The common words
are counted in the corpus too, so each language in it has a reference, if it has enough texts. A
document is kept when, for at least one language, the histograms lie near the reference by the sum of
their Jensen-Shannon distances. Short texts have noisier histograms and a wider limit. The base rules alone judge documents in a language without reference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import NON_SPACE, SAME_CASE, Words, mixed, range_hashes, split_words, text_blocks
from shoplens.sinks.locations import shared_work_dir

# Words with this mean share in a language's texts are its common words; there can't be more than 1 / COMMON_SHARE.
COMMON_SHARE = 0.003
# A language with fewer different texts has no reference.
LEAST_TEXTS = 100

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Lower-case letters, capitals, digits, white space, punctuation of sentences, other ASCII, non-ASCII, symbols.
CHARACTER_CLASSES = 8

# Texts are alike if they share the least hash of their word windows in one of so many orders.
LIKENESS_ORDERS = 4
LIKENESS_WINDOW = 5
# Up to this number of different texts their keys are broadcast; beyond, documents are joined with them by key.
BROADCAST_TEXTS = 1 << 19


def _character_classes() -> np.ndarray:
    kinds = np.full(256, 5)
    kinds[list(range(ord("a"), ord("z") + 1))] = 0
    kinds[list(range(ord("A"), ord("Z") + 1))] = 1
    kinds[list(range(ord("0"), ord("9") + 1))] = 2
    kinds[~NON_SPACE] = 3
    kinds[list(b".,;:?!'\"()-")] = 4
    kinds[128:] = 6
    kinds[SYMBOLS] = 7
    return kinds


_CLASS_OF = _character_classes()


@dataclass
class Reference:
    """Mean histograms of a language; ``words`` has the hashes of its common words, ascending, and the last word share is that of all others."""

    characters: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set in each text."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def character_shares(words: Words) -> np.ndarray:
    """Shares of the character classes, a row per text."""
    texts = len(words.counts)
    owner = np.repeat(np.arange(texts), np.diff(words.offsets))
    counts = np.bincount(owner * CHARACTER_CLASSES + _CLASS_OF[words.data], minlength=texts * CHARACTER_CLASSES).reshape(texts, -1)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def word_shares(words: Words, references: list[Reference]) -> Iterator[np.ndarray]:
    """For each reference, the shares of its common words and of all others, a row per text."""
    known = np.unique(np.concatenate([r.words for r in references]))
    at = np.minimum(np.searchsorted(known, words.hash), max(len(known) - 1, 0))
    common = np.flatnonzero(known[at] == words.hash) if len(known) else np.zeros(0, int)
    number, owner, texts = at[common], words.text[common], len(words.counts)
    for reference in references:
        width = len(reference.words) + 1
        column = np.full(len(known), width - 1)
        column[np.searchsorted(known, reference.words)] = np.arange(width - 1)
        counts = np.bincount(owner * width + column[number], minlength=texts * width).reshape(texts, width)
        counts[:, -1] = words.counts - counts[:, :-1].sum(axis=1)
        yield counts / np.maximum(words.counts, 1)[:, None]


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of ``p`` to the distribution ``q``."""
    middle = (p + q) / 2

    def information(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(x > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.clip((information(p) + information(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each window of ``size`` words within a text."""
    n = len(words.hash)
    window = np.zeros(n, np.uint64)
    for i in range(min(size, n)):
        window[: n - i] += mixed(words.hash[i:] + np.uint64(i + 1))
    whole = np.flatnonzero(words.first[1:][words.text] - np.arange(n) >= size)
    return whole, mixed(window[whole])


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """For each text, how many words lie in a window of ``size`` words that the text holds more than once."""
    whole, window = _word_windows(words, size)
    own = window ^ mixed(words.text[whole].astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    again = np.zeros(len(own), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.hash), bool)
    for i in range(size):
        covered[whole[again] + i] = True
    return np.bincount(words.text[covered], minlength=len(words.counts))


def _repeated_lines(words: Words) -> np.ndarray:
    """For each text, how many lines with a word equal an earlier line."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    start = start[start < len(data)]
    end = np.minimum(np.searchsorted(breaks, start), max(len(breaks) - 1, 0))
    end = np.where(breaks[end] >= start, breaks[end], len(data)) if len(breaks) else np.full(len(start), len(data))
    owner = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(end, offsets[owner + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, owner = start[filled], end[filled], owner[filled]
    own = range_hashes(data, start, end) ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(own, return_index=True)
    lines = np.bincount(owner, minlength=len(words.counts))
    return lines - np.bincount(owner[first], minlength=len(words.counts))


def _base_failed(words: Words, repeated: np.ndarray, min_words: int, max_repeated: float) -> np.ndarray:
    return (words.counts < min_words) | (repeated > max_repeated * words.counts)


def different_texts(texts: DataFrame, min_words: int, max_repeated: float) -> DataFrame:
    """``(lang, key, copies)`` of one text for each group of like ones; ``copies`` counts its exact copies.

    ``texts`` has ``text``, ``lang`` and ``key``, a hash of the text. Texts that fail the base rules are
    left out. Grouping by one order after the other leaves of G near copies that share a part s of
    their windows about (1 - s)**``LIKENESS_ORDERS`` * G.
    """
    orders = [f"least{i}" for i in range(LIKENESS_ORDERS)]

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in text_blocks(batch.column(0)):
                words = split_words(data, offsets, NON_SPACE, SAME_CASE)
                good = ~_base_failed(words, _repeated_words(words), max(min_words, LIKENESS_WINDOW), max_repeated)
                first, window = _word_windows(words, LIKENESS_WINDOW)
                owner = words.text[first]
                window, owner = window[good[owner]], owner[good[owner]]
                chosen = np.flatnonzero(good)
                if len(chosen):
                    start = np.searchsorted(owner, chosen)
                    least = [np.minimum.reduceat(mixed(window + np.uint64(i)), start).view(np.int64) for i in range(LIKENESS_ORDERS)]
                    yield pa.record_batch([*(batch.column(i).take(pa.array(chosen + at)) for i in (1, 2)), *map(pa.array, least)], ["lang", "key", *orders])
                at += len(offsets) - 1

    kinds = ", ".join(f"{x} bigint" for x in ["key", *orders])
    found = texts.select("text", "lang", "key").mapInArrow(sketches, f"lang string, {kinds}").groupBy("lang", "key", *orders).agg(F.count("*").alias("copies"))
    for i, order in enumerate(orders):
        found = found.groupBy("lang", order).agg(F.min(F.struct("key", "copies", *orders[i + 1 :])).alias("one")).select("lang", "one.*")
    return found


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_words: int = 50, max_repeated: float = 0.5) -> dict[str, Reference]:
    """Mean histograms of all :func:`different_texts`, for each language with ``LEAST_TEXTS`` of them.

    Tasks return sums, so the driver gets one row per language and histogram position.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, at = np.array(batch.column(1).to_pylist(), object), 0
            weights = 1 / batch.column(2).to_numpy()
            for data, offsets in text_blocks(batch.column(0)):
                words = split_words(data, offsets, NON_SPACE, SAME_CASE)
                block = slice(at, at + len(offsets) - 1)
                at = block.stop
                characters = character_shares(words) * weights[block, None]
                word_weight = (weights[block] / np.maximum(words.counts, 1))[words.text]
                for lang in set(langs[block]):
                    own = langs[block] == lang
                    chosen = own[words.text]
                    distinct, number = np.unique(words.hash[chosen], return_inverse=True)
                    keys = np.concatenate((np.arange(CHARACTER_CLASSES), distinct.view(np.int64)))
                    totals = np.concatenate((characters[own].sum(axis=0), np.bincount(number, word_weight[chosen], len(distinct))))
                    yield pa.record_batch({"lang": [lang] * len(keys), "word": np.arange(len(keys)) >= CHARACTER_CLASSES, "key": keys, "total": totals})

    shared_work_dir(docs.sparkSession)
    texts = docs.select(docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang"), F.xxhash64(docs[text_col]).alias("key")).where("lang IS NOT NULL")
    different = different_texts(texts, min_words, max_repeated).checkpoint()
    sizes = different.groupBy("lang").agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    if different.count() <= BROADCAST_TEXTS:
        different = F.broadcast(different)
    known = texts.join(different, ["lang", "key"]).select("text", "lang", "copies")
    totals = known.mapInArrow(sums, "lang string, word boolean, key bigint, total double").groupBy("lang", "word", "key").agg(F.sum("total").alias("total"))
    means = totals.join(F.broadcast(sizes), "lang").select("lang", "word", "key", (F.col("total") / F.col("texts")).alias("share"))
    found: dict[str, tuple[dict, dict]] = {}
    for row in means.where(~F.col("word") | (F.col("share") >= COMMON_SHARE)).collect():
        found.setdefault(row.lang, ({}, {}))[row.word][row.key] = row.share
    references = {}
    for lang, (characters, common) in sorted(found.items()):
        hashes, shares = np.array(list(common), np.int64).view(np.uint64), np.array(list(common.values()), float)
        order = np.argsort(hashes)
        references[lang] = Reference(np.array([characters[i] for i in range(CHARACTER_CLASSES)]), hashes[order], np.append(shares[order], max(0, 1 - shares.sum())))
    return references


def judge_quality(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    out_col: str = "quality",
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_distance: float = 0.5,
    min_histogram_words: int = 100,
    max_short_distance: float = 0.6,
    references: dict[str, Reference] | None = None,
) -> DataFrame:
    """``docs`` with the struct ``out_col``: the counts of each whole text, its distances and whether to keep it.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an
      earlier one), ``n_repeat_words`` (words in three-word windows that the text repeats)
    * ``base_failed``: fewer than ``min_words`` words, or a share of repeated words over ``max_repeated``
    * ``character_distance`` and ``word_distance``: to the nearest language, by their sum; both are 0 if the
      corpus has no reference
    * ``kept``: neither failed nor, if ``lang_col`` names a language with a reference, farther from
      ordinary language than ``max_distance``, as that sum; below ``min_histogram_words`` words the
      limit is ``max_short_distance``

    Words end at ASCII white space. A NULL or empty text has no words and isn't kept. Each row is
    judged by itself, so repeated rows get equal results, and ``lang_col`` may be NULL (no reference) or wrong. An
    existing column named ``out_col`` is replaced; all others stay.

    ``references`` come from :func:`language_references` over these documents, unless given. Give those of
    a large corpus to judge a small one, or each delivery of a growing one, by the same standard.
    """
    if references is None:
        references = language_references(docs, text_col, lang_col, min_words, max_repeated)

    @F.arrow_udf(
        "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
        " base_failed: boolean, character_distance: double, word_distance: double, kept: boolean>"
    )
    def quality(texts: pa.Array, langs: pa.Array) -> pa.Array:
        parts, at = [], 0
        unknown = ~pc.is_in(langs, pa.array(list(references), pa.string())).to_numpy(zero_copy_only=False)
        for data, offsets in text_blocks(texts):
            words = split_words(data, offsets, NON_SPACE, SAME_CASE)
            counts = words.counts
            repeated = _repeated_words(words)
            failed = _base_failed(words, repeated, min_words, max_repeated)
            distances = np.zeros((1, 2, len(counts)))
            if references:
                characters, known = character_shares(words), list(references.values())
                common = zip(known, word_shares(words, known), strict=True)
                distances = np.array([[jensen_shannon(characters, r.characters), jensen_shannon(w, r.word_shares)] for r, w in common])
            nearest = distances[distances.sum(axis=1).argmin(axis=0), :, np.arange(len(counts))]
            near = (nearest.sum(axis=1) <= np.where(counts < min_histogram_words, max_short_distance, max_distance)) | unknown[at : at + len(counts)]
            at += len(counts)
            letters = _per_text(NON_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
            parts.append([counts, letters, _per_text(SYMBOLS[data], offsets), _repeated_lines(words), repeated, failed, nearest[:, 0], nearest[:, 1], ~failed & near])
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance", "word_distance", "kept"]
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return docs.withColumn(out_col, quality(docs[text_col], docs[lang_col].cast("string")))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    judged = judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return judged.select("doc_id", "quality.*")
