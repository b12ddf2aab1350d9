"""Count the tokens of a text's sections without encoding each section on its own.

Encoding sections separately gives other tokens at their bounds than the whole text has. So
the text is encoded once, and its tokens are joined with the sections by position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.bpe import read_vocabulary, tree_encoder

RULES = ("start", "end", "share")


def token_bounds(text: str, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token. A character cut by tokens belongs to all of them."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(token_bytes)
    return character[ends - token_bytes], character[ends - 1]


def section_tokens(first: np.ndarray, last: np.ndarray, start: np.ndarray, end: np.ndarray, rule: str) -> np.ndarray:
    """Tokens in each character range ``[start, end)``, which may overlap or leave gaps."""
    if rule == "start":
        return (np.searchsorted(first, end) - np.searchsorted(first, start)).astype(float)
    if rule == "end":
        return (np.searchsorted(last, end) - np.searchsorted(last, start)).astype(float)
    # Each character holds an equal share of the tokens that touch it.
    size = int(last[-1]) + 1 if len(last) else 0
    share = 1 / (last - first + 1)
    change = np.bincount(first, share, size + 1) - np.bincount(last + 1, share, size + 1) if size else np.zeros(1)
    before = np.concatenate(([0], np.cumsum(np.cumsum(change)[:size])))
    return before[np.minimum(end, size)] - before[np.minimum(start, size)]


def count_section_tokens(docs: DataFrame, text_col: str = "text", sections: Column | None = None, rule: str = "start", out_col: str = "token_counts", vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with the struct ``out_col``: ``n_tokens`` of the whole text and an array of its ``sections``.

    ``sections`` is an array of structs with ``start`` and ``end`` in characters, end exclusive; without it
    every line is a section, line break included. Each comes back with its ``n_tokens``. ``rule`` says where
    a token belongs that crosses a bound:

    * ``start``: to the section with its first character
    * ``end``: to the section with its last character
    * ``share``: to each in proportion to its characters there

    Sections that cover the text once share out all its tokens. A NULL or empty text has no tokens; without given
    sections, it has none of those either. Bounds beyond the text count nothing. Repeated rows get equal results. An existing column named
    ``out_col`` is replaced; all others stay.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    vocabulary = read_vocabulary(vocabulary_path)

    def count(texts: pa.Array, given: pa.Array) -> pa.Array:
        encoder = tree_encoder(vocabulary)
        totals, starts, ends, counts, sizes = [], [], [], [], []
        for value, known in zip(texts, given, strict=True):
            text = value.as_py() or ""
            if sections is None:
                end = np.cumsum([len(line) + 1 for line in text.split("\n")]) if text else np.zeros(0, np.int64)
                start = np.concatenate((np.zeros(min(1, len(end)), np.int64), end[:-1]))
                end = np.minimum(end, len(text))
            else:
                pairs = [(s["start"], s["end"]) for s in known.as_py() or [] if s and s["start"] is not None and s["end"] is not None]
                start, end = np.array(pairs, np.int64).reshape(-1, 2).clip(0).T
                end = np.maximum(start, end)
            sizes_in_bytes = encoder.token_bytes[encoder.encode(text)]
            first, last = token_bounds(text, sizes_in_bytes) if text else (np.zeros(0, np.int64),) * 2
            totals.append(len(first))
            starts.append(start)
            ends.append(end)
            counts.append(section_tokens(first, last, start, end, rule))
            sizes.append(len(start))
        bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
        flat = [np.concatenate([np.zeros(0, kind), *x]).astype(kind) for x, kind in ((starts, np.int64), (ends, np.int64), (counts, np.float64))]
        parts = pa.StructArray.from_arrays([pa.array(x) for x in flat], ["start", "end", "n_tokens"])
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.ListArray.from_arrays(bounds, parts)], ["n_tokens", "sections"])

    counted = F.arrow_udf(count, "struct<n_tokens: bigint, sections: array<struct<start: bigint, end: bigint, n_tokens: double>>>")
    given = sections if sections is not None else F.lit(None).cast("array<struct<start: int, end: int>>")
    return docs.withColumn(out_col, counted(docs[text_col], given))


def line_tokens(spark, tables_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines; a token belongs to the line where it starts."""
    return count_section_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "token_counts.*")
