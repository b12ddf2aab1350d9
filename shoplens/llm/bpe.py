"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

A long text is halved until its parts are short, and the parts are encoded on their own.
Joining two neighbours can change only tokens near the cut. The join looks outwards from the
cut, in growing windows, for a place on either side where a space follows another kind of
character. The split pattern ends a match at every such place, whatever surrounds it, so
tokens beyond can't change, and only the text between the two places is encoded again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.memory import release_free_memory

VOCABULARY = "byte_bpe_50k.tiktoken"
# Where texts are split before bytes are merged: contractions, words, numbers, other characters, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARACTERS = 1 << 14
# The split pattern needs memory for each character of a run of white space, so longer ones are cut out first.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
# Results go back to Spark in batches of about this many characters of text.
BATCH_CHARACTERS = 4 << 20


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a rank file; by default ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class TreeEncoder:
    """Encodes and decodes texts of any length with the ranks of one vocabulary."""

    def __init__(self, vocabulary: bytes, part: int = PART_CHARACTERS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ranks = ranks
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.part = part

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """Encodes a text as one match. Few texts need it, and it takes as much memory as the other encoding."""
        return tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def _encode_part(self, text: str) -> np.ndarray:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last character goes with what follows; the others are one match of the split pattern.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at : run.start()]) + self.whole.encode_ordinary(text[run.start() : end])
            at = end
        return np.array(ids + self.encoding.encode_ordinary(text[at:]), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.part:
            return self._encode_part(text)
        cut = len(text) // 2
        return self._join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def _join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        start, end = self._stable_before(text, cut), self._stable_after(text, cut)
        keep = len(left) - self._tokens(left[::-1], len(text[start:cut].encode()))
        skip = self._tokens(right, len(text[cut:end].encode()))
        return np.concatenate((left[:keep], self._encode_part(text[start:end]), right[skip:]))

    def _stable_before(self, text: str, cut: int) -> int:
        at = cut
        while (at := text.rfind(" ", 0, at)) > 0:
            if not text[at - 1].isspace():
                return at
        return 0

    def _stable_after(self, text: str, cut: int) -> int:
        at = cut
        while (at := text.find(" ", at + 1)) > 0:
            if not text[at - 1].isspace():
                return at
        return len(text)

    def _tokens(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ``ids`` make up ``size`` bytes, looking at a growing number of them."""
        taken = 64
        while True:
            ends = np.cumsum(self.token_bytes[ids[:taken]])
            if taken >= len(ids) or ends[-1] >= size:
                return int(np.searchsorted(ends, size)) + 1 if size else 0
            taken *= 2

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.part:
            return self.encoding.decode_bytes(ids.tolist())
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


@lru_cache(maxsize=2)
def tree_encoder(vocabulary: bytes) -> TreeEncoder:
    """The encoder of a vocabulary, built once in each Python process."""
    return TreeEncoder(vocabulary)


def encode_texts(docs: DataFrame, text_col: str = "text", out_col: str = "tokens", vocabulary_path: str | None = None, decode: bool = False) -> DataFrame:
    """``docs`` with the struct ``out_col``: the token ids of each whole text, without special tokens.

    ``n_tokens`` counts them and ``ids`` has them packed as little-endian unsigned 32-bit integers.
    With ``decode``, ``decoded`` has the bytes that the ids stand for; otherwise it is NULL.
    A NULL text is encoded like an empty one, to no tokens. Repeated rows get equal results. An
    existing column named ``out_col`` is replaced; all others stay.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    @F.arrow_udf("struct<n_tokens: bigint, ids: binary, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tree_encoder(vocabulary)
        for texts in batches:
            counts, packed, decoded, size = [], [], [], 0
            for value in texts:
                text = value.as_py() or ""
                ids = encoder.encode(text)
                counts.append(len(ids))
                packed.append(ids.astype("<u4").tobytes())
                decoded.append(encoder.decode(ids) if decode else None)
                size += len(text)
                if size >= BATCH_CHARACTERS:
                    yield _batch(counts, packed, decoded)
                    counts, packed, decoded, size = [], [], [], 0
            yield _batch(counts, packed, decoded)
            del counts, packed, decoded
            release_free_memory()

    return docs.withColumn(out_col, encode(docs[text_col]))


def _batch(counts: list[int], packed: list[bytes], decoded: list[bytes | None]) -> pa.Array:
    columns = [pa.array(counts, pa.int64()), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "ids", "decoded"])


def document_tokens(spark, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), decode=True)
    return encoded.select("doc_id", "tokens.n_tokens", F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
