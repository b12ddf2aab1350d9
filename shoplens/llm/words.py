"""Words and word shingles of many texts at once, as NumPy arrays.

The texts of one Arrow array share a UTF-8 buffer. Working on its bytes gives the
words of thousands of texts in a few array passes, without a Python object per word.
A text longer than ``BLOCK_BYTES`` forms a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoplens.llm.memory import release_free_memory

BLOCK_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread over the whole range; equal values stay equal."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _lower_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


LOWER_ASCII = _lower_ascii()
SAME_CASE = np.arange(256, dtype=np.uint8)

# Bytes of words that end only at ASCII white space.
NON_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Bytes of words made of ASCII digits, ASCII letters and all non-ASCII characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """Words of a block of texts, in text order.

    ``start`` and ``end`` are byte positions in ``data``; ``text`` is the number of the
    text in the block; ``first`` holds, for each text and one past the last, the number
    of its first word. ``offsets`` bounds the texts in ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text bounds of consecutive texts, about ``block_bytes`` at a time. NULL reads as empty.

    After the last block, memory freed meanwhile goes back to the system.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
    release_free_memory()


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: np.ndarray = LOWER_ASCII) -> Words:
    """Maximal runs of ``word_bytes`` in each text; ``fold`` maps bytes before they are hashed."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    starts_here[bounds] = inside[1:-1][bounds]  # texts touch each other in the buffer
    ends_here[bounds - 1] = inside[1:-1][bounds - 1]
    start, end = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, text, first, range_hashes(fold[data], start, end))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from running sums of a polynomial in an odd base."""
    if not len(start):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverses[start])


_KNOWN_POWERS: list[tuple[np.ndarray, np.ndarray]] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64; the largest tables are kept for blocks of usual size."""
    if _KNOWN_POWERS and len(_KNOWN_POWERS[0][0]) >= n:
        return _KNOWN_POWERS[0][0][:n], _KNOWN_POWERS[0][1][:n]
    tables = []
    for base in (_ODD, _INVERSE):
        table = np.full(max(n, BLOCK_BYTES + 1), base)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    if n <= BLOCK_BYTES + 1:
        _KNOWN_POWERS[:] = [(tables[0], tables[1])]
    return tables[0][:n], tables[1][:n]


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and their bounds.

    A text with fewer than ``size`` words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    n = len(words.hash)
    hashes = np.zeros(n, np.uint64)
    for i in range(min(size, n)):
        hashes[: n - i] += mixed(words.hash[i:] + np.uint64(i + 1))
    hashes = mixed(hashes)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(hashes[a : b - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            whole = mixed(words.hash[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)).sum(dtype=np.uint64)
            sets.append(mixed(np.full(min(1, b - a), whole + np.uint64(b - a))))
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in sets])))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), bounds
