"""FM-index over the word sequences of one shard of texts, with array operations on all queries at once."""

from __future__ import annotations

import numpy as np

SAMPLE_RATE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.

    Only suffixes that still tie take part in the next round.
    """
    n = len(symbols)
    width = int(symbols.max() + 1).bit_length()
    taken = max(1, 62 // width)
    key = np.zeros(n, np.int64)
    for i in range(taken):
        key <<= width
        key[: max(n - i, 0)] |= symbols[i:] + 1  # 0 stands for the end
    order = np.argsort(key)
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))  # a tie's rank is its first place
    rank[order] = group
    places = np.flatnonzero(~(new & np.concatenate((new[1:], [True]))))
    while len(places):
        suffix, tie = order[places], group[places]
        then = rank[np.minimum(suffix + taken, n)] + 1
        again = np.argsort((tie << 31) | then)
        suffix, then = suffix[again], then[again]
        order[places] = suffix
        new = np.concatenate(([True], (then[1:] != then[:-1]) | (tie[1:] != tie[:-1])))
        group[places] = np.maximum.accumulate(np.where(new, places, 0))
        rank[suffix] = group[places]
        places = places[~(new & np.concatenate((new[1:], [True])))]
        taken *= 2
    return order


class WaveletRanks:
    """Wavelet tree over a symbol sequence, a bit level at a time: symbols at places, and their counts before places."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.zeros_before, self.ones = [], []
        symbols = symbols.astype(np.uint32)
        for level in reversed(range(self.bits)):
            one = (symbols & np.uint32(1 << level)) != 0
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(~one, dtype=np.int32, out=before[1:])
            self.zeros_before.append(before)
            self.ones.append(int(before[-1]))
            symbols = np.concatenate((symbols[~one], symbols[one]))

    def count_before(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before its ``place``."""
        low, high = np.zeros_like(place), place
        for depth, before in enumerate(self.zeros_before):
            one = ((symbol >> (self.bits - 1 - depth)) & 1).astype(bool)
            low = np.where(one, self.ones[depth] + low - before[low], before[low])
            high = np.where(one, self.ones[depth] + high - before[high], before[high])
        return high - low

    def at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each ``place``, and how often it occurs before."""
        symbol, low = np.zeros_like(place), np.zeros_like(place)
        for depth, before in enumerate(self.zeros_before):
            one = before[place + 1] == before[place]
            low = np.where(one, self.ones[depth] + low - before[low], before[low])
            place = np.where(one, self.ones[depth] + place - before[place], before[place])
            symbol = symbol * 2 + one
        return symbol, place - low


class FMIndex:
    """Index of word sequences that finds phrases by backward search.

    ``hashes`` are the words of all texts in order, ``first`` the number of each text's first
    word and, last, the number of words. Each text gets an end mark of its own, so that
    phrases don't cross texts.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        texts = len(first) - 1
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        symbols = np.empty(len(hashes) + texts, np.int64)
        self.marks = first[1:] + np.arange(texts)
        is_word = np.ones(len(symbols), bool)
        is_word[self.marks] = False
        symbols[is_word] = ids + texts
        symbols[self.marks] = np.arange(texts)
        order = suffix_order(symbols)
        # Before the first word of a text stands the mark of the text before it, or the last one.
        before = np.maximum(symbols[order - 1] - texts + 1, 0)
        self.ranks = WaveletRanks(before)
        self.below = np.concatenate(([0, texts], texts + np.cumsum(np.bincount(ids, minlength=len(self.vocabulary)))))
        sampled = np.zeros(len(symbols), bool)
        sampled[::SAMPLE_RATE] = True
        sampled[np.concatenate(([0], self.marks[:-1] + 1))] = True  # walks end at the start of a text
        kept = sampled[order]
        self.samples_before = np.concatenate(([0], np.cumsum(kept)))
        self.samples = order[kept]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of ``phrases`` as (phrase number, number of the first word).

        A row of ``phrases`` holds the word hashes of one phrase, aligned at the end.
        """
        at = np.minimum(np.searchsorted(self.vocabulary, phrases), len(self.vocabulary) - 1)
        width = phrases.shape[1]
        within = np.arange(width)[None, :] >= width - lengths[:, None]
        known = np.flatnonzero(((self.vocabulary[at] == phrases) | ~within).all(axis=1))
        low, high = np.zeros(len(known), np.int64), np.full(len(known), len(self.ranks.zeros_before[0]) - 1)
        for column in reversed(range(width)):
            if not len(known):
                break
            step = within[known, column]
            word = at[known, column] + 1
            places = self.ranks.count_before(np.tile(word, 2), np.concatenate((low, high)))
            low = np.where(step, self.below[word] + places[: len(known)], low)
            high = np.where(step, self.below[word] + places[len(known) :], high)
            some = high > low
            known, low, high = known[some], low[some], high[some]
        counts = high - low
        phrase = np.repeat(known, counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return phrase, self._positions(row)

    def _positions(self, row: np.ndarray) -> np.ndarray:
        """Word numbers of suffixes: step back through the text until a sampled one."""
        position, steps, walking = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(walking):
            found = self.samples_before[row + 1] > self.samples_before[row]
            position[walking[found]] = self.samples[self.samples_before[row[found]]] + steps
            walking, row = walking[~found], row[~found]
            symbol, before = self.ranks.at(row)
            row = self.below[symbol] + before
            steps += 1
        return position - np.searchsorted(self.marks, position)  # without the end marks
