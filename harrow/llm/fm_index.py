"""A compressed full-text index over short passages of words.

The index holds the passages' Burrows-Wheeler transform in a wavelet tree of bit
vectors. Reading a passage from its last word to its first, backward search keeps the
interval of all indexed suffixes that start with the words read. When a further word
leaves only one such suffix, the match is shortened at its end until two are left. So
every position gets its matching statistic: the length of the longest passage from
there that occurs at least twice in the index. All passages are searched side by side.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, dtype=bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = (np.cumsum(ones) - ones).astype(np.int32)
        self.zeros = len(bits) - int(ones.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` bits are set."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts any symbol in any prefix of a sequence, one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.levels, self.first = [], np.zeros(most + 1, dtype=np.int64)
        self.bits = range(max(1, most.bit_length()) - 1, -1, -1)
        for bit in self.bits:
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append(BitVector(ones))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        self.first[symbols[starts]] = starts

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs among the first ``at`` ones."""
        for bit, level in zip(self.bits, self.levels):
            ones = level.ones(at)
            at = np.where(symbol >> bit & 1, level.zeros + ones, at - ones)
        return at - self.first[symbol]


class PassageIndex:
    """An index over passages: ``words`` end to end, each passage of the given length."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        codes = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
        self.lengths = lengths
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        ends = self.starts + lengths
        # Every passage ends with a mark, 0 in the index; for sorting the marks differ, so no match runs past one.
        self.text = np.zeros(len(words) + len(lengths), dtype=np.int64)
        inside = np.ones(len(self.text), dtype=bool)
        inside[ends] = False
        self.text[inside] = codes
        order, self.common = _sorted_suffixes(np.where(inside, self.text + len(ends), 0) + _marks(ends, len(self.text)), int(lengths.max()))
        self.tree = WaveletTree(self.text[order - 1], int(codes.max()))
        self.smaller = np.searchsorted(np.sort(self.text), np.arange(int(codes.max()) + 2))

    def repeated_lengths(self, asked: np.ndarray) -> np.ndarray:
        """The matching statistic at every word of the ``asked`` passages, end to end."""
        longest = self.lengths[asked]
        out = np.zeros(int(longest.sum()), dtype=np.int32)
        base = np.cumsum(longest) - longest
        low = np.zeros(len(asked), dtype=np.int64)
        high = np.full(len(asked), len(self.text), dtype=np.int64)
        size = np.zeros(len(asked), dtype=np.int32)
        for back in range(1, int(longest.max(initial=0)) + 1):
            going = np.flatnonzero(longest >= back)
            at = longest[going] - back
            word = self.text[self.starts[asked[going]] + at]
            while len(going):
                lo = self.smaller[word] + self.tree.count(word, low[going])
                hi = self.smaller[word] + self.tree.count(word, high[going])
                twice = hi - lo >= 2
                done = going[twice]
                low[done], high[done], size[done] = lo[twice], hi[twice], size[done] + 1
                # A word that is alone even after an empty match occurs once.
                going, word = going[~twice & (size[going] > 0)], word[~twice & (size[going] > 0)]
                self._shorten(low, high, size, going)
            going = np.flatnonzero(longest >= back)
            out[base[going] + longest[going] - back] = size[going]
        return out

    def _shorten(self, low: np.ndarray, high: np.ndarray, size: np.ndarray, which: np.ndarray) -> None:
        """Drops words from the end of each match until more suffixes start with it."""
        left, right = low[which], high[which]
        least = np.maximum(self.common[0][left], self.common[0][right])
        for step in range(len(self.common) - 1, -1, -1):
            level = self.common[step]
            left = np.where((left >= 1 << step) & (level[np.maximum(left - (1 << step) + 1, 0)] >= least), left - (1 << step), left)
            right = np.where(level[right] >= least, np.minimum(right + (1 << step), len(level) - 1), right)
        root = least == 0
        low[which], high[which], size[which] = np.where(root, 0, left), np.where(root, len(self.text), right), least


def _marks(ends: np.ndarray, n: int) -> np.ndarray:
    marks = np.zeros(n, dtype=np.int64)
    marks[ends] = np.arange(len(ends))
    return marks


def _sorted_suffixes(text: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and for each two neighbours the number of words they
    share: as minima over 1, 2, 4, ... entries, the form in which they are searched."""
    n, span = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    ranks = [rank]
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: n - span] = rank[span:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key)
        change = np.append(False, key[order][1:] != key[order][:-1])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(change)
        span *= 2
        if change[1:].all():
            break
        ranks.append(rank)
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, dtype=np.uint8 if longest < 200 else np.int32)
    for level in range(len(ranks) - 1, -1, -1):
        same = (np.maximum(a, b) < n) & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        a, b = a + (same << level), b + (same << level)
        shared += (same << level).astype(shared.dtype)
    minima = [np.concatenate([[0], shared, [0]]).astype(shared.dtype)]
    while 2 ** len(minima) <= n:
        step, last = 2 ** (len(minima) - 1), minima[-1]
        minima.append(np.minimum(last, np.append(last[step:], np.zeros(step, dtype=last.dtype))))
    return order, minima
