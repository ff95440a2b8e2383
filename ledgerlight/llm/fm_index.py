"""A compressed full-text index over word numbers, searched backwards.

The index keeps the Burrows-Wheeler transform of its passages in a wavelet
matrix: one bit vector for each bit of a word number, with running counts for
every 64 bits. All searches of a block step through it together.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        whole = np.zeros((len(bits) // 64 + 1) * 8, dtype=np.uint8)
        whole[:len(packed)] = packed
        self.words = whole.view("<u8")
        ones = np.bitwise_count(self.words)
        self.before = np.concatenate([[0], np.cumsum(ones[:-1], dtype=np.int64)]).astype(np.int32)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many of the first `at` bits are set."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of `text`, an array of word numbers from 1, in which each zero
    ends a passage. Matches never reach over the end of a passage."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.order = suffix_order(text)
        seen = text[self.order - 1]
        top = int(text.max(initial=0)) + 1
        self.levels: list[tuple[int, int, BitVector]] = []
        for bit in reversed(range(max(1, (top - 1).bit_length()))):
            ones = (seen >> bit) & 1 == 1
            self.levels.append((bit, int(len(seen) - ones.sum()), BitVector(ones)))
            seen = np.concatenate([seen[~ones], seen[ones]])
        symbols = np.arange(top)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top))[:-1]])
        self.smaller = np.append(smaller, len(text))
        self.shift = smaller - self._walk(symbols, np.zeros(top, dtype=np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, vector in self.levels:
            ones = vector.rank(at)
            at = np.where((symbol >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Put one more word before each pattern; low to high are its suffixes."""
        both = self._walk(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        both += np.concatenate([self.shift[symbol], self.shift[symbol]])
        return both[:len(symbol)], both[len(symbol):]

    def repeats(self, starts: np.ndarray, length: int):
        """Search the passages text[s:s + length] for each of `starts`, which must
        not reach over an end. Its matching statistic, the words that match
        elsewhere too, grows from the right; a search stops as soon as only
        the passage itself is left. Returns which of `starts` occur again as a
        whole, and the range of `order` that holds their places."""
        kept, last = np.arange(len(starts)), self.text[starts + length - 1]
        low, high = self.smaller[last], self.smaller[last + 1]
        for k in reversed(range(length)):
            if k < length - 1:
                low, high = self.step(self.text[starts[kept] + k], low, high)
            more = high - low > 1
            kept, low, high = kept[more], low[more], high[more]
        return kept, low, high


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of `text` in the order of what follows them, up to the next end;
    doubling the compared length ends after log2 of the longest passage."""
    ends, size = text == 0, len(text)
    rank = text.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(int(ends.sum()))
    top, length = int(rank.max(initial=0)) + 1, 1
    key = rank
    while top ** (length + 1) < 1 << 62 and length < 4:
        key = key * top + np.append(rank[length:], rank[:length])[:size]
        length += 1
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.zeros(size, dtype=np.int64)
        rank[order[1:]] = np.cumsum(ranked[1:] != ranked[:-1])
        if not size or rank[order[-1]] == size - 1:
            return order
        key = rank * size
        key[:-length] += rank[length:]
        length *= 2
