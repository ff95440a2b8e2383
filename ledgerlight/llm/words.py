"""Words of many texts at once, as numpy arrays over Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13.
All functions take whole texts. Work is done in blocks of whole documents, so
memory follows the block size and the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Bytes of a word: all but white space; or letters only, taking every byte beyond ASCII for one.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True
#: Lower case for A to Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(29)
#: Keeps the first n of the eight bytes of a little-endian number.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class TextBlock:
    """Some consecutive texts of a column: their bytes and their words.

    `data` holds the bytes, `bounds` where each text begins and ends in it,
    `starts` and `ends` the words, and `first` the number of the first word of
    each text, with the number of all words at its end. Nulls are empty texts.
    With `letters`, words are lower-cased runs of letters, and with `digits` those of letters
    and digits.
    """

    def __init__(self, texts: pa.Array, row: int, letters: bool = False, digits: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        self.row, self.rows = row, len(texts)
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        size = int(at[-1] - at[0])
        self.bounds = at - at[0]
        self.data = (np.frombuffer(data, dtype=np.uint8, count=size, offset=int(at[0])) if size
                     else np.zeros(0, dtype=np.uint8))
        if letters or digits:
            self.data = LOWER[self.data]
        inside = (LETTERS_AND_DIGITS if digits else LETTERS if letters else IN_WORD)[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < size)]
        begins[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts())

    def hashes(self) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends)

    def spaced(self, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that `keep` marks, with one space between those of a text:
        the bytes, where each kept word begins in them, and each text's bounds."""
        before = np.concatenate([[0], np.cumsum(keep)])[self.first]
        sizes = (self.ends - self.starts)[keep] + 1
        last = before[1:][np.diff(before) > 0] - 1
        sizes[last] -= 1
        begins = np.concatenate([[0], np.cumsum(sizes)])
        change = np.zeros(len(self.data) + 1, dtype=np.int8)
        change[self.starts[keep]] += 1
        change[self.ends[keep]] -= 1
        inside = np.ones(int(begins[-1]), dtype=bool)
        spaces = np.ones(len(sizes), dtype=bool)
        spaces[last] = False
        inside[begins[1:][spaces] - 1] = False
        out = np.full(len(inside), 32, dtype=np.uint8)
        out[inside] = self.data[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
        return out, begins[:-1], begins[before]


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow strings from their bytes and where each begins and ends."""
    offsets = pa.py_buffer(bounds.astype(np.int64))
    whole = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)])
    return whole.cast(pa.string())


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES, letters: bool = False, digits: bool = False) -> Iterator[TextBlock]:
    """Cut a column into blocks of about `size` bytes, each of whole texts."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        if hi > lo:
            yield TextBlock(texts.slice(lo, hi - lo), lo, letters, digits)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same in every process."""
    left = (ends - starts).astype(np.int64)
    out = left.astype(np.uint64) * _MIX2
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    at, todo = starts.astype(np.int64), np.arange(len(starts))
    while len(todo):
        part = eights[at] & _KEEP[np.minimum(left, 8)]
        mixed = (out[todo] ^ part) * _MIX
        out[todo] = mixed ^ (mixed >> _SHIFT)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    out *= _MIX2
    return out ^ (out >> np.uint64(32))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every `n` consecutive word hashes."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = (out ^ words[k:k + count]) * _MIX
        out ^= out >> _SHIFT
    return out
