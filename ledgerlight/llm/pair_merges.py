"""Byte-pair encoding and decoding of whole texts.

A text is cut into words as its tokenizer does. All words that a task has not met before are
encoded together: an index holds, for every pair of neighbouring tokens that can be merged,
all places where it occurs. Pairs are merged everywhere at once, in ascending order of rank,
and only the lists of the pairs next to a merge change. So a word of a million characters
takes no longer than as many short ones.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, types as T

from ledgerlight.session import ship_package

#: How byte-level tokenizers cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct words whose tokens a worker remembers; it forgets all beyond that.
REMEMBERED = 250_000
#: New words that are encoded together; more take more memory at once, fewer more time.
TOGETHER = 100_000
#: Words or tokens that are turned into the other form at a time, about.
BLOCK = 500_000
_IDS = T.ArrayType(T.IntegerType())


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """`docs` with the token ids of each whole text in `ids_col` in place of `text_col`.

    The ids are those of the `tokenizers` library without special tokens around the text; special
    tokens that a text spells out get their own id. Null and empty texts have no ids. Repeated rows are
    encoded as often as they come, and other columns stay; one named like `ids_col` is replaced.

    `tokenizer_file` must be readable on every executor and hold a byte-level tokenizer whose merges
    each make a token of their own."""
    ship_package(docs.sparkSession)
    kept = docs.select(*(f"`{c}`" for c in docs.columns if c not in (text_col, ids_col)))
    schema = T.StructType([*kept.schema.fields, T.StructField(ids_col, _IDS)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(tokenizer_file)
        for batch in batches:
            words = known.numbers(text.as_py() or "" for text in batch.column(batch.num_columns - 1))
            for a, b in _blocks([len(w) for w in words]):
                ids, bounds = known.ids(words[a:b])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.record_batch([*(c.slice(a, b - a) for c in batch.columns[:-1]), lists], names=schema.names)

    return docs.select(*(f"`{c}`" for c in kept.columns), f"`{text_col}`").mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """`encoded` with the text of the ids in `ids_col` as its last column `text_col`.

    Special tokens are kept. Bytes that are not UTF-8 become replacement characters; ids beyond
    the vocabulary give nothing. Null lists are empty."""
    ship_package(encoded.sparkSession)
    kept = encoded.select(*(f"`{c}`" for c in encoded.columns if c not in (text_col, ids_col)))
    schema = T.StructType([*kept.schema.fields, T.StructField(ids_col, _IDS), T.StructField(text_col, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(tokenizer_file)
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            size = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
            for a, b in _blocks(size):
                ids = lists.slice(a, b - a).flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                texts = vocabulary.texts(ids, np.concatenate([[0], np.cumsum(size[a:b])]))
                yield pa.record_batch([*(c.slice(a, b - a) for c in batch.columns), texts], names=schema.names)

    return encoded.select(*(f"`{c}`" for c in kept.columns), f"`{ids_col}`").mapInArrow(decode, schema)


def _blocks(sizes: list[int] | np.ndarray) -> Iterator[tuple[int, int]]:
    """Where rows begin and end that have about BLOCK words or tokens together."""
    block = np.cumsum(sizes, dtype=np.int64) // BLOCK
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a)


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            told = json.load(file)
        model, number = told["model"], told["model"]["vocab"]
        # visible characters stand for their own byte, others for the remaining bytes in order
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in own]
        byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}
        if told["pre_tokenizer"]["type"] != "ByteLevel" or told["normalizer"]:
            raise ValueError("the tokenizer must work on bytes and leave texts as they are")
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        spelled = {k: bytes(byte[c] for c in token) for token, k in number.items()}
        spelled |= {k: token.encode() for token, k in self.special.items()}
        tokens = [spelled.get(k, b"") for k in range(max(spelled) + 2)]  # the last one is empty, for unknown ids
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.first = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.of_byte = np.array([number[c] for c, _ in sorted(byte.items(), key=lambda item: item[1])], dtype=np.int32)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left, self.right, self.made = (np.array([number[t] for t in column], dtype=np.int64)
                                            for column in (*zip(*merges, strict=True), ["".join(m) for m in merges]))
        born = np.full(len(tokens), -1)
        born[self.made] = np.arange(len(merges))
        if len(np.unique(self.made)) < len(merges) or (np.maximum(born[self.left], born[self.right]) >= np.arange(len(merges))).any():
            raise ValueError("each merge must make a token of its own from earlier ones")
        pairs = self.left << 32 | self.right
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two tokens merge; -1 if they don't."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.by_pair[at], -1)

    def texts(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Texts of the ids between bounds."""
        ids = np.where((ids >= 0) & (ids < len(self.first) - 2), ids, len(self.first) - 2)
        size = self.first[ids + 1] - self.first[ids]
        after = np.concatenate([[0], np.cumsum(size)])
        data = self.bytes[np.arange(after[-1]) + np.repeat(self.first[ids] - after[:-1], size)]
        whole = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(after[bounds]), pa.py_buffer(data)])
        try:
            return whole.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in whole.to_pylist()], type=pa.string())


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words, one after the other, and how many each has."""
    size = np.array([len(w) for w in words], dtype=np.int64)
    ids = vocabulary.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
    end = np.cumsum(size)
    following = np.arange(1, len(ids) + 1, dtype=np.int32)
    before = np.arange(-1, len(ids) - 1, dtype=np.int32)
    following[end[size > 0] - 1] = -1
    before[(end - size)[size > 0]] = -1

    places: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def index(at: np.ndarray) -> None:
        """Add the pairs that begin at these places."""
        rank = vocabulary.ranks(ids[at], ids[following[at]])
        at, rank = at[rank >= 0], rank[rank >= 0]
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank, prepend=-1))
        for r, part in zip(rank[cuts].tolist(), np.split(at, cuts[1:]), strict=True) if len(cuts) else ():
            if r not in places:
                places[r] = []
                heapq.heappush(active, r)
            places[r].append(part)

    index(np.flatnonzero(following >= 0).astype(np.int32))
    while active:
        rank = heapq.heappop(active)
        lists = places.pop(rank)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        after = following[at]
        there = (ids[at] == left) & (after >= 0) & (ids[after] == right)
        at, after = at[there], after[there]
        if left == right and len(at) > 1:  # of places in a row every other one merges
            starts = np.concatenate([[True], after[:-1] != at[1:]])
            row = np.arange(len(at))
            odd = (row - np.maximum.accumulate(np.where(starts, row, 0))) % 2
            at, after = at[odd == 0], after[odd == 0]
        if not len(at):
            continue
        ids[at], ids[after] = vocabulary.made[rank], -1
        beyond = following[after]
        following[at] = beyond
        before[beyond[beyond >= 0]] = at[beyond >= 0]
        previous = before[at]
        index(np.unique(np.concatenate([previous[previous >= 0], at[beyond >= 0]])))
    alive = ids >= 0
    return ids[alive], np.diff(np.concatenate([[0], np.cumsum(alive)])[np.concatenate([[0], end])])


class WordIds(dict):
    """Numbers of the words met so far, and the token ids of each."""

    def __init__(self, tokenizer_file: str):
        from tokenizers.pre_tokenizers import ByteLevel

        self.vocabulary = _vocabulary(tokenizer_file)
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special = self.vocabulary.special
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.settled: set[str] = set()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        special = self.vocabulary.special
        for k, token in enumerate(special):
            self[token, ""] = k
        self.pool, self.size = np.array([*special.values()], dtype=np.int32), np.ones(len(special), dtype=np.int64)
        self.first = np.arange(len(special))

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word.encode())
        return number

    def words(self, text: str) -> list:
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return [w for k, part in enumerate(parts) for w in ([(part, "")] if k % 2 else self.words(part))]
        if not text.isascii() and (fresh := set(text) - self.settled):
            if any(unicodedata.category(c) == "Cn" for c in fresh):
                # newer editions of Unicode may call them letters, and only the library knows its own
                return [text[a:b] for _, (a, b) in self.split(text)]
            self.settled |= fresh
        return WORDS.findall(text)

    def numbers(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The numbers of each text's words. They hold until the next call."""
        if len(self) > REMEMBERED:
            self.forget()
        found = []
        for text in texts:
            found.append(np.fromiter(map(self.__getitem__, self.words(text)), dtype=np.int32))
            if len(self.new) >= TOGETHER:
                self.merge_new()
        self.merge_new()
        return found

    def merge_new(self) -> None:
        if self.new:
            ids, size = merge_words(self.vocabulary, self.new)
            self.pool, self.size, self.new = np.concatenate([self.pool, ids]), np.concatenate([self.size, size]), []
            self.first = np.cumsum(self.size) - self.size

    def ids(self, numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, and where each text's begin."""
        word = np.concatenate([*numbers, np.zeros(0, dtype=np.int32)])
        after = np.concatenate([[0], np.cumsum(self.size[word])])
        ids = self.pool[np.arange(after[-1]) + np.repeat(self.first[word] - after[:-1], self.size[word])]
        return ids, after[np.concatenate([[0], np.cumsum([len(n) for n in numbers], dtype=np.int64)])]


@lru_cache(maxsize=1)
def _vocabulary(tokenizer_file: str) -> Vocabulary:
    return Vocabulary(tokenizer_file)


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    """Kept by a worker from task to task."""
    return WordIds(tokenizer_file)
