"""Pack documents into token sequences of equal length.

The documents' tokens form one long stream that is cut every `length` tokens. No
task needs to see the stream. A first pass writes the tokens of every document
with its place among the tokens of its partition; the partitions' totals, added up,
tell where each partition begins; a second pass cuts each document where sequences
end. Only the last sequence is not full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlight.llm.storage import stored
from ledgerlight.llm.words import text_blocks
from ledgerlight.session import ship_package

#: Distinct words whose tokens a worker remembers; it forgets all beyond that.
REMEMBERED = 1_500_000


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: `id_col`, `start` and `length` in the document's
    tokens, `ids` (little-endian unsigned 32-bit numbers), `doc_tokens`, `sequence_id` and
    `offset` in that sequence.

    A document's tokens are those of its whole text, without special tokens, and then
    `end_id`. Null texts are empty and have only that. Repeated rows are packed as often
    as they come. `tokenizer_file` must be readable on every executor; its tokenizer must
    split at white space, as word-based ones do. Other columns are ignored."""
    ship_package(docs.sparkSession)
    tokens = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(lambda batches: _tokens(batches, tokenizer_file, end_id),
                                "id long, part int, place long, ids binary"), "document-tokens")
    size = F.octet_length("ids") / 4
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    begins = (tokens.groupBy("part").agg(F.max(F.col("place") + size).cast("long").alias("total"))
              .select(F.col("part"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("begin")))
    return (tokens.join(F.broadcast(begins), "part")
            .select("id", (F.col("begin") + F.col("place")).alias("at"), "ids")
            .mapInArrow(lambda batches: _pieces(batches, length),
                        f"`{id_col}` long, start long, length long, ids binary, doc_tokens long, "
                        "sequence_id long, offset long"))


class WordTokens:
    """Token ids of words, worked out once for each distinct word."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task its core
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(tokenizer_file).encode_batch_fast
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.begin = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int32)
        self.pool, self.used = np.zeros(1 << 20, dtype=np.uint32), 0

    def places(self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray):
        """Where the ids of each word begin in the pool, and how many they are."""
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            words = [data[a:b].decode("utf-8", "replace")
                     for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)]
            ids = [e.ids for e in self.encode(words, add_special_tokens=False)]
            size = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids))
            flat = np.fromiter((i for one in ids for i in one), dtype=np.uint32, count=int(size.sum()))
            while self.used + len(flat) > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
            self.pool[self.used:self.used + len(flat)] = flat
            begin = self.used + np.cumsum(size) - size
            self.used += len(flat)
            self.known = np.insert(self.known, at[new], distinct[new])
            self.begin = np.insert(self.begin, at[new], begin)
            self.size = np.insert(self.size, at[new], size)
            at = np.searchsorted(self.known, distinct)
        return self.begin[at][which], self.size[at][which]


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_file: str) -> WordTokens:
    """Kept by a worker from task to task."""
    return WordTokens(tokenizer_file)


def _tokens(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    tokens, part, place = _word_tokens(tokenizer_file), TaskContext.get().partitionId(), 0
    for batch in batches:
        for block in text_blocks(batch["text"]):
            begin, size = tokens.places(block.hashes(), block.data.tobytes(), block.starts, block.ends)
            after = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
            ids = tokens.pool[np.arange(after[-1]) + np.repeat(begin - after[:-1], size)]
            bounds = after[block.first]
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                [batch["id"].slice(block.row, block.rows), pa.array(np.full(block.rows, part, dtype=np.int32)),
                 pa.array(place + bounds[:-1]), _binary(ids, bounds)], names=["id", "part", "place", "ids"])
            place += int(bounds[-1])


def _binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(k, 500) for whole in batches for k in range(0, len(whole), 500)):
        at = batch["at"].to_numpy()
        values = batch["ids"]
        bounds = np.frombuffer(values.buffers()[1], dtype=np.int32)[values.offset:values.offset + len(values) + 1] // 4
        ids = np.frombuffer(values.buffers()[2], dtype="<u4", count=int(bounds[-1]))[bounds[0]:]
        size = np.diff(bounds).astype(np.int64)
        pieces = (at + size - 1) // length - at // length + 1
        doc = np.repeat(np.arange(len(at)), pieces)
        number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sequence = at[doc] // length + number
        start = np.maximum(sequence * length, at[doc]) - at[doc]
        count = np.minimum((sequence + 1) * length - at[doc], size[doc]) - start
        cuts = np.append(bounds[doc] + start, bounds[-1]) - bounds[0]
        yield pa.record_batch(
            [batch["id"].take(pa.array(doc)), pa.array(start), pa.array(count), _binary(ids, cuts),
             pa.array(size[doc]), pa.array(sequence), pa.array(at[doc] + start - sequence * length)],
            names=[*("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])
