"""Remove passages that an earlier document holds too.

Words travel to the shard that can judge them, so no document is compared with
all shards:

1. Every window of `min_words` words has an anchor: the word gram in it with the
   smallest hash. Equal windows have equal anchors. Only anchors that occur in
   two documents matter.
2. Around those, each run of windows with one anchor is a passage. Equal
   passages are joined to one row before they go to the shard of their anchor.
   An anchor of very many windows, such as a line that a whole site or a long log
   repeats, is dealt out window by window instead, so it does not fill one shard.
3. Each shard builds a compressed full-text index of its passages and searches
   all their windows backwards. It reports each window's first document.
4. A word goes if a window over it also starts in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerlight.llm.fm_index import FMIndex
from ledgerlight.llm.storage import stored
from ledgerlight.llm.words import TextBlock, gram_hashes, strings, text_blocks
from ledgerlight.session import ship_package

#: Windows in one passage at most; one bit each in a 64-bit number.
RUN = 32
#: Windows of all documents from which on those of an anchor are dealt out singly.
COMMON = 50_000
#: Bytes of distinct passages that one shard indexes together, about.
SHARD_BYTES = 8_000_000


def remove_repeated_passages(docs: DataFrame, min_words: int = 13, gram: int = 4,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, `n_words`, `n_removed` and `kept_text`,
    the words that stay, joined by single spaces.

    A word is removed if it lies in a window of `min_words` words whose sequence
    also starts in a document with a smaller id. Windows are those of the input.
    A null text is empty. A null id is neither smaller nor larger than another,
    so such a document keeps all its words. Rows with the same id never remove
    each other's words; each is returned. Other columns are ignored."""
    ship_package(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text).alias("row"),
                       text.alias("text"))
    anchors = docs.select("id", "text").mapInArrow(
        lambda batches: _anchors(batches, min_words, gram), "anchor long, id long, windows long")
    shared = stored(anchors.groupBy("anchor")
                    .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.sum("windows").alias("n"))
                    .where("low < high").select("anchor", (F.col("n") > COMMON).alias("common")),
                    "shared-anchors")
    wanted = (anchors.join(shared, "anchor").groupBy("id")
              .agg(F.collect_list(F.struct("anchor", "common")).alias("anchors")))

    passages = stored(docs.join(wanted, "id", "left").select("row", "id", "text", "anchors")
                      .mapInArrow(lambda batches: _passages(batches, min_words, gram),
                                  "row long, id long, start int, windows int, route long, words string")
                      .withColumn("key", F.xxhash64("words")), "shared-passages")
    distinct = stored(passages.groupBy("route", "key", "words")
                      .agg(F.min("id").alias("low"), F.max("id").alias("high")), "distinct-passages")
    shards = 1 + (distinct.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // SHARD_BYTES
    judged = (distinct.groupBy(F.pmod("route", F.lit(shards)))
              .applyInArrow(lambda shard: _search(shard, min_words), "route long, key long, low long, bits long"))
    every = F.expr("shiftleft(1L, windows) - 1")
    cuts = stored(passages.drop("words").join(judged, ["route", "key"])
                  .withColumn("bits", F.when(F.col("id") > F.col("low"), every).otherwise(F.col("bits")))
                  .where("bits != 0").groupBy("id")
                  .agg(F.collect_list(F.struct("row", "start", "bits")).alias("cuts")), "cuts")
    return (docs.join(cuts, "id", "left").select("row", "id", "text", "cuts")
            .mapInArrow(lambda batches: _cut(batches, min_words),
                        f"`{id_col}` long, n_words long, n_removed long, kept_text string"))


def _window_anchors(block: TextBlock, min_words: int, gram: int):
    """The windows of a block: the word each begins with, its text, its anchor."""
    grams = gram_hashes(block.hashes(), gram)
    count = max(0, len(block.starts) - min_words + 1)
    least, width, span = grams, 1, min_words - gram + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    text = block.text_of_word()
    start = np.flatnonzero(text[:count] == text[min_words - 1:]) if count else np.zeros(0, dtype=np.int64)
    return start, text[start], least[start]


def _begins(anchor: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(text), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    return np.flatnonzero(new)


def _anchors(batches: Iterator[pa.RecordBatch], min_words: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            _, text, anchor = _window_anchors(block, min_words, gram)
            run = _begins(anchor, text)
            windows = np.diff(run, append=len(text))
            order = np.lexsort((anchor[run], text[run]))
            text, anchor, windows = text[run][order], anchor[run][order], windows[order]
            new = _begins(anchor, text)
            yield pa.record_batch([pa.array(anchor[new].view(np.int64)),
                                   batch["id"].slice(block.row, block.rows).take(pa.array(text[new])),
                                   pa.array(np.add.reduceat(windows, new) if len(new) else windows)],
                                  names=["anchor", "id", "windows"])


def _passages(batches: Iterator[pa.RecordBatch], min_words: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            wanted = batch["anchors"].slice(block.row, block.rows)
            pairs, owner = wanted.flatten(), pc.list_parent_indices(wanted).to_numpy()
            if not len(owner):
                continue
            start, text, anchor = _window_anchors(block, min_words, gram)
            asked = gram_hashes(pairs.field("anchor").to_numpy().view(np.uint64), 1)
            asked ^= owner.astype(np.uint64)
            order = np.argsort(asked)
            have = gram_hashes(anchor, 1) ^ text.astype(np.uint64)
            at = order[np.minimum(np.searchsorted(asked[order], have), len(order) - 1)]
            hit = asked[at] == have
            start, text, anchor, at = start[hit], text[hit], anchor[hit], at[hit]
            if not len(start):
                continue
            common = pairs.field("common").to_numpy(zero_copy_only=False)[at]
            new = np.ones(len(start), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
            run = np.flatnonzero(new)
            new |= common | ((np.arange(len(start)) - run[np.cumsum(new) - 1]) % RUN == 0)
            run = np.flatnonzero(new)
            windows = np.diff(run, append=len(start))
            first, last = start[run], start[run] + windows + min_words - 2
            route = np.where(common[run], gram_hashes(block.hashes(), min_words)[first], anchor[run])
            words = _ranges(block, first, last)
            for lo in range(0, len(run), 100_000):
                part = slice(lo, lo + 100_000)
                rows = pa.array(text[run][part] + block.row)
                yield pa.record_batch(
                    [batch["row"].take(rows), batch["id"].take(rows),
                     pa.array((first - block.first[text[run]])[part].astype(np.int32)),
                     pa.array(windows[part].astype(np.int32)), pa.array(route[part].view(np.int64)),
                     words.slice(lo, 100_000)],
                    names=["row", "id", "start", "windows", "route", "words"])


def _ranges(block: TextBlock, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The words from first to last of each range, with one space between."""
    data, begins, _ = block.spaced(np.ones(len(block.starts), dtype=bool))
    lengths = begins[last] + (block.ends - block.starts)[last] - begins[first]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return strings(data[np.arange(bounds[-1]) + np.repeat(begins[first] - bounds[:-1], lengths)], bounds)


def _search(shard: pa.Table, min_words: int) -> pa.Table:
    """For each passage of a shard, which of its windows start in a document
    before `low`, the first that holds the passage; one bit for each."""
    shard = shard.combine_chunks()
    block = TextBlock(shard["words"].combine_chunks(), 0)
    _, number = np.unique(block.hashes(), return_inverse=True)
    passage = block.text_of_word()
    text = np.zeros(len(number) + block.rows, dtype=np.int64)
    text[np.arange(len(number)) + passage] = number + 1
    index = FMIndex(text)
    place = np.arange(len(number))
    start = place[place + min_words <= block.first[passage + 1]]
    kept, low, high = index.repeats(start + passage[start], min_words)
    owner = np.append(shard["low"].to_numpy()[np.cumsum(text == 0)[index.order] - (text[index.order] == 0)],
                      np.iinfo(np.int64).max)
    ranges, which = np.unique(low * (len(text) + 1) + high, return_inverse=True)
    ranges = np.stack(np.divmod(ranges, len(text) + 1), axis=1).ravel()
    earliest = np.minimum.reduceat(owner, ranges)[::2][which] if len(ranges) else low
    word = start[kept]
    earlier = earliest < shard["low"].to_numpy()[passage[word]]
    word = word[earlier]
    bits = np.zeros(block.rows, dtype=np.int64)
    np.add.at(bits, passage[word], np.int64(1) << (word - block.first[passage[word]]))
    told = pa.array((bits != 0) | (shard["low"].to_numpy() < shard["high"].to_numpy()))
    return shard.select(["route", "key", "low"]).append_column("bits", pa.array(bits)).filter(told)


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            cuts = batch["cuts"].slice(block.row, block.rows)
            cut, text = cuts.flatten(), pc.list_parent_indices(cuts).to_numpy()
            own = cut.field("row").to_numpy() == batch["row"].to_numpy()[block.row + text]
            first = (block.first[text] + cut.field("start").to_numpy())[own]
            bits = cut.field("bits").to_numpy()[own]
            change = np.zeros(len(block.starts) + 1, dtype=np.int64)
            for k in range(RUN):
                window = first[(bits >> k) & 1 == 1] + k
                np.add.at(change, window, 1)
                np.add.at(change, window + min_words, -1)
            gone = np.cumsum(change[:-1]) > 0
            data, _, bounds = block.spaced(~gone)
            n_gone = np.diff(np.concatenate([[0], np.cumsum(gone)])[block.first])
            yield pa.record_batch(
                [batch["id"].slice(block.row, block.rows), pa.array(block.counts()), pa.array(n_gone),
                 strings(data, bounds)], names=["id", "n_words", "n_removed", "kept_text"])
