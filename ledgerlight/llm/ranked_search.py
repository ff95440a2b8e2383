"""The best documents for each of a set of queries, by the Best Position Algorithm.

Each term of a query has a list of the documents that hold it, highest impact first. Reading
the lists from the top, every document met is looked up in all of them at once, which also
marks its places there as seen. A list's best position is the last one with no unseen place
before it. Documents not met yet can't score more than the impacts at the best positions add
up to, so reading stops as soon as that is below the last score worth keeping.

Lists hold the documents of one shard only. A word that most documents share has a part of its
list in every shard, and tasks pass on no more than their best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlight.llm.storage import stored
from ledgerlight.llm.words import TextBlock, text_blocks
from ledgerlight.session import ship_package

#: Bytes of query texts searched for in one pass over the documents, about.
QUERY_BYTES = 1_000_000
#: Places in the lookup table of a shard: its documents times the terms of the queries.
CELLS = 1 << 25
#: Places read from each list at first; each time twice as many follow.
STEP = 16
_FOUND = "query int, id long, score long"


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The `top` documents with the highest scores above 0 for each query: `query_id`, `rank`,
    `id_col` and `score`. Equal scores are ordered by document id.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A document's
    score adds up the impacts of the query's terms, repeats included. An impact is the weight of the term,
    floor(1000 ln((2 N + 2) / (2 df + 1))), times 10^9 tf div (1000 tf + 8 m), where m = 25 + 75 n N div L. N counts the
    documents with a term, L their terms, n those of the document, df the documents with the term and tf
    how often this one has it.

    Null texts have no terms. Documents without an id count but are not returned; each row is a document of
    its own, also if it repeats another. All texts of one query id are one query; equal rows count once.
    Queries without any match have no row. Other columns are ignored."""
    ship_package(docs.sparkSession)
    asked = (queries.select(F.col(query_id).alias("own"), F.coalesce(query_text, F.lit("")).alias("text")).distinct()
             .groupBy("own").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    found = [_search(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                     asked.where(F.pmod(F.xxhash64("own"), F.lit(passes)) == k).orderBy("own").toArrow(), asked, top) for k in range(passes)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = [F.desc("score"), "id"]
    for group in (["own", F.spark_partition_id() % 64], ["own"]):  # in two steps, as every task has rows for every query
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return best.select(F.col("own").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _search(docs: DataFrame, queries: pa.Table, asked: DataFrame, top: int) -> DataFrame:
    """Columns `own` (the query's id), `id` and `score`: the best documents of every task."""
    block = TextBlock(queries["text"].combine_chunks() if len(queries) else pa.array([], pa.string()), 0, digits=True)
    terms, number = np.unique(block.hashes(), return_inverse=True)
    wanted = [np.unique(number[a:b], return_counts=True) for a, b in zip(block.first[:-1], block.first[1:], strict=True)]
    postings = stored(docs.mapInArrow(lambda batches: _postings(batches, terms), "id long, n long, terms array<int>, times array<int>"),
                      "term-postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = np.zeros(len(terms), dtype=np.int64)
    for term, n in postings.select("terms").mapInArrow(lambda batches: _holders(batches, len(terms)), "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    best = postings.where("id is not null and size(terms) > 0").mapInArrow(
        lambda batches: _best(batches, wanted, weights, n_docs, n_terms, top), _FOUND)
    names = docs.sparkSession.createDataFrame(pa.table({"own": queries["own"], "number": pa.array(np.arange(len(queries)), pa.int32())}),
                                              asked.select("own", F.lit(0).alias("number")).schema)
    return best.join(F.broadcast(names), F.col("query") == F.col("number")).select("own", "id", "score")  # the queries of one pass


def _postings(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document its number of terms, and how often it has each wanted one."""
    for batch in batches:
        for block in text_blocks(batch["text"], digits=True):
            hashes = block.hashes()
            at = np.searchsorted(terms, hashes)
            hit = np.zeros(len(hashes), dtype=bool)
            inside = at < len(terms)
            hit[inside] = terms[at[inside]] == hashes[inside]
            pairs, times = np.unique(block.text_of_word()[hit] * len(terms) + at[hit], return_counts=True)
            text, term = np.divmod(pairs, max(len(terms), 1))
            bounds = pa.array(np.searchsorted(text, np.arange(block.rows + 1)).astype(np.int32))
            yield pa.record_batch([batch["id"].slice(block.row, block.rows), pa.array(block.counts()),
                                   *(pa.ListArray.from_arrays(bounds, pa.array(c.astype(np.int32))) for c in (term, times))],
                                  names=["id", "n", "terms", "times"])


def _holders(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(n_terms, dtype=np.int64)
    for batch in batches:
        total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
    term = np.flatnonzero(total)
    yield pa.record_batch([pa.array(term.astype(np.int32)), pa.array(total[term])], names=["term", "n"])


def _best(batches: Iterator[pa.RecordBatch], wanted: list, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for every query, shard by shard."""
    best = [(np.zeros(0, dtype=np.int64),) * 2 for _ in wanted]
    rows = max(1, CELLS // max(1, len(weights)))
    for batch in (whole.slice(k, rows) for whole in batches for k in range(0, len(whole), rows)):
        shard = ImpactLists(batch, weights, n_docs, n_terms)
        for k, (terms, times) in enumerate(wanted):
            scores, ids = best[k]
            found, docs = shard.best_positions(terms, times, top, int(scores[-1]) if len(scores) == top else 0)
            scores, ids = np.concatenate([scores, found]), np.concatenate([ids, shard.ids[docs]])
            order = np.lexsort((ids, -scores))[:top]
            best[k] = scores[order], ids[order]
    query = np.repeat(np.arange(len(best)), [len(ids) for _, ids in best])
    scores, ids = (np.concatenate([np.zeros(0, dtype=np.int64), *column]) for column in (list(zip(*best, strict=True)) or [(), ()]))
    yield pa.record_batch([pa.array(query.astype(np.int32)), pa.array(ids), pa.array(scores)], names=["query", "id", "score"])


class ImpactLists:
    """The documents of a shard that hold each term, highest impact first."""

    def __init__(self, docs: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = docs["id"].to_numpy()
        n = docs["n"].to_numpy()
        if int(n.max(initial=0)) * 75 * n_docs < 2**63:
            length = 25 + 75 * n * n_docs // n_terms
        else:
            length = np.array([25 + 75 * k * n_docs // n_terms for k in n.tolist()], dtype=np.int64)
        doc = np.repeat(np.arange(len(n)), docs["terms"].value_lengths().to_numpy())
        term, times = (docs[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        order = np.lexsort((-impact, term))
        self.docs, self.impact = doc[order], impact[order]
        self.first = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.place = np.full((len(weights), len(n)), -1, dtype=np.int32)
        self.place[term[order], self.docs] = np.arange(len(order))

    def best_positions(self, terms: np.ndarray, times: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and documents that may be among the `top` best and score at least `least` and above 0."""
        terms, times = terms[self.first[terms] < self.first[terms + 1]], times[self.first[terms] < self.first[terms + 1]]
        now, end = self.first[terms], self.first[terms + 1]
        shift = self.first[terms] - np.concatenate([[0], np.cumsum(end - now)])[:-1]
        seen = np.zeros(int((end - now).sum()), dtype=bool)
        met = np.zeros(len(self.ids), dtype=bool)
        docs, scores, step = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), STEP
        while (now < end).any():
            new = np.zeros(len(self.ids), dtype=bool)
            for a, b in zip(now.tolist(), end.tolist(), strict=True):
                new[self.docs[a:min(a + step, b)]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            place = self.place[terms[:, None], new]  # where each of them lies in every list
            there = place >= 0
            scores = np.concatenate([scores, (np.where(there, self.impact[place], 0) * times[:, None]).sum(axis=0)])
            docs = np.concatenate([docs, new])
            seen[(place - shift[:, None])[there]] = True
            beyond = 0
            for k, (a, b) in enumerate(zip(now.tolist(), end.tolist(), strict=True)):
                rest = seen[a - shift[k]:b - shift[k]]
                unseen = int(rest.argmin()) if len(rest) else 0
                now[k] = b if unseen == 0 and (not len(rest) or rest[0]) else a + unseen
                if now[k] < b:
                    beyond += int(times[k] * self.impact[now[k] - 1])
            kth = int(np.partition(scores, -top)[-top]) if len(scores) >= top else 0
            if max(kth, least) > beyond:
                break
            step *= 2
        good = (scores > 0) & (scores >= least)
        return scores[good], docs[good]
