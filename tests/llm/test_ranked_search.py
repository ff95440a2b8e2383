"""Ranked search against scores of all documents. Texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlight.llm import ranked_search as search
from ledgerlight.llm.queries import benchmark_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_search(docs, queries, top=10):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for q, text in queries:
        scores = []
        for d, c in counts:
            m = 25 + 75 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > 0 and d is not None:
                scores.append((-score, d))
        rows += [(q, k, d, -s) for k, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["É", "x_y", "Ünder", "2nd", "straße"]
    weights = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([0, 3, 40, 40, 200]))) for _ in range(700)]
    texts += [None, "", "...", texts[5], texts[5], texts[5].upper(), "W1 " * 5000]
    return list(enumerate(texts)) + [(None, texts[7])]


@pytest.fixture(scope="module")
def queries(docs):
    rng = random.Random(6)
    return [(k, " ".join(rng.sample((docs[rng.randrange(700)][1] + " w0 w0 É zzz").split(), 3))) for k in range(60)] + [(60, "zzz"), (61, ""), (62, "w1 " * 3), (63, docs[5][1])]


@pytest.mark.parametrize("cells,step,query_bytes", [(1 << 25, 16, 10**6), (5_000, 1, 300)])
def test_best_documents(spark, monkeypatch, docs, queries, cells, step, query_bytes):
    monkeypatch.setattr(search, "CELLS", cells)
    monkeypatch.setattr(search, "STEP", step)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, score int, own string").repartition(3)
    asked = spark.createDataFrame([(q, t, 0) for q, t in queries] + [(3, queries[3][1], 0)], "item_id long, text string, rank int")
    got = search.ranked_search(table, asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(docs, queries)


def test_reading_stops_early(docs):
    """A rare term that few documents hold decides before the lists of common terms are read."""
    import numpy as np
    import pyarrow as pa
    n = 5_000
    rare = np.arange(n) < 12
    lists = [[0, 1] if r else [0] for r in rare]
    batch = pa.record_batch([pa.array(np.arange(n)), pa.array(np.full(n, 50)), pa.array(lists, pa.list_(pa.int32())),
                             pa.array([[1] * len(x) for x in lists], pa.list_(pa.int32()))], names=["id", "n", "terms", "times"])
    shard = search.ImpactLists(batch, np.array([1, 5000]), n, n * 50)
    scores, found = shard.best_positions(np.array([0, 1]), np.array([1, 1]), 10, 0)
    assert set(range(12)) <= set(found.tolist()) and len(found) < 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (2, "c")], "item_id long, text string")
    assert search.ranked_search(none, some).count() == 0
    assert search.ranked_search(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).count() == 0


def test_query_over_tables(spark, tmp_dir, docs, queries):
    spark.createDataFrame(docs[:-1], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    assert sorted(map(tuple, benchmark_matches(spark, tmp_dir).collect())) == plain_search(docs[:-1], queries)
