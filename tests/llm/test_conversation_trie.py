"""The trie of conversations against one built turn by turn. All turns are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from ledgerlight.llm import conversation_trie
from ledgerlight.llm.conversation_trie import conversation_paths, prefix_trie
from ledgerlight.llm.queries import conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, id long, node string, path int"


def plain_trie(conversations):
    """`conversations`: id -> list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        below = [rows[p] for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        ends = ",".join(map(str, sorted(c for c in members[path] if len(conversations[c]) == len(path))))
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        rows[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                      sum(r[5] for r in below) or 1, own + sum(r[6] for r in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


def random_rows(seed, n, longest):
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        turns = ["ab"[rng.random() < 0.2] * rng.randint(1, 2) for _ in range(rng.randint(1, longest))]
        rows += [(c * 7, k if k else None, "user" if k % 2 == 0 else None, t if t != "aa" else None, 1, "x", 2) for k, t in enumerate(turns)]
    return rows


def texts(rows):
    found = defaultdict(list)
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        found[c].append((role or "", text or ""))
    return dict(found)


@pytest.mark.parametrize("longest", [4, 30])
def test_trie_of_random_conversations(spark, monkeypatch, longest):
    monkeypatch.setattr(conversation_trie, "CHUNK", 10)
    rows = random_rows(longest, 120, longest)
    got = prefix_trie(conversation_paths(spark.createDataFrame(rows, SCHEMA)))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(texts(rows))


def test_conversations_without_turns_and_none_at_all(spark):
    paths = conversation_paths(spark.createDataFrame([(5, 0, "user", "hi", 1, "x", 2)], SCHEMA))
    silent = spark.createDataFrame([(3, None), (4, [])], "conv_id long, path array<binary>")
    got = sorted(map(tuple, prefix_trie(paths.union(silent)).collect()), key=str)
    assert got == plain_trie({3: [], 4: [], 5: [("user", "hi")]})
    assert prefix_trie(paths.limit(0)).count() == 0


def test_query_lends_openings(spark, tmp_dir):
    rows = [(100 * (k % 2) + k + 100, *r[1:]) for k in range(30) for r in random_rows(k, 1, 12)]
    rows += [(100, k, "user", f"opening {k}", 1, "x", 2) for k in range(4) if not any(r[0] == 100 for r in rows)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/conversations.parquet")
    own, rebuilt = texts(rows), {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    assert sorted(map(tuple, conversation_prefixes(spark, tmp_dir).collect()), key=str) == plain_trie(rebuilt)
