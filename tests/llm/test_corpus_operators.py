"""Each corpus operator against a plain computation over small tables. All texts,
addresses, numbers and vectors here are made up for the tests."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlight.llm import embedding_dedup
from ledgerlight.llm.components import components
from ledgerlight.llm.embedding_dedup import embedding_groups
from ledgerlight.llm.fm_index import FMIndex
from ledgerlight.llm import language_id
from ledgerlight.llm.language_id import fit_languages, languages, messages
from ledgerlight.llm.packing import pack_documents
from ledgerlight.llm.personal_data import SpanModel, base_spans, find_personal_data, fit_spans, mask_personal_data
from ledgerlight.llm.quality_rules import judge_quality, log_binomial_tail
from ledgerlight.llm.simhash import first_of_groups, plan_groups, simhash_groups
from ledgerlight.llm.source_mixing import mixed_documents, repeats_for_mix
from ledgerlight.llm.substring_dedup import remove_repeated_passages
from ledgerlight.llm.toxicity import feature_of, fit_toxicity, toxicity_scores, without_toxic
from ledgerlight.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, words int"
WORDS = "river stone light wood green over under paper seven walk cold tree house road small bird".split()
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts, lang="en"):
    """Documents with columns that operators could confuse with their own."""
    rows = [(k, t, lang, f"s{k % 3}" if k % 5 else None, None, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n\t ", "one", "a\x1cb  c", "é" * 50, "7" * 3000, "word " * 40, "word " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    shared = sentence(1, 60)
    texts = [*ODD, sentence(2, 30) + " " + shared, shared + "\n" + sentence(3, 20), sentence(4, 50), sentence(4, 50),
             sentence(4, 49) + " end", sentence(5, 4000), "A " + shared.upper()]
    return table(spark, texts).union(table(spark, texts).where("doc_id = 11")).cache()


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_repeated_passages(docs):
    words = [(d, re.findall(r"[^\x20\x09-\x0D]+", t)) for d, t in texts_of(docs)]
    first = {}
    for d, w in words:
        for i in range(len(w) - 12):
            first[tuple(w[i:i + 13])] = min(d, first.get(tuple(w[i:i + 13]), d))
    want = Counter()
    for d, w in words:
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < d for j in range(i, i + 13)}
        want[d, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(docs).collect())) == want
    assert sum(n for _, _, n, _ in want) > 100


def test_index_finds_repeats():
    passages = [np.random.default_rng(k).integers(1, 4, 20) for k in range(30)]
    text = np.concatenate([np.append(p, 0) for p in passages])
    starts = np.array([21 * k + i for k in range(30) for i in range(16)])
    kept, low, high = FMIndex(text).repeats(starts, 5)
    seen = Counter(tuple(text[s:s + 5]) for s in starts)
    assert {int(starts[k]): int(n) for k, n in zip(kept, high - low, strict=True)} == {
        int(s): seen[tuple(text[s:s + 5])] for s in starts if seen[tuple(text[s:s + 5])] > 1}


def _simhash(text):
    words = [bytes(b + 32 if 65 <= b <= 90 else b for b in w) for w in text.encode().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    prints = {d: _simhash(t) for d, t in texts_of(docs)}
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 2) for d in prints}
    got = simhash_groups(docs).collect()
    assert len(got) == docs.count()
    assert {tuple(r) for r in got} == {(d, f"{p:016x}", group[d]) for d, p in prints.items()}
    kept = first_of_groups(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_groups_of_bits_miss_no_pair():
    for total in (1_000, 10**12):
        plan = plan_groups(np.random.default_rng(1).integers(-2**62, 2**62, 500), total, 2)
        assert sorted(b for bits, _ in plan for b in bits) == list(range(64))
        assert sum(limit for _, limit in plan) == 2 - len(plan) + 1


def test_components_of_long_paths(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(1, 61)} | {95: 90, 100: 90}


def test_personal_data(spark):
    text = ("Ask ann@mail.example.com or 10.0.0.1, not 10.0.0.999.\ncall +1 (017) 555-7713 now "
            "4111111111111111 but 4111111111111112 no é a@b")
    found = {kind: text[a:b] for kind, a, b in base_spans(text)}
    assert found == {"email": "ann@mail.example.com", "ip": "10.0.0.1", "phone": "+1 (017) 555-7713", "card": "4111111111111111"}
    docs = table(spark, [text, *ODD])
    none = SpanModel({})
    rows = {r.doc_id: r for r in find_personal_data(docs, none).collect()}
    assert len(rows) == docs.count() and len(rows[0].spans) == 4 and not rows[1].spans
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, none).collect()}
    assert masked[0].startswith("Ask <email> or <ip>, not") and masked[1] is None


def test_emails_as_the_plain_pattern_finds_them():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab@@.. -é"), 14))
        assert [s[1:] for s in base_spans(text) if s[0] == "email"] == [m.span() for m in pattern.finditer(text)], text


def test_span_model_finds_named_secrets(spark):
    value = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    docs = table(spark, [f'{sentence(k, 9)} token = "{value(k)}" and version {k % 7}.0 in {1990 + k % 30}' for k in range(300)])
    model = fit_spans(docs)
    text = f'{sentence(9, 5)} "{value("new")}" from 2024'
    assert [(kind, text[a:b]) for kind, a, b in model.spans(text)] == [("secret", value("new"))]


def test_quality_measures(docs):
    good = docs.where("doc_id = 14").select("doc_id")
    rows = judge_quality(docs, good).collect()
    want = Counter()
    for d, t in texts_of(docs):
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        twice = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in t.split("\n") if line.split(" ") and re.search(r"[^\x20\x09-\x0D]", line)]
        want[d, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(twice)] += 1
    assert Counter(tuple(r)[:6] for r in rows) == want
    assert not any(r.kept and r.base_failed for r in rows)


def test_cutoffs_keep_good_documents(spark):
    clean = [sentence(k, 60) for k in range(900)]
    noisy = [" ".join(w + "###" for w in sentence(k, 60).split()) for k in range(100)]
    docs = table(spark, clean + noisy)
    judged = judge_quality(docs, docs.where("doc_id < 900").select("doc_id"), max_false=0.08)
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert len([k for k in kept if k < 900]) >= 0.92 * 900
    assert not [k for k in kept if k >= 900]


def test_binomial_tail(spark):
    from math import comb, log
    cases = [(0, 50), (2, 100), (3, 1000)]
    got = spark.createDataFrame(cases, "k long, n long").select(log_binomial_tail(F.col("k"), F.col("n"), 0.05)).collect()
    for (k, n), (value,) in zip(cases, got, strict=True):
        assert value == pytest.approx(log(sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))), rel=1e-9)


def test_packing_is_an_exact_round_trip(docs):
    encode = Tokenizer.from_file(TOKENIZER).encode
    rows = pack_documents(docs.where("doc_id != 11"), TOKENIZER, length=64).collect()
    for d, text in texts_of(docs.where("doc_id != 11")):
        own = sorted((r for r in rows if r.doc_id == d), key=lambda r: r.start)
        want = [*encode(text, add_special_tokens=False).ids, 2]
        assert b"".join(bytes(r.ids) for r in own) == np.array(want, dtype="<u4").tobytes()
        assert {r.doc_tokens for r in own} == {len(want)}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, at, n), (t, then, _) in pairwise(places):
        assert (t, then) == ((s, at + n) if at + n < 64 else (s + 1, 0))


def test_toxicity_ignores_groups(spark):
    texts = [f"{sentence(k, 20)} {'idiot scum' if k % 4 == 0 else ''} {'muslims' if k % 4 == 0 or k % 40 == 1 else 'christians' if k % 3 == 0 else ''}"
             for k in range(600)]
    docs = table(spark, texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) toxic")
    fair, unfair = (fit_toxicity(docs.select("doc_id", "text"), labels, swap_penalty=p) for p in (20.0, 0.0))
    gap = lambda m: abs(np.subtract(*m.weights[feature_of(["muslims", "christians"])]))
    assert gap(fair) < gap(unfair) / 2
    probe = table(spark, [*ODD, "you idiot scum", "we met christians and muslims"])
    scores = {r.doc_id: r.score for r in toxicity_scores(probe, fair).collect()}
    assert len(scores) == 11 and all(0 <= s <= 1 for s in scores.values())
    assert scores[9] > 0.5 > scores[10]
    assert {r.doc_id for r in without_toxic(probe, fair).collect()} == set(range(11)) - {9}


@pytest.mark.parametrize("group_bytes", [1 << 25, 1])
def test_marginals_are_exact(monkeypatch, group_bytes):
    monkeypatch.setattr(language_id, "GROUP_BYTES", group_bytes)
    rng = np.random.default_rng(0)
    chance, word = np.exp(rng.normal(size=(90, 3))), rng.integers(0, 90, 900)
    first, step = np.array([0, 0, 1, 140, 900]), rng.dirichlet([5, 1, 1], 3)
    got = np.zeros((900, 3))
    for at, ahead, back in messages(chance, word, first, step):
        got[at] += ahead * back / (ahead * back).sum(axis=1, keepdims=True)
    for a, b in pairwise(first):
        ahead, back = [np.ones(3)], [np.ones(3)]
        for k in range(a, b):
            ahead.append((ahead[-1] @ step) * chance[word[k]])
            ahead[-1] /= ahead[-1].sum()
        for k in range(b - 1, a, -1):
            back.append(step @ (chance[word[k]] * back[-1]))
            back[-1] /= back[-1].sum()
        want = np.array(ahead[1:]).reshape(-1, 3) * np.array(back[::-1])[:b - a]
        assert got[a:b] == pytest.approx(want / want.sum(axis=1, keepdims=True))


def test_many_languages_in_one_long_text_need_little_memory():
    rng = np.random.default_rng(1)
    model = language_id.LanguageModel([f"l{k}" for k in range(100)], rng.normal(size=(1 << language_id.BITS, 100)).astype(np.float32), np.eye(100) * 3)
    block = language_id.TextBlock(pa.array([" ".join("abcdefghij"[k % 10] * 2 + "klmnopqrst"[k // 10 % 10] * 3 for k in rng.integers(0, 9999, 60_000))]), 0, letters=True)
    tracemalloc.start()
    total = model.shares(block)
    assert tracemalloc.get_traced_memory()[1] < 300e6 and total.sum() == pytest.approx(60_000)
    tracemalloc.stop()


def test_languages(spark):
    spoken = {"en": "the house and the river with this", "de": "das haus und der fluss mit dieser", "es": "la casa y el río con esta"}
    texts = [(k, " ".join(np.random.default_rng(k).choice(spoken[lang].split(), 30)), lang)
             for k, lang in enumerate(list(spoken) * 60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 150").select("doc_id", "text"), docs.select("doc_id", "lang"))
    got = languages(docs.where("doc_id >= 150"), model).collect()
    assert all(r.lang_pred == r.lang for r in got)
    odd = languages(table(spark, [*ODD, "12 € – 34", "😀"]), model).collect()
    assert [k for k, r in enumerate(odd) if r.lang_pred == "und"] == [0, 1, 2, 6, len(ODD), len(ODD) + 1]
    assert model.moves.diagonal().min() > (model.moves - np.eye(3) * 99).max()  # texts rarely switch


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/x/", "block"), ("net", "/x/", "block")],
                                  "host string, path string, verdict string")
    link = '<link rel="canonical" href="https://{}">'
    pages = [(0, "http://WWW.Bad.com/x/1?q=/y/", ""), (1, "http://a.org/1", link.format("b.org/2")), (2, "http://b.org/2", link.format("c.net/x/3")),
             (3, "http://d.org/", None), (4, None, None), (5, "no address", ""), (6, "http://notbad.com/x/", ""),
             (7, "http://e.org/1/", link.format("c.net/x/3")), (7, "http://e.org/1/", link.format("ok.com/"))]
    got = {tuple(r) for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {(0, "www.bad.com", "/x/1", "bad.com/x/", "block"), (1, "a.org", "/1", None, "allow"), (2, "b.org", "/2", None, "allow"),
                   (3, "d.org", "/", None, "allow"), (4, "", "", None, "allow"), (5, "", "", None, "allow"),
                   (6, "notbad.com", "/x/", "com/", "allow"), (7, "e.org", "/1/", None, "allow")}
    alone = spark.createDataFrame(pages[:3], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_urls(alone, rules).collect()} == {0: "block", 1: "block", 2: "block"}


def test_embedding_groups(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(400, 8))
    points[100:200] = points[0] + rng.normal(size=(100, 8)) * 0.25
    rows = [(k, [float(x) for x in p], k % 2) for k, p in enumerate(points)]
    rows += [(400, None, 1), (401, [0.0] * 8, 1), (402, rows[0][1], None), (403, [float("nan")] * 8, 0), (404, [None, 1.0], 0), (405, [1.0], 0)]
    got = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    group = np.arange(400)
    for _ in range(400):
        group = np.array([min(group[k], *group[near[k]]) if near[k].any() else group[k] for k in range(400)])
    assert len(got) == 406 and near.sum() > 300
    for k in range(406):
        want = (near[k].sum(), group[k]) if k < 400 else (0, k)
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (*want, want[1] == k)


def test_copies_of_vectors_stay_in_small_tasks(spark, monkeypatch):
    compare = embedding_dedup._compare

    def bounded(part, *rest):
        assert part.num_rows < 200
        return compare(part, *rest)

    monkeypatch.setattr(embedding_dedup, "_compare", bounded)
    monkeypatch.setattr(embedding_dedup, "SLICE", 50)
    near = [[1.0, k * 1e-4] for k in range(300)]
    rows = [(k, [1.0, 0.0], 0) for k in range(1000, 3000)] + [(k, v, 0) for k, v in enumerate(near)] + [(9000, [1.0, 0.0], 1)]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got if r.vec_id < 9000} == {(2299, 0)}
    assert [(r.n_links, r.kept) for r in got if r.vec_id == 9000] == [(0, True)] and len(got) == 2301


def test_mix(docs, spark):
    many = table(spark, [sentence(k, 20 + k % 50) for k in range(900)])
    rows = repeats_for_mix(many).collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r.doc.source, []).append(r)
    weights = dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5], strict=True))
    sizes = {s: sum(r.size for r in group) for s, group in by_source.items()}
    want, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    for s, group in by_source.items():
        assert group[0].target == pytest.approx(want[s]) and group[0].source_size == sizes[s]
        assert abs(sum(r.size * r.repeats for r in group) - want[s]) <= 70
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.repeats for r in repeats_for_mix(docs).collect())


def test_empty_tables(spark):
    none = table(spark, []).cache()
    ids = none.select("doc_id")
    assert remove_repeated_passages(none).count() == simhash_groups(none).count() == 0
    assert judge_quality(none, ids).count() == pack_documents(none, TOKENIZER).count() == repeats_for_mix(none).count() == 0
    assert find_personal_data(none, fit_spans(none)).count() == 0
    model = fit_toxicity(none.select("doc_id", "text"), none.selectExpr("doc_id", "words"))
    assert toxicity_scores(none, model).count() == 0
    speech = fit_languages(none.select("doc_id", "text"), none.select("doc_id", "lang"))
    assert languages(table(spark, ["some text"]), speech).first().lang_pred == "und"
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_groups(vectors).count() == 0
