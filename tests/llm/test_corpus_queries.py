"""The corpus queries' columns against plain computations over small tables, and each stage
of the pipeline on odd rows. All texts and values are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlight.llm import queries
from ledgerlight.session import shared_root

WORDS = "river stone light wood green over under paper seven walk cold tree house road small bird".split()
SECRET = "ghp_0123456789abcdefABCDEF0123456789abcd"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sentence(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


PERSONAL = ("mail Ann.B@mail.example.com, or 10.0.0.255 not 10.0.0.256; é +49 (30) 1234-567 and 4111 1111 1111 1111 "
            "or 4111 1111 1111 1112 end")
TEXTS = [None, "", " \n\t ", "one", PERSONAL, f'token = "{SECRET}" of {PERSONAL}', sentence(1, 60), sentence(1, 60), sentence(1, 59) + " other",
         "same words here again " * 9, "# $ % & | < >\n# $ % & | < >\n" + sentence(2, 30), sentence(3, 20) + " " + sentence(1, 40), "12 € – 34",
         *(f"{sentence(k, 25)} {'you stupid idiot scum' if k % 5 == 0 else ''}" for k in range(100, 400))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with columns that operators could take for their own."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 3}" if k % 7 else None, None, k, "x", 0) for k, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copy long, id string, label int").write.parquet(
        f"{path}/documents.parquet")
    labels = [(k, 1, int(k > 12 and "idiot" in (t or ""))) for k, t in enumerate(TEXTS) if k % 10 != 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_repeated_passages(spark, folder):
    first, words = {}, [WORD.findall(t or "") for t in TEXTS]
    for d, w in enumerate(words):
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), d)
    want = set()
    for d, w in enumerate(words):
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < d for j in range(i, i + 13)}
        want.add((d, len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone))))
    assert set(map(tuple, queries.repeated_passages(spark, folder).collect())) == want


def test_personal_data(spark, folder):
    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda text: re.sub("[^0-9]", "", text)
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
                ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15)]
    rows = {r.doc_id: r for r in queries.personal_data(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for d, text in enumerate(TEXTS):
        found = [[(kind, *m.span()) for m in re.finditer(p, text or "") if good(m[0])] for kind, p, good in patterns]
        told = [f"{kind}:{a}:{b}" for spans in found for kind, a, b in spans]
        r = rows[d]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(spans) for spans in found]
        assert r.base_sha256 == sha(",".join(told)) and set(told) <= set(r.spans.split(",")) | {""}
    assert rows[4].n_email == rows[4].n_ip == rows[4].n_phone == 1


def test_quality_verdicts(spark, folder):
    for r in queries.quality_verdicts(spark, folder).collect():
        text = TEXTS[r.doc_id] or ""
        w = WORD.findall(text)
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        twice = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(r)[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(w) < 10 or 100 * len(twice) > 20 * len(w)) and not (r.kept and r.base_failed)


def test_packed_sequences(spark, folder):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    rows = sorted(queries.packed_sequences(spark, folder).collect(), key=lambda r: (r.sequence_id, r.offset))
    for r in rows:
        ids = np.array([*encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    ends = {r.sequence_id: r.offset + r.length for r in rows}
    assert all(r.offset == 0 or any(s.sequence_id == r.sequence_id and s.offset + s.length == r.offset for s in rows) for r in rows)
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(r.length for r in rows) // 4096)


def test_scores_and_predictions(spark, folder):
    toxic = {r.doc_id: r for r in queries.toxicity(spark, folder).collect()}
    spoken = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert set(toxic) == set(spoken) == set(range(len(TEXTS)))
    for d, text in enumerate(TEXTS):
        assert toxic[d].held_out == spoken[d].held_out == held_out(d)
        assert 0 <= toxic[d].score <= 1 and toxic[d].predicted == (toxic[d].score >= 0.5) and 0 <= spoken[d].score <= 1
        assert spoken[d].lang_pred == ("en" if re.search("[a-z]", text or "") else "und")
        if d > 12 and held_out(d):
            assert toxic[d].predicted == ("idiot" in text)


def test_source_mix(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r.size for r in rows} == {d: len(WORD.findall(t or "")) for d, t in enumerate(TEXTS)}
    assert all(0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size for r in rows)
    assert rows == queries.source_mix(spark, folder).collect()
    assert sum({(r.source_size, r.target) for r in rows} and [r.taken for r in rows]) == pytest.approx(1.5 * sum(r.size for r in rows), rel=0.05)


def test_stages_of_the_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.where("doc_id in (0, 6)"))
    result = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}
    assert all(df.columns == docs.columns for name, df in result.items() if name != "packing")
    ids = {name: Counter(r.doc_id for r in df.select("doc_id").collect()) for name, df in result.items()}
    assert set(range(len(TEXTS))) - set(ids["toxicity"]) == {d for d, t in enumerate(TEXTS) if d > 12 and "idiot" in t}
    near = queries.near_copies(spark, folder).collect()
    assert set(ids["near copies"]) == {r.component_id for r in near} and 7 not in ids["near copies"] and ids["near copies"][6] == 2
    masked = {r.doc_id: r.text for r in result["personal data"].collect()}
    assert masked[0] is None and SECRET not in masked[5] and masked[4].startswith("mail <email>, or <ip> not 10.0.0.256; é <phone> and <card>")
    assert masked[6] == TEXTS[6] and ids["personal data"][6] == 2 and set(ids["packing"]) == set(range(len(TEXTS)))
    none = docs.limit(0)
    assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_pipeline_keeps_only_its_result(spark, folder):
    def tables():
        return {os.path.join(base, d) for base, found, _ in os.walk(os.path.join(shared_root(spark), "ledgerlight")) for d in found if len(d) == 32}

    before = tables()
    pieces = corpus_pipeline.run(spark, folder)
    left = tables() - before
    assert len(left) == 1 and "corpus-packing" in left.pop()
    toxic = {d for d, t in enumerate(TEXTS) if d > 12 and "idiot" in t}
    found = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert found and not found & toxic and not found & {7}
    assert pieces.agg(F.sum("length")).first()[0] > 0
