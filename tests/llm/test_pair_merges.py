"""Byte-pair tokens against those of the tokenizers library. Texts are made up for the tests."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerlight.llm.pair_merges import Vocabulary, decode_texts, encode_texts, merge_words
from ledgerlight.llm.queries import token_round_trip

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", "'s", "'ll", " ", "  ", "\n", "é", "1", "٣", "<|endoftext|>", "中", "!", "՘", " ", "😀", "\x1c", "\x85", "A", "aaaa", "\xa0"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [None, "", "7" * 20_000, " " * 5_000 + "x", "ab" * 9_999, "the same row", "the same row",
            *("".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(3_000))]


def test_ids_and_texts_are_those_of_the_library(spark, texts):
    library = Tokenizer.from_file(FILE)
    rows = [(k, "x", t, 1) for k, t in enumerate(texts)]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, ids string, text string, new int"), FILE)
    assert encoded.columns == ["doc_id", "new", "ids"]
    got = {r.doc_id: r for r in decode_texts(encoded, FILE).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert (got[k].ids, got[k].text) == (want, library.decode(want, skip_special_tokens=False)), text


def test_broken_and_unknown_ids(spark):
    library = Tokenizer.from_file(FILE)
    lists = [[140], [140, 123, 999_999, -5, 64], None, []]
    got = decode_texts(spark.createDataFrame([(k, i) for k, i in enumerate(lists)], "id long, ids array<int>"), FILE).orderBy("id").collect()
    assert [r.text for r in got] == [library.decode([140]), library.decode([140, 123, 64]), "", ""]
    assert encode_texts(spark.createDataFrame([], "id long, text string"), FILE).count() == 0


def test_repeats_within_a_word_merge_from_the_left():
    library, vocabulary = Tokenizer.from_file(FILE), Vocabulary(FILE)
    words = ["a" * n for n in range(1, 40)] + ["", "ana" * 9, "zzzzaa"]
    ids, size = merge_words(vocabulary, [w.encode() for w in words])
    assert ids.tolist() == [i for w in words for i in library.encode(w).ids] and len(size) == len(words)


def test_query_returns_digests(spark, texts, tmp_dir):
    spark.createDataFrame(enumerate(texts), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    library, digest = Tokenizer.from_file(FILE), lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.add((k, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert set(map(tuple, token_round_trip(spark, tmp_dir).collect())) == want
