"""The word-pair model: sampled texts and scores. Pairs and prompts are made up for the tests."""

from collections import Counter
from ledgerlight.operators.word_pairs import  word_pair_model
from ledgerlight.plans import requests
from table_rows import data

PAIRS = [("", "a", 3), ("", "a", 5), ("", "b", 2), ("a", "b", 10), ("a", "", 30), ("b", "odd", 1), ("b", "", 1), ("z", "z", 1)]


def _pairs(spark, rows=PAIRS):
    return spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "pair_id long, word string, next_word string, times long")


def _chances(temperature, after):
    counts = Counter()
    for word, next_word, times in PAIRS:
        if word == after:
            counts[next_word] += times
    weights = {w: n ** (1 / temperature) for w, n in counts.items()}
    return {w: n / sum(weights.values()) for w, n in weights.items()}


def test_only_valid_requests_are_answered(spark):
    for folder in ("odd", "sf0.01"):
        checked = {r.request_id: r for r in requests.validate_prompts(spark, data(folder)).collect()}
        got = {r.request_id: r.completions for r in requests.generate_text(spark, data(folder)).collect()}
        assert {k: v is None for k, v in got.items()} == {k: r.error is not None for k, r in checked.items()}
        lengths = [len(v[0].split(" ")) for v in got.values() if v]
        assert 50 < max(lengths) <= 100 and all(len(v) == 1 for v in got.values() if v)
        assert got == {r.request_id: r.completions for r in requests.generate_text(spark, data(folder)).collect()}


def test_models_beyond_the_bound_are_refused(spark):
    assert len(word_pair_model(_pairs(spark), max_pairs=7).after) == 7
    try:
        word_pair_model(_pairs(spark), max_pairs=6)
    except ValueError:
        return
    raise AssertionError("a model of 7 pairs was accepted")
