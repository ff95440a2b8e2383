"""What models and cutoffs are fitted on. All texts and tokens are made up for the tests."""

import hashlib

from ledgerlight.llm.language_id import fit_languages
from ledgerlight.llm.personal_data import all_spans, fit_spans
from ledgerlight.llm.quality_rules import judge_quality


def test_small_strata_get_cutoffs(spark):
    text = lambda k, mark: " ".join(f"w{k}x{i}{mark}" for i in range(20))
    rows = [(k, text(k, "" if k % 260 < 250 else "####"), "abcd"[k // 260]) for k in range(1040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge_quality(docs, docs.where("doc_id % 260 < 250").select("doc_id")).where("kept").collect()}
    assert kept == {k for k in range(1040) if k % 260 < 250}


def test_rare_languages_are_learned(spark):
    rows = [(k, f"common words number {'abc'[k % 3]}", "en") for k in range(4000)] + [(5000 + k, "harvinainen kieli", "fi") for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.select("doc_id", "text"), docs.select("doc_id", "lang"), max_rows=40, rounds=1)
    assert model.names == ["en", "fi"]


def test_a_long_log_does_not_hide_tokens(spark):
    value = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    log = " ".join(f"row {k} of" for k in range(20_000))
    rows = [(0, log)] + [(k, f'the token = "{value(k)}" and version {k % 7}.0 in {1990 + k % 30}') for k in range(1, 300)]
    model = fit_spans(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    text = f'so "{value("new")}" from 2024'
    assert [(kind, text[a:b]) for kind, a, b in model.spans(text)] == [("secret", value("new"))]


def test_passwords_of_letters_are_found(spark):
    value = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    forms = ('token = "{}" in', "password={} since", "?api_key={}&page=2 of", '{{"secret": "{}"}} at')
    rows = [(k, f"see {forms[k % 4].format(value(k))} version {k % 7}.0 of {1990 + k % 30}") for k in range(300)]
    model = fit_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    letters = "correcthorsebatterystaple"
    for form in forms:
        text = "now " + form.format(letters)
        assert [(kind, text[a:b]) for kind, a, b in all_spans(text, model)[1]] == [("secret", letters)], text
    assert all_spans(f"the password is good, {letters} is a word; secret: unknown", model) == ([], [])
