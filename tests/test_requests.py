"""Request decoding, the prompt check and the model step."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerlight.operators.requests import parse_requests, validate_prompts
from ledgerlight.plans import requests as plans
from request_rules import check, decode
from table_rows import assert_same_rows, data

# Made-up request bodies covering every rule, including damaged ones.
CASES = [
    ('{"prompt":"hi"}', None), ('{"prompt":" "}', None), ('{"prompt":"0"}', None),
    ('{"prompt":"false"}', None), ('{"prompt":"[]"}', None), ('{"prompt":"hi","temperature":0}', None),
    ("{}", "No prompt provided"), ('{"Prompt":"x"}', "No prompt provided"),
    ('{"prompt":null}', "No prompt provided"), ('{"prompt":""}', "No prompt provided"),
    ('{"prompt":0}', "No prompt provided"), ('{"prompt":0.0}', "No prompt provided"),
    ('{"prompt":-0.0}', "No prompt provided"), ('{"prompt":0e0}', "No prompt provided"),
    ('{"prompt":false}', "No prompt provided"), ('{"prompt":[]}', "No prompt provided"),
    ('{"prompt":{}}', "No prompt provided"),
    ('{"prompt":7}', "Prompt must be a string"), ('{"prompt":true}', "Prompt must be a string"),
    ('{"prompt":["a","b"]}', "Prompt must be a string"), ('{"prompt":{"a":null}}', "Prompt must be a string"),
    ("{bad", "Invalid request body"), ("null", "Invalid request body"),
    ('[{"prompt":"x"}]', "Invalid request body"), ('{"prompt":"a","prompt":"b"}', "Invalid request body"),
    ('{"prompt":"a","x":{"k":1,"k":2}}', "Invalid request body"),
    ("", "Invalid request body"), (None, "Invalid request body"),
    ('{"prompt":"a"} junk', "Invalid request body"), ('{"prompt":"a"}{"prompt":"b"}', "Invalid request body"),
    ('{"prompt":"a"}]', "Invalid request body"), ('{"prompt":"a"},1', "Invalid request body"),
    ('  {"prompt" : "padded"}\n ', None), ('{"prompt":NaN}', "Invalid request body"),
    ("prompt=plain text", "Invalid request body"), ('{"prompt":"caf\\u00e9 \\ud83d\\ude00"}', None),
]


def _requests(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")


def test_error_table(spark):
    got = {r.request_id: r for r in validate_prompts(_requests(spark, [b for b, _ in CASES])).collect()}
    for i, (body, error) in enumerate(CASES):
        assert got[i].error == error, body
        assert check(body)[0] == error, body
    assert got[35].prompt == "café \U0001F600"
    assert got[1].prompt == " "


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_python_rules(spark, folder):
    table = pq.read_table(f"{data(folder)}/gen_requests.parquet").to_pylist()
    bodies = {r["request_id"]: r["body"] for r in table}
    expected_checks = [(rid, *check(b)) for rid, b in bodies.items()]
    expected_parse = [(rid, *decode(b)) for rid, b in bodies.items()]
    assert_same_rows(plans.validate_prompts(spark, data(folder)).collect(), expected_checks)
    assert_same_rows(plans.parse_requests(spark, data(folder)).collect(), expected_parse)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_test_backend_query(spark, name):
    folder = data(name)
    table = pq.read_table(f"{folder}/gen_requests.parquet").to_pylist()
    expected = []
    for rid, body in {r["request_id"]: r["body"] for r in table}.items():
        error, prompt = check(body)
        expected.append((rid, None if error else [" ".join(prompt.split(" ")[:8])]))
    assert_same_rows(plans.generate_text_test_backend(spark, folder).collect(), expected)


def test_outcome_counts(spark):
    folder = data("odd")
    table = pq.read_table(f"{folder}/gen_requests.parquet").to_pylist()
    errors = [check(b)[0] or "answered" for b in {r["request_id"]: r["body"] for r in table}.values()]
    expected = [(o, errors.count(o)) for o in plans.OUTCOMES]
    assert_same_rows(plans.response_outcome_counts(spark, folder).collect(), expected)


def test_parse_keeps_every_row(spark):
    df = _requests(spark, [b for b, _ in CASES])
    assert parse_requests(df).count() == len(CASES)
    assert parse_requests(df).where(F.col("body_ok").isNull()).count() == 0
