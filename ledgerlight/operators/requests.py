"""Decoding and checking prompt requests.

A request body should be a JSON object with a string member `prompt`; other
members (sampling options, user ids) carry no meaning. Decoding and checking
run in the JVM over Spark's VARIANT type, so no Python worker sees the
bodies and the check never drops a row: it marks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.json_values import json_kind, let, member, single_json_value

INVALID_BODY = "Invalid request body"
NO_PROMPT = "No prompt provided"
NOT_A_STRING = "Prompt must be a string"
NO_COMPLETION = "No completion returned"


def _decode(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds the struct column _d: body_ok, prompt_kind, prompt, error and
    valid_prompt, all from one decoding of the body.

    body_ok: the body is exactly one JSON object (only white space around it)
    with no key repeated in any object. prompt_kind: 'absent' when no member
    is named exactly `prompt`, else its JSON type ('null', 'string', 'number',
    'boolean', 'array', 'object'); null when not body_ok. prompt: the decoded
    string for a string prompt, untrimmed; else null. Adds no VARIANT column,
    so the result can cross into Python.
    """
    text = F.col(body)

    def from_value(v):
        def from_prompt(pv):
            def from_kind(kind):
                def from_prompt_text(text):
                    error = prompt_error(v.isNotNull(), kind, _falsy(pv, kind, text))

                    def result(err):
                        return F.struct(
                            v.isNotNull().alias("body_ok"),
                            kind.alias("prompt_kind"),
                            text.alias("prompt"),
                            err.alias("error"),
                            F.when(err.isNull(), text).alias("valid_prompt"))
                    return let(error, result)
                return let(F.when(kind == "string", F.try_variant_get(pv, "$", "string")),
                           from_prompt_text)
            return let(F.when(v.isNotNull(), F.coalesce(json_kind(pv), F.lit("absent"))),
                       from_kind)
        return let(member(v, "prompt"), from_prompt)

    decoded = let(F.when(text.rlike(r"^[ \t\n\r]*\{"), single_json_value(text)), from_value)
    return requests.withColumn("_d", decoded)


def parse_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds body_ok, prompt_kind and prompt; see `_decode`."""
    decoded = _decode(requests, body)
    return (decoded.withColumn("body_ok", F.col("_d.body_ok"))
            .withColumn("prompt_kind", F.col("_d.prompt_kind"))
            .withColumn("prompt", F.col("_d.prompt"))
            .drop("_d"))


def _falsy(pv, kind, text):
    """Python-style falsiness of the prompt value: null, "", 0, false, [], {};
    `text` is the prompt string when the value is a string."""
    return (F.when(kind.isNull(), F.lit(None).cast("boolean"))
            .when(kind.isin("absent", "null"), F.lit(True))
            .when(kind == "string", text == "")
            .when(kind == "number", F.try_variant_get(pv, "$", "double") == 0)
            .when(kind == "boolean", ~F.try_variant_get(pv, "$", "boolean"))
            .when(kind == "array", F.size(F.try_variant_get(pv, "$", "array<variant>")) == 0)
            .when(kind == "object", F.schema_of_variant(pv) == "OBJECT<>")
            .otherwise(F.lit(False)))


def prompt_error(body_ok, prompt_kind, falsy):
    """The error that keeps a request from the model, or null."""
    return (F.when(~F.coalesce(body_ok, F.lit(False)), F.lit(INVALID_BODY))
            .when(falsy, F.lit(NO_PROMPT))
            .when(prompt_kind != "string", F.lit(NOT_A_STRING)))


def validate_prompts(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds `error` and `prompt` (the prompt string when error is null).

    'Invalid request body' for a null, empty, malformed or non-object body or
    a repeated key; 'No prompt provided' for a missing or falsy prompt (null,
    "", a number equal to zero, false, [], {}); 'Prompt must be a string' for
    any other non-string. Any non-empty string is valid, untrimmed.
    """
    decoded = _decode(requests, body)
    return (decoded.withColumn("error", F.col("_d.error"))
            .withColumn("prompt", F.col("_d.valid_prompt"))
            .drop("_d"))
