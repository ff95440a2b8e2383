"""Strict JSON decoding as JVM column expressions, over Spark's VARIANT type.

`try_parse_json` rejects invalid JSON and repeated keys in any object, but it
stops after the first value and ignores whatever follows. `single_json_value`
closes that gap: it parses ``[<text>,<h>]`` where ``h`` is a 64-bit hash of the
text and accepts the result only when element 1 is exactly ``h``. Any text
after the first value ends up in element 1 or breaks the parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
WHOLE_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"


def let(value: Column, body) -> Column:
    """body(v) with `value` computed once and bound to v.

    The optimizer inlines column aliases into filters and later projections,
    which would repeat an expensive expression (a JSON parse) once per use;
    a lambda over a one-element array evaluates it exactly once."""
    return F.transform(F.array(value), body)[0]


def single_json_value(text: Column) -> Column:
    """VARIANT of `text` when it holds exactly one JSON value with only JSON
    white space around it and no repeated key in any object; else null."""
    def check(h):
        wrapped = F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(","), h.cast("string"), F.lit("]")))
        return let(wrapped, lambda w: F.when(F.try_variant_get(w, "$[1]", "bigint") == h,
                                             F.try_variant_get(w, "$[0]", "variant")))
    return let(F.xxhash64(text), check)


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT: 'null', 'string', 'number', 'boolean', 'array'
    or 'object'; SQL null when the value is absent."""
    def of_type(t):
        return (F.when(t.isNull(), F.lit(None).cast("string"))
                .when(t == "VOID", F.lit("null"))
                .when(t == "STRING", F.lit("string"))
                .when(t == "BOOLEAN", F.lit("boolean"))
                .when(t.startswith("ARRAY"), F.lit("array"))
                .when(t.startswith("OBJECT"), F.lit("object"))
                .when(t.rlike(NUMBER_TYPES), F.lit("number"))
                .otherwise(F.lit("other")))
    return let(F.schema_of_variant(value), of_type)


def member(obj: Column, name: str) -> Column:
    """Member `name` (case-sensitive) of a VARIANT object, or null if absent."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def is_null_or_kind(value: Column, *kinds: str) -> Column:
    """True when the member is absent, JSON null, or one of `kinds`."""
    k = json_kind(value)
    return k.isNull() | k.isin("null", *kinds)


def is_null_or_whole_number(value: Column) -> Column:
    """True when the member is absent, JSON null, or a number without a fraction,
    however it is written: 3, 3.0 or 3e0."""
    number = F.try_variant_get(value, "$", "double")
    return let(F.schema_of_variant(value),
               lambda t: t.isNull() | (t == "VOID") | t.rlike(WHOLE_NUMBER_TYPES)
               | (t.isin("DOUBLE", "FLOAT") & (number == F.rint(number))))
