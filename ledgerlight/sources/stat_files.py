"""Reading product statistics out of hand-off files kept in a table.

Each row of the stat_files table is one whole file. A file is readable when
it is empty or blank, or is one JSON array of objects, or is JSON Lines with
one object per non-blank line (a trailing CR is dropped). Every record must
have product as a string, total_revenue and avg_quantity as numbers, and
total_quantity and transaction_count as integers, each also null or missing.
One bad record makes the whole file unreadable: a half-readable hand-off
file is quarantined, never half-loaded.

Each file is first cut into the text of its records: lines, or the elements of
its array, which may be of any size. They are spread over a hash of (file_id,
record_no) and checked and read there by JSON expressions in the JVM, so one file
holding a large share of all records is checked by many tasks. An anti join on the
unreadable file ids then drops whole files.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.json_values import (
    is_null_or_kind, is_null_or_whole_number, json_kind, let, member, single_json_value)
from ledgerlight.schemas import PRODUCT_TOTAL
from ledgerlight.session import checkpointed, ship_package

RECORD_FIELDS = ["product", "total_revenue", "total_quantity", "transaction_count", "avg_quantity"]


def _record_ok(rec: Column) -> Column:
    return ((json_kind(rec) == "object")
            & is_null_or_kind(member(rec, "product"), "string")
            & is_null_or_kind(member(rec, "total_revenue"), "number")
            & is_null_or_kind(member(rec, "avg_quantity"), "number")
            & is_null_or_whole_number(member(rec, "total_quantity"))
            & is_null_or_whole_number(member(rec, "transaction_count"))
            & _fits(rec, "total_revenue", PRODUCT_TOTAL.simpleString())
            & _fits(rec, "total_quantity", "bigint")
            & _fits(rec, "transaction_count", "bigint"))


def _fits(rec: Column, name: str, kind: str) -> Column:
    """False when a number is too large for its column, which would make it null."""
    return F.try_variant_get(rec, f"$.{name}", kind).isNotNull() | is_null_or_kind(member(rec, name))


def _record(rec: Column) -> Column:
    return F.struct(
        F.try_variant_get(rec, "$.product", "string").alias("product"),
        F.try_variant_get(rec, "$.total_revenue", PRODUCT_TOTAL.simpleString()).alias("total_revenue"),
        F.try_variant_get(rec, "$.total_quantity", "bigint").alias("total_quantity"),
        F.try_variant_get(rec, "$.transaction_count", "bigint").alias("transaction_count"),
        F.try_variant_get(rec, "$.avg_quantity", "double").alias("avg_quantity"),
    )


_GAP = re.compile(r"[ \t\n\r]*")
_BATCH = 10_000


def _elements(text: str) -> Iterator[str | None]:
    """The text of each element of a JSON array; ends with None if it is not one.

    Numbers stay text here, so their size doesn't matter."""
    decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
    at = _GAP.match(text, _GAP.match(text).end() + 1).end()
    more = text[at:at + 1] != "]"
    while more:
        try:
            _, end = decode(text, at)
        except (ValueError, RecursionError):
            yield None
            return
        yield text[at:end]
        at = _GAP.match(text, end).end()
        more = text[at:at + 1] == ","
        if more:
            at = _GAP.match(text, at + 1).end()
    if text[at:at + 1] != "]" or _GAP.match(text, at + 1).end() < len(text):
        yield None


def _record_texts(text: str | None) -> Iterator[str | None]:
    """The text of each record of a file, and None where it can't be read."""
    if text is None:
        yield None
    elif text.lstrip(" \t\n\r").startswith("["):
        yield from _elements(text)
    else:
        for line in text.split("\n"):
            if line.strip(" \t\n\r\x0b\f"):
                yield line.removesuffix("\r")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file_id", "record_no", "line"]
    types = [pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        rows = ((file_id.as_py(), k, line) for file_id, text in zip(batch["file_id"], batch["content"], strict=True)
                for k, line in enumerate(_record_texts(text.as_py()), 1))
        part: list = []
        for row in rows:
            part.append(row)
            if len(part) == _BATCH:
                yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names=names)
                part = []
        if part:
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names=names)


def _record_units(stat_files: DataFrame, content: str = "content") -> DataFrame:
    """file_id, record_no and the text of each record, spread over a hash of
    (file_id, record_no). A file without content, or whose array is not one, has
    a record with a null text."""
    ship_package(stat_files.sparkSession)
    return (stat_files.select("file_id", F.col(content).alias("content"))
            .mapInArrow(_cut, "file_id long, record_no long, line string")
            .repartition("file_id", "record_no"))


def _checked(units: DataFrame) -> DataFrame:
    """file_id, record_no, whether the record keeps the rules, and its fields; one JSON parse each.

    The check is a column and not a filter, because a filter would be pushed below the spreading
    shuffle and run where the file is read."""
    read = let(single_json_value(F.col("line")), lambda rec: F.struct(
        F.coalesce(rec.isNotNull() & _record_ok(rec), F.lit(False)).alias("ok"), _record(rec).alias("rec")))
    return units.select("file_id", "record_no", read.alias("_read")).select(
        "file_id", "record_no", F.col("_read.ok").alias("_ok"), F.col("_read.rec").alias("_rec"))


def _unreadable_ids(checked: DataFrame) -> DataFrame:
    """file_id of every file with a record that breaks the rules, once. The aggregate has a
    partial step, so a file with many records sends one row per task."""
    per_file = checked.groupBy("file_id").agg(F.bool_or(~F.col("_ok")).alias("_any_bad"))
    return per_file.where("_any_bad").select("file_id")


def checked_records(stat_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, unreadable): the spread records of every file, not yet
    filtered, and the file_id of every unreadable file. Pass both to
    `drop_unreadable`; a job can write the ids first and pass them read back.

    Every file is cut and every record parsed once, here; both results start from what that gave."""
    checked = checkpointed(_checked(_record_units(stat_files)))
    return checked.select("file_id", "record_no", "_rec"), _unreadable_ids(checked)


def drop_unreadable(records: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Records of `checked_records` whose file is not among the `unreadable`
    file ids (null-safe), with the statistics fields as columns."""
    bad = unreadable.select(F.col("file_id").alias("_bad"))
    kept = records.join(bad, records["file_id"].eqNullSafe(bad["_bad"]), "left_anti")
    return kept.select("file_id", "record_no", *[F.col(f"_rec.{f}").alias(f) for f in RECORD_FIELDS])


def read_product_stats(stat_files: DataFrame) -> DataFrame:
    """Records of all readable hand-off files; unreadable files give no rows."""
    return drop_unreadable(*checked_records(stat_files))


def stat_file_rejects(stat_files: DataFrame) -> DataFrame:
    """file_id, path and written_at of every unreadable hand-off file."""
    bad = _unreadable_ids(_checked(_record_units(stat_files))).withColumnRenamed("file_id", "_bad")
    files = stat_files.select("file_id", "path", "written_at")
    return files.join(bad, files["file_id"].eqNullSafe(bad["_bad"]), "left_semi")
