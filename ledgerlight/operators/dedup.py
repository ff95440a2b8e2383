"""Dropping redelivered copies of rows.

Both functions are for tables whose rows sharing a key are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row. A hash aggregate on the whole row, with a
    partial step before the shuffle; preferred when nothing downstream joins
    on the key (dropping on a key alone keeps the other columns with first(),
    which cannot use a hash aggregate for strings and falls back to sorting)."""
    return df.distinct()


def distinct_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key value. The result is hash-partitioned on the key, so a
    later join or aggregate on the same key needs no second shuffle."""
    return df.dropDuplicates(list(keys))
