"""Column expressions for the words of a text, evaluated by Spark itself."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: What separates words: space and the control characters 9 to 13.
SPACE = r"[\x20\x09-\x0D]"


def words(text: str | Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")
