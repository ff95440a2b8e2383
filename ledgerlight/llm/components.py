"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlight.llm.storage import delete_table, write_table
from ledgerlight.session import run_folder


def dealt_anew(key: str | Column) -> Column:
    """A join key that equal keys share but no earlier shuffle was dealt by.
    Both sides of the join are then shuffled for it, and adaptive execution
    can split a key that holds many rows."""
    return F.bitwise_not(key)


def components(links: DataFrame) -> DataFrame:
    """Columns `node` and `component`, the smallest node that links lead to.

    `links` has two long columns, the ends of each link, in any order and with
    any repeats. Nodes that are the smallest of their component, or have no
    links, have no row. Links with a null end are ignored.

    Each round ties the larger neighbours of every node to its smallest one, then
    its smaller neighbours, until nothing changes. The number of rounds grows
    with the logarithm of the longest path."""
    a, b = (F.col(c) for c in links.columns)
    spark = links.sparkSession
    path = run_folder(spark, "links")
    links = write_table(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), path)
    before = None
    while (now := _digest(links)) != before:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        links = (_joined(both, least).where("to > node")
                 .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        last, path = path, run_folder(spark, "links")
        links = write_table(_joined(links, least).where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
                            .union(least).distinct(), path)
        delete_table(spark, last)
        before = now
    return links.withColumnRenamed("to", "component")


def _joined(links: DataFrame, least: DataFrame) -> DataFrame:
    least = least.withColumnRenamed("node", "own")
    return links.join(least, dealt_anew("node") == dealt_anew("own")).drop("own")


def _digest(links: DataFrame) -> tuple:
    """Changes when the links do."""
    mixed = F.xxhash64("node", "to")
    return tuple(links.agg(F.count("*"), F.sum(mixed.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(mixed, 32))).first())
