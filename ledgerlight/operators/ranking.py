"""Top products by revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _revenue_order(metric: str):
    return [F.col(metric).desc(), F.col("product").asc_nulls_first()]


def best_performer(analysis: DataFrame, metric: str = "total_revenue") -> DataFrame:
    """At most one row: the product with the highest non-null `metric`, ties to
    the smallest product with a null product first.

    Plans as a distributed top-1 (TakeOrderedAndProject): each task keeps its
    best row and only those are merged."""
    return (analysis.where(F.col(metric).isNotNull())
            .orderBy(*_revenue_order(metric)).limit(1))


def top_products(stats: DataFrame, n: int = 10, metric: str = "total_revenue") -> DataFrame:
    """The n products with the highest non-null `metric`, with rank 1..n.

    A distributed top-n keeps n rows per task; the rank is numbered over the
    n merged rows only."""
    order = _revenue_order(metric)
    top = stats.where(F.col(metric).isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product", metric)
