"""A sample sales table, for demonstrations and load tests of the pipeline.

Rows come from `spark.range`, and every column is a hash of the row id and
the seed, so the table is the same whatever the number of partitions or
tasks, and generating it needs no driver-side data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.schemas import MONEY


def _draw(seed: int, salt: int, k: int):
    """Deterministic value in [0, k) per row id."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt)), F.lit(k))


def generate_sales(spark: SparkSession, n_rows: int, n_products: int, seed: int = 0,
                   partitions: int | None = None) -> DataFrame:
    """`n_rows` sales of `n_products` products: product `product_<n>`,
    quantity 1..50, and revenue = quantity * a per-product unit price of
    1.00..100.00, as DECIMAL(18,2)."""
    ids = spark.range(0, n_rows, numPartitions=partitions) if partitions else spark.range(n_rows)
    product_no = _draw(seed, 1, n_products)
    price_cents = F.pmod(F.xxhash64(product_no, F.lit(seed), F.lit(2)), F.lit(9901)) + 100
    quantity = _draw(seed, 3, 50) + 1
    return ids.select(
        F.concat(F.lit("product_"), product_no.cast("string")).alias("product"),
        quantity.cast("bigint").alias("quantity"),
        (quantity * price_cents / 100).cast(MONEY).alias("revenue"),
    )
