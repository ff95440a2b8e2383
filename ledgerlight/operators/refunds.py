"""Refunds and the sales they may belong to; prices for sales recorded without revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.latest_before import latest_before
from ledgerlight.operators.stats import line_revenue_from_price
from ledgerlight.schemas import PRODUCT_TOTAL


def refund_matches(purchases: DataFrame) -> DataFrame:
    """Each refund (negative quantity) with the latest earlier sale of its product, and whether
    it paid back more per unit than that sale charged.

    `overpaid` compares exactly, by multiplying instead of dividing; it is null without a sale or
    if either revenue is null. Copies of a transaction are identical and give one row."""
    columns = ["txn_id", "product", "quantity", "revenue", "sold_at"]
    found = latest_before(purchases.select(*columns), "product", "sold_at", "txn_id", asks=F.col("quantity") < 0,
                          offers=F.col("quantity") > 0, value=F.struct("txn_id", "quantity", "revenue"))
    units = lambda quantity: F.col(quantity).cast("decimal(19,0)")
    # both sides are multiplied by a negative and a positive quantity, which turns the comparison round
    overpaid = F.col("revenue") * units("latest.quantity") < F.col("latest.revenue") * units("quantity")
    return found.select("txn_id", "product", "sold_at", F.col("latest.txn_id").alias("sale_txn_id"),
                        overpaid.alias("overpaid")).distinct()


def priced_revenue(purchases: DataFrame) -> DataFrame:
    """A unit price and an estimated revenue for each transaction without revenue.

    The price is the transaction's own, else that of its product's latest earlier transaction
    with a price. The estimate is quantity times price, null if either is unknown."""
    columns = ["txn_id", "product", "quantity", "unit_price", "revenue", "sold_at"]
    found = latest_before(purchases.select(*columns), "product", "sold_at", "txn_id", asks=F.col("revenue").isNull(),
                          offers=F.col("unit_price").isNotNull(), value=F.col("unit_price"))
    priced = found.withColumn("unit_price", F.coalesce("unit_price", "latest"))
    return priced.select("txn_id", "product", "unit_price",
                         line_revenue_from_price().cast(PRODUCT_TOTAL).alias("estimated_revenue")).distinct()
