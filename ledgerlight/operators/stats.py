"""Per-product sales statistics and the one-row summary over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.rounding import half_up_ratio_decimal, half_up_ratio_double
from ledgerlight.schemas import GRAND_TOTAL, PRODUCT_TOTAL


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def _grouped_stats(sales: DataFrame, keys: list, quantity, revenue) -> DataFrame:
    rev = _col(revenue)
    qty = _col(quantity).cast("bigint")
    grouped = sales.groupBy(*keys).agg(
        F.sum(rev).alias("_rev"),
        F.sum(qty).alias("total_quantity"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count(qty).alias("_qty_rows"),
    )
    return grouped.select(
        *grouped.columns[:len(keys)],
        F.col("_rev").cast(PRODUCT_TOTAL).alias("total_revenue"),
        "total_quantity",
        "transaction_count",
        half_up_ratio_double(F.col("total_quantity"), F.col("_qty_rows")).alias("avg_quantity"),
    )


def product_stats(sales: DataFrame, product="product", quantity="quantity",
                  revenue="revenue") -> DataFrame:
    """Per product: total_revenue, total_quantity, transaction_count and
    avg_quantity (mean of non-null quantity, half-up to two places).

    Sums skip nulls and are null when a product has no value; a null product
    is its own group. `revenue` may be a column name or any Column, such as
    quantity * unit_price. Money is summed as decimal, never as double.

    Plan: one hash aggregate with a partial (map-side) step, so a product that
    holds a large share of the rows still sends one row per map task.
    """
    return _grouped_stats(sales, [_col(product).alias("product")], quantity, revenue)


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone.

    Whole days are counted from the epoch in microseconds (pmod keeps days
    before 1970 right), so no time-zone rule is applied."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def product_stats_by_day(sales: DataFrame, sold_at="sold_at", product="product",
                         quantity="quantity", revenue="revenue") -> DataFrame:
    """product_stats per product and UTC sale day (`sale_day`).

    Rows are placed by when they were sold, not when they were loaded, so a
    row loaded days late still adds to its own day. Plan: one aggregate on
    (product, sale_day) with a partial step, as in product_stats.
    """
    keys = [_col(product).alias("product"), utc_day(sold_at).alias("sale_day")]
    return _grouped_stats(sales, keys, quantity, revenue)


def line_revenue_from_price(quantity="quantity", unit_price="unit_price") -> Column:
    """Exact line revenue quantity * unit_price, null when either is null."""
    return _col(quantity).cast("decimal(20,0)") * _col(unit_price)


def product_stats_from_price(sales: DataFrame, product="product", quantity="quantity",
                             unit_price="unit_price") -> DataFrame:
    """product_stats with revenue computed as quantity times unit price."""
    return product_stats(sales, product, quantity,
                         line_revenue_from_price(quantity, unit_price))


def sales_summary(stats: DataFrame) -> DataFrame:
    """One row: total_products, total_revenue (0.00 without any product total)
    and avg_revenue_per_product (over products, half-up, null without products)."""
    agg = stats.agg(F.count(F.lit(1)).alias("total_products"),
                    F.sum("total_revenue").alias("_rev"))
    total = F.coalesce(F.col("_rev"), F.lit(0)).cast(GRAND_TOTAL)
    return agg.select(
        "total_products",
        total.alias("total_revenue"),
        half_up_ratio_decimal(total, F.col("total_products")).alias("avg_revenue_per_product"),
    )


def merge_product_stats(records: DataFrame, file_id="file_id") -> DataFrame:
    """Combine statistics records of the same product across hand-off files.

    Sums of the non-null totals and counts (null if none), avg_quantity
    recomputed as total_quantity / transaction_count half-up, and file_count,
    the number of distinct files that list the product.
    """
    grouped = records.groupBy("product").agg(
        F.sum("total_revenue").alias("_rev"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("transaction_count").alias("transaction_count"),
        F.count_distinct(_col(file_id)).alias("file_count"),
    )
    return grouped.select(
        "product",
        F.col("_rev").cast(PRODUCT_TOTAL).alias("total_revenue"),
        "total_quantity",
        "transaction_count",
        half_up_ratio_double(F.col("total_quantity"), F.col("transaction_count")).alias("avg_quantity"),
        "file_count",
    )


def approx_product_count(sales: DataFrame, product="product", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null products (HyperLogLog++).

    Each task keeps a fixed-size sketch and only sketches are merged, so the
    cost does not grow with the number of products. With rsd=0.01 the standard
    error is 1%.
    """
    return sales.agg(F.approx_count_distinct(_col(product), rsd).cast("double")
                     .alias("approx_products"))
