"""Sales analysis over the shared order-line table.

Order lines are read as sales: product = part key, quantity = whole units,
revenue = extended price. Thresholds: at least 1,700,000 of revenue is a High
performer, at least 1,400,000 a Medium one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions import sql_text as sql
from ledgerlight.functions.tiers import HIGH, LOW, MEDIUM
from ledgerlight.operators.report import analysis_report
from ledgerlight.operators.stats import product_stats
from ledgerlight.plans.sales import product_analysis
from ledgerlight.sources.tables import lineitem_as_sales, table_path

HIGH_REVENUE = 1_700_000
MEDIUM_REVENUE = 1_400_000


def _analysis(spark: SparkSession, folder: str) -> DataFrame:
    stats = product_stats(lineitem_as_sales(spark, table_path(folder, "lineitem")))
    return product_analysis(stats, HIGH_REVENUE, MEDIUM_REVENUE)


def lineitem_product_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Each part's statistics, tier and recommended action."""
    return _analysis(spark, folder)


def lineitem_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Product count, revenue, mean per product, tier counts and best product,
    flattened from the nested report."""
    report = analysis_report(_analysis(spark, folder))
    dist = F.col("summary.category_distribution")
    return report.select(
        F.col("summary.total_products").alias("total_products"),
        F.col("summary.total_revenue").alias("total_revenue"),
        F.col("summary.avg_revenue_per_product").alias("avg_revenue_per_product"),
        dist[HIGH].alias("high_count"),
        dist[MEDIUM].alias("medium_count"),
        dist[LOW].alias("low_count"),
        F.col("best_performer.product").alias("best_product"),
    )


# Equivalent SQL (DuckDB, tables registered as views under their names).

_SALES = ("(SELECT l_partkey AS product, CAST(l_quantity AS BIGINT) AS quantity, "
          "CAST(l_extendedprice AS DECIMAL(18,2)) AS revenue FROM lineitem)")
_TIERED = (f"SELECT *, {sql.tier('total_revenue', HIGH_REVENUE, MEDIUM_REVENUE)} AS category "
           f"FROM ({sql.stats_select(_SALES)})")

LINEITEM_PRODUCT_TIERS_SQL = f"SELECT *, {sql.action('category')} AS recommendation FROM ({_TIERED})"

LINEITEM_SALES_REPORT_SQL = (
    "SELECT COUNT(*) AS total_products, "
    "CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(38,2)) AS total_revenue, "
    f"{sql.mean_decimal('COALESCE(SUM(total_revenue), 0)', 'COUNT(*)')} AS avg_revenue_per_product, "
    "COUNT(*) FILTER (WHERE category = 'High Performer') AS high_count, "
    "COUNT(*) FILTER (WHERE category = 'Medium Performer') AS medium_count, "
    "COUNT(*) FILTER (WHERE category = 'Low Performer') AS low_count, "
    f"(SELECT product FROM ({_TIERED}) WHERE total_revenue IS NOT NULL "
    "ORDER BY total_revenue DESC, product ASC NULLS FIRST LIMIT 1) AS best_product "
    f"FROM ({_TIERED})")
