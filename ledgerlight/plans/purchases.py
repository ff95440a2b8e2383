"""Queries over the purchases table (sales transactions as loaded).

Each function takes the session and the folder that holds the tables and
returns a DataFrame. Store thresholds: a product with at least 20,000.00 of
revenue is a High performer, at least 2,000.00 a Medium one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions import sql_text as sql
from ledgerlight.operators import (
    forecast, learned_tiers, ranking, refunds, report, revenue_shifts as shifts, spellings, stats, tiers)
from ledgerlight.operators.dedup import drop_copies
from ledgerlight.plans import sales
from ledgerlight.session import run_folder
from ledgerlight.sources import json_files
from ledgerlight.sources.tables import read_purchases, table_path

HIGH_REVENUE = Decimal("20000.00")
MEDIUM_REVENUE = Decimal("2000.00")
HIGH_QUANTITY = 500
MEDIUM_QUANTITY = 100


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_purchases(spark, table_path(folder, "purchases"))


def _stats(spark, folder):
    return stats.product_stats(_purchases(spark, folder))


def _analysis(spark, folder):
    return sales.product_analysis(_stats(spark, folder), HIGH_REVENUE, MEDIUM_REVENUE)


def purchases_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One row per txn_id, every column as stored."""
    return drop_copies(_purchases(spark, folder))


def product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product statistics over every row as loaded."""
    return _stats(spark, folder)


def product_stats_by_sale_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and UTC sale day, the statistics of each transaction once."""
    return stats.product_stats_by_day(sales.transactions(_purchases(spark, folder), "sold_at"))


def product_stats_from_price(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product statistics with revenue recomputed as quantity * unit_price."""
    return stats.product_stats_from_price(_purchases(spark, folder))


def classify_products(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics plus revenue tier."""
    return tiers.classify_products(_stats(spark, folder), HIGH_REVENUE, MEDIUM_REVENUE)


def classify_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Tier on units sold: >= 500 High, >= 100 Medium, else Low."""
    totals = _stats(spark, folder).select("product", "total_quantity")
    return tiers.classify_products(totals, HIGH_QUANTITY, MEDIUM_QUANTITY, metric="total_quantity")


def recommend_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Product, tier and recommended action."""
    return _analysis(spark, folder).select("product", "category", "recommendation")


def product_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, tier and recommendation per product."""
    return _analysis(spark, folder)


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Product count, revenue and mean revenue per product."""
    return stats.sales_summary(_stats(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Products per tier, three rows."""
    classified = tiers.classify_products(_stats(spark, folder), HIGH_REVENUE, MEDIUM_REVENUE)
    return tiers.category_distribution(classified)


def best_performer(spark: SparkSession, folder: str) -> DataFrame:
    """The top product by revenue with its tier and action."""
    return ranking.best_performer(_analysis(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue, ranked."""
    return ranking.top_products(_stats(spark, folder).select("product", "total_revenue"), 10)


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nested summary and best-performer report."""
    return report.analysis_report(_analysis(spark, folder))


def learned_revenue_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Tiers from the best three-group split of product revenue totals."""
    totals = _stats(spark, folder).select("product", "total_revenue")
    return learned_tiers.learned_revenue_tiers(totals)


def approx_product_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct products."""
    return stats.approx_product_count(_purchases(spark, folder))


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report as JSON to a new run folder, then read it back."""
    out = run_folder(spark, "report")
    built = report.analysis_report(_analysis(spark, folder))
    json_files.write_report(built, out)
    return json_files.read_report(spark, out, built.schema)


def write_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the statistics as JSON to a new run folder, then read them back."""
    out = run_folder(spark, "product_stats")
    json_files.write_product_stats(_stats(spark, folder), out)
    return json_files.read_product_stats_json(spark, out)


def sales_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregation job, writing to a new run folder."""
    return sales.sales_stats_job(spark, table_path(folder, "purchases"),
                                 run_folder(spark, "sales_stats"))


def sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The end-to-end report job, writing to a new run folder."""
    return sales.sales_report_job(spark, table_path(folder, "purchases"),
                                  run_folder(spark, "sales_report"), HIGH_REVENUE, MEDIUM_REVENUE)


def sales_workflow_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics as JSON in a new run folder, then the analysis of that folder."""
    run = run_folder(spark, "sales_workflow")
    sales.sales_stats_job(spark, table_path(folder, "purchases"), f"{run}/stats")
    return sales.stats_analysis_job(spark, f"{run}/stats", f"{run}/analysis", HIGH_REVENUE, MEDIUM_REVENUE)


def product_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Products that are a rarer spelling of another one, and the revenue they hide."""
    return spellings.minor_spellings(sales.transaction_stats(_purchases(spark, folder)))


def refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each refund with the latest earlier sale of its product, and whether it paid back more."""
    return refunds.refund_matches(_purchases(spark, folder))


def complete_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write purchases with missing revenue filled in to a new run folder; returns what was filled."""
    return sales.complete_revenue_job(spark, table_path(folder, "purchases"), run_folder(spark, "completed_purchases"))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's expected daily quantity in the week after the last sale date."""
    sold = drop_copies(_purchases(spark, folder).select("txn_id", "product", "quantity", "sold_at"))
    return forecast.demand_forecast(sold, forecast.sale_dates(_purchases(spark, folder)))


def revenue_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a product's daily revenue moved to another level, with both levels."""
    return shifts.revenue_shifts(product_stats_by_sale_day(spark, folder), forecast.sale_dates(_purchases(spark, folder)))


def described_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products that are another product's name with a description after it."""
    return spellings.described_products(sales.transaction_stats(_purchases(spark, folder)))


# Equivalent SQL (DuckDB, over the tables registered as views under their
# names) stating what the queries above return; the tests compare them.

_STATS = sql.stats_select("purchases")
_TIER = sql.tier("total_revenue", "20000.00", "2000.00")

PURCHASES_DISTINCT_SQL = "SELECT DISTINCT * FROM purchases"

PRODUCT_STATS_SQL = _STATS

PRODUCT_STATS_FROM_PRICE_SQL = sql.stats_select(
    "(SELECT product, quantity, CAST(quantity AS DECIMAL(20,0)) * unit_price AS line_revenue "
    "FROM purchases)", revenue="line_revenue")

CLASSIFY_PRODUCTS_SQL = f"SELECT *, {_TIER} AS category FROM ({_STATS})"

CLASSIFY_BY_QUANTITY_SQL = (
    "SELECT product, CAST(SUM(quantity) AS BIGINT) AS total_quantity, "
    f"{sql.tier('SUM(quantity)', 500, 100)} AS category FROM purchases GROUP BY product")

PRODUCT_ANALYSIS_SQL = (
    f"SELECT *, {sql.action('category')} AS recommendation FROM ({CLASSIFY_PRODUCTS_SQL})")

RECOMMEND_ACTIONS_SQL = f"SELECT product, category, recommendation FROM ({PRODUCT_ANALYSIS_SQL})"

SALES_SUMMARY_SQL = (
    "SELECT COUNT(*) AS total_products, "
    "CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(38,2)) AS total_revenue, "
    f"{sql.mean_decimal('COALESCE(SUM(total_revenue), 0)', 'COUNT(*)')} AS avg_revenue_per_product "
    f"FROM ({_STATS})")

CATEGORY_DISTRIBUTION_SQL = (
    "SELECT t.category, COUNT(c.category) AS product_count FROM "
    "(VALUES ('High Performer'), ('Medium Performer'), ('Low Performer')) t(category) "
    f"LEFT JOIN ({CLASSIFY_PRODUCTS_SQL}) c ON c.category = t.category GROUP BY t.category")

BEST_PERFORMER_SQL = (
    f"SELECT * FROM ({PRODUCT_ANALYSIS_SQL}) WHERE total_revenue IS NOT NULL "
    "ORDER BY total_revenue DESC, product ASC NULLS FIRST LIMIT 1")

TOP_PRODUCTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product ASC NULLS FIRST) AS INTEGER) "
    "AS rank, product, total_revenue FROM "
    "(SELECT product, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue FROM purchases "
    "GROUP BY product) WHERE total_revenue IS NOT NULL "
    "ORDER BY total_revenue DESC, product ASC NULLS FIRST LIMIT 10")

SALES_STATS_JOB_SQL = sql.stats_select("(SELECT DISTINCT * FROM purchases)")

PRODUCT_STATS_BY_SALE_DAY_SQL = (
    "SELECT product, sale_day, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue, "
    "CAST(SUM(quantity) AS BIGINT) AS total_quantity, COUNT(*) AS transaction_count, "
    f"{sql.mean_double('SUM(quantity)', 'COUNT(quantity)')} AS avg_quantity FROM "
    "(SELECT DISTINCT *, DATE '1970-01-01' + CAST(floor(epoch_us(sold_at) / 86400000000) AS INTEGER) "
    "AS sale_day FROM purchases) GROUP BY product, sale_day")

WRITE_PRODUCT_STATS_SQL = _STATS

SALES_WORKFLOW_JOB_SQL = (
    f"SELECT *, {sql.action('category')} AS recommendation FROM "
    f"(SELECT *, {_TIER} AS category FROM ({SALES_STATS_JOB_SQL}))")

PRODUCT_SPELLINGS_SQL = (
    "SELECT product, main_product, transaction_count, total_revenue FROM "
    "(SELECT *, first_value(product) OVER (PARTITION BY translate(trim(product, ' '), "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') "
    "ORDER BY transaction_count DESC, product) AS main_product "
    f"FROM ({SALES_STATS_JOB_SQL}) WHERE product IS NOT NULL) WHERE product <> main_product")

REFUND_MATCHES_SQL = """
WITH t AS (SELECT DISTINCT * FROM purchases), s AS (SELECT * FROM t WHERE quantity > 0)
SELECT r.txn_id, r.product, r.sold_at, arg_min(s.txn_id, (-epoch_us(s.sold_at), s.txn_id)) AS sale_txn_id,
CAST(r.revenue AS DECIMAL(38,2)) * arg_min(s.quantity, (-epoch_us(s.sold_at), s.txn_id))
< CAST(r.quantity AS DECIMAL(38,2)) * first(s.revenue ORDER BY s.sold_at DESC, s.txn_id) AS overpaid
FROM t r LEFT JOIN s ON s.product = r.product AND s.sold_at < r.sold_at WHERE r.quantity < 0
GROUP BY r.txn_id, r.product, r.sold_at, r.revenue, r.quantity"""

COMPLETE_REVENUE_JOB_SQL = """
WITH t AS (SELECT DISTINCT * FROM purchases), p AS (SELECT * FROM t WHERE unit_price IS NOT NULL),
priced AS (SELECT r.txn_id, r.product, r.quantity,
coalesce(r.unit_price, arg_min(p.unit_price, (-epoch_us(p.sold_at), p.txn_id))) AS unit_price
FROM t r LEFT JOIN p ON p.product = r.product AND p.sold_at < r.sold_at WHERE r.revenue IS NULL
GROUP BY r.txn_id, r.product, r.quantity, r.unit_price)
SELECT txn_id, product, unit_price,
CAST(CAST(quantity AS DECIMAL(19,0)) * unit_price AS DECIMAL(28,2)) AS estimated_revenue FROM priced"""

DEMAND_FORECAST_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT txn_id, product, quantity, CAST(sold_at AS DATE) AS day FROM purchases),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM t),
daily AS (SELECT product, day, coalesce(sum(quantity), 0) AS quantity FROM t GROUP BY ALL),
days AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM span),
history AS (SELECT p.product, d.day, coalesce(daily.quantity, 0) AS quantity, (d.day - first_day) // 7 AS week,
(last_day - d.day) % 7 AS back FROM (SELECT DISTINCT product FROM t) p CROSS JOIN days d CROSS JOIN span
LEFT JOIN daily ON daily.product IS NOT DISTINCT FROM p.product AND daily.day = d.day),
smoothed AS (SELECT product, back, week, CAST(quantity AS DOUBLE) AS level FROM history WHERE week = 0
UNION ALL SELECT h.product, h.back, h.week, 0.2 * h.quantity + 0.8 * s.level FROM smoothed s
JOIN history h ON h.product IS NOT DISTINCT FROM s.product AND h.back = s.back AND h.week = s.week + 1)
SELECT p.product, last_day + CAST(7 - ahead.back AS INTEGER) AS day, coalesce(arg_max(level, week), 0) AS forecast_quantity
FROM (SELECT DISTINCT product FROM t) p CROSS JOIN (SELECT unnest(range(7)) AS back) ahead CROSS JOIN span
LEFT JOIN smoothed s ON s.product IS NOT DISTINCT FROM p.product AND s.back = ahead.back GROUP BY ALL"""

DESCRIBED_PRODUCTS_SQL = f"""
WITH s AS (SELECT product, transaction_count, total_revenue FROM ({SALES_STATS_JOB_SQL}) WHERE product IS NOT NULL)
SELECT d.product, arg_max(m.product, length(m.product)) AS main_product, d.transaction_count, d.total_revenue
FROM s d JOIN s m ON starts_with(d.product, m.product || ' ') AND trim(m.product, ' ') <> ''
AND trim(substr(d.product, length(m.product) + 2), ' ') <> '' GROUP BY ALL"""
