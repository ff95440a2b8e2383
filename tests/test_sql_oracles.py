"""Each query against its equivalent SQL, run by DuckDB on the same tables."""

import pytest
from pyspark.sql import functions as F

from ledgerlight.plans import daily_stats, purchases, requests, shared_tables
from table_rows import assert_same_rows, data, spark_rows, sql_rows

PAIRS = [
    (requests.requests_distinct, requests.REQUESTS_DISTINCT_SQL),
    (requests.latest_model_outputs, requests.LATEST_MODEL_OUTPUTS_SQL),
    (requests.first_completion, requests.FIRST_COMPLETION_SQL),
    (requests.model_call_summary, requests.MODEL_CALL_SUMMARY_SQL),
    (requests.answer_waits, requests.ANSWER_WAITS_SQL),
    (requests.unlikely_completions, requests.UNLIKELY_COMPLETIONS_SQL),
    (purchases.purchases_distinct, purchases.PURCHASES_DISTINCT_SQL),
    (purchases.product_stats, purchases.PRODUCT_STATS_SQL),
    (purchases.product_stats_from_price, purchases.PRODUCT_STATS_FROM_PRICE_SQL),
    (purchases.product_stats_by_sale_day, purchases.PRODUCT_STATS_BY_SALE_DAY_SQL),
    (purchases.classify_products, purchases.CLASSIFY_PRODUCTS_SQL),
    (purchases.classify_by_quantity, purchases.CLASSIFY_BY_QUANTITY_SQL),
    (purchases.recommend_actions, purchases.RECOMMEND_ACTIONS_SQL),
    (purchases.product_analysis, purchases.PRODUCT_ANALYSIS_SQL),
    (purchases.sales_summary, purchases.SALES_SUMMARY_SQL),
    (purchases.category_distribution, purchases.CATEGORY_DISTRIBUTION_SQL),
    (purchases.best_performer, purchases.BEST_PERFORMER_SQL),
    (purchases.top_products, purchases.TOP_PRODUCTS_SQL),
    (purchases.write_product_stats, purchases.WRITE_PRODUCT_STATS_SQL),
    (purchases.sales_stats_job, purchases.SALES_STATS_JOB_SQL),
    (purchases.sales_workflow_job, purchases.SALES_WORKFLOW_JOB_SQL),
    (purchases.product_spellings, purchases.PRODUCT_SPELLINGS_SQL),
    (purchases.refund_matches, purchases.REFUND_MATCHES_SQL),
    (purchases.complete_revenue_job, purchases.COMPLETE_REVENUE_JOB_SQL),
    (purchases.demand_forecast, purchases.DEMAND_FORECAST_SQL),
    (daily_stats.late_sales_refresh, daily_stats.LATE_SALES_REFRESH_SQL),
    (purchases.described_products, purchases.DESCRIBED_PRODUCTS_SQL),
    (shared_tables.lineitem_product_tiers, shared_tables.LINEITEM_PRODUCT_TIERS_SQL),
    (shared_tables.lineitem_sales_report, shared_tables.LINEITEM_SALES_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, folder, query, sql):
    assert_same_rows(query(spark, data(folder)).collect(), sql_rows(data(folder), sql))


def test_sale_day_ignores_session_time_zone(spark):
    folder = data("odd")
    expected = spark_rows(purchases.product_stats_by_sale_day(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = spark_rows(purchases.product_stats_by_sale_day(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, expected)


def test_sale_day_totals_add_up_to_product_totals(spark):
    folder = data("sf0.01")
    by_day = purchases.product_stats_by_sale_day(spark, folder)
    summed = by_day.groupBy("product").agg(
        F.sum("total_revenue").alias("r"), F.sum("transaction_count").alias("n"))
    whole = purchases.sales_stats_job(spark, folder).select(
        "product", "total_revenue", "transaction_count")
    assert_same_rows(spark_rows(summed), spark_rows(whole))


def test_lineitem_report_figures(spark):
    row = shared_tables.lineitem_sales_report(spark, data("sf0.01")).collect()[0]
    assert tuple(row) == (2000, __import__("decimal").Decimal("3183256271.63"),
                          __import__("decimal").Decimal("1591628.14"), 700, 703, 597, 706)


def test_report_matches_parts(spark):
    folder = data("odd")
    report = purchases.analysis_report(spark, folder).collect()[0]
    summary = purchases.sales_summary(spark, folder).collect()[0]
    dist = dict(tuple(r) for r in purchases.category_distribution(spark, folder).collect())
    best = purchases.best_performer(spark, folder).collect()
    assert tuple(summary) == tuple(report.summary)[:3]
    assert report.summary.category_distribution == dist
    assert (report.best_performer.asDict() if report.best_performer else None) == (
        best[0].asDict() if best else None)
    written = purchases.write_report(spark, folder).collect()[0]
    assert written == report


def test_approx_count_within_five_percent(spark):
    folder = data("odd")
    exact = sql_rows(folder, "SELECT COUNT(DISTINCT product) FROM purchases")[0][0]
    approx = purchases.approx_product_count(spark, folder).collect()[0].approx_products
    assert abs(approx - exact) <= 0.05 * exact
