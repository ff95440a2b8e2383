"""Sales operators on small hand-made tables: the golden sample, boundaries,
ties, nulls and empty input."""

import json
import os
from decimal import Decimal as D

import pytest

from ledgerlight.operators.ranking import best_performer, top_products
from ledgerlight.operators.report import analysis_report
from ledgerlight.operators.stats import product_stats, product_stats_from_price, sales_summary
from ledgerlight.operators.tiers import category_distribution, classify_products
from ledgerlight.plans.sales import product_analysis

SALES = "product string, quantity bigint, revenue decimal(18,2)"

GOLDEN = [("product_A", 100, D("1250.00")), ("product_A", 110, D("1375.00")),
          ("product_B", 40, D("400.00")), ("product_B", 85, D("850.00")),
          ("product_C", 250, D("1250.00")), ("product_C", 280, D("1400.00")),
          ("product_C", 300, D("1500.00"))]

EDGE = ([("tie_a", 1, D("3000.00")), ("tie_b", 1, D("3000.00")), ("at_medium", 1, D("2000.00")),
         ("below", 1, D("1999.99")), ("no_revenue", 2, None), (None, 1, D("10.00")),
         ("refund", -1, D("-5.00")), ("half", 1, D("1.00"))]
        + [("half", 0, D("0.00"))] * 7)


def _analysis(spark, rows):
    return product_analysis(product_stats(spark.createDataFrame(rows, SALES)), 3000, 2000)


def test_golden_statistics(spark):
    got = {r.product: r for r in _analysis(spark, GOLDEN).collect()}
    c = got["product_C"]
    assert (c.total_revenue, c.total_quantity, c.transaction_count, c.avg_quantity) == (
        D("4150.00"), 830, 3, 276.67)
    assert c.category == "High Performer"
    assert c.recommendation == "Increase inventory and marketing"
    assert (got["product_A"].category, got["product_A"].avg_quantity) == ("Medium Performer", 105.0)
    assert (got["product_B"].category, got["product_B"].avg_quantity) == ("Low Performer", 62.5)


def test_golden_report(spark):
    report = analysis_report(_analysis(spark, GOLDEN)).collect()[0]
    s = report.summary
    assert (s.total_products, s.total_revenue, s.avg_revenue_per_product) == (3, D("8025.00"), D("2675.00"))
    assert s.category_distribution == {"High Performer": 1, "Medium Performer": 1, "Low Performer": 1}
    assert report.best_performer.product == "product_C"
    assert report.best_performer.recommendation == "Increase inventory and marketing"


def test_edge_cases(spark):
    got = {r.product: r for r in _analysis(spark, EDGE).collect()}
    assert got["tie_a"].category == got["tie_b"].category == "High Performer"
    assert got["at_medium"].category == "Medium Performer"
    assert got["below"].category == "Low Performer"
    assert got["no_revenue"].total_revenue is None and got["no_revenue"].category == "Low Performer"
    assert got[None].total_revenue == D("10.00") and got[None].category == "Low Performer"
    assert (got["refund"].total_revenue, got["refund"].total_quantity) == (D("-5.00"), -1)
    assert got["half"].avg_quantity == 0.13
    report = analysis_report(_analysis(spark, EDGE)).collect()[0]
    s = report.summary
    assert (s.total_products, s.total_revenue, s.avg_revenue_per_product) == (8, D("10005.99"), D("1250.75"))
    assert s.category_distribution == {"High Performer": 2, "Medium Performer": 1, "Low Performer": 5}
    assert report.best_performer.product == "tie_a"


def test_empty_input(spark):
    report = analysis_report(_analysis(spark, [])).collect()[0]
    s = report.summary
    assert (s.total_products, s.total_revenue, s.avg_revenue_per_product) == (0, D("0.00"), None)
    assert s.category_distribution == {"High Performer": 0, "Medium Performer": 0, "Low Performer": 0}
    assert report.best_performer is None
    dist = category_distribution(classify_products(product_stats(spark.createDataFrame([], SALES)), 3, 2))
    assert sorted(tuple(r) for r in dist.collect()) == [
        ("High Performer", 0), ("Low Performer", 0), ("Medium Performer", 0)]
    assert best_performer(_analysis(spark, [])).count() == 0
    summary = sales_summary(product_stats(spark.createDataFrame([], SALES))).collect()[0]
    assert tuple(summary) == (0, D("0.00"), None)


def test_null_product_wins_tie(spark):
    rows = [(None, 1, D("50.00")), ("a", 1, D("50.00")), ("b", 1, D("10.00")), ("c", 1, None)]
    best = best_performer(_analysis(spark, rows)).collect()
    assert len(best) == 1 and best[0].product is None
    report = analysis_report(_analysis(spark, rows)).collect()[0]
    assert report.best_performer.product is None
    top = top_products(product_stats(spark.createDataFrame(rows, SALES)), 10).collect()
    assert [(r.rank, r.product) for r in top] == [(1, None), (2, "a"), (3, "b")]


def test_half_up_rounding_is_exact(spark):
    # 1.005 is not a double; a mean of exactly 1.005 must still round up
    rows = [("x", q, D("1.00")) for q in [1] * 199 + [2]]
    got = product_stats(spark.createDataFrame(rows, SALES)).collect()[0]
    assert got.avg_quantity == 1.01  # 201 / 200 = 1.005
    neg = [("x", -q, D("1.00")) for q in [1] * 199 + [2]]
    assert product_stats(spark.createDataFrame(neg, SALES)).collect()[0].avg_quantity == -1.01


def test_revenue_from_price(spark):
    rows = [("p", 3, D("1.10"), D("9.99")), ("p", None, D("2.00"), D("1.00")), ("p", 2, None, D("5.00"))]
    df = spark.createDataFrame(rows, "product string, quantity bigint, unit_price decimal(18,2), revenue decimal(18,2)")
    got = product_stats_from_price(df).collect()[0]
    assert (got.total_revenue, got.total_quantity, got.transaction_count) == (D("3.30"), 5, 3)


def test_sales_plan_stays_in_the_jvm(spark):
    df = _analysis(spark, GOLDEN)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_generated_sales_do_not_depend_on_partitions(spark):
    from ledgerlight.sources.generate import generate_sales
    a = product_stats(generate_sales(spark, 5000, 40, seed=3, partitions=1)).collect()
    b = product_stats(generate_sales(spark, 5000, 40, seed=3, partitions=7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == 40 and sum(r.transaction_count for r in a) == 5000
