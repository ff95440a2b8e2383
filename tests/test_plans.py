"""Plan shape: what is read, what is shuffled, where Python runs."""
from ledgerlight.plans import purchases, requests
from table_rows import data


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_read_three_columns(spark):
    plan = _plan(purchases.product_stats(spark, data("sf0.01")))
    assert "ReadSchema: struct<product:string,quantity:bigint,revenue:decimal(18,2)>" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_report_has_no_join_and_no_python(spark):
    plan = _plan(purchases.analysis_report(spark, data("sf0.01")))
    assert "Join" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_check_runs_in_the_jvm(spark):
    plan = _plan(requests.validate_prompts(spark, data("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapIn" not in plan


def test_quick_model_needs_no_further_shuffle(spark):
    plan = _plan(requests.generate_text_test_backend(spark, data("sf0.01")))
    assert plan.count("Exchange") == 1 and "MapInArrow" in plan


def test_refunds_shuffle_each_value_of_a_sale_once(spark):
    lines = _plan(purchases.refund_matches(spark, data("sf0.01"))).splitlines()
    dealt = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning(product#" in line and "_slot#" in line]
    assert len(dealt) == 1 and "revenue#" in dealt[0] and "struct(" not in dealt[0]
