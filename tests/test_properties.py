"""Laws that hold for any sales table: checked on random small tables with
nulls, negatives, zeros and repeated keys."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlight.functions.rounding import half_up_ratio_decimal, half_up_ratio_double
from ledgerlight.operators.report import analysis_report
from ledgerlight.operators.stats import product_stats
from ledgerlight.plans.sales import product_analysis

SALES = "product string, quantity bigint, revenue decimal(18,2)"

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "é", "c" * 40])),
        st.one_of(st.none(), st.integers(-50, 5000)),
        st.one_of(st.none(), st.decimals(min_value=-1000, max_value=100000, places=2,
                                         allow_nan=False, allow_infinity=False)),
    ),
    max_size=40,
)


def python_stats(rows):
    groups = {}
    for p, q, r in rows:
        groups.setdefault(p, []).append((q, r))
    out = {}
    for p, items in groups.items():
        qs = [q for q, _ in items if q is not None]
        rs = [r for _, r in items if r is not None]
        avg = None if not qs else float(
            (Decimal(sum(qs)) / len(qs)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        out[p] = (sum(rs) if rs else None, sum(qs) if qs else None, len(items), avg)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_statistics_and_laws(spark, rows):
    df = spark.createDataFrame(rows, SALES)
    got = {r.product: (r.total_revenue, r.total_quantity, r.transaction_count, r.avg_quantity)
           for r in product_stats(df).collect()}
    assert got == python_stats(rows)
    same = {r.product: tuple(r)[1:] for r in product_stats(df.repartition(5)).collect()}
    assert same == got
    report = analysis_report(product_analysis(product_stats(df), 20000, 2000)).collect()[0]
    s = report.summary
    assert sum(s.category_distribution.values()) == s.total_products == len(got)
    assert s.total_revenue == sum((r for r, _, _, _ in got.values() if r is not None), Decimal(0))


def test_means_of_very_large_totals_are_exact(spark):
    row = spark.sql("select 199999999999999999.80BD money, 200000000000000000L units, 1L one").select(
        half_up_ratio_decimal(F.col("money"), F.col("one")).alias("money"),
        half_up_ratio_double(F.col("units"), F.col("one")).alias("units")).first()
    assert str(row.money) == "199999999999999999.80" and row.units == 2e17
