"""Changes of level against a search of all cuts. Sales are made up for the tests."""

from datetime import date
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest

from ledgerlight.operators.revenue_shifts import best_cuts, midranks, revenue_shifts
from ledgerlight.plans import purchases
from table_rows import data


def _all_cuts(series, min_days, price):
    n, best = len(series), None
    for k in range(n // min_days):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= min_days:
                cost = sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + k * (price * np.log(n) * series.var() + 1e-9)
                if best is None or cost < best[0] - 1e-9:
                    best = cost, list(cuts)
    return best


@pytest.mark.parametrize("min_days", [2, 3])
def test_cuts_are_the_best_of_all(min_days):
    series = midranks(np.random.default_rng(4).integers(0, 5, (60, 10)) + 6 * (np.arange(10) > 5) * (np.arange(60)[:, None] % 2))
    for row, cuts in zip(series, best_cuts(series, min_days, 0.6), strict=True):
        cost, _ = _all_cuts(row, min_days, 0.6)
        edges = [0, *cuts, 10]
        mine = sum(((row[a:b] - row[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + len(cuts) * (0.6 * np.log(10) * row.var() + 1e-9)
        assert mine == pytest.approx(cost) and min(np.diff(edges)) >= min_days


def test_equal_values_share_their_rank():
    assert midranks(np.array([[5, 1, 5, 0], [2, 2, 2, 2]])).tolist() == [[2.5, 1, 2.5, 0], [1.5] * 4]


def test_shifts_of_products(spark):
    rng = np.random.default_rng(1)
    rows = []
    for k in range(100):
        day = date.fromordinal(date(2026, 1, 1).toordinal() + k)
        rows += [("rose", day, D(int(rng.integers(900, 1100)) + 1000 * (k >= 60))), ("steady", day, D(int(rng.integers(900, 1100)) + 90_000 * (k == 50))),
                 (None, day, D(5) if k < 30 else None)]
    daily = spark.createDataFrame(rows, "product string, sale_day date, total_revenue decimal(28,2)")
    got = {(r.product, r.day): (r.revenue_before, r.revenue_after) for r in revenue_shifts(daily, (date(2026, 1, 1), date(2026, 4, 10))).collect()}
    assert set(got) == {("rose", date(2026, 3, 2)), (None, date(2026, 1, 31))} and got[None, date(2026, 1, 31)] == (D(5), D(0))
    before = [r for p, d, r in rows if p == "rose" and d < date(2026, 3, 2)]
    assert abs(got["rose", date(2026, 3, 2)][0] - sum(before) / 60) <= D("0.005")
    assert revenue_shifts(daily.limit(0), None).count() == 0


def test_busy_products_of_a_table(spark):
    assert purchases.revenue_shifts(spark, data("sf0.01")).count() > 0
