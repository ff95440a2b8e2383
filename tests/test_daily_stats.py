"""The stored daily statistics after several loads."""

import os
from datetime import UTC, datetime

from pyspark.sql import functions as F

from ledgerlight.operators.stats import product_stats_by_day
from ledgerlight.plans.daily_stats import read_daily_stats, refresh_daily_stats
from ledgerlight.plans.sales import transactions
from ledgerlight.sources.tables import read_purchases
from table_rows import assert_same_rows, data


def _files(store):
    return {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns
            for base, _, names in os.walk(store) for name in names if name.endswith(".parquet")}


def test_loads_touch_only_their_days(spark, tmp_dir):
    purchases, store = read_purchases(spark, f"{data('sf0.01')}/purchases.parquet"), f"{tmp_dir}/store"
    edges = [None, datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 3, 2, tzinfo=UTC)]
    for since, until in zip(edges, edges[1:] + [datetime(2026, 3, 3, tzinfo=UTC)]):
        now = purchases.where(F.col("loaded_at") < F.lit(until))
        before = _files(store)
        report = refresh_daily_stats(now, store, since).collect()
        touched = {f"day={r.day}" for r in report}
        after = _files(store)
        for path in before.keys() | after.keys():
            assert (before.get(path) == after.get(path)) == (path.split("/")[-2] not in touched)
        fresh = product_stats_by_day(transactions(now, "sold_at")).select("product", "total_revenue", "total_quantity", "transaction_count", "avg_quantity", "sale_day")
        assert_same_rows(read_daily_stats(spark, store).collect(), fresh.collect())
    assert 1 < len(touched) < 40
    again = refresh_daily_stats(now, store, since).collect()
    assert_same_rows(again, report)
    assert_same_rows(read_daily_stats(spark, store).collect(), fresh.collect())
