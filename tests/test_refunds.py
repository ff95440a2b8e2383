"""Latest earlier rows of a key, and the jobs that use them. Sales are made up for the tests."""

import random
from decimal import Decimal as D

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlight.operators import forecast
from ledgerlight.operators.latest_before import latest_before
from ledgerlight.plans import sales
from table_rows import assert_same_rows, data


def test_latest_before_in_slots_of_any_size(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice(["a", "a", "a", "b", None]), rng.randrange(200), rng.random() < 0.3, rng.random() < 0.4) for k in range(400)]
    table = spark.createDataFrame(rows, "id long, name string, second long, asks boolean, offers boolean")
    table = table.withColumn("at", F.timestamp_seconds("second"))
    want = []
    for k, name, second, asks, _ in rows:
        earlier = [(-s, i) for i, n, s, _, offers in rows if offers and n == name and s < second and name is not None]
        if asks:
            want.append((k, min(earlier)[1] if earlier else None))
    for slot, together in ((1_000_000, 0), (17_000_000, 0), (17_000_000, 120), (10**12, 0), (17_000_000, 400)):
        got = latest_before(table, "name", "at", "id", F.col("asks"), F.col("offers"), F.col("id"), slot, together)
        assert got.columns == [*table.columns, "latest"]
        assert_same_rows(got.select("id", "latest").collect(), want)


def test_completed_purchases_keep_recorded_revenue(spark, tmp_dir):
    path = f"{data('odd')}/purchases.parquet"
    estimates = {r.txn_id: r.estimated_revenue for r in sales.complete_revenue_job(spark, path, tmp_dir).collect()}
    want = {r["txn_id"]: r | {"revenue": estimates[r["txn_id"]] if r["revenue"] is None else r["revenue"]}
            for r in pq.read_table(path).to_pylist()}
    written = spark.read.parquet(f"{tmp_dir}/purchases").toArrow().to_pylist()
    assert len(written) == len(want) and {r["txn_id"]: r for r in written} == want
    assert sum(v is not None for v in estimates.values()) > 1


def test_forecast_of_a_short_history(spark):
    rows = [(1, "a", 4, "2026-01-05 23:59:59"), (2, "a", None, "2026-01-06 00:00:00"), (3, None, -1, "2026-01-07 12:00:00"), (4, "late", 9, "2026-02-01 00:00:00")]
    sold = spark.createDataFrame(rows, "txn_id long, product string, quantity long, at string").withColumn("sold_at", F.to_timestamp("at"))
    span = forecast.sale_dates(sold.where("txn_id < 4"))
    got = {(r.product, str(r.day)): r.forecast_quantity for r in forecast.demand_forecast(sold, span).collect()}
    assert len(got) == 21 and {k: v for k, v in got.items() if v} == {("a", "2026-01-12"): 4.0, (None, "2026-01-14"): -1.0}
    assert forecast.demand_forecast(sold.limit(0), forecast.sale_dates(sold.limit(0))).count() == 0


def test_forecast_beats_last_week_on_held_out_days(spark):
    rng = random.Random(8)
    rows = [(d, "a", max(0, round(20 + 10 * (d % 7 == 5) + rng.gauss(0, 6)))) for d in range(20 * 7)]
    sold = spark.createDataFrame(rows, "txn_id long, product string, quantity long").withColumn("sold_at", F.timestamp_seconds(F.col("txn_id") * 86_400))
    true = [q for _, _, q in rows]
    ours = naive = D(0)
    for week in range(8, 20):
        history = forecast.sale_dates(sold.where(F.col("txn_id") < week * 7))
        for k, r in enumerate(forecast.demand_forecast(sold, history).orderBy("day").collect()):
            ours += abs(D(r.forecast_quantity) - true[week * 7 + k])
            naive += abs(D(true[week * 7 + k - 7]) - true[week * 7 + k])
    assert ours < naive * D("0.9")
