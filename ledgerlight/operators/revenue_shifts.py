"""Days on which a product's revenue moved to another level for good.

A product's days are cut into stretches of one level each. The best cut makes the days of
each stretch as alike as possible, and pays for every further stretch. Dynamic programming
finds it exactly. Days are compared by their ranks, so one bulk order can't pass for a new level.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.rounding import half_up_ratio_decimal
from ledgerlight.schemas import GRAND_TOTAL
from ledgerlight.session import ship_package

#: Products whose days are cut together.
_TOGETHER = 500


def revenue_shifts(daily: DataFrame, history: tuple[date, date] | None, min_days: int = 14, price: float = 3.0) -> DataFrame:
    """One row per product and day on which a new level began: `product`, `day`, and the mean daily
    revenue of the stretch before (`revenue_before`) and from that day on (`revenue_after`).

    `daily` has `total_revenue` per `product` and `sale_day`, once each. Days of the `history` (first and last
    date) without a row or revenue have none sold, others don't count. A stretch has at least `min_days`
    days, so shorter peaks are no shifts. A further stretch must explain `price` times the logarithm of the
    number of days, in variances; a higher price finds fewer shifts.

    A product's days travel as one row. There is one number for each day of the history at most, however
    many sales the product has."""
    ship_package(daily.sparkSession)
    first, last = history or (date(1970, 1, 1),) * 2
    days = (last - first).days + 1
    place = F.date_diff("sale_day", F.lit(first))
    cents = (F.col("total_revenue") * 100).cast("long")
    series = (daily.where((place >= 0) & (place < days) & F.col("total_revenue").isNotNull())
              .groupBy("product").agg(F.collect_list(F.struct(place.alias("place"), cents.alias("cents"))).alias("days")))
    found = series.mapInArrow(lambda batches: _shifts(batches, days, min_days, price),
                              "product string, place int, before long, days_before long, after long, days_after long")
    mean = lambda total, n: half_up_ratio_decimal((F.col(total) / F.lit(100).cast("decimal(3,0)")).cast(GRAND_TOTAL), F.col(n))
    return found.select("product", F.date_add(F.lit(first), F.col("place")).alias("day"),
                        mean("before", "days_before").alias("revenue_before"), mean("after", "days_after").alias("revenue_after"))


def _shifts(batches: Iterator[pa.RecordBatch], days: int, min_days: int, price: float) -> Iterator[pa.RecordBatch]:
    names = ["product", "place", "before", "days_before", "after", "days_after"]
    for batch in (whole.slice(k, _TOGETHER) for whole in batches for k in range(0, len(whole), _TOGETHER)):
        sold = np.zeros((len(batch), days), dtype=np.int64)
        lists = batch["days"]
        owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        entries = lists.flatten()
        sold[owner, entries.field("place").to_numpy()] = entries.field("cents").to_numpy()
        rows = []
        for k, cuts in enumerate(best_cuts(midranks(sold), min_days, price)):
            for before, at, after in zip([0, *cuts], cuts, [*cuts[1:], days]):
                rows.append((k, at, int(sold[k, before:at].sum()), at - before, int(sold[k, at:after].sum()), after - at))
        columns = np.array(rows, dtype=np.int64).reshape(-1, 6).T
        yield pa.record_batch([batch["product"].take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                              names=names)


def midranks(values: np.ndarray) -> np.ndarray:
    """The rank of each value in its row; equal ones share the mean of their ranks."""
    n = values.shape[1]
    order = np.argsort(values, axis=1, kind="stable")
    ordered = np.take_along_axis(values, order, axis=1)
    place = np.broadcast_to(np.arange(n), values.shape)
    new = np.diff(ordered, axis=1) != 0
    edge = np.ones((len(values), 1), dtype=bool)
    first = np.maximum.accumulate(np.where(np.hstack([edge, new]), place, 0), axis=1)
    last = np.minimum.accumulate(np.where(np.hstack([new, edge]), place, n)[:, ::-1], axis=1)[:, ::-1]
    ranks = np.empty(values.shape)
    np.put_along_axis(ranks, order, (first + last) / 2, axis=1)
    return ranks


def best_cuts(series: np.ndarray, min_days: int, price: float) -> list[list[int]]:
    """For each row the places where a new stretch begins, so that the squared distances to the
    stretches' means, plus the price of every cut, are least."""
    rows, days = series.shape
    sums, squares = (np.concatenate([np.zeros((rows, 1)), np.cumsum(x, axis=1)], axis=1) for x in (series, series ** 2))
    fee = price * np.log(max(days, 2)) * series.var(axis=1) + 1e-9
    least = np.full((rows, days + 1), np.inf)
    least[:, 0] = -fee
    begin = np.zeros((rows, days + 1), dtype=np.int32)
    for end in range(min_days, days + 1):
        size = end - np.arange(end - min_days + 1)
        apart = squares[:, end:end + 1] - squares[:, :len(size)] - (sums[:, end:end + 1] - sums[:, :len(size)]) ** 2 / size
        total = least[:, :len(size)] + apart + fee[:, None]
        begin[:, end] = total.argmin(axis=1)
        least[:, end] = total[np.arange(rows), begin[:, end]]
    found = []
    for row in begin:
        cuts, at = [], int(row[days])
        while at:
            cuts.append(at)
            at = int(row[at])
        found.append(cuts[::-1])
    return found
