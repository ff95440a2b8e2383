"""Forecasts of daily demand from exponentially smoothed weekdays."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.stats import utc_day


def sale_dates(sales: DataFrame, sold_at: str = "sold_at") -> tuple[date, date] | None:
    """The first and the last UTC date with a sale; none in an empty table."""
    first, last = sales.agg(F.min(utc_day(sold_at)), F.max(utc_day(sold_at))).first()
    return None if first is None else (first, last)


def demand_forecast(sales: DataFrame, history: tuple[date, date] | None, smoothing: float = 0.2) -> DataFrame:
    """Each product's expected quantity on each of the seven days after `history`, the first and
    last date to learn from. `sales` has one row per transaction; others than those of the
    history don't count, but each product in `sales` gets a forecast.

    A day's forecast is the smoothed quantity of its weekday: the first week's quantity, moved
    towards each later week's by the share `smoothing`. Days without sales have quantity 0,
    refunds are negative, and a weekday that the history lacks gives 0.

    Smoothing is a weighted sum whose weights depend on the date alone. So one aggregate over
    the transactions gives all forecasts, without a table of days or a row per day."""
    first, last = history or (date(1970, 1, 1),) * 2
    day = utc_day("sold_at")
    since, left = F.date_diff(day, F.lit(first)), F.date_diff(F.lit(last), day)
    weeks = F.floor(left / 7)
    weight = F.when(since < 7, 1.0).otherwise(smoothing) * F.pow(F.lit(1 - smoothing), weeks)
    share = F.when((since >= 0) & (left >= 0), F.col("quantity") * weight)
    sums = sales.groupBy("product").agg(*(
        F.coalesce(F.sum(F.when(F.pmod(left, F.lit(7)) == (7 - ahead) % 7, share)), F.lit(0.0)).alias(f"_{ahead}")
        for ahead in range(1, 8)))
    days = F.array(*(F.struct(F.lit(last + timedelta(ahead)).alias("day"), F.col(f"_{ahead}").alias("forecast_quantity"))
                     for ahead in range(1, 8)))
    return sums.select("product", F.explode(days).alias("_day")).select("product", "_day.*")
