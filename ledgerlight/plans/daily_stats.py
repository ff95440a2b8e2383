"""A stored table of statistics per product and sale day, kept current load by load."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight import schemas
from ledgerlight.operators.stats import product_stats_by_day, utc_day
from ledgerlight.plans.sales import transactions
from ledgerlight.session import run_folder
from ledgerlight.sources.tables import read_purchases, table_path

DAILY_STATS = T.StructType([*schemas.PRODUCT_STATS.fields, T.StructField("day", T.DateType())])
#: The second load of `late_sales_refresh` begins here.
SECOND_LOAD = datetime(2026, 6, 1, tzinfo=UTC)


def read_daily_stats(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(DAILY_STATS).parquet(store)


def refresh_daily_stats(purchases: DataFrame, store: str, since: datetime | None = None) -> DataFrame:
    """Bring the statistics in `store` up to date after a load: rows with `loaded_at` from `since`
    on, or all. `purchases` holds all rows up to now, those of the load included.

    Only the UTC sale days that the load touches are read, computed and replaced; files of other days stay as
    they are. The new files of a day replace its old ones only when all are written, so a stopped
    load can be run again, and one that is repeated changes nothing. Each transaction counts once.

    Returns one row per touched day: `day`, and the transactions and revenue of it before the load
    and after."""
    new = F.lit(True) if since is None else F.col("loaded_at") >= F.lit(since)
    touched = F.broadcast(purchases.where(new).select(utc_day("sold_at").alias("day")).distinct())  # at most the days there are
    sold = transactions(purchases.withColumn("day", utc_day("sold_at")).join(touched, "day", "left_semi"), "sold_at", "loaded_at", "day")
    stats = product_stats_by_day(sold).withColumnRenamed("sale_day", "day").select(*DAILY_STATS.names)
    # large days are spread over several files, small ones put together in a task
    (stats.hint("rebalance", "day").write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(store))
    revenue = lambda rows: F.sum(F.when(rows, F.col("revenue"))).cast(schemas.PRODUCT_TOTAL)
    return sold.groupBy("day").agg(
        F.count_if(~new).alias("transactions_before"), F.count(F.lit(1)).alias("transactions_after"),
        revenue(~new).alias("revenue_before"), revenue(F.lit(True)).alias("revenue_after"))


def late_sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the statistics of the first load in a new run folder, then refresh them with the second;
    returns the days that the second one touched."""
    purchases, store = read_purchases(spark, table_path(folder, "purchases")), run_folder(spark, "daily_stats")
    refresh_daily_stats(purchases.where(F.col("loaded_at") < F.lit(SECOND_LOAD)), store)
    return refresh_daily_stats(purchases, store, SECOND_LOAD)


LATE_SALES_REFRESH_SQL = """
SELECT CAST(sold_at AS DATE) AS day, COUNT(*) FILTER (NOT late) AS transactions_before, COUNT(*) AS transactions_after,
CAST(SUM(revenue) FILTER (NOT late) AS DECIMAL(28,2)) AS revenue_before, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue_after
FROM (SELECT DISTINCT *, loaded_at >= TIMESTAMP '2026-06-01 00:00:00' AS late FROM purchases) GROUP BY day HAVING bool_or(late)"""
