"""For each asking row, the latest offering row before it with the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a busy key are sorted together for so many microseconds at a time: an hour.
SLOT = 3_600_000_000
#: A key with more rows is busy. Windows of up to so many rows stay in memory by default.
TOGETHER = 4096
#: Most busy keys that every task is told. Any further key holds less than 1/100,000 of the rows.
BUSY_KEYS = 100_000


def latest_before(rows: DataFrame, key: str, at: str, tie: str, asks: Column, offers: Column,
                  value: Column, slot: int = SLOT, together: int = TOGETHER) -> DataFrame:
    """The rows of which `asks` is true, with a column `latest`: the `value` of the row with the
    same `key` and the latest `at` before their own, among those of which `offers` is true.
    Of several at that time, the one with the smallest `tie` (a whole number) counts.

    `latest` is null if there is none or the key is null. Repeated rows change nothing, but each
    asking row is returned as often as it comes.

    A key with more than `together` rows is not sorted in one task: its rows meet only within each
    slot of time. What came before a slot is found from one row per busy key and slot."""
    offers = offers & F.col(key).isNotNull()
    busy = (rows.groupBy(F.col(key).alias("_busy")).count().where((F.col("count") > together) & F.col("_busy").isNotNull())
            .orderBy(F.desc("count"), "_busy").limit(BUSY_KEYS).select("_busy"))
    micros = F.unix_micros(at)
    in_slots = F.col("_busy").isNotNull() | F.col(key).isNull()
    slotted = (rows.where(asks | offers).join(F.broadcast(busy), F.col(key) == F.col("_busy"), "left")
               .withColumn("_slot", F.when(in_slots, F.floor(micros / slot))))
    offer = F.when(offers, F.struct(micros.alias("at"), F.bitwise_not(F.col(tie)).alias("first"), value.alias("value")))

    slots = slotted.where("_busy IS NOT NULL").groupBy(F.col("_busy").alias("_key"), F.col("_slot").alias("_own")).agg(
        F.max(offer).alias("_best"), F.bool_or(asks).alias("_asked"))
    before = Window.partitionBy("_key").orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slots.withColumn("_earlier", F.max("_best").over(before)).where("_asked").select("_key", "_own", "_earlier")

    # dealt out before the offers are built, so that the shuffle carries each value once; to a set number
    # of tasks, since rows grow again after it and tasks merged by their shuffled size would hold too many
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = slotted.drop("_busy").repartition(tasks, key, "_slot").withColumn("_at", micros)
    inside = Window.partitionBy(key, "_slot").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    asking = dealt.withColumn("_inside", F.max(offer).over(inside)).where(asks)
    found = asking.join(earlier, (F.col(key) == F.col("_key")) & (F.col("_slot") == F.col("_own")), "left")
    return found.select(*(F.col(f"`{c}`") for c in rows.columns), F.coalesce("_inside", "_earlier")["value"].alias("latest"))
