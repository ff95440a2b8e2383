"""How many requests wait for a model at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.operators.model_log import latest_model_outputs

HOUR = 3_600_000_000
#: Steps of one model are sorted together for so many microseconds at a time: a minute. An
#: hour must be a whole number of slots.
SLOT = 60_000_000


def waiting_peaks(requests: DataFrame, outputs: DataFrame, slot: int = SLOT) -> DataFrame:
    """Per model and UTC hour the most requests that waited at one moment (`peak`), and the
    earliest such moment (`peak_at`). Hours in which none waited have no row.

    A request waits from receipt up to, but not including, the end of its latest attempt.
    `requests` has one row per request_id; log rows of unknown requests don't count.

    Every wait is a step up and a step down. The steps of each short slot are added up first;
    running sums over the slots tell how many wait when a slot begins, so a busy model's steps
    are summed one slot at a time, in many tasks."""
    latest = latest_model_outputs(outputs.select("request_id", "attempt", "model", "finished_at"))
    waits = (requests.select("request_id", F.unix_micros("received_at").alias("begin")).join(latest, "request_id")
             .select("model", "begin", F.unix_micros("finished_at").alias("end")).where("end > begin"))
    step = F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")),
                             F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    steps = (waits.select("model", step.alias("event")).groupBy("model", "event.at").agg(F.sum("event.step").alias("step"))
             .withColumn("slot", F.floor(F.col("at") / slot)))
    in_order = Window.partitionBy("model").orderBy("slot")
    slots = (steps.groupBy("model", "slot").agg(F.sum("step").alias("change"), F.min("at").alias("first"), F.max("at").alias("last"))
             .withColumn("after", F.sum("change").over(in_order)).withColumn("next", F.lead("first").over(in_order)))
    before = slots.select("model", "slot", (F.col("after") - F.col("change")).alias("before"))
    running = F.sum("step").over(Window.partitionBy("model", "slot").orderBy("at"))
    changed = (steps.withColumn("running", running).join(before, ["model", "slot"])
               .select("model", F.floor(F.col("at") / HOUR).alias("hour"), "at", (F.col("before") + F.col("running")).alias("waiting")))
    # hours that begin between two steps start with those who still wait; no hour begins within a slot
    from_hour, to_hour = F.floor(F.col("last") / HOUR) + 1, F.floor((F.col("next") - 1) / HOUR)
    begun = (slots.where((F.col("after") > 0) & (from_hour <= to_hour))
             .select("model", F.explode(F.sequence(from_hour, to_hour)).alias("hour"), "after")
             .select("model", "hour", (F.col("hour") * HOUR).alias("at"), F.col("after").alias("waiting")))
    best = (changed.union(begun).where("waiting > 0").groupBy("model", "hour")
            .agg(F.max(F.struct(F.col("waiting"), (-F.col("at")).alias("back"))).alias("best")))
    return best.select("model", F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), F.col("best.waiting").alias("peak"),
                       F.timestamp_micros(-F.col("best.back")).alias("peak_at"))
