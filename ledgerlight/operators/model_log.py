"""Working from the model service's log instead of calling the model again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.operators.generation import first_completion, format_responses
from ledgerlight.operators.stats import utc_day


def latest_model_outputs(outputs: DataFrame) -> DataFrame:
    """The log row with the highest attempt for each request, as stored.

    One aggregate on request_id (max_by, with a partial step before the
    shuffle); a request has at most a few attempts, so no group is large."""
    cols = outputs.columns
    latest = outputs.groupBy("request_id").agg(
        F.max_by(F.struct(*cols), F.col("attempt")).alias("_row"))
    return latest.select("_row.*")


def unanswered_requests(validated: DataFrame, outputs: DataFrame) -> DataFrame:
    """Valid requests (no error) without any log row for their request_id.

    An anti join on request_id; when `validated` is already partitioned by
    request_id (after deduplication) only the log side is shuffled. The log
    side is reduced to its distinct request ids first, with a partial step in
    every map task, so a request retried very often still sends one row per
    task and the join's build side holds one row per key."""
    valid = validated.where(F.col("error").isNull())
    logged = outputs.select("request_id").distinct()
    return valid.join(logged, "request_id", "left_anti")


def responses_from_model_log(validated: DataFrame, outputs: DataFrame) -> DataFrame:
    """Each request's response rebuilt from the log: requests that failed the
    check keep their error; valid ones take the first completion of their
    latest attempt (or 'No completion returned'); valid requests never logged
    are left out, and log rows of unknown requests are ignored."""
    latest = latest_model_outputs(outputs.select("request_id", "attempt", "model", "completions"))
    joined = validated.join(latest, "request_id", "left")
    kept = joined.where(F.col("error").isNotNull() | F.col("attempt").isNotNull())
    kept = kept.withColumn("model", F.when(F.col("error").isNull(), F.col("model")))
    answered = format_responses(first_completion(kept))
    return answered.select("request_id", "error", "result", "model", "response")


def model_call_summary(outputs: DataFrame) -> DataFrame:
    """Per model in the log: calls, distinct requests, retries (attempt > 1),
    calls without any completion (null or empty list), calls with more than
    one completion, and calls whose first completion is the empty string.

    One aggregate on the model name, with a partial step in every task; the
    distinct request count uses a second, partial-aggregated grouping on
    (model, request_id), so a busy model does not gather its calls in one task."""
    comps = F.col("completions")
    n = F.size(comps)
    return outputs.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("request_id").alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(comps.isNull() | (n == 0)).alias("no_completion"),
        F.count_if(n > 1).alias("several_completions"),
        F.count_if(F.get(comps, 0) == "").alias("empty_first_completion"),
    )


def answer_waits(requests: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per UTC day of receipt and model: answers, and the median, 95th percentile and
    longest wait in microseconds, from receipt to the end of the latest attempt.

    `requests` has one row per request_id. The percentiles are waits that occurred. To
    find them without sorting a busy day in one task, waits are first counted per second;
    only those in the seconds that hold a percentile are then ranked."""
    latest = latest_model_outputs(outputs.select("request_id", "attempt", "model", "finished_at"))
    wait = F.unix_micros("finished_at") - F.unix_micros("received_at")
    waits = (requests.select("request_id", "received_at").join(latest, "request_id")
             .select(utc_day("received_at").alias("day"), "model", wait.alias("wait"))
             .withColumn("second", F.floor(F.col("wait") / 1_000_000)))
    seconds = waits.groupBy("day", "model", "second").agg(
        F.count(F.lit(1)).alias("n"), F.max("wait").alias("longest"))
    group = Window.partitionBy("day", "model")
    up_to = F.sum("n").over(group.orderBy("second"))
    seconds = (seconds.withColumn("before", up_to - F.col("n"))
               .withColumn("answers", F.sum("n").over(group))
               .withColumn("max_wait_us", F.max("longest").over(group)))
    # the rank of each percentile among the waits of its second; others fall outside 1..n
    for name, percent in (("r50", 50), ("r95", 95)):
        rank = F.ceil(F.col("answers") * percent / F.lit(100).cast("decimal(3,0)"))
        seconds = seconds.withColumn(name, rank - F.col("before"))
    holding = seconds.where(F.col("r50").between(1, F.col("n")) | F.col("r95").between(1, F.col("n")))
    s = holding.select(F.col("day").alias("_day"), F.col("model").alias("_model"),
                       F.col("second").alias("_second"), "answers", "max_wait_us", "r50", "r95")
    ranked = waits.join(s, F.col("day").eqNullSafe(F.col("_day")) & F.col("model").eqNullSafe(F.col("_model"))
                        & (F.col("second") == F.col("_second")))
    rank = F.row_number().over(Window.partitionBy("day", "model", "second").orderBy("wait"))
    return ranked.withColumn("rank", rank).groupBy("day", "model").agg(
        F.first("answers").alias("answers"),
        F.max(F.when(F.col("rank") == F.col("r50"), F.col("wait"))).alias("median_wait_us"),
        F.max(F.when(F.col("rank") == F.col("r95"), F.col("wait"))).alias("p95_wait_us"),
        F.first("max_wait_us").alias("max_wait_us"))
