"""Requests still waiting for the model, kept current as requests and the
model service's log arrive.

After a stop of the model service, the requests to send again are the valid
ones with no log row. The batch query finds them with an anti join over both
whole tables; this stream keeps the same answer up to date instead.

Both streams are reduced to one row per event: a valid request gives
(request_id, received_at), a log row gives (request_id, logged). Their union
is aggregated on request_id with max and bool_or, which ignore repeats, so
redelivered requests and repeated log rows need no separate copy removal.
The aggregate's state holds one row per request_id seen. Each batch writes
the request ids it changed (update mode) to its own folder, and
`current_unanswered` keeps the latest row per request id that is valid and
not logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlight import schemas
from ledgerlight.operators.requests import validate_prompts
from ledgerlight.session import run_folder
from ledgerlight.streaming.changes import change_writer, latest_rows
from ledgerlight.streaming.common import prefer_rocksdb_state, read_table_stream, start

_STATUS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("logged", T.BooleanType()),
])


def request_status(requests: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per request_id: received_at of its valid request (null if none seen)
    and whether the log has a row for it. Works on batch or streaming input."""
    valid = (validate_prompts(requests.select("request_id", "body", "received_at"))
             .where(F.col("error").isNull())
             .select("request_id", "received_at", F.lit(False).alias("logged")))
    logged = outputs.select("request_id", F.lit(None).cast("timestamp").alias("received_at"),
                            F.lit(True).alias("logged"))
    return valid.unionByName(logged).groupBy("request_id").agg(
        F.max("received_at").alias("received_at"), F.bool_or("logged").alias("logged"))


def unanswered_request_stream(spark: SparkSession, requests_dir: str, outputs_dir: str,
                              out_dir: str, checkpoint: str, requests_glob: str | None = None,
                              outputs_glob: str | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Track valid requests without a log row as Parquet files of requests
    and of log rows are added to their folders; read the current set with
    `current_unanswered(spark, out_dir)`.

    A batch run again after a failure replaces its own output folder, and
    the checkpoint holds the aggregate state, so a restart loses and repeats
    nothing."""
    prefer_rocksdb_state(spark)
    requests = read_table_stream(spark, requests_dir, schemas.GEN_REQUESTS, requests_glob)
    outputs = read_table_stream(spark, outputs_dir, schemas.MODEL_OUTPUTS, outputs_glob)

    writer = (request_status(requests, outputs).writeStream.outputMode("update")
              .foreachBatch(change_writer(out_dir, _STATUS_SCHEMA, "request_id")))
    return start(writer, checkpoint, available_now)


def current_unanswered(spark: SparkSession, out_dir: str) -> DataFrame:
    """request_id and received_at of every valid request with no log row, as
    of the last batch of the stream writing to `out_dir`."""
    latest = latest_rows(spark, out_dir, _STATUS_SCHEMA, "request_id")
    return (latest.where(F.col("received_at").isNotNull() & ~F.col("logged"))
            .select("request_id", "received_at"))


def unanswered_requests_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the gen_requests and model_outputs tables of `folder` through
    the stream into a new run folder; returns the requests left unanswered."""
    run = run_folder(spark, "unanswered_stream")
    q = unanswered_request_stream(spark, folder, folder, f"{run}/status", f"{run}/checkpoint",
                                  requests_glob="gen_requests.parquet",
                                  outputs_glob="model_outputs.parquet")
    q.awaitTermination()
    return current_unanswered(spark, f"{run}/status")
