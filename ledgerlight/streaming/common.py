"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Deduplication state holds one key per transaction or request seen, which
    grows with the stream; RocksDB keeps it on local disk with checkpointed
    changes instead of in executor memory."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def read_table_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                      file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files appended to `source_dir`, as a stream with a declared
    schema. `file_glob` picks files by name, for folders holding other tables."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def dedup_stream(stream: DataFrame, key: str, event_time: str | None = None,
                 horizon: str | None = None) -> DataFrame:
    """Drop redelivered copies across micro-batches.

    Without `horizon` every key seen is remembered, which is exact whatever
    the delay of a copy. With `event_time` and `horizon` (for example
    "30 days") keys are forgotten once the watermark passes them, bounding the
    state; choose it only when copies are known to arrive within the horizon."""
    if horizon:
        return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark([key])
    return stream.dropDuplicates([key])


def start(query_writer, checkpoint: str, available_now: bool = True):
    """Start a stream writer on its checkpoint; with `available_now` it drains
    what is there (in as many batches as the source allows) and stops."""
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
