"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlight.session import run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Tables written since `temporary_tables` was entered; None outside of it.
_written: list[str] | None = None


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the one that the cluster names for checkpoints, and
    read it back."""
    return write_table(df, run_folder(df.sparkSession, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` and read it back. Later steps start from the files, also after lost
    executors, so the shuffle files of the write are removed at its end."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    if _written is not None:
        _written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table that `write_table` wrote in this run and nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete all tables that are written within, at its end. Results that read them must be
    written by then, to a place opened before."""
    global _written
    before, _written = _written, []
    try:
        yield
    finally:
        made, _written = _written, before
        for path in made:
            delete_table(spark, path)


#: Rows up to which a table of groups goes to every task instead of being shuffled.
SMALL_ROWS = 100_000


def sized(df: DataFrame, name: str) -> DataFrame:
    """Write `df`, a table with one short row per group, and mark it for broadcast if it has
    no more than SMALL_ROWS rows. Joins with a larger one are shuffled."""
    df = stored(df, name)
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df
