"""Readers for the input tables, each with a declared schema.

A declared schema avoids a schema-inference pass over the data and makes a
changed upstream layout fail loudly instead of silently changing types.
Column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table `name` stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PURCHASES).parquet(path)


def read_stat_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STAT_FILES).parquet(path)


def read_gen_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.GEN_REQUESTS).parquet(path)


def read_model_outputs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_OUTPUTS).parquet(path)


def read_model_pairs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_PAIRS).parquet(path)


def lineitem_as_sales(spark: SparkSession, path: str) -> DataFrame:
    """Order lines seen as sales: product = part key, quantity = whole units,
    revenue = extended price in cents. Only these three columns are read."""
    li = spark.read.parquet(path)
    return li.select(
        F.col("l_partkey").alias("product"),
        F.col("l_quantity").cast("bigint").alias("quantity"),
        F.col("l_extendedprice").cast(schemas.MONEY).alias("revenue"),
    )
