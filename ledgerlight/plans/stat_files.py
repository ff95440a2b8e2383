"""Queries over the stat_files table (hand-off files of product statistics).

Thresholds for hand-off records: a record with at least 1,000,000.00 of
revenue is a High performer, at least 200,000.00 a Medium one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import tiers
from ledgerlight.operators.stats import merge_product_stats as merge
from ledgerlight.plans.sales import sales_analysis_job as analysis_job
from ledgerlight.plans.sales import tier_records
from ledgerlight.session import run_folder
from ledgerlight.sources import stat_files as hand_off
from ledgerlight.sources.tables import read_stat_files, table_path

HIGH_RECORD_REVENUE = Decimal("1000000.00")
MEDIUM_RECORD_REVENUE = Decimal("200000.00")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_stat_files(spark, table_path(folder, "stat_files"))


def read_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every readable hand-off file, with file_id and record_no."""
    return hand_off.read_product_stats(_files(spark, folder))


def stat_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The unreadable hand-off files."""
    return hand_off.stat_file_rejects(_files(spark, folder))


def merge_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product across all readable hand-off files."""
    return merge(hand_off.read_product_stats(_files(spark, folder)))


def stat_record_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Tier and action of every hand-off record."""
    records = hand_off.read_product_stats(_files(spark, folder))
    tiered = tier_records(records, HIGH_RECORD_REVENUE, MEDIUM_RECORD_REVENUE)
    return tiered.select("file_id", "record_no", "product", "total_revenue",
                         "category", "recommendation")


def tier_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Products that changed tier from one hand-off file to their next."""
    files = _files(spark, folder)
    return tiers.tier_moves(hand_off.read_product_stats(files), files,
                            HIGH_RECORD_REVENUE, MEDIUM_RECORD_REVENUE)


def sales_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis job over the hand-off files, writing to a new run folder."""
    return analysis_job(spark, table_path(folder, "stat_files"), run_folder(spark, "sales_analysis"),
                        HIGH_RECORD_REVENUE, MEDIUM_RECORD_REVENUE)
