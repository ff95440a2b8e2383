"""Performance tiers, recommended actions and the tier distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.tiers import TIERS, action_of, tier_of
from ledgerlight.schemas import PRODUCT_TOTAL


def classify_products(stats: DataFrame, high, medium, metric: str = "total_revenue") -> DataFrame:
    """Adds `category` from fixed inclusive thresholds on `metric`
    (high >= medium); a null metric is Low. A projection: no shuffle, no UDF."""
    if high < medium:
        raise ValueError("high must be at least medium")
    return stats.withColumn("category", tier_of(F.col(metric), high, medium))


def recommend_actions(classified: DataFrame, actions: dict | None = None) -> DataFrame:
    """Adds `recommendation` for each tier; a category outside the map gets null."""
    return classified.withColumn("recommendation", action_of(F.col("category"), actions))


def category_distribution(classified: DataFrame) -> DataFrame:
    """Number of products in each tier: always three rows, zeros kept.

    Counted in one global aggregate (partial counts per task, one tiny merge),
    then turned into rows."""
    counts = classified.agg(*[
        F.count_if(F.col("category") == F.lit(t)).alias(t) for t in TIERS
    ])
    return counts.unpivot([], list(TIERS), "category", "product_count")


def tier_moves(records: DataFrame, files: DataFrame, high, medium,
               actions: dict | None = None) -> DataFrame:
    """Products whose tier in a statistics file differs from that in the file before.

    `records` holds file_id, product and total_revenue; `files` file_id and written_at.
    A product's records in one file are added up. Its files are ordered by written_at,
    then file_id; its first file gives no row.

    The window sees one row per product and file, whatever the number of records."""
    totals = records.groupBy("product", "file_id").agg(
        F.sum("total_revenue").cast(PRODUCT_TOTAL).alias("total_revenue"))
    tiered = classify_products(totals.join(files.select("file_id", "written_at"), "file_id"), high, medium)
    in_order = Window.partitionBy("product").orderBy("written_at", "file_id")
    before = F.lag(F.struct("file_id", "category", "total_revenue")).over(in_order)
    moved = tiered.withColumn("_before", before).where(F.col("category") != F.col("_before.category"))
    return recommend_actions(moved, actions).select(
        "product", "file_id", "category", "recommendation",
        F.col("_before.file_id").alias("previous_file_id"),
        F.col("_before.category").alias("previous_category"),
        (F.col("total_revenue") - F.col("_before.total_revenue")).cast(PRODUCT_TOTAL).alias("revenue_change"))
