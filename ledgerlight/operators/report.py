"""The nested analysis report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.rounding import half_up_ratio_decimal
from ledgerlight.functions.tiers import TIERS
from ledgerlight.schemas import ANALYSIS, GRAND_TOTAL


def best_row_key(metric: str = "total_revenue"):
    """Ordering key whose minimum is the best row: highest metric, then the
    smallest product with null first. Null for rows whose metric is null, so
    min_by never picks them."""
    m = F.col(metric)
    return F.when(m.isNotNull(), F.struct((-m).alias("neg"), F.col("product").alias("p")))


def analysis_report(analysis: DataFrame) -> DataFrame:
    """One row with `summary` (product count, revenue, mean per product and the
    tier distribution map) and `best_performer` (the whole analysis row of the
    top product by revenue, or null).

    Everything comes from a single global aggregate, which runs partially in
    every task; the summary and the best row need no join."""
    best_row = F.struct(*[F.col(f.name) for f in ANALYSIS.fields])
    agg = analysis.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_revenue").alias("rev"),
        *[F.count_if(F.col("category") == F.lit(t)).alias(f"c{i}") for i, t in enumerate(TIERS)],
        F.min_by(best_row, best_row_key()).alias("best"),
    )
    total = F.coalesce(F.col("rev"), F.lit(0)).cast(GRAND_TOTAL)
    dist = F.create_map(*[x for i, t in enumerate(TIERS) for x in (F.lit(t), F.col(f"c{i}"))])
    summary = F.struct(
        F.col("n").alias("total_products"),
        total.alias("total_revenue"),
        half_up_ratio_decimal(total, F.col("n")).alias("avg_revenue_per_product"),
        dist.alias("category_distribution"),
    )
    return agg.select(summary.alias("summary"), F.col("best").alias("best_performer"))
