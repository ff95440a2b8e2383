"""Sales analysis plans: statistics, tiers, advice and reports, and the jobs
that read raw purchases or hand-off files and write JSON outputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.functions.rounding import half_up_ratio_decimal
from ledgerlight.functions.tiers import HIGH, LOW, MEDIUM
from ledgerlight.operators.dedup import drop_copies
from ledgerlight.operators.refunds import priced_revenue
from ledgerlight.operators.report import analysis_report
from ledgerlight.operators.stats import product_stats
from ledgerlight.operators.tiers import classify_products, recommend_actions
from ledgerlight.sources.json_files import (
    read_json, read_product_stats_json, read_report, write_json, write_product_stats, write_report)
from ledgerlight.sources.stat_files import checked_records, drop_unreadable
from ledgerlight.sources.tables import read_purchases, read_stat_files


def product_analysis(stats: DataFrame, high, medium, actions: dict | None = None) -> DataFrame:
    """Statistics plus category and recommendation."""
    return recommend_actions(classify_products(stats, high, medium), actions)


def run_sales_pipeline(sales: DataFrame, high, medium, actions: dict | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Sales rows in, the one-row nested report out.

    With `out_dir`, the statistics go to `<out_dir>/product_stats` and the
    report to `<out_dir>/report`, both JSON. The report is then built from the
    written statistics, so the aggregation over the sales runs only once."""
    stats = product_stats(sales)
    if out_dir is not None:
        stats_dir = f"{out_dir}/product_stats"
        write_product_stats(stats, stats_dir)
        key_type = stats.schema["product"].dataType
        stats = read_product_stats_json(sales.sparkSession, stats_dir, key_type=key_type)
    report = analysis_report(product_analysis(stats, high, medium, actions))
    if out_dir is not None:
        report_dir = f"{out_dir}/report"
        write_report(report, report_dir)
        report = read_report(sales.sparkSession, report_dir, report.schema)
    return report


STAT_INPUTS = ["txn_id", "product", "quantity", "revenue"]


def transactions(purchases: DataFrame, *extra: str) -> DataFrame:
    """One row per transaction with the columns the statistics read, plus
    `extra`. Redelivered copies are identical, so removing copies after the
    projection keeps the same transactions while the shuffle carries only
    these columns."""
    return drop_copies(purchases.select(*STAT_INPUTS, *extra))


def transaction_stats(purchases: DataFrame) -> DataFrame:
    """Per-product statistics counting each txn_id once."""
    return product_stats(transactions(purchases))


def sales_stats_job(spark: SparkSession, purchases_path: str, out_dir: str) -> DataFrame:
    """Aggregation job: read purchases with their declared schema, count each
    transaction once, write per-product statistics as JSON to `out_dir`
    (replacing an earlier run's output), and return the rows written."""
    stats = transaction_stats(read_purchases(spark, purchases_path))
    write_product_stats(stats, out_dir)
    return read_product_stats_json(spark, out_dir)


def sales_report_job(spark: SparkSession, purchases_path: str, out_dir: str, high, medium,
                     actions: dict | None = None) -> DataFrame:
    """End-to-end job: purchases in; statistics (each transaction once) and
    the nested report out, both as JSON under `out_dir`; returns the report
    as written."""
    sales = transactions(read_purchases(spark, purchases_path))
    return run_sales_pipeline(sales, high, medium, actions, out_dir)


def complete_revenue_job(spark: SparkSession, purchases_path: str, out_dir: str) -> DataFrame:
    """Repair job: estimate the revenue of transactions recorded without one.

    Writes, as Parquet under `out_dir`: `estimates` (see `priced_revenue`) and `purchases`, every
    transaction once, with its estimate in place of a missing revenue and all else as stored.
    Returns the estimates as written."""
    purchases = read_purchases(spark, purchases_path)
    estimates = priced_revenue(purchases)
    estimates.write.mode("overwrite").parquet(f"{out_dir}/estimates")
    estimates = spark.read.schema(estimates.schema).parquet(f"{out_dir}/estimates")
    filled = estimates.where("estimated_revenue is not null").select(F.col("txn_id").alias("_txn"), "estimated_revenue")
    completed = drop_copies(purchases).join(filled, F.col("txn_id") == F.col("_txn"), "left")
    completed = completed.withColumn("revenue", F.coalesce("revenue", "estimated_revenue")).select(*purchases.columns)
    completed.write.mode("overwrite").parquet(f"{out_dir}/purchases")
    return estimates


def stats_analysis_job(spark: SparkSession, stats_dir: str, out_dir: str, high, medium,
                       actions: dict | None = None, array_file: bool = False) -> DataFrame:
    """Analysis of the statistics that `sales_stats_job` wrote, reading only that folder.

    Writes, as JSON under `out_dir`, `products` (statistics, category and recommendation)
    and `report`; returns the products as written. With `array_file`, `stats_dir` is a file
    that holds one JSON array instead; Spark reads such a file in one task."""
    stats = read_product_stats_json(spark, stats_dir, multiline=array_file)
    write_json(product_analysis(stats, high, medium, actions), f"{out_dir}/products")
    products = read_json(spark, f"{out_dir}/products", schemas.ANALYSIS)
    write_report(analysis_report(products), f"{out_dir}/report")
    return products


def file_reports(files: DataFrame, records: DataFrame) -> DataFrame:
    """One report row per file_id of `files`, also for files without
    records, from the file's tiered records (file_id, product,
    total_revenue, category, recommendation).

    total_products counts records; total_revenue sums the non-null totals
    (0.00 if none); the mean is half-up over records; high/medium/low_count
    count records per tier; best_* describe the record with the highest
    non-null total_revenue, ties to the smallest product (null first).
    One aggregate on file_id with a partial step, so a file with many
    records sends one row per task; the join with `files` is one row per
    file on each side."""
    rev = F.col("total_revenue")
    zero = F.lit(Decimal("0.00")).cast(schemas.GRAND_TOTAL)
    best = F.when(rev.isNotNull(), F.struct(
        (-rev).alias("neg"), F.col("product").alias("product"), rev.alias("revenue"),
        F.col("category").alias("category"), F.col("recommendation").alias("recommendation")))
    per_file = records.groupBy(F.col("file_id").alias("_fid")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.coalesce(rev, zero)).cast(schemas.GRAND_TOTAL).alias("_rev"),
        *[F.count_if(F.col("category") == F.lit(t)).alias(f"_{t}") for t in (HIGH, MEDIUM, LOW)],
        F.min(best).alias("_best"))
    joined = files.select("file_id").join(
        per_file, F.col("file_id").eqNullSafe(F.col("_fid")), "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("_rev"), zero)
    return joined.select(
        "file_id", n.alias("total_products"), total.alias("total_revenue"),
        half_up_ratio_decimal(total, n).alias("avg_revenue_per_product"),
        *[F.coalesce(F.col(f"_{t}"), F.lit(0)).cast("bigint").alias(name)
          for t, name in ((HIGH, "high_count"), (MEDIUM, "medium_count"), (LOW, "low_count"))],
        F.col("_best.product").alias("best_product"),
        F.col("_best.revenue").alias("best_revenue"),
        F.col("_best.category").alias("best_category"),
        F.col("_best.recommendation").alias("best_recommendation"),
    )


def tier_records(records: DataFrame, high, medium, actions: dict | None = None) -> DataFrame:
    """Hand-off records with category and recommendation on their own total."""
    return recommend_actions(classify_products(records, high, medium), actions)


def sales_analysis_job(spark: SparkSession, stat_files_path: str, out_dir: str, high, medium,
                       actions: dict | None = None) -> DataFrame:
    """Analysis job over hand-off statistics files.

    Writes, under `out_dir`: `rejects` (file_id, path, written_at of every
    unreadable file), `records` (every record of the readable files with its
    category and recommendation) and `reports` (one report per readable
    file). Returns the reports as written.

    Records are checked once, spread over tasks (see `checked_records`).
    Each output is written and read back before the next uses it: the
    rejects give the unreadable ids, and the reports aggregate the written
    records, so no check runs twice and no file's records meet in one task."""
    files = read_stat_files(spark, stat_files_path)
    records, unreadable = checked_records(files)
    listed = files.select("file_id", "path", "written_at")
    bad = unreadable.select(F.col("file_id").alias("_bad"))
    rejects = listed.join(bad, listed["file_id"].eqNullSafe(bad["_bad"]), "left_semi")
    write_json(rejects, f"{out_dir}/rejects")
    rejected = read_json(spark, f"{out_dir}/rejects", rejects.schema).select("file_id")
    tiered = tier_records(drop_unreadable(records, rejected), high, medium, actions)
    write_json(tiered, f"{out_dir}/records")
    tiered = read_json(spark, f"{out_dir}/records", tiered.schema)
    ids = files.select("file_id")
    readable = ids.join(rejected.select(F.col("file_id").alias("_bad")),
                        ids["file_id"].eqNullSafe(F.col("_bad")), "left_anti")
    reports = file_reports(readable, tiered)
    write_json(reports, f"{out_dir}/reports")
    return read_json(spark, f"{out_dir}/reports", reports.schema)
