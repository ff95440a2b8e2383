"""Product names that are another spelling of a product, or carry a description."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def minor_spellings(stats: DataFrame) -> DataFrame:
    """Products of per-product statistics that are a rarer spelling of another one.

    Two names spell one product if they are equal without outer spaces and with A-Z in
    lower case. The main spelling has the most transactions, or is the smallest among
    equals. Every other one gives a row: product, main_product, transaction_count and
    total_revenue. Null products are left out.

    The window sees one row per name, not the sales, so a busy product costs no more."""
    named = stats.where(F.col("product").isNotNull())
    plain = F.translate(F.trim("product"), ascii_uppercase, ascii_lowercase)
    main = F.min(F.struct(-F.col("transaction_count"), "product")).over(Window.partitionBy("_plain"))
    return (named.withColumn("_plain", plain)
            .withColumn("main_product", main["product"])
            .where(F.col("product") != F.col("main_product"))
            .select("product", "main_product", "transaction_count", "total_revenue"))


def described_products(stats: DataFrame) -> DataFrame:
    """Products of per-product statistics whose name is another product's, a space and a description.

    `main_product` is the longest such other product. Neither it nor the description is empty or
    all spaces. Other columns: product, transaction_count and total_revenue. Null products are left out.

    Only hashes of the possible names travel: each name is looked up by the hash of every part of it
    that a space follows. Names that meet are then compared in full."""
    named = stats.where(F.trim("product") != "")
    size = F.length("product")
    # places of the spaces that a description may follow
    spaces = F.filter(F.sequence(F.lit(1), size), lambda k: (F.substring("product", k, F.lit(1)) == " ")
                      & (F.trim(F.substring("product", k + 1, size)) != ""))
    starts = named.where(F.trim("product").contains(" ")).select(
        "product", F.explode(F.transform(spaces, lambda k: F.xxhash64(F.substring("product", F.lit(1), k - 1)))).alias("_start"))
    names = named.select(F.col("product").alias("main_product"), F.xxhash64("product").alias("_start"))
    found = (starts.join(names, "_start").where(F.startswith("product", F.concat("main_product", F.lit(" "))))
             .groupBy("product").agg(F.max_by("main_product", F.length("main_product")).alias("main_product")))
    return found.join(named, "product").select("product", "main_product", "transaction_count", "total_revenue")
