"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlight.llm.storage import sized


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, per_label: int | None = None) -> DataFrame:
    """Columns `text` and `label` of at most `rows` labelled documents.

    `docs` has the id and the text, `labels` the id and a label that is not null. Ids
    are picked by a hash, the same ones in every run. If an id has several labels, the
    largest counts. With `per_label`, each label has an equal share of `rows`, but at most
    `per_label` documents and at least one, so rare labels are not left out."""
    (doc_id, text), (label_id, label) = docs.columns, labels.columns
    chosen = (labels.groupBy(F.col(label_id).alias("own")).agg(F.max(label).alias("label"))
              .where("own is not null and label is not null"))
    if per_label is None:
        chosen = chosen.orderBy(F.xxhash64("own"), "own").limit(rows)
    else:
        sizes = sized(chosen.groupBy(F.col("label").alias("of")).agg(F.count("*").alias("n")), "label-sizes")
        share = max(1, min(per_label, rows // max(1, sizes.count())))
        # of a frequent label only ids with small hashes are ranked: about twice as many as are taken
        small = (F.xxhash64("own") / 2.0**63 + 1) / 2 * F.col("n") < 2 * share + 50
        place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("own"), "own"))
        chosen = (chosen.join(sizes, F.col("label") == F.col("of")).where(small)
                  .withColumn("place", place).where(F.col("place") <= share).select("own", "label"))
    return (docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("own"))  # `rows` ids at most
            .select(F.coalesce(text, F.lit("")).alias("text"), "label"))
