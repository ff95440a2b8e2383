"""Mix sources to target weights without repeating any source too often.

Targets are filled like connected vessels: every source gets words in proportion
to its weight until it reaches its cap, and what it cannot take goes to the others
in proportion to theirs. With sources in the order in which they reach their cap,
the final level follows from running sums.

Then every document of a source is taken as many whole times as its target allows,
and for the rest a seeded selection of its documents once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlight.llm.sql_words import words
from ledgerlight.llm.storage import sized, stored

#: A source is cut into this many random parts; whole parts are selected.
PARTS = 4096


def repeats_for_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: int = 2,
                    seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """One row per document: `doc` (the whole input row), `size` in words,
    `source_size`, `target` (the words its source should give) and `repeats`, how
    often the mix takes the document.

    The mix has `share` times the words of all documents. Sources in code point
    order, a null source last, weigh `weights`, which start again at their end. No
    target lies above `max_epochs` times the source's size. Null texts have no
    words; an empty source has target zero. Equal ids of a source are selected
    together. The same input and seed give the same mix."""
    if not 0 <= share <= max_epochs:
        raise ValueError("share must lie between 0 and max_epochs")
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    name = F.col("doc").getField(source_col)
    docs = docs.select("doc", F.size(words(F.col("doc").getField(text_col))).cast("long").alias("size"),
                       name.alias("name"), F.pmod(F.xxhash64(F.lit(seed), F.col("doc").getField(id_col)), F.lit(PARTS)).alias("part"))
    parts = stored(docs.groupBy("name", "part").agg(F.sum("size").alias("size")), "mix-parts")
    targets = mix_targets(parts.groupBy("name").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = sized(targets.withColumn("whole", whole), "mix-targets")
    running = Window.partitionBy("name").orderBy("part")  # PARTS rows of a source at most
    chosen = (parts.withColumn("middle", F.sum("size").over(running) - F.col("size") / 2)
              .join(targets.withColumnRenamed("name", "source"), F.col("name").eqNullSafe(F.col("source")))
              .where("size > 0 and middle <= target - whole * source_size")
              .groupBy("name").agg(F.max("part").alias("last")))
    plan = (targets.join(chosen.withColumnRenamed("name", "source"), F.col("name").eqNullSafe(F.col("source")), "left")
            .select(F.col("name").alias("source"), "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last")))
    plan = sized(plan, "mix-plan")
    return (docs.join(plan, F.col("name").eqNullSafe(F.col("source")))
            .select("doc", "size", "source_size", "target",
                    (F.col("whole") + (F.col("part") <= F.col("last")).cast("int")).alias("repeats")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """`docs` with each row as often as the mix takes it; see `repeats_for_mix`."""
    mix = repeats_for_mix(docs, **options)
    return mix.where("repeats > 0").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("doc.*")


def mix_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Add `target` to a table of sources with columns `name` and `source_size`."""
    by_name = Window.orderBy(F.col("name").asc_nulls_last())  # sources, not documents
    filling = Window.orderBy("full_at", F.col("name").asc_nulls_last())
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    everyone = Window.partitionBy()
    return (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everyone) - F.sum("cap").over(filling.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)) + F.col("cap")) / F.sum("weight").over(rest))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everyone))
            .select("name", "source_size", F.least(F.col("cap").cast("double"),
                                                   F.coalesce("level", F.col("full_at")) * F.col("weight")).alias("target")))
