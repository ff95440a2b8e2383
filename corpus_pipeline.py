"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents and the folder of the tables, and returns a
table. The result of one is written and read again as the documents of the next.

All stages work on every row of their input. Null and empty texts are kept up to the last stage,
where each is a sequence of one token. Repeated rows are judged alike; of rows with one id the near-copies
stage keeps or drops all. All but the last stage keep the columns of the documents, whatever their
names; packing returns columns of its own. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.llm.packing import pack_documents
from ledgerlight.llm.personal_data import fit_spans, mask_personal_data
from ledgerlight.llm.queries import tokenizer_file
from ledgerlight.llm.simhash import first_of_groups
from ledgerlight.llm.source_mixing import mixed_documents
from ledgerlight.llm.storage import delete_table, temporary_tables
from ledgerlight.llm.toxicity import fit_toxicity, without_toxic
from ledgerlight.session import run_folder
from ledgerlight.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the classifier finds toxic."""
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic")
    return without_toxic(docs, fit_toxicity(docs.select("doc_id", "text"), labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return first_of_groups(docs)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return mask_personal_data(docs, fit_spans(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the mix of their sources asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut all tokens into sequences of equal length."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces.

    What a stage wrote for its own use is deleted once its result is written, and a result once
    the next one is. Only the packed pieces stay, under `spark.checkpoint.dir`."""
    docs, last = spark.read.parquet(table_path(folder, "documents")), None
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        with temporary_tables(spark):
            stage(spark, docs, folder).write.option("compression", "zstd").parquet(path)
        if last:
            delete_table(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
