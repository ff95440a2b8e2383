"""The corpus operators over whole tables, with the settings of production.

Each function takes the session and the folder that holds the tables. Models learn from
four fifths of the labelled documents; `held_out` marks the others.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlight.llm.conversation_trie import conversation_paths, prefix_trie
from ledgerlight.llm.embedding_dedup import embedding_groups
from ledgerlight.llm.language_id import fit_languages, languages
from ledgerlight.llm.packing import pack_documents
from ledgerlight.llm.pair_merges import decode_texts, encode_texts
from ledgerlight.llm.personal_data import BASE_KINDS, find_personal_data, fit_spans
from ledgerlight.llm.quality_rules import judge_quality
from ledgerlight.llm.ranked_search import ranked_search
from ledgerlight.llm.simhash import simhash_groups
from ledgerlight.llm.source_mixing import repeats_for_mix
from ledgerlight.llm.substring_dedup import remove_repeated_passages
from ledgerlight.llm.toxicity import fit_toxicity, toxicity_scores
from ledgerlight.llm.url_filter import judge_urls
from ledgerlight.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer in `folder`, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _of(kind: str):
    return lambda span: span["kind"] == kind


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = _table(spark, folder, "documents")
    found = find_personal_data(docs, fit_spans(docs))
    counts = [F.size(F.filter("base", _of(kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(told("base"), 256).alias("base_sha256"), told("spans").alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return simhash_groups(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for each document."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    judged = judge_quality(_table(spark, folder, "documents"), good)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~_held_out()).select("doc_id", "toxic")
    return (toxicity_scores(docs, fit_toxicity(docs, labels))
            .select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.select("doc_id", "text"), docs.where(~_held_out()).select("doc_id", "lang"))
    return (languages(docs.select("doc_id", "text"), model)
            .select("doc_id", _held_out().alias("held_out"), "lang_pred", "score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its address and its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), F.broadcast(rules))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return embedding_groups(_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    mix = repeats_for_mix(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversation beginnings, to see how much text shared beginnings save.

    To have shared beginnings, every conversation first gets up to five turns of the one that opens its
    hundred in place of its own."""
    paths = conversation_paths(_table(spark, folder, "conversations"))
    own = F.col("conv_id")
    openers = paths.where(own % 100 == 0).select(own.alias("opener"), F.slice("path", 1, 5).alias("opening"))
    taken = (F.crc32(own.cast("string")) % 6).cast("int")
    opening = F.slice(F.coalesce("opening", F.array().cast("array<binary>")), F.lit(1), taken)
    rebuilt = F.concat(opening, F.slice("path", taken + 1, F.size("path")))
    return prefix_trie(paths.join(openers, own - own % 100 == F.col("opener"), "left").select(own, rebuilt.alias("path")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-pair tokens and of the text that they decode to."""
    tokenizer = tokenizer_file(name=BYTE_TOKENIZER)
    ids = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return (decode_texts(ids, tokenizer)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                    F.sha2("text", 256).alias("decoded_sha256")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked items."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
