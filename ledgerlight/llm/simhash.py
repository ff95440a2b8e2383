"""Near copies by SimHash fingerprints that differ in few bits.

Fingerprints are compared by the generalised pigeonhole principle. Their bits
are put into groups, correlated bits together. Each group gets its own
threshold: if two fingerprints differ in at most `max_bits` bits, they differ in
at most that many bits in some group. A dynamic program picks thresholds with
the fewest expected candidates. Fingerprints that meet another in some group are
then verified bit by bit.

Verification makes no pairs. Two fingerprints differ in at most two bits exactly
if flipping at most one bit in each can make them equal. All that meet in such a
value are linked to the first of them, and at most 65 can.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlight.llm.components import components, dealt_anew
from ledgerlight.llm.storage import stored
from ledgerlight.llm.words import LOWER, text_blocks
from ledgerlight.session import ship_package

#: Fingerprints that the groups and thresholds are chosen on. They change the
#: work, not the result.
SAMPLE = 4_000


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, `fingerprint` (16 hexadecimal digits) and
    `component_id`, the smallest id reachable over links, its own included.

    Documents are linked if their fingerprints differ in at most `max_bits`
    (0 to 2) bits. Texts without a word, null ones too, have fingerprint zero and are
    linked like any other. A null id gets the component of its fingerprint.
    Repeated rows are returned as often as they come. Other columns are ignored."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))
    linked = components(_links(distinct.where("first is not null"), max_bits)) if max_bits else None
    firsts = distinct if linked is None else (
        distinct.join(linked, distinct["first"] == linked["node"], "left")
        .select("print", F.coalesce("component", "first").alias("first")))
    firsts = firsts.withColumnRenamed("print", "own")
    return (prints.join(firsts, dealt_anew("print") == dealt_anew("own"))
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.col("first").alias("component_id")))


def first_of_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """`docs` with only the document of the smallest id of each group of near copies. Rows
    with the same id are one document. Rows with a null id stay."""
    groups = simhash_groups(docs, shingle, max_bits, id_col, text_col)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("copy")).distinct()
    return docs.join(copies, docs[id_col] == copies["copy"], "left_anti")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns `id` and `print`, the 64-bit SimHash of the lower-cased words' shingles."""
    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(lambda batches: _prints(batches, shingle), "id long, print long"))


def _prints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    hashed = xxhash.xxh64_intdigest
    for batch in batches:
        for block in text_blocks(batch["text"]):
            data, begins, bounds = block.spaced(np.ones(len(block.starts), dtype=bool))
            data = LOWER[data].tobytes()
            sizes = block.counts()
            counts = np.where(sizes > 0, np.maximum(sizes - shingle + 1, 1), 0)
            first = np.concatenate([[0], np.cumsum(counts)])
            word = np.arange(first[-1]) + np.repeat(block.first[:-1] - first[:-1], counts)
            last = np.minimum(word + shingle, np.repeat(block.first[1:], counts)) - 1
            stops = begins[last] + (block.ends - block.starts)[last]
            hashes = np.fromiter((hashed(data[a:b], 42) for a, b in zip(begins[word].tolist(), stops.tolist(), strict=True)),
                                 dtype="<u8", count=len(word))
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.array([bits[a:b].sum(axis=0, dtype=np.int32) for a, b in zip(first[:-1], first[1:], strict=True)])
            prints = np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view("<i8").ravel()
            yield pa.record_batch([batch["id"].slice(block.row, block.rows), pa.array(prints)], names=["id", "print"])


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between the first documents of fingerprints near each other."""
    sample = prints.select("print").orderBy(F.xxhash64("print")).limit(SAMPLE).toPandas()["print"].to_numpy()
    plan = plan_groups(sample, prints.count(), max_bits)
    probes = prints.select("print", F.explode(F.concat(*(
        _probes(k, bits, limit) for k, (bits, limit) in enumerate(plan) if limit >= 0))).alias("probe")).select("print", "probe.*")
    apart = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))  # tells all where only two met
    met = (probes.groupBy("group", "value").agg(F.count("*").alias("n"), F.max("home").alias("home"),
                                                F.min("print").alias("low"), F.max("print").alias("high"))
           .where(F.col("home") & ((F.col("n") > 2) | (F.col("n") == 2) & (apart <= max_bits))).select(F.xxhash64("group", "value").alias("met")))
    candidates = probes.join(met, F.xxhash64("group", "value") == F.col("met"), "left_semi").select("print").distinct()
    values = F.concat(F.array(F.lit(0).cast("long")), F.transform(F.sequence(F.lit(0), F.lit(63)),
                                                                 lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), k)))
    near = (prints.join(candidates, "print").select("first", "print", F.explode(values).alias("flip"))
            .withColumn("value", F.col("print").bitwiseXOR(F.col("flip")))
            .groupBy("value"))
    if max_bits == 1:
        near = near.agg(F.collect_list("first").alias("all"), F.max(F.when(F.col("flip") == 0, F.col("first"))).alias("to")).where("to is not null")
    else:
        near = near.agg(F.collect_list("first").alias("all"), F.min("first").alias("to"))
    return near.where(F.size("all") > 1).select("to", F.explode("all").alias("from"))


def _probes(group: int, bits: list[int], limit: int) -> Column:
    """What a fingerprint is looked up by in one group of bits: its own value,
    and with a threshold of one also each value with one bit flipped."""
    mask = sum(1 << b for b in bits)
    value = F.col("print").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
    flips = [0] + ([1 << b for b in bits] if limit else [])
    return F.array(*(F.struct(F.lit(group).alias("group"), F.lit(f == 0).alias("home"),
                              value.bitwiseXOR(F.lit(f - (1 << 64) if f >> 63 else f)).alias("value")) for f in flips))


def plan_groups(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Groups of bits with a threshold each; -1 leaves a group out. Thresholds add
    up to max_bits - groups + 1, which is enough for no pair to be missed."""
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits - bits.mean(axis=0) if len(bits) else np.zeros((1, 64))
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread / np.outer(scale, scale))
    best = None
    for count in range(2, max_bits + 2):
        groups = _correlated(alike, count)
        costs = [{limit: _expected(bits, group, limit, total) for limit in (-1, 0, 1)} for group in groups]
        cost, limits = _allocate(costs, max_bits - count + 1)
        if best is None or cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, limits, strict=True)]
    return best[1]


def _correlated(alike: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into groups of like size, each grown from its seed by the
    bit that goes best with it."""
    left, groups = set(range(len(alike))), []
    for k in range(count):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < (len(alike) + k) // count:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _expected(bits: np.ndarray, group: list[int], limit: int, total: int) -> float:
    """Lookups plus candidates to expect from a group with a threshold. How often two fingerprints agree
    in the group is counted in the sample, where its bits are correlated; rarer agreement than a sample
    can show is worked out as if they weren't."""
    if limit < 0:
        return 0.0
    rate = (bits[:, group].mean(axis=0) if len(bits) else np.full(len(group), 0.5))
    same = float(np.prod(rate ** 2 + (1 - rate) ** 2))
    if len(bits) > 1:
        alike = np.unique(np.packbits(bits[:, group].astype(bool), axis=1), axis=0, return_counts=True)[1]
        same = max(same, float((alike * (alike - 1)).sum() / (len(bits) * (len(bits) - 1))))
    lookups = sum(comb(len(group), k) for k in range(limit + 1))
    return total * lookups * (1 + total * same)


def _allocate(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to `total`, group by group."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for have, (paid, limits) in best.items():
            for limit, price in cost.items():
                option = paid + price, [*limits, limit]
                if have + limit not in step or option < step[have + limit]:
                    step[have + limit] = option
        best = step
    return best[total]
