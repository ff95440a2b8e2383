"""Quality rules whose cutoffs keep a promise about good documents.

Each rule rejects a document if a measure of its text lies over a cutoff. How
strict a cutoff may be is decided on labelled documents, for each stratum (a
language, say) on its own. Cutoffs are added in a fixed order, from loose to strict,
as long as an exact binomial test shows that all of them together reject at most the
allowed share of good documents. The order is fixed and ends at the first failure, so
only strata share the error probability. A stratum with too few good labels to prove
anything (about 220 for four strata and 2%) gets no cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlight.llm.components import dealt_anew
from ledgerlight.llm.sql_words import SPACE, words
from ledgerlight.llm.storage import sized, stored

#: The measures and the cutoffs that are tried, strictest first.
RULES: dict[str, tuple[Column | str, Sequence[float]]] = {
    "symbols": ("n_symbols / word_chars", (0.02, 0.05, 0.1, 0.2, 0.4)),
    "capitals": ("n_capitals / word_chars", (0.1, 0.2, 0.3, 0.5, 0.7)),
    "repeated_words": ("n_repeat_words / n_words", (0.02, 0.05, 0.1, 0.15)),
    "repeated_lines": ("100 * n_dup_lines / n_words", (0.25, 0.5, 1.0, 2.0, 4.0)),
}


def text_measures(docs: DataFrame, text_col: str = "text", stratum_col: str = "lang",
                  id_col: str = "doc_id") -> DataFrame:
    """Columns `id`, `stratum` and the counts that rules are made of: `n_words`,
    `word_chars`, `n_symbols`, `n_capitals`, `n_dup_lines` (lines with a word that
    equal an earlier one) and `n_repeat_words` (words in windows of five that the
    text holds twice or more). A null text has none of them."""
    text = F.coalesce(text_col, F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), text.alias("text"),
                       words(text_col).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE[1:]}"))
    window = F.when(F.size("words") < 5, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size("words") - 5),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(5)))))
    docs = docs.select("id", "stratum", "text", "words", lines.alias("lines"), window.alias("windows"))
    left = lambda chars: F.length("text") - F.length(F.regexp_replace("text", f"{chars}+", ""))
    return docs.select(
        "id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        left(r"[#*$%&|<>]").cast("long").alias("n_symbols"), left(r"\p{Lu}").cast("long").alias("n_capitals"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("windows") == F.size(F.array_distinct("windows")), F.lit(0))
        .otherwise(_covered("windows")).cast("long").alias("n_repeat_words"))


def _covered(windows: str) -> Column:
    """Words under the windows that are not alone: sort the windows, keep those
    next to an equal one, and add up what each covers before the next begins."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    def twins(rows):
        return F.sort_array(F.filter(F.transform(rows, lambda row, k: F.when(
            same(row, F.get(rows, k + 1)) | same(row, F.get(rows, k - 1)), row["i"])), lambda i: i.isNotNull()))
    def total(places):
        return F.aggregate(places, F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")), lambda state, i: F.struct(
            i.alias("last"), (state["n"] + F.least(F.lit(5), i - state["last"])).alias("n")))["n"]
    return _bound(placed, lambda rows: _bound(twins(rows), total))


def _bound(value: Column, use) -> Column:
    """use(value), with value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def certified_cutoffs(measures: DataFrame, good_ids: DataFrame, rules=None, max_false: float = 0.02,
                      error: float = 0.05) -> DataFrame:
    """The strictest admitted cutoff for each `stratum` and `rule`; none where no
    cutoff is. All rules of a stratum together reject more than a share of
    `max_false` of good documents with a probability of at most `error`.

    `good_ids` has one column, the ids of documents labelled as good."""
    rules = rules or RULES
    good = good_ids.select(F.col(good_ids.columns[0]).alias("good")).distinct()
    tests = [(name, sorted(cutoffs, reverse=True)[k], F.expr(value) if isinstance(value, str) else value)
             for k in range(max(len(cutoffs) for _, cutoffs in rules.values()))
             for name, (value, cutoffs) in rules.items() if k < len(cutoffs)]
    first = F.coalesce(*(F.when(value > cutoff, k) for k, (_, cutoff, value) in enumerate(tests)))
    counted = (measures.where("n_words > 0").join(good, F.col("id") == F.col("good"), "left_semi")
               .withColumn("first", first).groupBy("stratum").agg(F.count("*").alias("n"), F.array(*(
                   F.struct(F.lit(name).alias("rule"), F.lit(float(cutoff)).alias("cutoff"),
                            F.count_if(F.col("first") <= k).alias("rejected")) for k, (name, cutoff, _) in enumerate(tests))).alias("tests")))
    strata = counted.agg(F.count("*").alias("strata"))
    return (counted.crossJoin(F.broadcast(strata))  # one row
            .select("stratum", "n", "strata", F.explode("tests").alias("test")).select("stratum", "n", "strata", "test.*")
            .where(log_binomial_tail(F.col("rejected"), F.col("n"), max_false) <= F.log(error / F.col("strata")))
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def log_binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Logarithm of the probability of at most `k` hits in `n` trials at `share`;
    0 where `k` is no less than expected, which proves nothing."""
    odds = share / (1 - share)
    def add(state, i):
        term = state["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(state["sum"], term), F.least(state["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))
    none = n * F.log(F.lit(1 - share))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * share, F.lit(0.0)).otherwise(
        F.aggregate(steps, F.struct(none.alias("term"), none.alias("sum")), add)["sum"])


def judge_quality(docs: DataFrame, good_ids: DataFrame, rules=None, max_false: float = 0.02, error: float = 0.05,
                  min_words: int = 10, max_repeats: float = 0.2, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang") -> DataFrame:
    """One row per document with its counts, `base_failed` and `kept`.

    Every text of fewer than `min_words` words, or with more than a share of
    `max_repeats` of them in repeated windows, fails. Others are kept unless a
    certified cutoff of their stratum rejects them. Null texts are empty and fail;
    documents with a null stratum are a stratum of their own. Repeated rows are
    judged alike. Other columns are ignored."""
    rules = rules or RULES
    measures = stored(text_measures(docs, text_col, stratum_col, id_col), "text-measures")
    cutoffs = certified_cutoffs(measures, good_ids, rules, max_false, error)
    cutoffs = cutoffs.groupBy(F.xxhash64("stratum").alias("own")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))  # one entry per rule
    cutoffs = sized(cutoffs, "cutoffs")
    over = [F.coalesce((F.expr(value) if isinstance(value, str) else value) > F.get(F.array(F.col("cutoffs")[name]), F.lit(0)),
                       F.lit(False)) for name, (value, _) in rules.items()]
    rejected = over[0]
    for rule in over[1:]:
        rejected = rejected | rule
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeats * F.col("n_words"))
    return (measures.join(cutoffs, dealt_anew(F.xxhash64("stratum")) == dealt_anew("own"), "left")
            .withColumn("base_failed", failed)
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "n_capitals", "base_failed", (~failed & (failed | ~rejected)).alias("kept")))
