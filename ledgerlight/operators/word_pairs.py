"""A small language model made of counted word pairs, and scores by it.

The model is a table of `word`, `next_word` and `times`: how often the second word
followed the first. The empty word is the start of a text as `word` and its end as
`next_word`. The same pair may have several rows, whose counts add up.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What separates words.
SPACES = " \t\n\v\f\r"
_GAPS = r"[\x20\x09-\x0D]+"
#: Distinct pairs that a model may have to be sent to the workers.
MAX_PAIRS = 5_000_000


def pair_counts(pairs: DataFrame) -> DataFrame:
    """One row per pair of words, with its rows' `times` added up."""
    return pairs.groupBy("word", "next_word").agg(F.sum("times").alias("times"))


def word_pair_model(pairs: DataFrame, max_pairs: int = MAX_PAIRS) -> WordPairModel:
    """The model in `pairs` as a backend for `generate_text`.

    Every worker holds the whole model, so one with more than `max_pairs` distinct pairs
    is refused."""
    table = pair_counts(pairs).limit(max_pairs + 1).toArrow()
    if table.num_rows > max_pairs:
        raise ValueError(f"the model has more than {max_pairs} pairs of words")
    return WordPairModel(*(table[c].to_pylist() for c in ("word", "next_word", "times")))


class WordPairModel:
    """Samples a text word by word; each next word in proportion to its count to the power of
    1 / temperature. At temperature 0 the most frequent word follows, of equal ones the first.

    A text goes on from the last word of its prompt. It ends before `max_tokens` words if the
    end of a text is drawn, or after a word that nothing follows. If nothing follows the last
    word of the prompt, or the prompt has no word, the text starts like a new one. Equal
    prompts with equal seeds give equal texts, whatever else is in the batch."""

    def __init__(self, words: list[str], next_words: list[str], times: list[int]):
        self.names = sorted({"", *words, *next_words})
        number = {word: k for k, word in enumerate(self.names)}
        before = np.array([number[w] for w in words], dtype=np.int64)
        after = np.array([number[w] for w in next_words], dtype=np.int64)
        order = np.lexsort((after, before))
        self.after = after[order]
        self.times = np.array(times, dtype=np.float64)[order]
        self.first = np.searchsorted(before[order], np.arange(len(self.names) + 1))
        parts = ["\0".join(self.names).encode("utf-8", "surrogatepass"), self.after, self.times, self.first]
        self.digest = hashlib.sha256(b"".join(bytes(p) for p in parts)).hexdigest()

    def cache_key(self):
        return ("word-pairs", self.digest)

    def load(self):
        number = {word: k for k, word in enumerate(self.names)}
        followed = np.diff(self.first) > 0
        shares: dict[float, np.ndarray] = {}

        def generate(prompts, temperature, max_tokens, seeds):
            if temperature not in shares:
                shares[temperature] = self._shares(temperature)
            upto = shares[temperature]
            now = np.array([number.get(last_word(p), 0) for p in prompts], dtype=np.int64)
            now[~followed[now]] = 0
            fresh = np.random.default_rng().integers(0, 2**63, len(prompts))
            seeds = np.array([f if s is None else s for s, f in zip(seeds, fresh.tolist(), strict=True)], dtype=np.int64)
            texts: list[list[str]] = [[] for _ in prompts]
            running = np.arange(len(prompts))
            for step in range(max_tokens):
                running = running[followed[now[running]]]
                if not len(running):
                    break
                word = now[running]
                at = np.searchsorted(upto, word + _uniform(seeds[running], step), side="right")
                now[running] = self.after[np.clip(at, self.first[word], self.first[word + 1] - 1)]
                running = running[now[running] != 0]
                for k in running.tolist():
                    texts[k].append(self.names[now[k]])
            return [[" ".join(text)] for text in texts]
        return generate

    def _shares(self, temperature: float) -> np.ndarray:
        """For each pair the number of its word plus the chance of that and all earlier pairs of
        the word, so that one search finds the next word of many texts."""
        word = np.repeat(np.arange(len(self.names)), np.diff(self.first))
        most = np.zeros(len(self.names))
        np.maximum.at(most, word, self.times)
        if temperature > 0:
            weight = (self.times / most[word]) ** (1 / temperature)
        else:
            top = np.flatnonzero(self.times == most[word])
            weight = np.zeros(len(word))
            weight[top[np.diff(word[top], prepend=-1) > 0]] = 1.0
        upto = np.cumsum(weight)
        before = np.concatenate([[0.0], upto])[self.first]
        return word + (upto - before[word]) / np.maximum(before[word + 1] - before[word], 1e-300)


def last_word(text: str) -> str:
    text = text.rstrip(SPACES)
    return text[1 + max(text.rfind(space) for space in SPACES):]


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """A number from 0 to below 1 for each seed and step."""
    mixed = seeds.astype(np.uint64) + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def completion_scores(outputs: DataFrame, pairs: DataFrame) -> DataFrame:
    """How probable the model in `pairs` finds each completion in the log: the mean natural
    logarithm of its words' probabilities, each after the word before it.

    A word b has probability (times of a, b + 1) / (times of a + number of words known) after a
    word a, so unseen pairs count too. Completions without a word have no row; `completion_no`
    is the place in the list, those counted.

    Words meet the model by joins, which Spark broadcasts while the model is small. Each task
    adds up a completion's words before they are shuffled."""
    counts = pair_counts(pairs)
    known = pairs.select(F.explode(F.array("word", "next_word"))).distinct().count()
    totals = counts.groupBy(F.col("word").alias("_word")).agg(F.sum("times").alias("_all"))
    texts = outputs.select("request_id", "attempt", F.posexplode("completions").alias("_at", "_text")).select(
        "request_id", "attempt", (F.col("_at") + 1).alias("completion_no"),
        F.array_remove(F.split("_text", _GAPS), "").alias("_words"))
    before = F.concat(F.array(F.lit("")), F.slice("_words", 1, F.size("_words") - 1))
    steps = (texts.where(F.size("_words") > 0)
             .select("request_id", "attempt", "completion_no",
                     F.explode(F.arrays_zip(before.alias("word"), F.col("_words").alias("next_word"))).alias("_step"))
             .select("request_id", "attempt", "completion_no", "_step.*"))
    seen, all_seen = F.coalesce("times", F.lit(0)), F.coalesce("_all", F.lit(0))
    chance = (seen + 1).cast("double") / (all_seen + known).cast("double")
    return (steps.join(counts, ["word", "next_word"], "left").join(totals, F.col("word") == F.col("_word"), "left")
            .groupBy("request_id", "attempt", "completion_no").agg(F.avg(F.ln(chance)).alias("score")))
