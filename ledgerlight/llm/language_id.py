"""Language of every word by a linear-chain conditional random field.

A word speaks for languages through its beginning, its ending, its letter triples and
itself; learned transitions say how often text goes on in the same language. The
forward-backward algorithm gives each word's probabilities within its whole text, so
text that switches languages is labelled word by word. A document gets the language
with the most words.

Long chains are cut into stretches that all run at once. A matrix for each stretch, from
every language before it to every language at its end, ties them together exactly. Stretches
are worked off in groups of bounded size, so one long text needs no more memory than many
short ones, however many languages there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlight.llm.sampling import labelled_sample
from ledgerlight.llm.words import TextBlock, text_blocks, word_hashes
from ledgerlight.session import ship_package

#: Features are told apart by so many bits of their hash.
BITS = 16
#: Words that a chain runs through one after the other.
STRETCH = 128
#: Bytes of matrices or messages that are held at a time, about.
GROUP_BYTES = 1 << 25
#: No language: the text has no letter.
UNKNOWN = "und"


class LanguageModel:
    """`weights` of each feature and `moves` from language to language, as logarithms."""

    def __init__(self, names: list[str], weights: np.ndarray, moves: np.ndarray):
        self.names, self.weights, self.moves = names, weights, moves

    def shares(self, block: TextBlock) -> np.ndarray:
        """For each text of a block the probabilities of each language, added up over its words."""
        _, example, which = np.unique(block.hashes(), return_index=True, return_inverse=True)
        features, first = word_features(block.data, block.starts[example], block.ends[example])
        votes = np.zeros((len(example), len(self.names)))
        for lo in range(0, len(example), 10_000):  # some words at a time, each has many features
            part = first[lo:lo + 10_001]
            sums = np.cumsum(self.weights[features[part[0]:part[-1]]], axis=0, dtype=np.float64)
            votes[lo:lo + 10_000] = np.diff(np.concatenate([np.zeros((1, len(self.names))), sums])[part - part[0]], axis=0)
        text, total = block.text_of_word(), np.zeros((block.rows, len(self.names)))
        for at, ahead, back in messages(chances(votes), which, block.first, np.exp(self.moves)):
            order = np.argsort(text[at], kind="stable")
            owner = text[at][order]
            begin = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[begin]] += np.add.reduceat(_shared(ahead * back)[order], begin, axis=0)
        return total


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Features of words and where each word's begin: its letter triples, edges
    included, its first and last three bytes, and the word itself."""
    size = ends - starts
    count = size + 3
    first = np.concatenate([[0], np.cumsum(count)])
    word = np.repeat(np.arange(len(size)), count)
    at = np.arange(first[-1]) - first[word]
    padded = np.concatenate([np.zeros(3, dtype=np.uint8), data, np.zeros(3, dtype=np.uint8)]).astype(np.uint64)
    begin, length = starts[word] + 3, size[word]

    def letter(k: np.ndarray) -> np.ndarray:
        return np.where((k >= 0) & (k < length), padded[np.clip(begin + k, 0, len(padded) - 1)], np.uint64(1))

    kind = np.maximum(at - length + 1, 0)  # 0 for triples around each letter, then beginning, ending
    middle = np.where(kind == 0, at, np.where(kind == 1, 1, length - 2))
    code = kind.astype(np.uint64)
    for k in (-1, 0, 1):
        code = code * np.uint64(257) + letter(middle + k)
    whole = first[1:] - 1
    code[whole] = word_hashes(data, starts, ends)
    code *= np.uint64(0x9E3779B97F4A7C15)
    return (code >> np.uint64(64 - BITS)).astype(np.int64), first


def chances(votes: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(votes - votes.max(axis=1, keepdims=True), -60)) if len(votes) else votes


def _shared(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=-1, keepdims=True)


def messages(chance: np.ndarray, word: np.ndarray, first: np.ndarray, step: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The forward-backward algorithm over chains first[i] to first[i + 1] of places.

    `word` is the row of `chance` that each place has, `step` the weight of each move. For all places, some at a
    time: their numbers, the sums over all paths up to them, themselves included, and those over all paths after
    them, each up to a factor. Multiplied, they are the probabilities."""
    states, sizes = len(step), np.diff(first)
    parts = -(-sizes // STRETCH)
    chain = np.repeat(np.arange(len(sizes)), parts)
    number = np.arange(len(chain)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = first[:-1][chain] + number * STRETCH
    length = np.minimum(sizes[chain] - number * STRETCH, STRETCH)
    enter, leave = _ties(chance, word, step, begin, length, number, parts[chain])
    order = np.argsort(-length, kind="stable")
    size = max(1, GROUP_BYTES // (8 * STRETCH * states))
    for group in (order[k:k + size] for k in range(0, len(order), size)):
        longest = int(length[group[0]])
        running = np.searchsorted(-length[group], -np.arange(longest))  # stretches that reach each place
        ahead, back = np.ones((2, len(group), longest, states))
        now = enter[group]
        for k in range(longest):
            n = running[k]
            now = (now[:n] @ step) * chance[word[begin[group[:n]] + k]]
            now /= now.max(axis=1, keepdims=True)
            ahead[:n, k] = now
        now = leave[group]
        for k in reversed(range(longest)):
            n = running[k]
            back[:n, k] = now[:n]
            now[:n] = (now[:n] * chance[word[begin[group[:n]] + k]]) @ step.T
            now[:n] /= now[:n].max(axis=1, keepdims=True)
        inside = np.arange(longest) < length[group][:, None]
        yield (begin[group][:, None] + np.arange(longest))[inside], ahead[inside], back[inside]


def _ties(chance, word, step, begin, length, number, parts) -> tuple[np.ndarray, np.ndarray]:
    """What comes into each stretch from the ones before it, and from those after it."""
    enter, leave = np.ones((2, len(begin), len(step)))
    linked = np.flatnonzero(parts > 1)
    size = max(1, GROUP_BYTES // (8 * len(step) ** 2)) if len(step) else 1
    groups = [linked[k:k + size] for k in range(0, len(linked), size)]
    for group in groups:
        through = _through(chance, word, step, begin[group], length[group])
        for k, matrix in zip(group.tolist(), through, strict=True):
            if number[k] + 1 < parts[k]:
                after = enter[k] @ matrix
                enter[k + 1] = after / after.max()
    for group in reversed(groups):
        if group is not groups[-1]:
            through = _through(chance, word, step, begin[group], length[group])
        for k, matrix in zip(reversed(group.tolist()), through[::-1], strict=True):
            if number[k]:
                before = matrix @ leave[k]
                leave[k - 1] = before / before.max()
    return enter, leave


def _through(chance, word, step, begin, length) -> np.ndarray:
    """For each stretch the sums over all paths from each state before it to each at its end."""
    order = np.argsort(-length, kind="stable")
    begin, running = begin[order], np.searchsorted(-length[order], -np.arange(int(length.max())))
    now = np.tile(np.eye(len(step)), (len(order), 1, 1))
    for k, n in enumerate(running):
        now[:n] = (now[:n] @ step) * chance[word[begin[:n] + k]][:, None, :]
        if k % 16 == 15:  # smaller numbers can't vanish within so few words
            now[:n] /= now[:n].max(axis=(1, 2), keepdims=True)
    return now[np.argsort(order)]


def fit_languages(docs: DataFrame, labels: DataFrame, max_rows: int = 3_000, passage: int = 24,
                  rounds: int = 12, per_language: int = 750) -> LanguageModel:
    """Fit on passages of at most `max_rows` documents with a known language: up to
    `per_language` of each, and fewer of each if there are many languages.

    `docs` has an id and a text, `labels` an id and a language. The passages are put
    together to texts that switch languages now and then, so transitions can be learned."""
    ship_package(docs.sparkSession)
    rows = (labelled_sample(docs, labels, max_rows, per_language).select("text", F.col("label").cast("string").alias("label"))
            .mapInArrow(lambda batches: _passages(batches, passage), "label string, passage string").toArrow())
    names = sorted(set(rows["label"].to_pylist()))
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros((0, 0)))
    label = np.searchsorted(np.array(names), np.array(rows["label"].to_pylist()))
    order = np.random.default_rng(5).permutation(len(label))
    block = TextBlock(rows["passage"].combine_chunks().take(pa.array(order)), 0, letters=True)
    return _fit(block, label[order], names, rounds)


def _passages(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """Two passages from different parts of each text."""
    for batch in batches:
        for block in text_blocks(batch["text"], letters=True):
            found, owner = [], []
            for k in np.flatnonzero(block.counts()):
                for share in (0.0, 0.6):
                    a = int(block.first[k] + share * block.counts()[k])
                    b = min(a + passage, int(block.first[k + 1])) - 1
                    found.append(block.data[block.starts[a]:block.ends[b]].tobytes().decode("utf-8", "ignore"))
                    owner.append(k)
            labels = batch["label"].slice(block.row, block.rows).take(pa.array(owner, type=pa.int64()))
            yield pa.record_batch([labels, pa.array(found, type=pa.string())], names=["label", "passage"])


def _fit(block: TextBlock, label: np.ndarray, names: list[str], rounds: int) -> LanguageModel:
    """Gradient ascent on the likelihood of the words' languages, chain by chain. Features and
    transitions learn together: both move by what the labels have more than the model expects."""
    states, true = len(names), np.repeat(label, block.counts())
    features, first = word_features(block.data, block.starts, block.ends)
    word = np.repeat(np.arange(len(true)), np.diff(first))
    bounds = np.append(block.first[:-1:4], len(true))  # four passages make one text
    inner = np.ones(len(true), dtype=bool)
    inner[bounds[:-1][bounds[:-1] < len(true)]] = False
    after = np.flatnonzero(inner)
    seen = np.bincount(true[after - 1] * states + true[after], minlength=states ** 2).reshape(states, states)
    moves, steep = np.zeros((states, states)), np.full((states, states), 1e-6)
    weights, slope = np.zeros((1 << BITS, states)), np.full((1 << BITS, states), 1e-6)
    goal, place = np.eye(states)[true], np.arange(len(true))
    ahead, back = np.ones((2, len(true), states))
    for _ in range(rounds):
        sums = np.concatenate([np.zeros((1, states)), np.cumsum(weights[features], axis=0)])
        chance, step = chances(sums[first[1:]] - sums[first[:-1]]), np.exp(moves)
        for at, *found in messages(chance, place, bounds, step):
            ahead[at], back[at] = found
        miss = goal - _shared(ahead * back)
        change = np.stack([np.bincount(features, miss[word, s], 1 << BITS) for s in range(states)], axis=1) - 0.01 * weights
        slope += change ** 2
        weights += 0.3 * change / np.sqrt(slope)
        rest = (chance * back)[after]
        rest /= ((ahead[after - 1] @ step) * rest).sum(axis=1, keepdims=True)
        change = seen - step * (ahead[after - 1].T @ rest) - 0.01 * moves
        steep += change ** 2
        moves += 0.3 * change / np.sqrt(steep)
    return LanguageModel(names, weights.astype(np.float32), moves)


def languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of `docs` but the text, with `lang_pred` and `score`, the share of the
    text's words that the model gives to that language.

    Texts without a letter, null ones too, get `und` and score 0. Repeated rows are returned as
    often as they come. Columns of those names in `docs` are replaced."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema.add("lang_pred", "string").add("score", "double")
    names = pa.array([*model.names, UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch[text_col], letters=True):
                best, share = np.full(block.rows, len(model.names)), np.zeros(block.rows)
                some = np.flatnonzero(block.counts())
                if len(some) and model.names:
                    total = model.shares(block)[some]
                    best[some] = total.argmax(axis=1)
                    share[some] = np.minimum(total.max(axis=1) / block.counts()[some], 1.0)
                rows = batch.slice(block.row, block.rows)
                yield pa.record_batch([*(rows[c] for c in kept), names.take(pa.array(best)), pa.array(share)],
                                      names=[*kept, "lang_pred", "score"])

    lettered = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias(text_col)
    return docs.select(*(F.col(f"`{c}`") for c in kept), lettered).mapInArrow(predict, schema)
