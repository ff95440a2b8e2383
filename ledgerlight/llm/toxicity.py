"""A toxicity classifier that doesn't hold the mere mention of a group against a text.

Texts are sets of words. A logistic regression gets the words' weights from labelled
texts. To learn that the name of a group says nothing, each labelled text that
mentions one is also read with another group in its place, and every difference
between the two scores is penalised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlight.llm.sampling import labelled_sample
from ledgerlight.llm.words import text_blocks, word_hashes
from ledgerlight.session import ship_package

#: Words are told apart by so many bits of their hash.
BITS = 18
#: Names of groups that may stand for one another in a sentence.
IDENTITIES = (
    ("women", "men", "girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"),
    ("frauen", "männer"), ("christen", "muslime", "juden"),
)


class ToxicityModel:
    """Word weights and a bias; see `fit`."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores of texts with features[first[i]:first[i + 1]]."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        return 1 / (1 + np.exp(-np.clip(self.bias + np.diff(total[first]), -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, swap_penalty: float = 1.0,
                 identities: Sequence[Sequence[str]] = IDENTITIES) -> ToxicityModel:
    """Fit on at most `max_rows` labelled documents.

    `docs` has an id and a text, `labels` an id and a label of 0 or 1. Without labels of
    both kinds, every text gets the share of toxic labels, or one half, as its score."""
    ship_package(docs.sparkSession)
    rows = (labelled_sample(docs, labels, max_rows).select("text", F.col("label").cast("int").alias("label"))
            .mapInArrow(_features, "label int, features array<int>").toArrow())
    toxic = rows["label"].to_numpy() == 1
    lists = rows["features"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])
    return fit_weights(lists.flatten().to_numpy(), first, toxic, swap_penalty, identities)


def fit_weights(features: np.ndarray, first: np.ndarray, toxic: np.ndarray, swap_penalty: float,
                identities: Sequence[Sequence[str]], rounds: int = 150) -> ToxicityModel:
    """Gradient descent on words scaled by how much likelier toxic texts hold them."""
    size, n = 1 << BITS, len(toxic)
    if not 0 < toxic.sum() < n:
        share = (toxic.sum() + 1) / (n + 2)
        return ToxicityModel(np.zeros(size, dtype=np.float32), float(np.log(share / (1 - share))))
    text = np.repeat(np.arange(n), np.diff(first))
    bad = np.bincount(features[toxic[text]], minlength=size)
    good = np.bincount(features[~toxic[text]], minlength=size)
    scale = np.log((bad + 1) / (toxic.sum() + 2)) - np.log((good + 1) / ((~toxic).sum() + 2))
    # words without enough texts to tell stay out
    scale[np.abs(bad - (bad + good) * toxic.mean()) < 4 * np.sqrt((bad + good) * toxic.mean() * (1 - toxic.mean())) + 2] = 0
    kept = scale[features] != 0
    features, text = features[kept], text[kept]
    swapped, out_of, into = _swaps(features, text, identities)
    weights, bias = np.zeros(size), float(np.log(toxic.mean() / (1 - toxic.mean())))
    slope, slope_bias = np.full(size, 1e-8), 1e-8
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(text, (weights * scale)[features], n), -30, 30)))
        error = (score - toxic) / n
        change = np.bincount(features, error[text] * scale[features], size) + 1e-4 * weights
        gap = (weights * scale)[into] - (weights * scale)[out_of]
        pull = 2 * swap_penalty * gap / max(1, len(swapped))
        change += np.bincount(into, pull * scale[into], size) - np.bincount(out_of, pull * scale[out_of], size)
        slope += change ** 2
        slope_bias += error.sum() ** 2
        weights -= 0.3 * change / np.sqrt(slope)
        bias -= 0.3 * error.sum() / np.sqrt(slope_bias)
    return ToxicityModel((weights * scale).astype(np.float32), bias)


def _swaps(features: np.ndarray, text: np.ndarray, identities: Sequence[Sequence[str]]):
    """For each text with the name of a group: the text, that word, the word put there."""
    found = []
    for names in identities:
        words = feature_of(names)
        for k, word in enumerate(words):
            where = text[features == word]
            found += [np.stack([where, np.full(len(where), word), np.full(len(where), other)])
                      for other in np.delete(words, k)]
    return np.concatenate(found, axis=1).astype(np.int64) if found else np.zeros((3, 0), dtype=np.int64)


def feature_of(words: Sequence[str]) -> np.ndarray:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    return (word_hashes(data, ends - [len(w) for w in raw], ends) >> np.uint64(64 - BITS)).astype(np.int64)


def _text_features(block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, and where each text's begin."""
    both = np.unique((block.text_of_word() << BITS) | (block.hashes() >> np.uint64(64 - BITS)).astype(np.int64))
    return both & ((1 << BITS) - 1), np.searchsorted(both >> BITS, np.arange(block.rows + 1))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"], letters=True):
            features, first = _text_features(block)
            yield pa.record_batch([batch["label"].slice(block.row, block.rows), pa.ListArray.from_arrays(
                pa.array(first.astype(np.int32)), pa.array(features.astype(np.int32)))], names=["label", "features"])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All columns of `docs` but the text, and `score_col`, from 0 to 1.

    Every whole text gets a score; null and empty ones that of a text without words. A
    column of that name in `docs` is replaced."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text_col, score_col)]
    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema.add(score_col, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch[text_col], letters=True):
                rows = batch.slice(block.row, block.rows)
                yield pa.record_batch([*(rows[c] for c in kept), pa.array(model.scores(*_text_features(block)))],
                                      names=[*kept, score_col])

    return docs.select(*(F.col(f"`{c}`") for c in [*kept, text_col])).mapInArrow(score, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose text scores `limit` or more."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at), letters=True):
                clean = model.scores(*_text_features(block)) < limit
                yield batch.slice(block.row, block.rows).filter(pa.array(clean))

    return docs.mapInArrow(filtered, docs.schema)
