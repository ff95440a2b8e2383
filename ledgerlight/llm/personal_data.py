"""Find personal data in texts, by patterns and by a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers with their
checks. The random field adds what they can't describe, such as access tokens. It scores
whole candidate spans of up to `MAX_WORDS` words: their shape, length, digits, check
digit and the words before them. Dynamic programming picks the spans and their kinds
together, so that no two overlap and their scores add up to the most.

The field is fitted on a bounded sample of texts. Its examples are the patterns' finds and
values that a text itself calls a token, key or password.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlight.session import ship_package

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
#: Longest span of the random field, in words that may belong to one (see `_runs`).
MAX_WORDS = 5

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAYBE = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TRIM = re.compile(r"[A-Za-z0-9+(](?:.*[A-Za-z0-9)])?", re.DOTALL)
_VALUE = re.compile(r"[:=]\s{0,3}[\"']?([A-Za-z0-9_+/-]{16,})")
_NAMES = ("token", "secret", "password", "apikey", "api_key", "api-key")


def base_spans(text: str) -> list[Span]:
    """The patterns' finds, by kind and then by place. Ends are exclusive."""
    spans = list(_emails(text)) if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= _digits(m[0]) <= 15]
    return spans


def _emails(text: str) -> Iterator[Span]:
    """From each @ back to where its name begins, so that long texts take linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        else:
            done = at + 1
        at = text.find("@", done)


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _digits(text: str) -> int:
    return sum(c in "0123456789" for c in text)


def _is_card(text: str) -> bool:
    return 16 <= _digits(text) <= 19 and _luhn(text)


def _luhn(text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


class SpanModel:
    """Weights of span features for each kind, as fitted by `fit_spans`."""

    def __init__(self, weights: dict[str, list[float]]):
        self.weights = weights

    def spans(self, text: str) -> list[Span]:
        """The best set of spans that don't overlap."""
        found = []
        for run in _runs(text):
            best = [(0.0, None)]  # score up to each word, and the span that ends there
            for stop in range(1, len(run) + 1):
                option = (best[stop - 1][0], None)
                for begin in range(max(0, stop - MAX_WORDS), stop):
                    span, features = _candidate(text, run, begin, stop)
                    if span:
                        for kind, score in enumerate(self.scores(features)):
                            if best[begin][0] + score > option[0]:
                                option = best[begin][0] + score, (begin, (KINDS[kind], *span))
                best.append(option)
            at = len(run)
            while at:
                chosen = best[at][1]
                at = chosen[0] if chosen else at - 1
                if chosen:
                    found.append(chosen[1])
        return sorted(found, key=lambda s: s[1])

    def scores(self, features: list[str]) -> list[float]:
        total = [0.0] * len(KINDS)
        for feature in features:
            for kind, weight in enumerate(self.weights.get(feature, ())):
                total[kind] += weight
        return total


def named_values(text: str) -> list[tuple[int, int]]:
    """Places of values of 16 characters or more that the text calls a token, key or password."""
    return [m.span(1) for m in _VALUE.finditer(text)
            if text[max(0, m.start() - 12):m.start()].rstrip(" \t\"'").lower().endswith(_NAMES)]


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Stretches of words that each hold a digit or an @, or a named value. Of a word like
    token=... only the value counts, which may be all letters."""
    named = named_values(text)[::-1]
    run: list[tuple[int, int]] = []
    for word in _WORD.finditer(text):
        values = []
        while named and named[-1][0] < word.end():
            values.append(named.pop())
        if values or _MAYBE.search(text, *word.span()):
            run += values or [word.span()]
        elif run:
            yield run
            run = []
    if run:
        yield run


def _candidate(text: str, run: list[tuple[int, int]], begin: int, stop: int):
    """A span without the marks around it, and its features."""
    inner = _TRIM.search(text, run[begin][0], run[stop - 1][1])
    if not inner or inner.start() >= run[begin][1] or inner.end() <= run[stop - 1][0]:
        return None, []
    value = inner[0]
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "9", value[:200])))
    mixed = re.sub(r"[aA9]{3,}", "x", shape)
    digits = _digits(value)
    before = text[max(0, run[begin][0] - 12):inner.start()].lower().split()
    features = ["any", f"shape {mixed[:24]}", f"words {stop - begin}", f"digits {min(digits, 20)}",
                f"long {min(len(value) // 8, 6)}", f"before {before[-1][-8:] if before else ''}"]
    if digits >= 12 and _luhn(value):
        features.append("check digit")
    if "@" in value:
        features.append("at")
    if value.count(".") == 3 and all(p.isdigit() and _at_most_255(p) for p in value.split(".")):
        features.append("four bytes")
    return inner.span(), features


def fit_spans(docs: DataFrame, max_rows: int = 4_000, rounds: int = 12, id_col: str = "doc_id",
              text_col: str = "text", text_runs: int = 16, max_runs: int = 16_000,
              run_words: int = 12) -> SpanModel:
    """Fit the random field on the runs of at most `max_rows` documents, picked by a hash
    of their ids. Of each text at most `text_runs` runs count, and `max_runs` of all, both
    picked by a hash of the run, so that neither one long list nor the order of the table
    decides what is learned. Of a run with more than `run_words` words a stretch of that many
    counts; the hash tells where it begins. Without any example it finds nothing."""
    ship_package(docs.sparkSession)
    ids = docs.select(F.col(id_col).alias("own")).distinct().orderBy(F.xxhash64("own"), "own").limit(max_rows)
    runs = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(ids), F.col("id") == F.col("own"))  # max_rows ids at most
            .select("text").mapInArrow(lambda batches: _examples(batches, text_runs, run_words), "example string"))
    examples = [json.loads(r[0]) for r in runs.orderBy(F.xxhash64("example"), "example").limit(max_runs).collect()]
    return SpanModel(_fit(examples, rounds))


def _examples(batches: Iterator[pa.RecordBatch], text_runs: int, run_words: int) -> Iterator[pa.RecordBatch]:
    """Runs of up to `run_words` words with all their candidates: begin, stop, kind or -1, features."""
    for batch in batches:
        found = []
        for text in batch["text"].to_pylist():
            if not text:
                continue
            true = {(a, b): kind for kind, a, b in base_spans(text)} | dict.fromkeys(named_values(text), "secret")
            picked = sorted((zlib.crc32(text[run[0][0]:run[-1][1]].encode()), run) for run in _runs(text))[:text_runs]
            for mark, run in picked:
                begin = mark % max(1, len(run) - run_words + 1)
                run = run[begin:begin + run_words]
                options = []
                for stop in range(1, len(run) + 1):
                    for begin in range(max(0, stop - MAX_WORDS), stop):
                        span, features = _candidate(text, run, begin, stop)
                        if span:
                            options.append((begin, stop, KINDS.index(true[span]) if span in true else -1, features))
                found.append(json.dumps([len(run), options]))
        yield pa.record_batch([pa.array(found, type=pa.string())], names=["example"])


def _fit(examples: list, rounds: int) -> dict[str, list[float]]:
    """Gradient ascent on the likelihood of the true spans among all ways to cut a run."""
    kinds = range(len(KINDS))
    model = SpanModel({})
    slope: dict[str, list[float]] = {}
    for _ in range(rounds):
        for size, options in examples:
            scores = [model.scores(features) for _, _, _, features in options]
            ahead, back = [1.0] + [0.0] * size, [0.0] * size + [1.0]
            odds = [[math.exp(min(s, 30.0)) for s in row] for row in scores]
            by_stop: dict[int, list[int]] = {}
            by_begin: dict[int, list[int]] = {}
            for k, (begin, stop, _, _) in enumerate(options):
                by_stop.setdefault(stop, []).append(k)
                by_begin.setdefault(begin, []).append(k)
            for at in range(1, size + 1):
                ahead[at] = ahead[at - 1] + sum(ahead[options[k][0]] * sum(odds[k]) for k in by_stop.get(at, ()))
            for at in reversed(range(size)):
                back[at] = back[at + 1] + sum(back[options[k][1]] * sum(odds[k]) for k in by_begin.get(at, ()))
            for k, (begin, stop, true, features) in enumerate(options):
                outside = ahead[begin] * back[stop] / ahead[size]
                miss = [(kind == true) - outside * odds[k][kind] for kind in kinds]
                if max(map(abs, miss)) < 1e-3:
                    continue
                for feature in features:
                    weight = model.weights.setdefault(feature, [0.0] * len(KINDS))
                    steep = slope.setdefault(feature, [1e-3] * len(KINDS))
                    for kind in kinds:
                        change = miss[kind] - 1e-4 * weight[kind]
                        steep[kind] += change * change
                        weight[kind] += 0.2 * change / math.sqrt(steep[kind])
    return model.weights


def all_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The patterns' finds, and those with the model's others, each by kind and place."""
    if not text or not (_MAYBE.search(text) or named_values(text)):
        return [], []
    base = base_spans(text)
    more = [s for s in model.spans(text) if all(s[2] <= a or b <= s[1] for _, a, b in base)]
    return base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, `base` (what the patterns find) and `spans` (with what
    the model adds), as lists of kind, start and end in characters; ends are exclusive.

    Whole texts are searched; null texts hold nothing. Repeated rows are returned as often as they
    come. Other columns are ignored."""
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text.as_py(), model) for text in batch["text"]]
            base, spans = ([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in one[k]] for one in found]
                           for k in (0, 1))
            yield pa.record_batch([batch["id"], pa.array(base, type=kind), pa.array(spans, type=kind)],
                                  names=[id_col, "base", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(find, f"`{id_col}` long, base {_SPANS}, spans {_SPANS}"))


def mask_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """`docs` with each find in `text_col` replaced by its kind, like <email>. Null texts
    stay null."""
    ship_package(docs.sparkSession)

    at = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(text.as_py(), model) for text in batch.column(at)], type=pa.string())
            yield batch.set_column(at, text_col, texts)

    return docs.mapInArrow(mask, docs.schema)


def masked(text: str | None, model: SpanModel) -> str | None:
    spans = sorted(all_spans(text, model)[1], key=lambda s: (s[1], -s[2]))
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]
