"""A toxicity classifier that doesn't hold mentions of a group against a text.

A logistic model looks at which words, and beginnings of words, a text holds.
In labelled texts that name a group, the names are swapped for those of other
groups of the same kind; a change of the score is penalised in training, so a
name that merely goes along with toxic labels gets no weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.samples import bounded_sample
from candlestack.llm.text import SpanHasher, Texts, find_words, slices

# Names of groups, by kind; a name is swapped for the next one of its kind.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrants", "refugees", "foreigners", "locals"),
)

BITS = 20
FEATURES = 3_000  # word parts the model may weigh
LABELLED = 200_000  # labelled texts to draw for the choice of parts, about
EXAMPLES = 20_000  # of these, texts the weights are fitted on, about
PENALTY = 4.0
_PREFIXES = (4, 5, 6, 8)


def word_parts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings, and the text of each (with repeats)."""
    texts = texts.lower()
    words, hasher = find_words(texts), SpanHasher(texts.data)
    parts, rows = [], []
    size = words.end - words.start
    for n in _PREFIXES:
        at = np.flatnonzero(size >= n)
        parts.append(hasher(words.start[at], words.start[at] + n))
        rows.append(words.row[at])
    parts.append(hasher(words.start, words.end) ^ np.uint64(1 << 63))
    rows.append(words.row)
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(rows)


def _chosen(texts: Texts, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature number) pairs of the features that have a place."""
    part, row = word_parts(texts)
    at = place[part]
    hit = at >= 0
    pair = np.unique(row[hit] * len(place) + at[hit])
    return pair // len(place), pair % len(place)


def swap_terms(text: str, terms: Sequence[Sequence[str]]) -> str | None:
    """``text`` with every identity term replaced by the next one of its kind, or
    None if it holds none. Case and white space aren't kept."""
    following = {t: kind[(i + 1) % len(kind)] for kind in terms for i, t in enumerate(kind)}
    words = text.lower().split()
    swapped = [following.get(w.strip(".,;:!?\"'()"), w) for w in words]
    return " ".join(swapped) if swapped != words else None


def fit_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    features: int = FEATURES,
    examples: int = EXAMPLES,
    penalty: float = PENALTY,
) -> np.ndarray:
    """Fit on labelled texts (0 or 1); rows with a null label are left out, a null
    text is empty. Returns a weight for each hashed part and, last, the intercept.
    Without both labels the model gives every text the share of ones."""
    rows = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")).where("label is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch, texts in slices(batches):
            part, row = word_parts(texts)
            pair = np.unique((row << BITS) | part)
            label = batch.column(1).to_numpy()[pair >> BITS]
            for k in (0, 1):
                total[k] += np.bincount(pair[label == k] & ((1 << BITS) - 1), minlength=1 << BITS)
        part = np.flatnonzero(total.sum(0))
        yield pa.record_batch([pa.array(part), *(pa.array(t[part]) for t in total)], names=["part", "n0", "n1"])

    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[-1] = np.log((n1 + 0.5) / (n0 + 0.5))
    if not n0 or not n1:
        return weights
    odds = F.log((F.col("n1") + 0.5) / (n1 + 1)) - F.log((F.col("n0") + 0.5) / (n0 + 1))
    counted = rows.mapInArrow(count, "part long, n0 long, n1 long").groupBy("part").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    telling = counted.where("n0 + n1 > 2").orderBy(F.desc(F.abs(odds) / F.sqrt(1 / (F.col("n1") + 0.5) + 1 / (F.col("n0") + 0.5))), "part").limit(features)
    parts = np.array([r["part"] for r in telling.select("part").collect()], np.int64)
    place = np.full(1 << BITS, -1, np.int64)
    place[parts] = np.arange(len(parts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            swapped = [swap_terms(t, terms) for t in batch.column(0).to_pylist()]
            other = [(s or "").encode() for s in swapped]
            twin = Texts(np.frombuffer(b"".join(other), np.uint8), np.concatenate([[0], np.cumsum([len(o) for o in other])]).astype(np.int64))
            out = []
            for t in (texts, twin):
                row, feature = _chosen(t, place)
                cuts = np.searchsorted(row, np.arange(len(t) + 1))
                out.append([feature[a:b] for a, b in zip(cuts[:-1], cuts[1:])])
            own = pa.array(out[0], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(1), own, pa.array([f if s is not None else None for f, s in zip(out[1], swapped)], pa.list_(pa.int64()))], names=["label", "own", "twin"])

    found = bounded_sample(rows, examples).mapInArrow(describe, "label int, own array<long>, twin array<long>").toPandas()
    fitted = _fit_logistic(found["label"].to_numpy(), found["own"].tolist(), found["twin"].tolist(), len(parts), penalty)
    weights[parts], weights[-1] = fitted[:-1], fitted[-1]
    return weights


def _fit_logistic(label: np.ndarray, own: list, twins: list, features: int, penalty: float, steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on feature lists; ``penalty`` times the squared change
    of the score between a text and its twin is added to the loss."""

    def flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate([np.asarray(x, np.int64) for x in lists] or [np.zeros(0, np.int64)])

    paired = [i for i, t in enumerate(twins) if t is not None]
    row, col = flat(own)
    (row_a, col_a), (row_b, col_b) = flat([own[i] for i in paired]), flat([twins[i] for i in paired])
    w, m, v = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    w[-1] = np.log((label.sum() + 0.5) / ((1 - label).sum() + 0.5))

    def score(r: np.ndarray, c: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.bincount(r, w[c], n) + w[-1], -30, 30)))

    for step in range(1, steps + 1):
        error = (score(row, col, len(label)) - label) / len(label)
        grad = np.append(np.bincount(col, error[row], features), error.sum())
        if paired:
            a, b = score(row_a, col_a, len(paired)), score(row_b, col_b, len(paired))
            pull = 2 * penalty * (a - b) / len(paired)
            ga, gb = pull * a * (1 - a), -pull * b * (1 - b)
            grad += np.append(np.bincount(col_a, ga[row_a], features) + np.bincount(col_b, gb[row_b], features), (ga + gb).sum())
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` (0 to 1) of every whole text; a null text counts as empty."""
    score = _scorer(weights)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield pa.record_batch([batch.column(0), pa.array(score(texts))], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(describe, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores less than ``threshold``, with all their columns."""
    score = _scorer(weights)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, text_col):
            yield batch.filter(pa.array(score(texts) < threshold))

    return docs.mapInArrow(sift, docs.schema)


def _scorer(weights: np.ndarray) -> Callable[[Texts], np.ndarray]:
    """The model as a function that takes little room when it is sent to tasks."""
    parts = np.flatnonzero(weights[:-1])
    values, intercept = weights[parts].astype(np.float64), float(weights[-1])
    place: list[np.ndarray] = []

    def score(texts: Texts) -> np.ndarray:
        if not place:
            place.append(np.full(1 << BITS, -1, np.int64))
            place[0][parts] = np.arange(len(parts))
        row, feature = _chosen(texts, place[0])
        total = np.bincount(row, values[feature], len(texts)) + intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    return score
