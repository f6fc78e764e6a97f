"""A quality classifier learned from trusted good texts and unlabelled ones.

Known bad texts aren't needed. Among the unlabelled texts a share of good ones
(the class prior) is estimated from how scores of trusted texts and unlabelled
texts compare; the classifier then minimises the non-negative unbiased risk,
which takes that share of good texts out of the unlabelled ones' loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.samples import bounded_sample
from candlestack.llm.text import SpanHasher, Texts, find_words, row_slices, slices

EXAMPLES = 20_000  # texts of either kind the model is fitted on, about
BINS = 16
_CLASSES = {
    "symbols": b"#*$%&|<>{}[]\\^~@_=+/",
    "shouts": b"!?",
    "stops": b".,;:",
    "digits": b"0123456789",
    "capitals": bytes(range(65, 91)),
    "lines": b"\n",
}
MEASURES = (*_CLASSES, "words", "word_length", "repeats", "same_as_before", "known_pairs", "long_words")


def measures(texts: Texts) -> np.ndarray:
    """A row of style measures for each text: shares of kinds of characters, the number
    and length of words, and how much they repeat. An empty text has zeros."""
    n = len(texts)
    size = np.maximum(np.diff(texts.bounds), 1)
    out = np.zeros((n, len(MEASURES)), np.float32)
    for i, members in enumerate(_CLASSES.values()):
        table = np.zeros(256, np.int32)
        table[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(table[texts.data])])
        out[:, i] = (sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]) / size
    lower = texts.lower()
    words = find_words(lower)
    key = SpanHasher(lower.data)(words.start, words.end)
    first = row_slices(words.row, n)
    count = np.diff(first)
    some = np.maximum(count, 1)
    length = words.end - words.start
    same = np.zeros(len(key), bool)
    same[1:] = (key[1:] == key[:-1]) & (words.row[1:] == words.row[:-1])
    pair = key.copy()
    pair[1:] ^= key[:-1] * np.uint64(3)

    def distinct_share(values: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, words.row))
        v, r = values[order], words.row[order]
        new = np.ones(len(v), bool)
        new[1:] = (v[1:] != v[:-1]) | (r[1:] != r[:-1])
        return np.bincount(r[new], minlength=n) / some

    k = len(_CLASSES)
    out[:, k] = np.log1p(count)
    out[:, k + 1] = np.bincount(words.row, length, n) / some
    out[:, k + 2] = distinct_share(key) * np.log1p(count)
    out[:, k + 3] = np.bincount(words.row, same, n) / some
    out[:, k + 4] = distinct_share(pair)
    out[:, k + 5] = np.bincount(words.row, length > 30, n) / some
    return out


@dataclass
class QualityModel:
    """Cut points of each measure, a weight for each bin, the intercept and the
    estimated share of good texts among the unlabelled."""

    cuts: np.ndarray
    weights: np.ndarray
    intercept: float
    prior: float

    def __call__(self, values: np.ndarray) -> np.ndarray:
        at = _binned(values, self.cuts)
        return 1 / (1 + np.exp(-np.clip(self.weights[at].sum(1) + self.intercept, -30, 30)))


def _binned(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(c, values[:, i], "right") + i * (BINS + 1) for i, c in enumerate(cuts)], axis=1)


def _descend(good: np.ndarray, mixed: np.ndarray, width: int, prior: float | None, steps: int = 600, rate: float = 0.05, pull: float = 3.0) -> tuple[np.ndarray, float]:
    """Fit bin weights: good against unlabelled texts if ``prior`` is None, else by
    the non-negative unbiased risk for that share of good texts."""
    # What is learned are the jumps from one bin to the next, so a bin with few texts
    # follows its neighbour, and jumps stay small until enough texts speak for them.
    jumps, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    w, decay = jumps, pull / len(mixed)

    def slope(at: np.ndarray, error: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(at.ravel(), np.repeat(error, at.shape[1]), width), error.sum())

    for step in range(1, steps + 1):
        zg, zu = (np.clip(w[at].sum(1) + w[-1], -30, 30) for at in (good, mixed))
        pg, pu = 1 / (1 + np.exp(-zg)), 1 / (1 + np.exp(-zu))
        if prior is None:
            grad = slope(good, (pg - 1) / len(zg)) + slope(mixed, pu / len(zu))
        else:
            bad_risk = np.log1p(np.exp(zu)).mean() - prior * np.log1p(np.exp(zg)).mean()
            bad = slope(mixed, pu / len(zu)) - prior * slope(good, pg / len(zg))
            # The risk on bad texts can't be negative; where its estimate is, it counts as zero.
            grad = prior * slope(good, (pg - 1) / len(zg)) + bad * (bad_risk >= 0)
        grad[:-1] = grad[:-1].reshape(-1, BINS + 1)[:, ::-1].cumsum(1)[:, ::-1].ravel() + decay * jumps[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        jumps -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w = np.append(jumps[:-1].reshape(-1, BINS + 1).cumsum(1).ravel(), jumps[-1])
    return w[:-1], float(w[-1])


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores that tell the two
    apart: above any score, unlabelled texts are at least as frequent as that share
    of the good ones, and where only good texts lie just as frequent."""
    cuts = np.quantile(good, np.linspace(0.02, 0.7, 35))
    above_good = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    above_mixed = 1 - np.searchsorted(np.sort(mixed), cuts) / len(mixed)
    slack = np.sqrt(1 / (2 * len(mixed)))
    return float(np.clip(((above_mixed + slack) / above_good).min(), 0.01, 0.99))


def fit_quality(good: DataFrame, unlabelled: DataFrame, text_col: str = "text", examples: int = EXAMPLES, prior: float | None = None) -> QualityModel:
    """Fit on trusted and unlabelled texts; about ``examples`` of each, drawn at
    random, reach the driver as measures. Null texts count as empty. Without any texts of one kind every score is one half."""

    def measured(df: DataFrame) -> np.ndarray:
        drawn = bounded_sample(df.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")), examples)
        rows = drawn.mapInArrow(_measure, "m array<float>").toPandas()["m"].tolist()
        return np.array(rows, np.float32).reshape(-1, len(MEASURES))

    a, b = measured(good), measured(unlabelled)
    width = len(MEASURES) * (BINS + 1)
    if not len(a) or not len(b):
        return QualityModel(np.zeros((len(MEASURES), BINS)), np.zeros(width), 0.0, 0.5)
    levels = np.concatenate([np.linspace(0, 1, BINS // 2 + 2)[1:-1], [0.005, 0.02, 0.05, 0.9, 0.95, 0.97, 0.985, 0.995]])
    cuts = np.stack([np.quantile(b[:, i], np.sort(levels)) for i in range(b.shape[1])])
    good_at, mixed_at = _binned(a, cuts), _binned(b, cuts)
    if prior is None:
        w, _ = _descend(good_at, mixed_at, width, None)
        prior = estimate_prior(w[good_at].sum(1), w[mixed_at].sum(1))
    return QualityModel(cuts, *_descend(good_at, mixed_at, width, prior), prior)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in slices(batches):
        yield pa.record_batch([pa.array(list(measures(texts)), pa.list_(pa.float32()))], names=["m"])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` (0 to 1, higher is better) of every whole text; null counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield pa.record_batch([batch.column(0), pa.array(model(measures(texts)).astype(np.float64))], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
