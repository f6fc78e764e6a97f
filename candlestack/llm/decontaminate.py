"""Find documents that hold benchmark passages, reworded ones included.

1. Texts are cut into passages of ``PASSAGE`` words, half overlapping, weighed by
   TF-IDF over hashed words. A distributed randomised SVD of the benchmark's
   passages gives a latent space of ``RANK`` dimensions.
2. A text that shares enough words with an item must hold several of the item's
   rarest ones close together. Wherever it does, the words that would stand for the
   benchmark's passage are projected into that space, in as long a window as the
   passage itself; those close to it by cosine are candidates.
3. A candidate counts if the longest common subsequence of words covers enough of
   the benchmark item and, where items have answers, the answer stands there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import SpanHasher, Texts, distinct, find_words, row_slices, slices
from candlestack.sources.store import materialize

PASSAGE = 32
RANK = 128
COSINE = 0.5
OVERLAP = 0.6
BITS = 16
ITEMS = 20_000  # benchmark items searched for at once; more are taken in turns

_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?\"'()[]{}*#$%&-_")] = True
# So many of an item's rarest words must stand together.
_TOGETHER = 3
_MARK_BITS = 22


def word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, without case and marks around it, and each text's bounds."""
    texts = texts.lower()
    words = find_words(texts)
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        end -= _MARKS[texts.data[np.maximum(end - 1, 0)]] & (end > start + 1)
    start += _MARKS[texts.data[np.minimum(start, max(len(texts.data) - 1, 0))]] & (start < end - 1) if len(start) else 0
    return SpanHasher(texts.data)(start, end), row_slices(words.row, len(texts))


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of the table per machine-word operation."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & where.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last word (exclusive) of all passages; short texts are one."""
    step = PASSAGE // 2
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(-(-(n - PASSAGE) // step) + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), count)
    start = bounds[row] + step * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    return row, start, np.minimum(start + PASSAGE, bounds[row + 1])


@dataclass
class Space:
    """Directions for word buckets: ``rows[place[bucket]]``. Buckets without words
    in the benchmark share the last row, which is zero."""

    place: np.ndarray
    rows: np.ndarray


def _vectors(buckets: np.ndarray, start: np.ndarray, end: np.ndarray, weight: np.ndarray, space: Space) -> np.ndarray:
    """The passages' weighed words, summed in ``space``."""
    out = np.empty((len(start), space.rows.shape[1]), np.float32)
    for i in range(0, len(start), 1000):
        a, b = start[i : i + 1000], end[i : i + 1000]
        size = b - a
        at = buckets[np.repeat(a - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        out[i : i + 1000] = np.add.reduceat(space.rows[space.place[at]] * weight[at, None], np.cumsum(size) - size, axis=0) if len(at) else 0
    return out


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BITS)).astype(np.int64)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word bucket over all rows of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << BITS, np.int64), 0
        for _, texts in slices(batches):
            keys, bounds = word_keys(texts)
            pair, _ = distinct((np.repeat(np.arange(len(texts)), np.diff(bounds)) << BITS) | _bucket(keys))
            total += np.bincount(pair & ((1 << BITS) - 1), minlength=1 << BITS)
            n += len(texts)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(total[at], n))], names=["bucket", "n"])

    found = docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros((1 << BITS) + 1)
    df[found["bucket"].to_numpy()] = found["n"]
    return np.log((df[-1] + 2) / (df[:-1] + 1)).astype(np.float32)


def latent_space(items: DataFrame, weight: np.ndarray, rank: int = RANK, rounds: int = 2, seed: int = 5) -> Space:
    """The leading right singular vectors of the TF-IDF matrix of all passages of
    ``items.text``.

    Randomised range finding: tasks multiply their passages with a thin matrix and
    back, and only the sums, at most a row for each bucket, reach the driver."""

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            yield pa.record_batch([pa.array(np.unique(_bucket(word_keys(texts)[0])))], names=["bucket"])

    used = np.sort(items.select("text").mapInArrow(hold, "bucket long").distinct().toPandas()["bucket"].to_numpy())
    place = np.full(1 << BITS, len(used), np.int32)
    place[used] = np.arange(len(used))

    def product(rows: np.ndarray) -> np.ndarray:
        space = Space(place, np.vstack([rows, np.zeros_like(rows[:1])]).astype(np.float32))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(space.rows)
            for _, texts in slices(batches):
                keys, bounds = word_keys(texts)
                buckets = _bucket(keys)
                _, start, end = _passages(bounds)
                for a, b, v in zip(start, end, _vectors(buckets, start, end, weight, space)):
                    np.add.at(total, space.place[buckets[a:b]], weight[buckets[a:b], None] * v)
            at = np.flatnonzero(total.any(1))
            yield pa.record_batch([pa.array(at), pa.array(at >> 8), pa.array([total[i].tobytes() for i in at], pa.binary())], names=["row", "part", "sums"])

        def add(table: pa.Table) -> pa.Table:
            sums = np.stack([np.frombuffer(x, np.float32) for x in table["sums"].to_pylist()])
            at, which = np.unique(table["row"].to_numpy(), return_inverse=True)
            total = np.zeros((len(at), sums.shape[1]), np.float32)
            np.add.at(total, which, sums)
            return pa.table({"row": at, "sums": pa.array([s.tobytes() for s in total], pa.binary())})

        out = np.zeros(rows.shape, np.float32)
        for r in items.select("text").mapInArrow(multiply, "row long, part long, sums binary").groupBy("part").applyInArrow(add, "row long, sums binary").collect():
            out[r["row"]] = np.frombuffer(r["sums"], np.float32)
        return out

    rank = min(rank, len(used))
    rows = np.random.default_rng(seed).standard_normal((len(used), min(rank + 8, len(used)))).astype(np.float32)
    if len(used):
        for _ in range(rounds):
            rows = np.linalg.qr(product(rows))[0]
        rows = rows @ np.linalg.eigh(rows.T @ product(rows))[1][:, ::-1]
    return Space(place, np.vstack([rows[:, :rank], np.zeros((1, rank))]).astype(np.float32))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    answer_col: str | None = None,
    cosine: float = COSINE,
    overlap: float = OVERLAP,
    items_at_once: int = ITEMS,
) -> DataFrame:
    """Pairs of documents and benchmark items they hold: the two ids, ``cosine`` and
    ``overlap`` (share of the item's words in common order), the best place of each pair.

    Null and empty texts match nothing, nor do items without words; repeated items are
    reported one by one, a repeated document id once. An empty benchmark gives no pairs."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    wanted = benchmark.select(F.col(item_col).alias("item"), F.coalesce(F.col("text"), F.lit("")).alias("text"), answer.alias("answer"))
    types = [df.schema[c].dataType.simpleString() for df, c in ((rows, "id"), (wanted, "item"))]
    schema = f"id {types[0]}, item {types[1]}, cosine double, overlap double"
    weight = word_weights(rows.select("text"))
    space = latent_space(wanted, weight)
    # Items are searched for in turns, so what a task is sent has a bound.
    turns = int(wanted.count() // items_at_once + 1)
    found = []
    for turn in range(turns):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn)
        search = _search(part.toPandas(), weight, space, cosine, overlap)
        pairs = rows.mapInArrow(search, schema).groupBy("id", "item").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))
        found.append(materialize(spark, pairs, "leaks") if turns > 1 else pairs)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def _text_array(values: list[str | None]) -> Texts:
    raw = [(v or "").encode() for v in values]
    return Texts(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64))


class Anchors:
    """Finds where texts may hold enough of an item's words.

    If ``need`` of an item's n words stand in a place, so do at least k of any
    n - need + k of them. The rarest are looked up, so no place is missed."""

    def __init__(self, keys: np.ndarray, bounds: np.ndarray, weight: np.ndarray, overlap: float):
        n = np.diff(bounds)
        need = np.clip(np.ceil(overlap * n - 1e-9), 1, None).astype(np.int64)
        self._together = np.minimum(need, _TOGETHER)
        self._reach = 2 * (PASSAGE + n)
        item = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((-weight[_bucket(keys)], item))
        order = order[np.arange(len(order)) - bounds[item] < (n - need + self._together)[item]]
        order = order[np.argsort(keys[order], kind="stable")]
        self._keys, self._item, self._at = keys[order], item[order], order
        self._marked = np.zeros(1 << _MARK_BITS, bool)
        self._marked[self._mark(self._keys)] = True

    @staticmethod
    def _mark(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _MARK_BITS)).astype(np.int64)

    def __call__(self, keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row and place of words found, and the place of each among the items' words."""
        word = np.flatnonzero(self._marked[self._mark(keys)])
        first, last = (np.searchsorted(self._keys, keys[word], side) for side in ("left", "right"))
        size = last - first
        hit = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
        word = np.repeat(word, size)
        row, item = np.searchsorted(bounds, word, "right") - 1, self._item[hit]
        order = np.lexsort((word, item, row))
        row, item, word, hit = row[order], item[order], word[order], hit[order]
        end = np.arange(len(word)) + self._together[item] - 1
        inside = np.minimum(end, len(word) - 1)
        near = (end == inside) & (row[inside] == row) & (item[inside] == item) & (word[inside] - word < self._reach[item])
        change = np.zeros(len(word) + 1, np.int64)
        np.add.at(change, np.flatnonzero(near), 1)
        np.add.at(change, end[near] + 1, -1)
        use = np.cumsum(change[:-1]) > 0
        return row[use], word[use], self._at[hit[use]]


def _search(items, weight: np.ndarray, space: Space, cosine: float, overlap: float):
    """The task that looks for ``items`` in batches of documents."""
    keys, bounds = word_keys(_text_array(items["text"].tolist()))
    buckets = _bucket(keys)
    owner, start, end = _passages(bounds)
    latent = _vectors(buckets, start, end, weight, space)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    anchors = Anchors(keys, bounds, weight, overlap)
    # The passage in whose middle each of the items' words stands, or the nearest to that.
    count = np.bincount(owner, minlength=len(items))
    item = np.repeat(np.arange(len(items)), np.diff(bounds))
    middle = (np.arange(len(keys)) - bounds[item] - PASSAGE // 4) // (PASSAGE // 2)
    passage = (np.cumsum(count) - count)[item] + np.clip(middle, 0, count[item] - 1)
    words = [keys[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    word_sets = [set(w) for w in words]
    n_words = np.diff(bounds)
    answer_keys, answer_bounds = word_keys(_text_array(items["answer"].tolist()))
    answers = [answer_keys[a:b].tolist() for a, b in zip(answer_bounds[:-1], answer_bounds[1:])]
    names = items["item"].tolist()
    item_type = pa.array(names).type if names else pa.int64()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            keys, bounds = word_keys(texts)
            buckets = _bucket(keys)
            row, word, at = anchors(keys, bounds)
            # Windows lie as the passage would if the word found were the passage's own.
            place = np.stack([row, passage[at], word - at + start[passage[at]]])
            place = place[:, np.lexsort(place)]
            place = place[:, np.append(True, (place[:, 1:] != place[:, :-1]).any(0))[: place.shape[1]]]
            row, q, first = place
            last, item = first + end[q] - start[q], owner[q]
            a = np.maximum(bounds[row], np.minimum(first, last - PASSAGE) - n_words[item])
            b = np.minimum(bounds[row + 1], np.maximum(last, first + PASSAGE) + n_words[item])
            # Where too many of the item's words are missing, no vector is needed.
            enough = [n - len(word_sets[i].difference(keys[x:y].tolist())) >= overlap * n for i, n, x, y in zip(item.tolist(), n_words[item].tolist(), a.tolist(), b.tolist())]
            row, q, first, last, item, a, b = (x[np.array(enough, bool)] for x in (row, q, first, last, item, a, b))
            v = _vectors(buckets, np.maximum(first, bounds[row]), np.minimum(last, bounds[row + 1]), weight, space)
            alike = (v * latent[q]).sum(1) / np.maximum(np.linalg.norm(v, axis=1), 1e-9)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for p in np.flatnonzero(alike >= cosine).tolist():
                i, near = int(item[p]), keys[a[p] : b[p]].tolist()
                share = common_subsequence(words[i], near) / len(words[i])
                if share >= overlap and set(answers[i]) <= set(near):
                    old = best.get((int(row[p]), i), (0.0, 0.0))
                    best[int(row[p]), i] = (max(old[0], float(alike[p])), max(old[1], share))
            ids = batch.column(0).take(pa.array([r for r, _ in best], pa.int64()))
            items_found = pa.array([names[i] for _, i in best], item_type)
            yield pa.record_batch(
                [ids, items_found, *(pa.array([v[k] for v in best.values()], pa.float64()) for k in (0, 1))],
                names=["id", "item", "cosine", "overlap"],
            )

    return search
