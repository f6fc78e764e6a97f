"""Log-probabilities of texts under a context-tree weighting model of the corpus.

A byte is eight binary decisions. For each decision and each context of the
latest bytes, up to ``DEPTH`` of them, the corpus gives counts of zeros and
ones and with them a Krichevsky-Trofimov estimate; context-tree weighting mixes
the estimates of all depths by how well each explains the corpus. A context
that the corpus doesn't hold passes on the estimate of the longest one it holds.

The corpus is cut into blocks of a bounded size. A block sends its distinct
byte sequences and words with their counts, not its positions; these are
merged by their latest bytes, or by word, and each block gets back one value
for every sequence and word it sent. Contexts of one byte or none are met in
every merged group; their few nodes are summed first and sent to all. So nothing is gathered whole in one task,
and everything the model learns from grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import Positions, SpanHasher, Texts, distinct, find_words, mix, texts_of
from candlestack.sources.store import materialize

DEPTH = 5
BLOCK_BYTES = 8 << 20
PART = 1 << 18  # codes scored at once, to bound a task's memory
_END = np.uint64(1)  # the key of the token that ends every text
_SYMBOL = np.uint64(0xFF)

_SENT = "kind int, bucket int, block long, keys binary, counts binary"
_MERGED = "kind int, bucket int, block long, vals binary, n_distinct long, n_total long"


def _codes(texts: Texts, depth: int) -> np.ndarray:
    """For each byte, and for the end of each text, the ``depth`` bytes before it,
    the latest first, and then itself. Zeros stand before a text and at its end."""
    data = np.insert(texts.data, texts.bounds[1:], 0)
    first = texts.bounds[:-1] + np.arange(len(texts))
    out = np.zeros(len(data), "<u8")
    places = out.view(np.uint8).reshape(-1, 8)
    places[:, 0] = data
    for k in range(1, depth + 1):
        places[k:, depth + 1 - k] = data[:-k]
        for i in range(k):
            places[first[first + i < len(data)] + i, depth + 1 - k] = 0
    return out


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, then of all ends, and the row of each."""
    words = find_words(texts)
    key = SpanHasher(texts.data)(words.start, words.end) | np.uint64(2)
    return np.concatenate([key, np.full(len(texts), _END)]), np.concatenate([words.row, np.arange(len(texts))])


def _keys(texts: Texts, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sequences and their rows, then tokens and theirs; one kind at a time is in memory."""
    yield _codes(texts, depth), np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.bounds) + 1)
    yield _tokens(texts)


def _bucket(kind: int, keys: np.ndarray, depth: int, buckets: int) -> np.ndarray:
    """Sequences meet by their two latest context bytes, words by their hash."""
    group = keys >> np.uint64(8 * (depth - 1)) if kind == 0 else keys
    return (mix(group) % np.uint64(buckets)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: small numbers compress well so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


@cache
def _small_lgamma() -> np.ndarray:
    return np.array([math.lgamma(i / 2) if i else 0.0 for i in range(20_000)])


def _lgamma(twice: np.ndarray) -> np.ndarray:
    """ln gamma(twice / 2) for whole ``twice``."""
    table, x = _small_lgamma(), twice / 2.0
    big = np.maximum(x, 2.0)
    return np.where(twice < len(table), table[np.minimum(twice, len(table) - 1)], (big - 0.5) * np.log(big) - big + 0.5 * math.log(2 * math.pi) + 1 / (12 * big))


def _own(ones: np.ndarray, n: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of ``ones`` ones among ``n`` bits."""
    return _lgamma(2 * ones + 1) + _lgamma(2 * (n - ones) + 1) - _lgamma(2 * n + 2) - math.log(math.pi)


def _parts(codes: np.ndarray, depth: int) -> list[slice]:
    """Ranges of about ``PART`` sorted codes that don't cut the codes of two latest bytes."""
    latest = codes >> np.uint64(8 * (depth - 1))
    cuts = np.unique(np.searchsorted(latest, latest[::PART])).tolist()
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(codes)])]


@dataclass
class _Bit:
    """One of a byte's eight decisions: per code its ``one``, its ``node`` among those of a
    context byte, the ``estimate``, and ``at``, its place among the shortest contexts' nodes."""

    one: np.ndarray
    node: np.ndarray
    estimate: np.ndarray
    at: np.ndarray
    ones: np.ndarray
    n: np.ndarray
    weighted: np.ndarray


def _bits(codes: np.ndarray, counts: np.ndarray, depth: int, shortest: int) -> Iterator[_Bit]:
    symbol = codes & _SYMBOL
    for bit in range(8):
        zero_or_one = ((symbol >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)
        prefix = symbol >> np.uint64(8 - bit)
        nodes = []
        for d in range(shortest, depth + 1):
            key = (codes >> np.uint64(8 * (depth - d + 1)) << np.uint64(8)) | prefix
            # Codes are sorted by context first, so equal nodes of one depth differ only in order within a context.
            uniq, at = np.unique(key, return_inverse=True)
            ones = np.bincount(at, counts * zero_or_one, len(uniq)).astype(np.int64)
            n = np.bincount(at, counts, len(uniq)).astype(np.int64)
            nodes.append((at, ones, n, _own(ones, n)))
        estimate, below, weighted = None, None, None
        for at, ones, n, own in reversed(nodes):
            right = np.where(zero_or_one == 1, ones[at], (n - ones)[at])
            kt = (right + 0.5) / (n[at] + 1.0)
            if estimate is None:
                estimate, weighted = kt, own
            else:
                deeper = np.zeros(len(own))
                child = np.zeros(len(weighted), np.int64)
                child[below] = at
                np.add.at(deeper, child, weighted)
                weighted = np.logaddexp(own, deeper) - math.log(2)
                leaf = np.exp(own - math.log(2) - weighted)[at]
                estimate = np.where(seen, leaf * kt + (1 - leaf) * estimate, kt)
            below, seen = at, n[at] > 0
        yield _Bit(zero_or_one, (prefix | np.uint64(1 << bit)).astype(np.int64), estimate, at, ones, n, weighted)


def short_nodes(codes: np.ndarray, counts: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """What ``codes`` add to the nodes of one context byte: the nodes (256 times the byte,
    and the place in the byte's tree of decisions), ones, all bits, and the ln probability
    that the longer contexts give these bits."""
    latest = (codes >> np.uint64(8 * depth)).astype(np.int64) * 256
    sums = np.zeros((3, 1 << 16))
    for bit in _bits(codes, counts, depth, 2):
        node = np.zeros(len(bit.n), np.int64)
        node[bit.at] = latest + bit.node
        for total, values in zip(sums, (bit.ones, bit.n, bit.weighted)):
            total += np.bincount(node, values, 1 << 16)
    there = np.flatnonzero(sums[1])
    return there, sums[0, there].astype(np.int64), sums[1, there].astype(np.int64), sums[2, there]


def short_contexts(node: np.ndarray, ones: np.ndarray, n: np.ndarray, deeper: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For contexts of one byte, then of none: each node's chance of a one, the weight of
    that against longer contexts, and whether the corpus holds the node."""
    sums = [np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), np.zeros(1 << 16)]
    for total, values in zip(sums, (ones, n, deeper)):
        total[node] = values
    out = []
    for _ in range(2):
        ones, n, deeper = sums
        own = _own(ones, n)
        weighted = np.logaddexp(own, deeper) - math.log(2)
        out.append(((ones + 0.5) / (n + 1.0), np.exp(own - math.log(2) - weighted), n > 0))
        sums = [total.reshape(-1, 256).sum(axis=0) for total in (ones, n, weighted)]
    return out


def sequence_scores(codes: np.ndarray, counts: np.ndarray, depth: int, shortest: int = 2, shorter: list[tuple[np.ndarray, ...]] | None = None) -> np.ndarray:
    """log10 P(last byte | bytes before it) of sorted distinct ``codes`` that
    occur ``counts`` times in the corpus (0: only in texts to be scored). Depths
    from ``shortest`` on are mixed; all codes that share so many context bytes
    must be given together. With a ``shortest`` of 2, ``shorter`` adds depths 1
    and 0, as ``short_contexts`` gives them for the whole corpus."""
    out = np.zeros(len(codes))
    latest = (codes >> np.uint64(8 * depth)).astype(np.int64) * 256
    for bit in _bits(codes, counts, depth, shortest):
        estimate, seen = bit.estimate, bit.n[bit.at] > 0
        for (chance, leaf, known), node in zip(shorter or [], (latest + bit.node, bit.node)):
            kt = np.where(bit.one == 1, chance[node], 1 - chance[node])
            estimate = np.where(seen, leaf[node] * kt + (1 - leaf[node]) * estimate, kt)
            seen = known[node]
        out += np.log10(estimate)
    return out


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text under the model of those texts for which ``learn`` holds.

    Returns the id, ``learned`` (whether the model saw the text), ``n_tokens``,
    ``n_known`` (tokens that the learned texts hold), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed token frequencies), ``score``
    (log10 probability of the bytes and the end of the text) and ``bits_per_byte``.
    A-Z count as lower case. A null text is empty: it has one token, its end.
    Repeated rows are scored one by one; with no learned text every bit gets one half."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    blocks = int(size // block_bytes + 1)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learned"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).alias("block"),
    )
    id_type = rows.schema["id"].dataType.simpleString()

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, learned = table["block"][0].as_py(), table["learned"].to_numpy()
        out: list[tuple] = []
        for kind, (keys, row) in enumerate(_keys(texts_of(_one(table["text"])).lower(), depth)):
            seen, n = distinct(keys[learned[row]])
            every = np.union1d(seen, distinct(keys[~learned[row]])[0])
            counts = np.zeros(len(every), np.uint32)
            counts[np.searchsorted(every, seen)] = n
            bucket = _bucket(kind, every, depth, blocks)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(blocks + 1))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                at = order[cuts[b] : cuts[b + 1]]
                out.append((kind, b, block, _pack(np.diff(every[at], prepend=np.uint64(0))), _pack(counts[at])))
        return _table(out, _SENT)

    def together(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """A group's distinct keys, their counts, and where each block's keys are among them."""
        keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        counts = [_unpack(c, np.uint32) for c in table["counts"].to_pylist()]
        every = distinct(np.concatenate(keys))[0]
        find = Positions(every)
        where = [find(k) for k in keys]
        total = np.zeros(len(every), np.int64)
        for at, c in zip(where, counts):
            total[at] += c
        return every, total, where

    def short(table: pa.Table) -> pa.Table:
        every, total, _ = together(table)
        sums = [short_nodes(every[p], total[p], depth) for p in _parts(every, depth)]
        return pa.table(dict(zip(("node", "ones", "n", "deeper"), map(np.concatenate, zip(*sums)))))

    def merge(table: pa.Table) -> pa.Table:
        kind, bucket = table["kind"][0].as_py(), table["bucket"][0].as_py()
        every, total, where = together(table)
        values = total
        if kind == 0:
            values = np.concatenate([sequence_scores(every[p], total[p], depth, shorter=shorter).astype(np.float32) for p in _parts(every, depth)])
        own = (int((total > 0).sum()), int(total.sum()))
        return _table(
            [(kind, bucket, b, values[at].tobytes(), *(own if i == 0 else (0, 0))) for i, (b, at) in enumerate(zip(table["block"].to_pylist(), where))],
            _MERGED,
        )

    def score(table: pa.Table, merged: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = texts_of(_one(table["text"])).lower()
        found = {(k, b): v for k, b, v in zip(*(merged[c].to_pylist() for c in ("kind", "bucket", "vals")))}
        sums = []
        for kind, (keys, row) in enumerate(_keys(texts, depth)):
            every = distinct(keys)[0]
            bucket = _bucket(kind, every, depth, blocks)
            order = np.argsort(bucket, kind="stable")
            values = np.concatenate([np.frombuffer(found[kind, b], np.float32 if kind == 0 else np.int64) for b in np.unique(bucket).tolist()])
            back = np.zeros(len(every), values.dtype)
            back[order] = values
            at = Positions(every)(keys)
            if kind == 0:
                sums.append(np.bincount(row, back[at], len(texts)))
            else:
                sums += [np.bincount(row, minlength=len(texts)), np.bincount(row, back[at] > 0, len(texts)).astype(np.int64), np.bincount(row, np.log10(back + 0.1)[at], len(texts))]
        model, n, known, own = sums
        return pa.table({"id": table["id"], "learned": table["learned"], "n_tokens": n, "n_known": known, "_own": own, "score": model, "n_bytes": np.diff(texts.bounds)})

    sent = materialize(spark, rows.groupBy("block").applyInArrow(count, _SENT), "lm-counts")
    nodes = sent.where("kind = 0").groupBy("bucket").applyInArrow(short, "node long, ones long, n long, deeper double")
    # At most 65,280 nodes, however large the corpus.
    sums = nodes.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("ones", "n", "deeper")]).toArrow()
    shorter = short_contexts(*(sums[c].to_numpy() for c in ("node", "ones", "n", "deeper")))
    merged = materialize(spark, sent.groupBy("kind", "bucket").applyInArrow(merge, _MERGED), "lm")
    vocabulary = merged.where("kind = 1").agg(F.coalesce(F.sum("n_distinct"), F.lit(0)).alias("_v"), F.coalesce(F.sum("n_total"), F.lit(0)).alias("train_tokens"))
    scored = (
        rows.groupBy("block")
        .cogroup(merged.select("block", "kind", "bucket", "vals").groupBy("block"))
        .applyInArrow(score, f"id {id_type}, learned boolean, n_tokens long, n_known long, _own double, score double, n_bytes long")
    )
    return scored.crossJoin(F.broadcast(vocabulary)).select(
        F.col("id").alias(id_col),
        "learned",
        "n_tokens",
        "n_known",
        "train_tokens",
        (F.col("_own") - F.col("n_tokens") * F.log10(F.col("train_tokens") + 0.1 * (F.col("_v") + 1))).alias("base_score"),
        "score",
        (-F.col("score") / math.log10(2) / F.greatest(F.col("n_bytes"), F.lit(1))).alias("bits_per_byte"),
    )


def _one(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def _table(rows: list[tuple], ddl: str) -> pa.Table:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])
