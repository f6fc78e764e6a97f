"""How far the sources of a corpus differ in the words they use.

The terms that enough documents of a language hold are its vocabulary. It is sorted
and kept as minimal transducers of ``BLOCK`` terms; every task streams its texts through
them, so counts carry a term's place instead of the term, and equal results are ordered
by it. Each source has a smoothed share of every term, and two sources differ by the sum
of ``(p - q)² / (p + q)`` over the vocabulary. All numbers are whole and exact.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.frames import top_per_group
from candlestack.llm.text import slices
from candlestack.llm.transducer import Transducer
from candlestack.sources.store import materialize

# Terms of one transducer, terms whose transducers a task holds at once, and distinct
# terms a task counts before it hands them on.
BLOCK = 1 << 17
AT_ONCE = 1 << 25
COUNTED = 1 << 19
# Cells of terms and sources compared at once.
CELLS = 1 << 17

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Letters, and every byte of other characters.
_TERM = re.compile(rb"[a-z\x80-\xff]+")

_BLOCKS = "lang string, first binary, size long, keys binary, to binary, skips binary, ends binary, start long"


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * count / total)`` for counts up to 2.8e14, in two steps that each fit 64 bits."""
    whole, rest = np.divmod(count * 32_000, total)
    return 1 + whole * 31_250 + rest * 31_250 // total


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _document_counts(texts: DataFrame) -> DataFrame:
    """``lang, term, n``: how many documents of a language hold a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, terms in found.items():
                yield pa.record_batch([pa.repeat(lang, len(terms)), pa.array(terms.keys(), pa.binary()), pa.array(terms.values(), pa.int64())], names=["lang", "term", "n"])
            found.clear()

        for batch, text in slices(batches):
            for i, lang in enumerate(batch.column(0).to_pylist()):
                found[lang].update(set(_TERM.findall(text.one(i).translate(_LOWER))))
            if sum(map(len, found.values())) > COUNTED:
                yield from counted()
        yield from counted()

    return texts.select("lang", "text").mapInArrow(count, "lang string, term binary, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))


def _transducers(terms: DataFrame, block: int) -> DataFrame:
    """The transducers of ``terms`` (``lang, term``, distinct), at most ``block`` terms in each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        of = None

        def built() -> Iterator[pa.RecordBatch]:
            if held:
                t = Transducer.build(held)
                arrays = [x.tobytes() for x in (t.keys, t.to, t.skips, t.ends)]
                yield pa.RecordBatch.from_pylist([dict(zip(names, (of, held[0], len(held), *arrays, t.start)))], schema=schema)
            held.clear()

        for batch in batches:
            for lang, term in zip(*(c.to_pylist() for c in batch.columns)):
                if lang != of or len(held) == block:
                    yield from built()
                    of = lang
                held.append(term)
        yield from built()

    names = [f.split()[0] for f in _BLOCKS.split(", ")]
    schema = pa.schema(list(zip(names, [pa.string(), pa.binary(), pa.int64(), *[pa.binary()] * 4, pa.int64()])))
    partitions = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = terms.select("lang", "term").repartitionByRange(partitions, "lang", "term").sortWithinPartitions("lang", "term")
    return ordered.mapInArrow(build, _BLOCKS)


class Vocabulary:
    """Some consecutive transducers of the languages, with the place where each begins."""

    def __init__(self, rows: list, begins: dict[tuple[str, bytes], int]):
        self._blocks: dict[str, list[tuple[bytes, int, Transducer]]] = defaultdict(list)
        for r in sorted(rows, key=lambda r: (r["lang"], bytes(r["first"]))):
            arrays = [np.frombuffer(r[c], kind) for c, kind in (("keys", np.int64), ("to", np.int32), ("skips", np.int32), ("ends", bool))]
            first = bytes(r["first"])
            self._blocks[r["lang"]].append((first, begins[r["lang"], first], Transducer(*arrays, r["start"])))

    def places(self, lang: str, terms: list[bytes]) -> np.ndarray:
        """Each term's place in its language's vocabulary, or -1 if it isn't in these blocks."""
        blocks, out = self._blocks.get(lang, []), np.full(len(terms), -1, np.int64)
        firsts = [b[0] for b in blocks]
        of = np.fromiter((bisect_right(firsts, t) for t in terms), np.int64, len(terms)) - 1
        for i, (_, begin, transducer) in enumerate(blocks):
            mine = np.flatnonzero(of == i)
            found = transducer.places([terms[j] for j in mine.tolist()])
            out[mine] = np.where(found < 0, -1, found + begin)
        return out

    def term(self, lang: str, place: int) -> bytes | None:
        blocks = self._blocks.get(lang, [])
        i = bisect_right([b[1] for b in blocks], place) - 1
        if i < 0 or place - blocks[i][1] >= len(blocks[i][2]):
            return None
        return blocks[i][2].term(place - blocks[i][1])


def _term_counts(texts: DataFrame, vocabulary) -> DataFrame:
    """``lang, source, place, n``: how often each source holds the terms of ``vocabulary``."""

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in found.items():
                place = vocabulary.value.places(lang, list(terms))
                kept = np.flatnonzero(place >= 0)
                n = np.fromiter(terms.values(), np.int64, len(terms))[kept]
                yield pa.record_batch([pa.repeat(lang, len(kept)), pa.repeat(source, len(kept)), pa.array(place[kept]), pa.array(n)], names=["lang", "source", "place", "n"])
            found.clear()

        for batch, text in slices(batches):
            for i, group in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                found[group].update(_TERM.findall(text.one(i).translate(_LOWER)))
            if sum(map(len, found.values())) > COUNTED:
                yield from counted()
        yield from counted()

    counts = texts.select("lang", "source", "text").mapInArrow(recount, "lang string, source string, place long, n long")
    return counts.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def _compare(counts: DataFrame, totals: dict, sizes: dict, top: int) -> DataFrame:
    """Partial results of a few terms at a time, for all sources of their language: the
    differences of all pairs of sources, and the ``top`` terms that each source holds more
    of than the language (``other`` is null then)."""
    spark = counts.sparkSession
    shared = spark.sparkContext.broadcast((totals, sizes))
    names = ["lang", "source", "other", "place", "value"]

    def compare(table: pa.Table) -> pa.Table:
        lang = table["lang"][0].as_py()
        total, kept = shared.value[0][lang], shared.value[1][lang]
        sources = sorted(total)
        row = {s: i for i, s in enumerate(sources)}
        terms, column = np.unique(table["place"].to_numpy(), return_inverse=True)
        count = np.zeros((len(sources), len(terms)), np.int64)
        count[[row[s] for s in table["source"].to_pylist()], column] = table["n"].to_numpy()
        sums = np.array([total[s] for s in sources], np.int64)
        p = share(count + 2, (sums + 2 * kept)[:, None])
        q = share(count.sum(0) + 2, sums.sum() + 2 * kept)
        out: list[tuple] = []
        for i, s in enumerate(sources):
            apart = difference(p[i], p).sum(1).tolist()
            out += [(lang, s, o, None, v) for o, v in zip(sources, apart) if o != s]
            more = np.flatnonzero((count[i] > 0) & (p[i] > q))
            value = difference(p[i][more], q[more])
            best = np.lexsort((more, -value))[:top]
            out += [(lang, s, None, int(terms[more[b]]), int(value[b])) for b in best.tolist()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names) if out else pa.table([pa.array([], t) for t in kinds], names=names)

    kinds = [pa.string()] * 3 + [pa.int64()] * 2
    most = max([len(s) for s in totals.values()], default=1)
    part = F.expr(f"place div {max(1, CELLS // most)}L")
    return counts.withColumn("part", part).groupBy("lang", "part").applyInArrow(compare, "lang string, source string, other string, place long, value long")


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", block: int = BLOCK, at_once: int = AT_ONCE) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``least_docs`` of its
    documents hold.

    Terms are runs of letters, A-Z lower-cased; a term's share ``p`` in a source is
    ``1 + floor(10**9 * (count + 2) / (all + 2 * terms))``. Returns ``lang, source, part,
    item, value, rank``. Part ``pair`` ranks the other sources by their difference; part
    ``term`` has the ``top`` terms that the source holds more of than its language.

    Null texts, languages and sources count as empty ones. A source without terms is
    compared like any other, a language without a vocabulary has differences of 0,
    repeated rows count as often as they come, and an empty table gives no rows. The
    sources of a language are held by one task, as the result has a row for each two."""
    spark = docs.sparkSession
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    texts = docs.select(blank(lang_col).alias("lang"), blank(source_col).alias("source"), F.col(text_col).alias("text"))
    kept = _document_counts(texts).where(F.col("n") >= least_docs)
    blocks = materialize(spark, _transducers(kept, block), "vocabulary")

    begins, sizes, turns = {}, Counter(), [[]]
    held = 0
    # One short row for each ``block`` terms.
    for r in sorted(blocks.select("lang", "first", "size").collect(), key=lambda r: (r["lang"], bytes(r["first"]))):
        begins[r["lang"], bytes(r["first"])] = sizes[r["lang"]]
        sizes[r["lang"]] += r["size"]
        if held + r["size"] > at_once and turns[-1]:
            turns.append([])
            held = 0
        turns[-1].append((r["lang"], bytes(r["first"])))
        held += r["size"]
    parts = []
    for turn in turns:
        inside = F.struct("lang", "first").between(*(F.struct(F.lit(lang), F.lit(first)) for lang, first in (turn[0], turn[-1]))) if turn else F.lit(False)
        vocabulary = spark.sparkContext.broadcast(Vocabulary(blocks.where(inside).collect(), begins))
        parts.append((vocabulary, materialize(spark, _term_counts(texts, vocabulary), "term-counts")))
    counts = parts[0][1]
    for _, more in parts[1:]:
        counts = counts.unionByName(more)

    groups = texts.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("docs"))
    groups = materialize(spark, groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left"), "sources")
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for r in groups.collect():
        totals[r["lang"]][r["source"]] = r["n"] or 0
    found = materialize(spark, _compare(counts, dict(totals), dict(sizes), top), "differences")

    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("other")), "lang").where("source != other")
    apart = found.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = pairs.join(apart, ["lang", "source", "other"], "left").select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))

    best = top_per_group(found.where("other is null"), ["lang", "source"], [F.desc("value"), F.asc("place")], n=top)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    return pairs.unionByName(_named(best.withColumn("rank", F.row_number().over(order)), [v for v, _ in parts]))


def _named(rows: DataFrame, vocabularies: list) -> DataFrame:
    """The few best terms by name: their places are followed back through the transducers."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, place = batch.column("lang").to_pylist(), batch.column("place").to_pylist()
            terms = [next(t for v in vocabularies if (t := v.value.term(*at)) is not None) for at in zip(lang, place)]
            columns = [batch.column("lang"), batch.column("source"), pa.array(terms, pa.binary()), batch.column("value"), batch.column("rank")]
            yield pa.record_batch(columns, names=["lang", "source", "item", "value", "rank"])

    named = rows.select("lang", "source", "place", "value", "rank").mapInArrow(name, "lang string, source string, item binary, value long, rank int")
    return named.select("lang", "source", F.lit("term").alias("part"), F.col("item").cast("string").alias("item"), "value", "rank")
