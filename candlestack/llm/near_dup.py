"""Near-duplicate documents by an inverted join of MinHash signatures.

1. A document's shingles (runs of ``width`` words) give a signature of
   ``COORDINATES`` minima. Documents with equal shingles form a class, and its
   smallest id stands for it from here on.
2. Classes are posted under the values of two neighbouring coordinates at a time,
   since many unrelated documents share a single one, the more the larger the corpus.
   Two documents that agree in ``MATCHES`` coordinates agree in ``PAIR_MATCHES`` such
   pairs at least, and so must meet under one of the rarest of each. Only those are
   posted, and a class with fewer shared pairs is not posted at all.
3. Within a posting list collisions are counted between a document and those not
   yet reached from it; documents already merged are skipped. This gives families.
4. Links within a family are confirmed on the full shingle sets, again skipping
   what is already connected. Neither step makes a row for each pair.

A list or family of more than ``BLOCK`` members is cut into blocks, and each pair
of blocks is a group of its own, so no group outgrows a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.graph import connected_components
from candlestack.llm.text import SpanHasher, Texts, find_words, mix, powers, row_slices, slices
from candlestack.sources.store import materialize

COORDINATES = 64
# At a similarity of 0.8, 64 coordinates agree in fewer than 40 once in 2,850 pairs.
MATCHES = 40
# Each coordinate in which two signatures differ spoils one pair of coordinates at most.
PAIRS = COORDINATES // 2
PAIR_MATCHES = PAIRS - (COORDINATES - MATCHES)
BLOCK = 4096

# Size of the bitmap that marks which documents have near ones.
_BITMAP = 1 << 25

_STEP = 0xD6E8FEB86659FD93


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each text, sorted within the
    text, and the bounds of each text's. A text with fewer words is one shingle; one
    without words has none. A-Z count as lower case."""
    texts = texts.lower()
    words = find_words(texts)
    key = SpanHasher(texts.data)(words.start, words.end)
    first = row_slices(words.row, len(texts))
    n = np.diff(first)
    # Running sums give any run of words a hash in constant time.
    sums = np.zeros(len(key) + 1, np.uint64)
    np.cumsum(key * powers(_STEP, len(key)), out=sums[1:])
    back = powers(pow(_STEP, -1, 1 << 64), len(key) + 1)
    size = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(texts)), size)
    start = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    end = start + np.minimum(width, n[row])
    found = mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], row_slices(row[new], len(texts))


def signatures(found: np.ndarray, bounds: np.ndarray, seed: int = 7) -> np.ndarray:
    """A row of ``COORDINATES`` 32-bit minima for each set; sets may not be empty."""
    rng = np.random.default_rng(seed)
    out = np.empty((len(bounds) - 1, COORDINATES), np.uint32)
    for k, (a, b) in enumerate(rng.integers(1, 1 << 63, (COORDINATES, 2), dtype=np.uint64)):
        out[:, k] = np.minimum.reduceat(((found * (a | np.uint64(1)) + b) >> np.uint64(32)).astype(np.uint32), bounds[:-1]) if len(found) else 0
    return out


def coordinate_pairs(sig: np.ndarray) -> np.ndarray:
    """A row of ``PAIRS`` keys for each signature: the place and values of two neighbouring coordinates."""
    return mix(mix(np.ascontiguousarray(sig).view(np.uint64)) + np.arange(PAIRS, dtype=np.uint64))


def _signed(rows: DataFrame, width: int) -> DataFrame:
    id_type = rows.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            found, bounds = shingles(texts, width)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            sig = np.zeros((len(n), COORDINATES), np.uint32)
            sig[full] = signatures(found, np.append(bounds[:-1][full], len(found)))
            digest = [np.zeros(len(n), np.uint64) for _ in range(2)]
            if len(full):
                digest[0][full] = np.add.reduceat(mix(found), bounds[:-1][full])
                digest[1][full] = np.add.reduceat(mix(found ^ np.uint64(_STEP)), bounds[:-1][full])
            yield pa.record_batch(
                [batch.column(0), pa.array(n), *(pa.array(d.view(np.int64)) for d in digest), pa.array([s.tobytes() if m else None for s, m in zip(sig, n)], pa.binary())],
                names=["id", "n_shingles", "d1", "d2", "sig"],
            )

    return rows.mapInArrow(sign, f"id {id_type}, n_shingles long, d1 long, d2 long, sig binary")


def _blocked(rows: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """Give each row the group (``g``, and blocks ``i`` and ``j``) or groups it belongs to."""
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (
        rows.withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"g": F.col(group), "i": F.least("_own", "_other"), "j": F.greatest("_own", "_other")})
        .drop("_own", "_other")
    )


def _reach(n: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect what is connected among ``n`` members: each member is
    compared with those not reached yet. ``matches(a, others)`` tells which match."""
    left, edges = np.arange(n), []
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            a = queue.pop()
            hit = matches(a, left)
            found = left[hit].tolist()
            edges += [(a, b) for b in found]
            queue += found
            left = left[~hit]
    return edges


def _linked(rows: DataFrame, payload: str, link: Callable[[list[bytes]], list[tuple[int, int]]]) -> DataFrame:
    """Edges found by ``link`` within each group (g, i, j) of ``rows``. Many groups are
    tiny, so a task walks through its sorted rows instead of being called for each."""
    cols = ["g", "i", "j", "id", payload]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in _with_end(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = table if rest is None else pa.concat_tables([rest, table])
            if rest is None or not rest.num_rows:
                continue
            keys = np.stack([rest[c].to_numpy() for c in cols[:3]])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            whole = rest.num_rows if batch is None else (int(cuts[-1]) if len(cuts) else 0)
            ids, data = rest["id"].to_numpy()[:whole], rest[payload].slice(0, whole).to_pylist()
            a: list[int] = []
            b: list[int] = []
            bounds = [0, *cuts[cuts < whole].tolist(), whole]
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start > 1:
                    for x, y in link(data[start:end]):
                        a.append(ids[start + x])
                        b.append(ids[start + y])
            rest = rest.slice(whole)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    dealt = rows.select(*cols).repartition(F.col("g"), F.col("i"), F.col("j")).sortWithinPartitions("g", "i", "j", "id")
    return dealt.mapInArrow(walk, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _colliding(signatures_: list[bytes]) -> list[tuple[int, int]]:
    sig = np.frombuffer(b"".join(signatures_), np.uint32).reshape(len(signatures_), COORDINATES)
    return _reach(len(sig), lambda a, others: (sig[others] == sig[a]).sum(1) >= MATCHES)


def _similar(percent: int) -> Callable[[list[bytes]], list[tuple[int, int]]]:
    def link(sets: list[bytes]) -> list[tuple[int, int]]:
        arrays = [np.frombuffer(s, np.uint64) for s in sets]
        size = np.array([len(x) for x in arrays])
        every, number = np.unique(np.concatenate(arrays), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(size)])
        own = [number[x:y] for x, y in zip(bounds[:-1], bounds[1:])]
        here = np.zeros(len(every), bool)

        def matches(a: int, others: np.ndarray) -> np.ndarray:
            near = (100 * np.minimum(size[others], size[a]) >= percent * np.maximum(size[others], size[a])).nonzero()[0]
            hit = np.zeros(len(others), bool)
            if len(near):
                here[own[a]] = True
                picked = [own[o] for o in others[near].tolist()]
                starts = np.concatenate([[0], np.cumsum([len(p) for p in picked])[:-1]])
                shared = np.add.reduceat(here[np.concatenate(picked)].astype(np.int64), starts)
                here[own[a]] = False
                hit[near] = 100 * shared >= percent * (size[others[near]] + size[a] - shared)
            return hit

        return _reach(len(arrays), matches)

    return link


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent``
    or more: ``id, n_shingles, component_id`` (smallest id reachable over links, its
    own without any) and ``kept`` (``id = component_id``).

    Ids must be whole numbers; rows that repeat an id count as copies. Texts without words, and
    null texts, have no shingles and are linked with nothing. A pair at the threshold
    is missed with a probability of about 1 in 2,850, far less above it."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(spark, _signed(rows, width), "signatures")
    classes = materialize(
        spark, signed.where("n_shingles > 0").groupBy("n_shingles", "d1", "d2").agg(F.min(F.struct("id", "sig")).alias("r")).select("n_shingles", "d1", "d2", "r.id", "r.sig"), "classes"
    )

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sig = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, COORDINATES)
            pair = coordinate_pairs(sig).view(np.int64)
            yield pa.record_batch([pa.array(np.repeat(batch.column(0).to_numpy(), PAIRS)), pa.array(pair.ravel())], names=["id", "pair"])

    posts = classes.select("id", "sig").mapInArrow(post, "id long, pair long")
    shared = posts.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = (
        posts.join(shared, "pair")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("p"))
        .where(F.size("p") >= PAIR_MATCHES)
        .select("id", F.inline(F.slice("p", F.lit(1), F.size("p") - PAIR_MATCHES + 1)))
    )
    lists = _blocked(rarest.join(classes.select("id", "sig"), "id"), "pair", "n", block)
    families = materialize(spark, connected_components(_linked(lists, "sig", _colliding)), "families")

    # A bitmap of fixed size keeps most other documents' shingles out of the exchange.
    place = F.pmod(F.xxhash64("id"), F.lit(_BITMAP))
    marked = families.groupBy(F.bitmap_bucket_number(place + 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits"))
    marks = np.zeros(_BITMAP // 8, np.uint8)
    for r in marked.collect():
        marks[(r["part"] - 1) * 4096 : r["part"] * 4096] = np.frombuffer(r["bits"], np.uint8)

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            for part, texts in slices(iter([batch])):
                found, bounds = shingles(texts, width)
                sets = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([part.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    sized = families.join(families.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "root")
    sets = rows.where("id is not null").select("id", "text", place.alias("place")).mapInArrow(collect_sets, "id long, shingles binary").join(sized, "id")
    linked = connected_components(_linked(_blocked(sets, "root", "n", block), "shingles", _similar(percent)))
    roots = classes.join(linked, "id", "left").select("n_shingles", "d1", "d2", F.coalesce("root", "id").alias("component_id"))
    return (
        signed.drop("sig")
        .join(roots, ["n_shingles", "d1", "d2"], "left")
        .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col("id") == F.col("component_id"))
        .withColumnRenamed("id", id_col)
    )
