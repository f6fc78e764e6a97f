"""Remove passages that occur more than once, by a distributed suffix sort.

Every stretch of ``length`` bytes has an anchor: the position in it whose next
``SEED`` bytes hash lowest. Equal stretches have equal anchors, so only suffixes
that begin at anchors are sorted, and of these only the ones whose seed occurs
again somewhere; no other suffix can begin a repeat.

Tasks sort the suffixes of their texts and exchange them as front-coded runs: a
suffix is sent without the prefix it shares with the one before it. The
receiver merges its runs with a loser tree that knows, for each waiting suffix,
how far it agrees with the last one taken, and never compares those bytes again.
The merged order gives every suffix its longest match, and with it the
stretches that may repeat; hashes of whole stretches then settle which do.

Anchors amid equal bytes, as in whole copies of a text, are settled by a hash of
those bytes, and one of them is sorted for all. Where stretches are counted in words,
a seed is a run of ``ANCHOR_WORDS`` words instead. A seed with more than ``BLOCK`` suffixes is cut into blocks, and each pair of
blocks is merged on its own, so a passage found everywhere has no task to itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import SpanHasher, Texts, Words, find_words, mix, slices, texts_of
from candlestack.sources.store import materialize

SEED = 48
BLOCK = 20_000
# Suffixes merged in one group, and bytes of suffixes a task gathers into one run.
GROUP_SUFFIXES = 20_000
RUN_BYTES = 32 << 20
# Words of a seed where stretches are measured in words.
ANCHOR_WORDS = 8

_PLACE = np.uint64((1 << 31) - 1)
_RUN = "bucket long, keys binary, places binary, shared binary, tails binary, lefts binary"


def anchors(texts: Texts, length: int, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """The anchors of all stretches of ``length`` bytes: the row of each, its
    position, where the stretches it stands for begin and end (positions
    within the text), the hash of its seed, and that of all the bytes it stands for.
    Shorter texts have none."""
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    rows = np.flatnonzero(np.diff(texts.bounds) >= length)
    if not len(rows):
        return none
    hasher = SpanHasher(texts.data)
    hashes = hasher.every(seed)
    width = length - seed + 1
    keyed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(keyed) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keyed)] = keyed
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = np.diff(texts.bounds)[rows] - length + 1
    row = np.repeat(rows, count)
    start = np.repeat(texts.bounds[rows] - (np.cumsum(count) - count), count) + np.arange(len(row))
    at = (np.minimum(behind[start], ahead[start + width - 1]) & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])]))
    last = np.append(new[1:], len(at)) - 1
    base = texts.bounds[row[new]]
    around = mix(hasher(start[new], start[last] + length) + (at[new] - start[new]).astype(np.uint64))
    return row[new], at[new] - base, start[new] - base, start[last] + length - base, hashes[at[new]], around


def word_stretches(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray, Words]:
    """The first and last word of all stretches of ``words`` words, and the words."""
    found = find_words(texts)
    first = np.arange(max(0, len(found.start) - words + 1))
    first = first[found.row[first] == found.row[first + words - 1]]
    return first, first + words - 1, found


def word_anchors(texts: Texts, words: int) -> tuple[np.ndarray, ...]:
    """As ``anchors``, for stretches of ``words`` whole words."""
    first, last, found = word_stretches(texts, words)
    if not len(first):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    hasher, run = SpanHasher(texts.data), min(ANCHOR_WORDS, words)
    seeds = hasher(found.start[: len(found.start) - run + 1], found.end[run - 1 :])
    at = first + np.lib.stride_tricks.sliding_window_view(seeds, words - run + 1).argmin(1)[first]
    row = found.row[first]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])]))
    begin, end, place = found.start[first[new]], found.end[last[np.append(new[1:], len(at)) - 1]], found.start[at[new]]
    base = texts.bounds[row[new]]
    around = mix(hasher(begin, end) + (place - begin).astype(np.uint64))
    return row[new], place - base, begin - base, end - base, seeds[at[new]], around


def agreement(a: bytes, b: bytes, known: int) -> int:
    """How many leading bytes ``a`` and ``b`` share, given that ``known`` agree."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known : known + 64], b[known : known + 64]
        if x != y:
            n = min(len(x), len(y))
            differ = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
            return known + n - (differ.bit_length() + 7) // 8
        known += 64
    return end


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings with a loser tree: ``run, index, shared`` for each
    string in order, ``shared`` being its agreement with the one before.

    A run is its strings and how many bytes each shares with the one before it.
    Each waiting string carries its agreement with the last winner. Of two waiting
    strings the one that agrees further comes first, without a look at its bytes;
    only equal agreements are compared, from there on."""
    size = 1
    while size < len(runs):
        size *= 2
    losers: list[tuple[int, int] | None] = [None] * size
    position = [0] * size

    def play(x: tuple[int, int] | None, y: tuple[int, int] | None) -> tuple:
        """The winner and the loser of two (run, agreement with the last winner)."""
        if x is None or y is None:
            return (y, x) if x is None else (x, y)
        if x[1] != y[1]:
            return (x, y) if x[1] > y[1] else (y, x)
        a, b = runs[x[0]][0][position[x[0]]], runs[y[0]][0][position[y[0]]]
        n = agreement(a, b, x[1])
        return (x, (y[0], n)) if a[n : n + 1] <= b[n : n + 1] else (y, (x[0], n))

    def build(node: int) -> tuple[int, int] | None:
        if node >= size:
            run = node - size
            return (run, 0) if run < len(runs) and runs[run][0] else None
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner is not None:
        run, shared = winner
        at = position[run]
        yield run, at, shared
        position[run] = at + 1
        winner = (run, runs[run][1][at + 1]) if at + 1 < len(runs[run][0]) else None
        node = (run + size) // 2
        while node:
            if losers[node] is not None:
                winner, losers[node] = play(winner, losers[node])
            node //= 2


def front_code(strings: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Code sorted strings: bytes shared with the one before, the other bytes, and their sizes."""
    shared, tails, before = [], [], b""
    for s in strings:
        n = agreement(before, s, 0)
        shared.append(n)
        tails.append(s[n:])
        before = s
    return shared, b"".join(tails), [len(t) for t in tails]


def front_decode(shared: list[int], tails: bytes, sizes: list[int]) -> list[bytes]:
    out, at, before = [], 0, b""
    for n, size in zip(shared, sizes):
        before = before[:n] + tails[at : at + size]
        at += size
        out.append(before)
    return out


def repeated_spans(keyed: DataFrame, length: int, block: int = BLOCK, group_suffixes: int = GROUP_SUFFIXES, words: int | None = None) -> DataFrame:
    """``key, start, end`` of stretches of ``keyed`` (``id, key, text``) that occur elsewhere
    too: of ``length`` bytes, or of ``words`` words with the same bytes between them."""
    spark = keyed.sparkSession

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, limit=1 << 20):
            row, *places, seed, around = word_anchors(texts, words) if words else anchors(texts, length)
            columns = [batch.column(0).take(pa.array(row)), *(pa.array(x.astype(np.int32)) for x in places), *(pa.array(x.view(np.int64)) for x in (seed, around))]
            yield pa.record_batch(columns, names=["key", "at", "first", "end", "seed", "around"])

    found = materialize(spark, keyed.select("key", "text").mapInArrow(find, "key long, at int, first int, end int, seed long, around long"), "anchors")
    # Anchors amid equal bytes repeat each other whole; one of them is sorted for all.
    kinds = materialize(spark, found.groupBy("seed", "around").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "at", "first", "end")).alias("one")), "kinds")
    copied = found.join(kinds.where("copies > 1").select("seed", "around"), ["seed", "around"]).select("key", F.col("first").alias("start"), "end")
    again = kinds.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    total = again.agg(F.sum("n")).first()[0] or 0
    buckets = int(total // group_suffixes + 1)
    wanted = (
        kinds.select("seed", "one.*")
        .join(again, "seed")
        .groupBy("key")
        .agg(*(F.collect_list(c).alias(c) for c in ("at", "first", "end", "seed", "n")))
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            texts = texts_of(batch.column(batch.schema.get_field_index("text")))
            keys = batch.column(batch.schema.get_field_index("key")).to_pylist()
            lists = [batch.column(batch.schema.get_field_index(c)) for c in ("at", "first", "end", "seed", "n")]
            for r, key in enumerate(keys):
                text = texts.one(r)
                places = dict.fromkeys(zip(*(x[r].values.to_pylist() for x in lists)))
                for at, first, end, seed, n in places:
                    tail, left = text[at:end], text[first:at]
                    blocks = -(-n // block)
                    own = (key ^ at) % blocks
                    for other in range(blocks):
                        pair = min(own, other).to_bytes(4, "big") + max(own, other).to_bytes(4, "big")
                        held.append(((seed + int.from_bytes(pair, "big") * 0x9E3779B1) % buckets, pair + tail, left, key, first))
                        size += len(tail) + len(left)
                if size > RUN_BYTES:
                    yield _runs(held)
                    held, size = [], 0
        if held:
            yield _runs(held)

    def merge(table: pa.Table) -> pa.Table:
        runs, lefts, keys, firsts = [], [], [], []
        for k, places, shared, tails, left in zip(*(table[c].to_pylist() for c in ("keys", "places", "shared", "tails", "lefts"))):
            first, tail_size, left_size = np.frombuffer(places, np.int32).reshape(3, -1)
            common = np.frombuffer(shared, np.int32).tolist()
            runs.append((front_decode(common, tails, tail_size.tolist()), common))
            ends = np.cumsum(left_size).tolist()
            lefts.append([left[e - n : e] for e, n in zip(ends, left_size.tolist())])
            keys.append(np.frombuffer(k, np.int64))
            firsts.append(first)
        order = list(merge_runs(runs))
        run, index, shared = (np.array(x, np.int64) for x in zip(*order))
        # The longest match of a suffix is with a neighbour; eight bytes of it name the block pair.
        longest = np.maximum(shared, np.append(shared[1:], 0)) - 8
        use = np.flatnonzero(longest >= (1 if words else SEED))
        if not len(use):
            return pa.table({"key": pa.array([], pa.int64()), "start": pa.array([], pa.int32()), "end": pa.array([], pa.int32())})
        near, far = [lefts[r][i] for r, i, _ in (order[u] for u in use.tolist())], [runs[r][0][i] for r, i, _ in (order[u] for u in use.tolist())]
        n_left, n_tail = np.fromiter(map(len, near), np.int64, len(near)), np.fromiter(map(len, far), np.int64, len(far)) - 8
        data = np.frombuffer(b"".join(x for a, b in zip(near, far) for x in (a, b[8:])), np.uint8)
        bounds = np.append(0, np.cumsum(n_left + n_tail))
        # A stretch around the anchor can only repeat if it ends within the match.
        reach = n_left + longest[use]
        if words:
            first, last, found = word_stretches(Texts(data, bounds), words)
            item = found.row[first]
            start, end = found.start[first] - bounds[item], found.end[last] - bounds[item]
            within = end <= reach[item]
            item, start, end = item[within], start[within], end[within]
        else:
            count = np.clip(np.minimum(n_left + n_tail, reach) - length + 1, 0, None)
            item = np.repeat(np.arange(len(use)), count)
            start = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            end = start + length
        pair = np.array([int.from_bytes(b[:8], "big") for b in far], np.uint64)
        stretch = SpanHasher(data)(bounds[item] + start, bounds[item] + end) ^ mix(pair)[item]
        ordered = np.argsort(stretch, kind="stable")
        same = stretch[ordered][1:] == stretch[ordered][:-1]
        twice = np.zeros(len(item), bool)
        twice[ordered[1:][same]] = twice[ordered[:-1][same]] = True
        item, start, end = item[twice], start[twice], end[twice]
        new = np.flatnonzero(np.diff(item, prepend=-1))
        last = np.append(new[1:], len(item)) - 1
        who = use[item[new]]
        key = np.array([keys[r][i] for r, i in zip(run[who].tolist(), index[who].tolist())], np.int64)
        base = np.array([firsts[r][i] for r, i in zip(run[who].tolist(), index[who].tolist())], np.int64)
        # An anchor's stretches all hold its seed, so what they cover is one span.
        return pa.table({"key": key, "start": (base + start[new]).astype(np.int32), "end": (base + end[last]).astype(np.int32)})

    sent = keyed.join(wanted, "key").select("key", "text", "at", "first", "end", "seed", "n").mapInArrow(send, _RUN)
    return sent.groupBy("bucket").applyInArrow(merge, "key long, start int, end int").unionByName(copied)


def _runs(held: list[tuple]) -> pa.RecordBatch:
    """One sorted, front-coded run for each bucket."""
    held.sort(key=lambda x: (x[0], x[1]))
    rows, first = [], 0
    while first < len(held):
        last = first
        while last < len(held) and held[last][0] == held[first][0]:
            last += 1
        part = held[first:last]
        shared, tails, sizes = front_code([x[1] for x in part])
        places = np.array([[x[4] for x in part], sizes, [len(x[2]) for x in part]], np.int32)
        rows.append((part[0][0], np.array([x[3] for x in part], np.int64).tobytes(), places.tobytes(), np.array(shared, np.int32).tobytes(), tails, b"".join(x[2] for x in part)))
        first = last
    names = [f.split()[0] for f in _RUN.split(", ")]
    return pa.record_batch([pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], names=names)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = (), block: int = BLOCK, group_suffixes: int = GROUP_SUFFIXES, words: int | None = None) -> DataFrame:
    """Remove every byte that lies in a stretch of ``length`` bytes which also
    starts anywhere else, in the same text or another. With ``words``, stretches of so
    many whole words count instead, however long they are.

    Returns the id, the columns named in ``keep``, ``n_bytes``, ``spans`` (the removed runs as start and end in
    bytes, in order) and ``kept`` (the remaining bytes). Texts are judged as given, so all
    places of a repeat go. A null text is empty; matches never cross texts; repeated rows
    repeat each other's text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = F.struct(*(F.col(c) for c in keep), F.lit(0).alias("_"))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("key"), text.alias("text"), others.alias("others"))
    repeated = repeated_spans(keyed, length, block, group_suffixes, words)
    spans = repeated.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    schema = f"id {keyed.schema['id'].dataType.simpleString()}, others {keyed.schema['others'].dataType.simpleString()}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            spans_, kept = [], []
            for r, found in enumerate(batch.column(2).to_pylist()):
                text, merged, rest, at = texts.one(r), [], [], 0
                for s in sorted(found or [], key=lambda s: s["start"]):
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(s)
                for s in merged:
                    rest.append(text[at : s["start"]])
                    at = s["end"]
                spans_.append(merged)
                kept.append(b"".join([*rest, text[at:]]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch(
                [batch.column(0), batch.column(3), pa.array(np.diff(texts.bounds)), pa.array(spans_, kind), pa.array(kept, pa.binary())],
                names=["id", "others", "n_bytes", "spans", "kept"],
            )

    joined = keyed.join(spans, "key", "left").select("id", "text", "found", "others")
    return joined.mapInArrow(cut, f"{schema}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary").select(
        F.col("id").alias(id_col), *(F.col("others")[c].alias(c) for c in keep), "n_bytes", "spans", "kept"
    )
