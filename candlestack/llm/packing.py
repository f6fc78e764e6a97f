"""Pack token sequences into fixed windows with as little padding as possible.

Documents longer than a window are cut at multiples of its length. The
remaining pieces are dealt into groups by a hash, and each group is packed on
its own from the counts of its piece lengths: for one window after another, a
subset-sum over bitsets finds the multiset of remaining lengths that comes
closest to the window's length (the minimum slack), and the steps of the sum
are traced back to tell how many pieces of each length it takes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import slices
from candlestack.llm.tokens import encoder
from candlestack.sources.store import materialize

# Pieces that are packed together; a group leaves one window part-filled.
GROUP_PIECES = 50_000


def fill_windows(counts: dict[int, int], window: int) -> list[tuple[dict[int, int], int]]:
    """Pack pieces given as {length: number}: a list of ({length: pieces in the
    window}, number of windows filled that way). Each window starts with the longest
    piece left and takes the multiset of others that leaves the least room."""
    left = dict(sorted(((n, c) for n, c in counts.items() if c), reverse=True))
    out: list[tuple[dict[int, int], int]] = []
    while left:
        first = next(iter(left))
        room = window - first
        steps, reach = [], 1
        mask = (1 << (room + 1)) - 1
        for length, count in left.items():
            count, size = min(count - (length == first), room // length), 1
            while count and not reach >> room & 1:
                take = min(size, count)
                steps.append((reach, length, take))
                reach |= reach << (length * take) & mask
                count, size = count - take, size * 2
            if reach >> room & 1:
                break
        total, used = reach.bit_length() - 1, {first: 1}
        for before, length, take in reversed(steps):
            if not before >> total & 1:
                total -= length * take
                used[length] = used.get(length, 0) + take
        times = min(left[n] // c for n, c in used.items())
        for n, c in used.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
        out.append((used, times))
    return out


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut it at multiples of
    ``window``: ``doc_id, start, length, ids_crc32, doc_tokens`` for each piece. A null
    or empty text is one piece with the end id only."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, tail = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch, texts in slices(batches):
            ids, bounds = enc.encode(texts)
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            size = np.diff(bounds) + 1
            pieces = -(-size // window)
            row = np.repeat(np.arange(len(size)), pieces)
            start = window * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            length = np.minimum(window, size[row] - start)
            crc = []
            for a, n, last in zip((bounds[row] + start).tolist(), length.tolist(), (start + length == size[row]).tolist()):
                c = zlib.crc32(raw[4 * a : 4 * (a + n - last)])
                crc.append(zlib.crc32(tail, c) if last else c)
            columns = [batch.column(0).take(pa.array(row)), *map(pa.array, (start, length, np.array(crc, np.int64), size[row]))]
            yield pa.record_batch(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return rows.mapInArrow(encode, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    window: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place every token of ``docs`` in a window: the columns of ``cut_pieces``,
    ``sequence_id`` and ``offset`` (the piece's first position in its window).

    Only the pieces' measures are shuffled, never their ids. Repeated rows are packed
    as often as they occur; an empty table gives no rows."""
    pieces = materialize(docs.sparkSession, cut_pieces(docs, vocabulary, end_id, window, id_col, text_col), "pieces")
    groups = pieces.count() // group_pieces + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], kind="stable")
        lengths, first, counts = np.unique(group["length"].to_numpy(), return_index=True, return_counts=True)
        free = dict(zip(lengths.tolist(), first.tolist()))
        sequence, offset, at = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64), 0
        for used, times in fill_windows(dict(zip(lengths.tolist(), counts.tolist())), window):
            base = 0
            for length, count in used.items():
                rows = slice(free[length], free[length] + count * times)
                sequence[rows] = at + np.repeat(np.arange(times), count)
                offset[rows] = base + length * np.tile(np.arange(count), times)
                free[length], base = rows.stop, base + length * count
            at += times
        group["sequence_id"] = (int(group["_group"].iloc[0]) << 32) + sequence
        group["offset"] = offset
        return group.drop(columns="_group")

    return dealt.groupBy("_group").applyInPandas(pack, f"{_ddl(pieces)}, sequence_id long, offset long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
