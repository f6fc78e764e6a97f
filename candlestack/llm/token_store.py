"""Token ids of a corpus as Parquet files that can be read in part.

Each document is one row with its ids as a list column. Files are written in
ascending document order; ids are dictionary-encoded, and ids and positions fall back to delta encoding
where a dictionary grows too large. Row groups and pages are kept small and
carry column statistics and page indexes, so a reader can take a range of
documents, or only the metadata columns, without reading other ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlestack.llm.text import slices
from candlestack.llm.tokens import encoder

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2_000

_STORED = "id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending order of ``id_col``.

    ``vocabulary`` is the content of a tokenizers file; every document ends with
    ``end_id``. A null or empty text holds the end id only; rows with equal ids are
    all kept; rows without an id come first; other columns are left out. The texts are
    ranged by id before they are encoded, so no ids are shuffled."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(_partitions(docs.sparkSession), "id").sortWithinPartitions("id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, at, enc = TaskContext.get().partitionId(), 0, encoder(vocabulary)
        for batch, texts in slices(batches):
            ids, bounds = enc.encode(texts)
            n = len(texts)
            out = np.full(len(ids) + n, end_id, np.int32)
            out[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(bounds))] = ids
            bounds = bounds + np.arange(n + 1)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(np.full(n, part, np.int32)),
                    pa.array(at + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(out)),
                ],
                names=["id", "part", "part_start", "n_tokens", "ids"],
            )
            at += int(bounds[-1])

    (
        ordered.mapInArrow(encode, _STORED)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(page_bytes))
        .option("parquet.page.row.count.limit", str(PAGE_ROWS))
        .option("parquet.column.index.enabled", "true")
        .parquet(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``. Columns and id ranges that a query leaves out are not
    read. One small row per written partition gives the partitions' offsets."""
    stored = spark.read.schema(_STORED).parquet(path)
    sizes = stored.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return stored.join(F.broadcast(offsets), "part").select(
        "id", (F.col("_offset") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def with_ids_crc32(rows: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Replace a list of ids by ``ids_crc32``, the checksum of the ids as
    little-endian unsigned 32-bit integers."""
    kept = [c for c in rows.columns if c != ids_col]
    at = rows.columns.index(ids_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != ids_col)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            bounds = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(crc, pa.int64())], names=[*kept, "ids_crc32"])

    return rows.mapInArrow(checksums, f"{schema}, ids_crc32 long")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
