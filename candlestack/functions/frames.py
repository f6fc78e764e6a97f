"""DataFrame helpers: top rows per group and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by ``broadcast_if_small``.
BROADCAST_MAX_ROWS = 1_000_000


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1, ties: bool = False
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` (all tied rows with
    ``ties=True``). Spark plans the ranking filter as a partial top-n before the
    shuffle and a final one after it, so a hot group is cut down map-side."""
    rank_fn = F.rank() if ties else F.row_number()
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pos", rank_fn.over(w)).where(F.col("_pos") <= n).drop("_pos")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it holds at most
    ``max_rows`` rows; a larger side is left to a shuffled join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The single first row per key in ``order``."""
    return top_per_group(df, keys, order, n=1)


def number_rows(df: DataFrame, order: Sequence[Column], start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number all rows ``start + 1, start + 2, ...`` in ``order`` without
    gathering them into one task.

    The rows are range-partitioned on the order and sorted within each
    partition, so ``monotonically_increasing_id`` grows with the order; its
    upper bits name the partition. The result is written once (so the
    partitioning cannot change on recomputation), per-partition counts give
    each partition's offset (one small row per partition), and a row's number
    is its partition's offset plus its position inside the partition."""
    from candlestack.sources.store import materialize

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    fixed = materialize(spark, ranged, "numbered")
    part = F.shiftright(F.col("_mid"), 33)
    counts = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (
        fixed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn("_number", F.col("_offset") + local + F.lit(start + 1))
        .drop("_mid", "_part", "_offset")
    )


def empty_frame(spark, schema) -> DataFrame:
    """An empty DataFrame of ``schema`` built from JVM expressions only."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def literal_rows(spark, rows: Sequence[Sequence[object]], schema) -> DataFrame:
    """A small DataFrame of literal rows built from JVM expressions only (no
    Python worker round trip), for manifests and reports of a few rows."""
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    if not structs:
        return empty_frame(spark, schema)
    return spark.range(1).select(F.inline(F.array(*structs)))
