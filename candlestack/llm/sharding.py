"""Split a corpus into shards that all hold the same mixture of sources.

Rows are put in a seeded random order within their source; a row's place there,
as a fraction of the source's size, orders the whole corpus, and equal cuts of
that order are the shards. Every prefix of the order, and so every shard, holds
each source in proportion, within one row or so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.functions.frames import number_rows


def interleave_shards(rows: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps) to ``rows``.

    Shard sizes differ by one row at most. Null sources form a source of their own,
    repeated rows are placed one by one, and an empty table stays empty. Pass only the columns that are
    needed beside the id and source: all are shuffled twice. A row's place comes from
    range partitions and their counts, so no source is gathered in one task."""
    group = F.when(F.col(source_col).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(source_col).cast("string")))
    keyed = rows.withColumn("_group", group).withColumn("_draw", F.xxhash64(F.lit(seed), F.col(id_col)))
    drawn = number_rows(keyed, [F.col("_group"), F.col("_draw"), F.col(id_col)]).withColumnRenamed("_number", "_place")
    sizes = drawn.groupBy("_group").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    fraction = (F.col("_place") - F.col("_first") + 0.5) / F.col("_size")
    mixed = drawn.join(sizes, "_group").withColumn("_fraction", fraction).drop("_place", "_first", "_size")
    placed = number_rows(mixed, [F.col("_fraction"), F.col("_draw"), F.col(id_col)])
    total = placed.groupBy().agg(F.count(F.lit(1)).alias("_total"))
    return (
        placed.crossJoin(F.broadcast(total))
        .withColumn("shard", F.expr(f"cast((_number - 1) * {int(shards)}L div _total as int)"))
        .withColumn("slot", F.col("_number") - 1 - F.expr(f"(shard * _total + {int(shards) - 1}L) div {int(shards)}L"))
        .drop("_group", "_draw", "_fraction", "_number", "_total")
    )
