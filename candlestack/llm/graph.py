"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.sources.store import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, root`` for every vertex of ``edges`` (columns ``a`` and ``b``, long):
    ``root`` is the smallest vertex that ``id`` is connected with.

    Rounds of star contraction: vertices link their larger neighbours, then their
    smaller ones, to the smallest vertex in sight, until only stars are left. Their
    number grows with the logarithm of the longest chain. Each round is written to
    the shared folder, so a lost executor never restarts the rounds. Minima are
    taken before rows are joined, so a vertex with many edges isn't gathered."""
    spark = edges.sparkSession
    a, b = F.col("a"), F.col("b")
    now = materialize(spark, edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    mark = _fingerprint(now)
    while True:
        both = now.unionByName(now.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).unionByName(
            least.where("m < a").select("a", F.col("m").alias("b"))
        ).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        now = materialize(
            spark,
            large.join(small, "a").where("b > m").select(b.alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b"))).distinct(),
            "edges",
        )
        before, mark = mark, _fingerprint(now)
        if mark == before:
            break
    return now.select(a.alias("id"), b.alias("root")).unionByName(now.select(b.alias("id"), b.alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
