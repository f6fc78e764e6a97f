"""Change-feed stream: both feeds read as streams and folded, micro-batch by
micro-batch, into the site store (changes, best tables, entry links).

Changes are resolved by ``seq`` (see ``candlestack.operators.changes``), so
the published tables do not depend on how rows are split into micro-batches,
on the order rows arrive in, or on a batch being replayed after a restart.
The base tables are the state: a delete needs the runners-up, which only the
stored backtests hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlestack.schemas import ALGORITHM_CHANGES, ALGORITHMS, BACKTEST_CHANGES, BACKTESTS
from candlestack.sources.store import VersionedStore
from candlestack.streaming.sources import read_parquet_stream


def _tagged(stream: DataFrame, feed: str) -> DataFrame:
    """A feed stream in the common shape of both feeds."""
    empty_bt = F.lit(None).cast(BACKTESTS)
    empty_algo = F.lit(None).cast(ALGORITHMS)
    is_bt = feed == "backtest"
    return stream.select(
        "seq",
        "op",
        "changed_at",
        F.lit(feed).alias("feed"),
        (F.col("before") if is_bt else empty_bt).alias("bt_before"),
        (F.col("after") if is_bt else empty_bt).alias("bt_after"),
        (empty_algo if is_bt else F.col("before")).alias("algo_before"),
        (empty_algo if is_bt else F.col("after")).alias("algo_after"),
    )


def split_feeds(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The backtest and algorithm feed rows of a combined micro-batch."""
    bt = batch.where(F.col("feed") == "backtest").select(
        "seq", "op", "changed_at", F.col("bt_before").alias("before"), F.col("bt_after").alias("after")
    )
    algo = batch.where(F.col("feed") == "algorithm").select(
        "seq", "op", "changed_at", F.col("algo_before").alias("before"), F.col("algo_after").alias("after")
    )
    return bt, algo


def start_change_stream(
    spark: SparkSession,
    backtest_feed_path: str,
    algorithm_feed_path: str,
    store: VersionedStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start folding both change feeds into ``store``."""
    from candlestack.plans.changes import apply_change_batch

    bt = _tagged(read_parquet_stream(spark, backtest_feed_path, BACKTEST_CHANGES, max_files_per_trigger), "backtest")
    algo = _tagged(
        read_parquet_stream(spark, algorithm_feed_path, ALGORITHM_CHANGES, max_files_per_trigger), "algorithm"
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bt_rows, algo_rows = split_feeds(batch)
            apply_change_batch(store, bt_rows, algo_rows, props={"batch_id": batch_id})
        finally:
            batch.unpersist()

    writer = bt.unionByName(algo).writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
