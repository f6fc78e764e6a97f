"""Streams equal the batch result whatever the micro-batch split, lateness or
restart point. The feeds are cut into several files so each file is one
micro-batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from candlestack.operators import best_tables as B
from candlestack.operators import candles as C
from candlestack.operators import changes as X
from candlestack.operators import quotes as Q
from candlestack.operators import rankings as R
from candlestack.operators.quote_log import QuoteLog
from candlestack.plans.changes import open_site_store
from candlestack.sources.tables import read_table
from candlestack.streaming.changes import start_change_stream
from candlestack.streaming.quotes import run_quote_ingest


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one per micro-batch."""
    w = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        w.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(1, parts + 1)]


def test_quote_stream_equals_batch_with_restart(spark, sf_small, scratch):
    feed = read_table(spark, sf_small, "quote_feed")
    tickers = read_table(spark, sf_small, "tickers")
    staging = os.path.join(scratch, "staging")
    parts = split_into_files(feed, staging, 4, "msg_id")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store = QuoteLog(spark, os.path.join(scratch, "store"), widths=("1m", "1h"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for part in parts[:2]:
        os.rename(part, os.path.join(landing, os.path.basename(part)))
    run_quote_ingest(spark, landing, tickers, store, checkpoint, max_files_per_trigger=1)
    # Restart after a stop: the rest of the feed arrives later.
    for part in parts[2:]:
        os.rename(part, os.path.join(landing, os.path.basename(part)))
    run_quote_ingest(spark, landing, tickers, store, checkpoint, max_files_per_trigger=1)
    current = Q.current_quotes(feed, tickers)
    assert rows(store.quotes().select(*current.columns)) == rows(current)
    for width in ("1m", "1h"):
        assert rows(store.candles(width).select(*C.CANDLE_COLUMNS)) == rows(C.ohlc(current, width))
    updates = store.updates()
    assert updates.select("batch_id").distinct().count() == 4
    assert {r.width for r in updates.select("width").distinct().collect()} == {"1m", "1h"}
    # The last upsert of every (width, symbol, candle) is the stored candle.
    from pyspark.sql import Window

    last = updates.withColumn(
        "_r", F.row_number().over(Window.partitionBy("width", "symbol", "candle").orderBy(F.desc("batch_id")))
    ).where("_r = 1")
    assert rows(last.where("width = '1h'").select(*C.CANDLE_COLUMNS)) == rows(C.ohlc(current, "1h"))


def test_change_stream_equals_batch(spark, sf_small, scratch):
    bt_feed = read_table(spark, sf_small, "backtest_changes")
    algo_feed = read_table(spark, sf_small, "algorithm_changes")
    # Files are cut in reverse seq order, so later micro-batches carry older changes.
    bt_dir = os.path.join(scratch, "bt")
    algo_dir = os.path.join(scratch, "algo")
    split_into_files(bt_feed, bt_dir, 3, F.desc("seq"))
    split_into_files(algo_feed, algo_dir, 2, F.desc("seq"))
    store = open_site_store(spark, sf_small, os.path.join(scratch, "site"))
    accounts = read_table(spark, sf_small, "accounts")
    query = start_change_stream(
        spark, bt_dir, algo_dir, store, os.path.join(scratch, "ck"), max_files_per_trigger=1
    )
    query.awaitTermination()
    state = X.SiteState.from_snapshot(
        read_table(spark, sf_small, "backtests"), read_table(spark, sf_small, "algorithms")
    ).merge(bt_feed, algo_feed)
    want = B.scoped(
        R.best_algo_backtest(state.backtests(), state.algorithms()),
        R.best_user_backtest(state.backtests(), state.algorithms(), accounts),
    )
    assert rows(B.scoped(store.read("best_algo"), store.read("best_user"))) == rows(want)


def test_late_batches_merge_to_the_batch_result(spark, scratch):
    """Two batches over a Sunday/Monday edge, the second with a late correction
    and a late new quote, merged into stores of several sets of widths."""
    from candlestack.schemas import QUOTE_FEED, TICKERS
    from helpers import ts

    def row(msg, t, price, received):
        return (msg, "AAA", ts(t), price, price + 1, price - 1, price + 0.5, ts(received))

    first = [
        row(1, "2024-01-07 23:59:00", 10.0, "2024-01-07 23:59:01"),
        row(2, "2024-01-08 00:00:30", 11.0, "2024-01-08 00:00:31"),
        row(3, "2024-01-08 09:30:00", 12.0, "2024-01-08 09:30:01"),
    ]
    second = [
        row(4, "2024-01-07 23:59:00", 9.0, "2024-01-09 08:00:00"),  # correction, two days late
        row(5, "2024-01-07 12:00:00", 8.0, "2024-01-09 08:00:00"),  # new quote, late
        row(6, "2024-01-08 09:30:00", 13.0, "2024-01-08 09:30:05"),
    ]
    tickers = spark.createDataFrame([("AAA", "X:AAA")], TICKERS)
    feed = spark.createDataFrame(first + second, QUOTE_FEED)
    current = Q.current_quotes(feed, tickers)
    for widths in (("1m", "1h", "1d", "1w"), ("5m", "1w"), ("1w",)):
        store = QuoteLog(spark, os.path.join(scratch, "-".join(widths)), widths)
        store.merge(spark.createDataFrame(first, QUOTE_FEED), tickers, batch_id=0)
        store.merge(spark.createDataFrame(second, QUOTE_FEED), tickers, batch_id=1)
        assert rows(store.quotes().select(*current.columns)) == rows(current), widths
        assert {r.width for r in store.candles().select("width").distinct().collect()} == set(widths)
        for width in widths:
            got = rows(store.candles(width).select(*C.CANDLE_COLUMNS))
            assert got == rows(C.ohlc(current, width)), (widths, width)
