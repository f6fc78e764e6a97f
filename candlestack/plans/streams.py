"""Streaming jobs over the quote feed and the change feeds. Each job reads its
feed as a stream until everything available is processed and returns the
stored table it keeps current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlestack.functions.columns import WIDTHS
from candlestack.operators import best_tables as B
from candlestack.operators.candles import CANDLE_COLUMNS
from candlestack.operators.quote_log import QuoteLog
from candlestack.plans.changes import open_site_store
from candlestack.session import new_run_dir
from candlestack.sources.tables import read_table, table_path
from candlestack.streaming.changes import start_change_stream
from candlestack.streaming.quotes import run_quote_ingest


def _ingest(spark: SparkSession, root: str, widths: Sequence[str], store: str | None) -> QuoteLog:
    log = QuoteLog(spark, store or new_run_dir(spark, "quote-log"), widths)
    run_quote_ingest(spark, table_path(root, "quote_feed"), read_table(spark, root, "tickers"), log, checkpoint=f"{log.root}/_checkpoints/quote_ingest")
    return log


def stream_candles_1m(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One-minute candles kept current while the quote feed streams in."""
    return _ingest(spark, root, ["1m"], store).candles("1m").select(*CANDLE_COLUMNS)


def stream_candles_1h(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Hourly candles kept current while the quote feed streams in."""
    return _ingest(spark, root, ["1h"], store).candles("1h").select(*CANDLE_COLUMNS)


def stream_ingest_quotes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored quotes after the whole feed is ingested as a stream, candles of
    all seven widths refreshed along the way."""
    return _ingest(spark, root, tuple(WIDTHS), store).quotes()


def stream_materialized_candles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Candles of all seven widths kept current while the quote feed streams in. Each batch
    emits the candles it changed (``QuoteLog.updates``), once each."""
    return _ingest(spark, root, tuple(WIDTHS), store).candles()


def stream_best_backtests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Both best-backtest tables after the change feeds are read as streams."""
    st = open_site_store(spark, root, store)
    query = start_change_stream(
        spark,
        table_path(root, "backtest_changes"),
        table_path(root, "algorithm_changes"),
        st,
        checkpoint=f"{st.root}/_checkpoints/changes",
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return B.scoped(st.read("best_algo"), st.read("best_user"))
