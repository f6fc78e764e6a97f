"""Quotes: the current value of each (symbol, time) key, range reads and vendor bars."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from candlestack.functions.columns import ntz, symbol_from_source_file, week_bounds, week_of
from candlestack.functions.frames import broadcast_if_small, latest_per_key
from candlestack.schemas import PRICES

QUOTE_COLUMNS = ("time", "symbol", *PRICES)
# With what made a quote the current one.
STORED_QUOTE_COLUMNS = (*QUOTE_COLUMNS, "received_at", "msg_id")


def known_symbol_quotes(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Feed rows with a time and a symbol that is exactly a listed ticker
    (case and blanks matter). The ticker list is broadcast after a size check."""
    listed = broadcast_if_small(tickers.select("symbol").where(F.col("symbol").isNotNull()))
    return feed.where(F.col("time").isNotNull()).join(listed, "symbol", "left_semi")


def split_feed(batch: DataFrame, tickers: DataFrame, weeks: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted feed rows, and refused ones with the ``reason``: a null time or a
    symbol that isn't listed. Once the refused rows have been written, ``weeks`` (if
    given) holds the weeks of the accepted ones, found in the same pass."""
    listed = broadcast_if_small(tickers.where(F.col("symbol").isNotNull()).select("symbol").distinct()).withColumn("_listed", F.lit(True))
    reason = F.when(F.col("time").isNull(), F.lit("null_time")).when(F.col("_listed").isNull(), F.lit("unknown_symbol"))
    tagged = batch.join(listed, "symbol", "left").withColumn("reason", reason).drop("_listed")
    accepted = F.col("reason").isNull()
    seen = tagged if weeks is None else tagged.observe(weeks, F.collect_set(F.when(accepted, week_of("time"))).alias("weeks"))
    return tagged.where(accepted).drop("reason"), seen.where(~accepted)


def current_rows(quotes: DataFrame) -> DataFrame:
    """Per (symbol, time), the row with the latest ``received_at``, then the
    highest ``msg_id``. Redelivered messages are identical rows and collapse
    here too, so no separate de-duplication pass is needed."""
    return latest_per_key(
        quotes, ["symbol", "time"], [F.desc("received_at"), F.desc("msg_id")]
    )


def current_quotes(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """The current value of every (symbol, time) in the feed after redeliveries,
    corrections and late rows, whatever its lateness."""
    return current_rows(known_symbol_quotes(feed, tickers)).select(
        *QUOTE_COLUMNS, "received_at", "msg_id"
    )


def quote_range(
    quotes: DataFrame,
    symbols: Sequence[str],
    start: dt.datetime,
    end: dt.datetime,
    week_column: str | None = None,
) -> DataFrame:
    """Quotes (or candles, with ``time`` named accordingly) of the listed symbols
    in ``[start, end)``. With ``week_column`` set, the range is also stated on the
    week partition column so that a week-split store skips other weeks."""
    time_col = "time" if "time" in quotes.columns else "candle"
    cond = (
        F.col("symbol").isin(list(symbols))
        & (F.col(time_col) >= ntz(start))
        & (F.col(time_col) < ntz(end))
    )
    if week_column:
        lo, hi = week_bounds(start, end)
        cond = cond & F.col(week_column).between(F.lit(lo), F.lit(hi))
    return quotes.where(cond)


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Raw minute bars to (date, symbol, open, high, low, close), taking the
    symbol from each row's file name. Nothing is filtered, sorted or de-duplicated."""
    return bars.select(
        "date",
        symbol_from_source_file("source_file").alias("symbol"),
        "open",
        "high",
        "low",
        "close",
    )


def bars_as_quotes(clean_bars: DataFrame) -> DataFrame:
    """Clean bars renamed to the quote columns."""
    return clean_bars.select(
        F.col("date").alias("time"),
        "symbol",
        F.col("open").alias("price_open"),
        F.col("high").alias("price_high"),
        F.col("low").alias("price_low"),
        F.col("close").alias("price_close"),
    )


def quote_key_conflicts(clean_bars: DataFrame) -> DataFrame:
    """(symbol, minute) keys that the files give with more than one distinct
    price tuple; null equals null. Exact repeats alone are no conflict."""
    prices = F.struct("open", "high", "low", "close")
    per_version = (
        clean_bars.where(F.col("date").isNotNull())
        .groupBy("symbol", "date", prices.alias("version"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_version.groupBy("symbol", F.col("date").alias("time"))
        .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("n").alias("n_rows"))
        .where(F.col("n_versions") > 1)
    )
