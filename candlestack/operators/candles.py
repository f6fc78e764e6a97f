"""Open/high/low/close candles at seven widths.

One aggregation serves every width: ``min_by``/``max_by`` pick the open of the
earliest and the close of the latest row even when that price is null, and
``max``/``min`` ignore nulls. All four aggregates have fixed-width buffers, so
Spark plans a partial hash aggregate before the shuffle (map-side combine).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.functions.columns import WIDTHS, bucket_start
from candlestack.schemas import PRICES

CANDLE_COLUMNS = ("candle", "symbol", *PRICES)

# Each width divides the next, so every candle can be rolled up from the one before.
ROLLUP_CHAIN: tuple[tuple[str, str | None], ...] = (
    ("1m", None),
    ("5m", "1m"),
    ("15m", "5m"),
    ("30m", "15m"),
    ("1h", "30m"),
    ("1d", "1h"),
    ("1w", "1d"),
)


def ohlc(rows: DataFrame, width: str, time_col: str = "time") -> DataFrame:
    """Candles of ``width`` over rows with (``time_col``, symbol, four prices).

    ``time_col`` must be unique per symbol: quotes after ``current_quotes`` or
    finer candles, whose ``candle`` serves as the time."""
    if width not in WIDTHS:
        raise ValueError(f"unknown width {width!r}; expected one of {list(WIDTHS)}")
    t = F.col(time_col)
    return rows.groupBy(
        "symbol", bucket_start(time_col, width).alias("candle")
    ).agg(
        F.min_by("price_open", t).alias("price_open"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        F.max_by("price_close", t).alias("price_close"),
    ).select(*CANDLE_COLUMNS)


def rollup(candles: DataFrame, width: str) -> DataFrame:
    """Coarser candles from finer ones; equal to computing them from the quotes."""
    return ohlc(candles, width, time_col="candle")


def touched_buckets(changed_quotes: DataFrame, width: str) -> DataFrame:
    """Distinct (symbol, candle) buckets that a batch of quotes falls into."""
    return changed_quotes.select(
        "symbol", bucket_start("time", width).alias("candle")
    ).distinct()


def refresh_candles(
    stored: DataFrame, quotes: DataFrame, touched: DataFrame, width: str
) -> DataFrame:
    """Bring stored candles up to date: buckets in ``touched`` are recomputed from
    ``quotes`` (the current quotes, of which only those buckets are read), and
    every other stored candle is kept as it is. A touched bucket that no longer
    holds a quote disappears."""
    keys = touched.select("symbol", "candle")
    kept = stored.select(*CANDLE_COLUMNS).join(keys, ["symbol", "candle"], "left_anti")
    return kept.unionByName(recompute_buckets(quotes, keys, width))


def recompute_buckets(quotes: DataFrame, touched: DataFrame, width: str) -> DataFrame:
    """Candles of the ``touched`` (symbol, candle) buckets, from ``quotes``."""
    keys = touched.select("symbol", "candle")
    bucket_quotes = quotes.withColumn("candle", bucket_start("time", width)).join(
        keys, ["symbol", "candle"], "left_semi"
    ).drop("candle")
    return ohlc(bucket_quotes, width)
