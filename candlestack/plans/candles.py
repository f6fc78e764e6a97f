"""Candle jobs: candles at seven widths, stored candle tables, chart range reads
and incremental refresh."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.functions.columns import ntz
from candlestack.operators import candles as C
from candlestack.operators import quotes as Q
from candlestack.operators.quote_log import QuoteLog
from candlestack.plans.quotes import CURRENT_QUOTES_SQL, RANGE_END, RANGE_START, first_symbols
from candlestack.session import new_run_dir
from candlestack.sources.store import VersionedStore, new_version, read_week_split
from candlestack.sources.tables import read_table

# Candles in SQL over the current quotes. Open and close keep a null price of the
# earliest/latest quote (arg_min_null/arg_max_null); weekly buckets start on Monday.
CANDLES_SQL_TEMPLATE = """
WITH cq AS ({current})
SELECT time_bucket(INTERVAL '{interval}', time) AS candle, symbol,
       arg_min_null(price_open, time) AS price_open, max(price_high) AS price_high,
       min(price_low) AS price_low, arg_max_null(price_close, time) AS price_close
FROM cq GROUP BY 1, 2
"""

CANDLES_1M_SQL = CANDLES_SQL_TEMPLATE.format(current=CURRENT_QUOTES_SQL, interval="1 minute")
CANDLES_5M_SQL = CANDLES_SQL_TEMPLATE.format(current=CURRENT_QUOTES_SQL, interval="5 minutes")
CANDLES_15M_SQL = CANDLES_SQL_TEMPLATE.format(current=CURRENT_QUOTES_SQL, interval="15 minutes")
CANDLES_30M_SQL = CANDLES_SQL_TEMPLATE.format(current=CURRENT_QUOTES_SQL, interval="30 minutes")
CANDLES_1H_SQL = CANDLES_SQL_TEMPLATE.format(current=CURRENT_QUOTES_SQL, interval="1 hour")
CANDLES_1D_SQL = CANDLES_SQL_TEMPLATE.format(current=CURRENT_QUOTES_SQL, interval="1 day")
CANDLES_1W_SQL = CANDLES_SQL_TEMPLATE.format(current=CURRENT_QUOTES_SQL, interval="1 week")

MATERIALIZED_CANDLES_SQL = " UNION ALL ".join(
    f"SELECT '{w}' AS width, * FROM ({sql})"
    for w, sql in (
        ("1m", CANDLES_1M_SQL),
        ("5m", CANDLES_5M_SQL),
        ("15m", CANDLES_15M_SQL),
        ("30m", CANDLES_30M_SQL),
        ("1h", CANDLES_1H_SQL),
        ("1d", CANDLES_1D_SQL),
        ("1w", CANDLES_1W_SQL),
    )
)

CANDLE_RANGE_SQL = f"""
WITH c AS ({CANDLES_1H_SQL}),
sym AS (SELECT DISTINCT symbol FROM tickers WHERE symbol IS NOT NULL ORDER BY symbol LIMIT 2)
SELECT * FROM c WHERE symbol IN (SELECT symbol FROM sym)
  AND candle >= TIMESTAMP '2024-02-05 00:00:00' AND candle < TIMESTAMP '2024-02-19 00:00:00'
"""

# Rows received before this time are stored first; the rest arrive as one batch.
REFRESH_CUTOFF = dt.datetime(2024, 3, 4)


def _current_quotes(spark: SparkSession, root: str) -> DataFrame:
    return Q.current_quotes(read_table(spark, root, "quote_feed"), read_table(spark, root, "tickers"))


def candles(spark: SparkSession, root: str, width: str) -> DataFrame:
    """Candles of one width per symbol from the current quotes: one shuffle for
    the de-duplication and one, after a map-side partial aggregate, for the candles."""
    return C.ohlc(_current_quotes(spark, root), width)


def candles_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles per symbol from the current quotes."""
    return candles(spark, root, "1m")


def candles_5m(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute candles per symbol from the current quotes."""
    return candles(spark, root, "5m")


def candles_15m(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen-minute candles per symbol from the current quotes."""
    return candles(spark, root, "15m")


def candles_30m(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-minute candles per symbol from the current quotes."""
    return candles(spark, root, "30m")


def candles_1h(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles per symbol, on the clock hour, from the current quotes."""
    return candles(spark, root, "1h")


def candles_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles per symbol, from midnight, with no trading calendar."""
    return candles(spark, root, "1d")


def candles_1w(spark: SparkSession, root: str) -> DataFrame:
    """Weekly candles per symbol, weeks starting on Monday."""
    return candles(spark, root, "1w")


def store_candles(
    spark: SparkSession, quotes: DataFrame, store: VersionedStore, widths: Sequence[str]
) -> dict[str, str]:
    """Write candle tables of the given widths as one new published version.

    The finest width is computed from the quotes; each coarser one is rolled up
    from the stored table of the width before it, so every step reads a table
    smaller than the last and no step re-reads the raw quotes."""
    version = new_version()
    paths: dict[str, str] = {}
    previous: tuple[str, str] | None = None
    for width, _ in C.ROLLUP_CHAIN:
        if width not in widths:
            continue
        if previous is None:
            table = C.ohlc(quotes, width)
        else:
            prev_width, prev_path = previous
            table = C.rollup(read_week_split(spark, prev_path).select(*C.CANDLE_COLUMNS), width)
        paths[f"candles_{width}"] = store.write(f"candles_{width}", table, version, "candle")
        previous = (width, paths[f"candles_{width}"])
    store.publish(version, paths)
    return paths


def materialize_candles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store candle tables at all seven widths, each split by week, publish the
    seven together, and return their rows with a ``width`` column."""
    st = VersionedStore(spark, store or new_run_dir(spark, "candle-store"))
    widths = [w for w, _ in C.ROLLUP_CHAIN]
    store_candles(spark, _current_quotes(spark, root), st, widths)
    parts = [
        st.read(f"candles_{w}").select(F.lit(w).alias("width"), *C.CANDLE_COLUMNS) for w in widths
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def candle_range(
    spark: SparkSession,
    root: str,
    symbols: Sequence[str] | None = None,
    start: dt.datetime = RANGE_START,
    end: dt.datetime = RANGE_END,
    store: str | None = None,
) -> DataFrame:
    """Read stored hourly candles of the given symbols (default: the two smallest
    listed) over ``[start, end)``, as charts do. The hourly table is stored
    first when no store is given; the read prunes to the weeks that overlap
    the range."""
    st = VersionedStore(spark, store or new_run_dir(spark, "candle-store"))
    if not st.has("candles_1h"):
        store_candles(spark, _current_quotes(spark, root), st, ["1h"])
    chosen = list(symbols) if symbols is not None else first_symbols(read_table(spark, root, "tickers"))
    stored = st.read("candles_1h")
    return Q.quote_range(stored, chosen, start, end, week_column="week").select(*C.CANDLE_COLUMNS)


def refresh_candles_1h(
    spark: SparkSession, root: str, cutoff: dt.datetime = REFRESH_CUTOFF, store: str | None = None
) -> DataFrame:
    """Store hourly candles from the feed rows received before ``cutoff``, then
    merge the rows received from ``cutoff`` on as one change batch, recomputing
    only the buckets the batch touches, and return the refreshed table. On a store
    that an earlier run filled, only the merge is done."""
    log = QuoteLog(spark, store or new_run_dir(spark, "quote-log"), ["1h"])
    feed, tickers = read_table(spark, root, "quote_feed"), read_table(spark, root, "tickers")
    limit = ntz(cutoff)
    if not log.store.has("quotes"):
        log.merge(feed.where(F.col("received_at") < limit), tickers)
    log.merge(feed.where(F.col("received_at") >= limit), tickers)
    return log.candles("1h").select(*C.CANDLE_COLUMNS)
