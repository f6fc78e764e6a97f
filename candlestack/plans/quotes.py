"""Quote jobs: the current quote table, range reads, week-split storage and
vendor bar files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.functions.columns import symbol_from_source_file
from candlestack.operators import quotes as Q
from candlestack.session import new_run_dir
from candlestack.sources.csv_files import read_clean_csv, read_raw_bars, write_clean_csv
from candlestack.sources.store import VersionedStore, read_week_split
from candlestack.sources.tables import read_table

# Default range of the chart reads: two weeks of February 2024.
RANGE_START = dt.datetime(2024, 2, 5)
RANGE_END = dt.datetime(2024, 2, 19)

# Current quotes in SQL: the latest received row per (symbol, time) of listed symbols.
CURRENT_QUOTES_SQL = """
SELECT time, symbol, price_open, price_high, price_low, price_close, received_at, msg_id
FROM (
  SELECT q.*, row_number() OVER (PARTITION BY symbol, time
                                 ORDER BY received_at DESC, msg_id DESC) AS rn
  FROM quote_feed q
  WHERE time IS NOT NULL AND symbol IN (SELECT symbol FROM tickers)
) WHERE rn = 1
"""

QUOTE_RANGE_SQL = f"""
WITH cq AS ({CURRENT_QUOTES_SQL}),
sym AS (SELECT DISTINCT symbol FROM tickers WHERE symbol IS NOT NULL ORDER BY symbol LIMIT 2)
SELECT time, symbol, price_open, price_high, price_low, price_close FROM cq
WHERE symbol IN (SELECT symbol FROM sym)
  AND time >= TIMESTAMP '2024-02-05 00:00:00' AND time < TIMESTAMP '2024-02-19 00:00:00'
"""

WRITE_QUOTES_PARTITIONED_SQL = f"""
WITH cq AS ({CURRENT_QUOTES_SQL})
SELECT time, symbol, price_open, price_high, price_low, price_close,
       CAST(date_trunc('week', time) AS DATE) AS week
FROM cq
"""

NORMALIZE_BARS_SQL = """
SELECT date, upper(split_part(regexp_replace(source_file, '^.*/', ''), '_', 1)) AS symbol,
       open, high, low, close
FROM minute_bars
"""

QUOTE_KEY_CONFLICTS_SQL = f"""
WITH b AS ({NORMALIZE_BARS_SQL})
SELECT symbol, date AS time, count(DISTINCT (open, high, low, close)) AS n_versions,
       count(*) AS n_rows
FROM b WHERE date IS NOT NULL
GROUP BY symbol, date
HAVING count(DISTINCT (open, high, low, close)) > 1
"""


QUOTE_FEED_REJECTS_SQL = """
SELECT symbol,
       CASE WHEN time IS NULL THEN 'null_time' ELSE 'unknown_symbol' END AS reason,
       count(DISTINCT msg_id) AS n_messages, count(*) AS n_rows
FROM quote_feed
WHERE time IS NULL OR symbol NOT IN (SELECT symbol FROM tickers WHERE symbol IS NOT NULL)
GROUP BY 1, 2
"""


def first_symbols(tickers: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` smallest listed symbols in binary order (a bounded read)."""
    rows = (
        tickers.select("symbol")
        .where(F.col("symbol").isNotNull())
        .distinct()
        .orderBy("symbol")
        .limit(n)
        .collect()
    )
    return [r.symbol for r in rows]


def current_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Reduce the quote feed to the current value of each (symbol, time) after
    redeliveries, corrections and late rows."""
    return Q.current_quotes(read_table(spark, root, "quote_feed"), read_table(spark, root, "tickers"))


def quote_range(
    spark: SparkSession,
    root: str,
    symbols: Sequence[str] | None = None,
    start: dt.datetime = RANGE_START,
    end: dt.datetime = RANGE_END,
) -> DataFrame:
    """Current quotes of the given symbols (default: the two smallest listed) in
    ``[start, end)``. The symbol and time predicates sit on the window's
    partition keys, so Catalyst pushes them below the de-duplication into the
    Parquet scan."""
    tickers = read_table(spark, root, "tickers")
    chosen = list(symbols) if symbols is not None else first_symbols(tickers)
    feed = Q.quote_range(read_table(spark, root, "quote_feed"), chosen, start, end)
    return Q.current_quotes(feed, tickers).select(*Q.QUOTE_COLUMNS)


def write_quotes_partitioned(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the current quotes split by week, files sorted by symbol and time,
    as a new published version (a week that has become empty has no folder in
    it), and return the stored rows with their ``week``."""
    st = VersionedStore(spark, store or new_run_dir(spark, "quote-store"))
    quotes = current_quotes(spark, root).select(*Q.QUOTE_COLUMNS)
    st.write_and_publish({"quote": quotes}, week_split={"quote": "time"})
    entry = st.current_entry("quote")
    return read_week_split(spark, entry["path"]).select(*Q.QUOTE_COLUMNS, "week")


def quote_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """How many feed messages (and delivered rows) are set aside per symbol and
    reason: no event time, or a symbol that is not exactly a listed ticker."""
    _, rejected = Q.split_feed(read_table(spark, root, "quote_feed"), read_table(spark, root, "tickers"))
    return rejected.groupBy("symbol", "reason").agg(
        F.count_distinct("msg_id").alias("n_messages"), F.count(F.lit(1)).alias("n_rows")
    )


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    """Reshape raw minute bars into dated, symbol-tagged rows, keeping every row."""
    return Q.normalize_bars(read_table(spark, root, "minute_bars"))


def quote_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, minute) keys that the vendor files give with different prices."""
    return Q.quote_key_conflicts(normalize_bars(spark, root))


def clean_bar_files(spark: SparkSession, root: str, out: str | None = None, files: str | None = None) -> DataFrame:
    """Write one six-column clean CSV file (header ``date,symbol,open,high,low,close``)
    per vendor file and return the rows read back from the written files. ``files`` names
    a folder of vendor CSV files (nine columns, with a header) to clean in place of the
    minute_bars table; the symbol comes from each file's name."""
    bars = read_raw_bars(spark, files) if files else read_table(spark, root, "minute_bars")
    target = out or new_run_dir(spark, "clean-bars")
    file_name = F.regexp_replace(F.substring_index("source_file", "/", -1), r"\.csv$", "")
    clean = bars.select(
        "date",
        symbol_from_source_file("source_file").alias("symbol"),
        "open",
        "high",
        "low",
        "close",
        file_name.alias("file"),
    )
    write_clean_csv(clean, target, header=True, split_by="file")
    return read_clean_csv(spark, target)

