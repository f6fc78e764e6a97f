"""Loading jobs: tickers, accounts and vendor quote files into the site store,
with rejected rows set aside per table and a load report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestack.functions.columns import symbol_from_source_file
from candlestack.functions.frames import empty_frame, literal_rows
from candlestack.operators import candles as C
from candlestack.operators import loading as L
from candlestack.operators import quotes as Q
from candlestack.operators.quote_csv import load_files, read_lines
from candlestack.operators.quote_log import QuoteLog
from candlestack.operators.integrity import IntegrityError, assign_ids
from candlestack.plans.candles import MATERIALIZED_CANDLES_SQL
from candlestack.plans.quotes import CURRENT_QUOTES_SQL
from candlestack.schemas import ACCOUNTS, QUOTE, TICKERS
from candlestack.session import new_run_dir
from candlestack.sources.csv_files import load_quotes_csv, load_symbols_csv, load_users_csv, read_clean_csv, write_clean_csv
from candlestack.sources.store import VersionedStore, materialize, new_version, read_week_split
from candlestack.sources.tables import read_table

LOAD_TICKERS_SQL = """
SELECT symbol, searchable_symbol FROM tickers
WHERE symbol IS NOT NULL AND searchable_symbol IS NOT NULL
  AND symbol IN (SELECT symbol FROM tickers GROUP BY symbol HAVING count(*) = 1)
"""

# Quotes accepted from the vendor bars: known symbol, a time, and no other
# distinct row for the same (symbol, time).
LOADED_QUOTES_SQL = """
WITH b AS (
  SELECT date AS time, upper(split_part(regexp_replace(source_file, '^.*/', ''), '_', 1)) AS symbol,
         open AS price_open, high AS price_high, low AS price_low, close AS price_close
  FROM minute_bars),
v AS (SELECT DISTINCT * FROM b WHERE time IS NOT NULL AND symbol IN (SELECT symbol FROM tickers))
SELECT * FROM v WHERE (symbol, time) IN (
  SELECT (symbol, time) FROM v GROUP BY symbol, time HAVING count(*) = 1)
"""

LOAD_QUOTE_FILES_SQL = LOADED_QUOTES_SQL

BARS_TO_DAILY_CANDLES_SQL = f"""
WITH q AS ({LOADED_QUOTES_SQL})
SELECT time_bucket(INTERVAL '1 day', time) AS candle, symbol,
       arg_min_null(price_open, time) AS price_open, max(price_high) AS price_high,
       min(price_low) AS price_low, arg_max_null(price_close, time) AS price_close
FROM q GROUP BY 1, 2
"""


BACKFILL_VENDOR_DAYS_SQL = MATERIALIZED_CANDLES_SQL.replace(CURRENT_QUOTES_SQL, f"""
WITH live AS ({CURRENT_QUOTES_SQL}), vendor AS ({LOADED_QUOTES_SQL})
SELECT time, symbol, price_open, price_high, price_low, price_close FROM live
WHERE (symbol, time::DATE) NOT IN (SELECT (symbol, time::DATE) FROM vendor)
UNION ALL SELECT time, symbol, price_open, price_high, price_low, price_close FROM vendor
""")

LOAD_ACCOUNTS_ACCEPTED_SQL = """
SELECT * FROM accounts
WHERE username IS NOT NULL AND email IS NOT NULL AND hashed_password IS NOT NULL
  AND coalesce(length(firstname), 0) <= 255 AND coalesce(length(lastname), 0) <= 255
  AND username NOT IN (SELECT username FROM accounts WHERE username IS NOT NULL
                       GROUP BY username HAVING count(*) > 1)
  AND email NOT IN (SELECT email FROM accounts WHERE email IS NOT NULL
                    GROUP BY email HAVING count(*) > 1)
  AND (id IS NULL OR id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL
                                GROUP BY id HAVING count(*) > 1))
"""

INITIALIZE_SITE_STORE_SQL = f"""
WITH lt AS ({LOAD_TICKERS_SQL}),
b AS (
  SELECT date AS time, upper(split_part(regexp_replace(source_file, '^.*/', ''), '_', 1)) AS symbol,
         open AS price_open, high AS price_high, low AS price_low, close AS price_close
  FROM minute_bars),
v AS (SELECT * FROM b WHERE time IS NOT NULL AND symbol IN (SELECT symbol FROM lt)),
ok AS (SELECT symbol, time FROM (SELECT DISTINCT * FROM v) GROUP BY symbol, time HAVING count(*) = 1)
SELECT 'tickers' AS table_name, (SELECT count(*) FROM tickers) AS n_input,
       (SELECT count(*) FROM lt) AS n_loaded,
       (SELECT count(*) FROM tickers) - (SELECT count(*) FROM lt) AS n_rejected
UNION ALL
SELECT 'quote', (SELECT count(*) FROM b),
       (SELECT count(*) FROM ok),
       (SELECT count(*) FROM b) - (SELECT count(*) FROM v WHERE (symbol, time) IN (SELECT (symbol, time) FROM ok))
UNION ALL
SELECT 'accounts', (SELECT count(*) FROM accounts),
       (SELECT count(*) FROM ({LOAD_ACCOUNTS_ACCEPTED_SQL})),
       (SELECT count(*) FROM accounts) - (SELECT count(*) FROM ({LOAD_ACCOUNTS_ACCEPTED_SQL}))
"""


LOAD_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("n_input", T.LongType()),
        T.StructField("n_loaded", T.LongType()),
        T.StructField("n_rejected", T.LongType()),
    ]
)


def _store(spark: SparkSession, store: str | None, label: str) -> VersionedStore:
    return VersionedStore(spark, store or new_run_dir(spark, label))


def load_tickers(spark: SparkSession, root: str, store: str | None = None, files: str | None = None) -> DataFrame:
    """Store the listed symbols that keep the key and NOT NULL rules; refused
    rows go to a quarantine table with the rule they broke. ``files`` names CSV
    files without a header to load in place of the tickers table."""
    st = _store(spark, store, "site-store")
    accepted, rejected = L.load_tickers(load_symbols_csv(spark, files) if files else read_table(spark, root, "tickers"))
    st.write_and_publish({"tickers": accepted, "quarantine_tickers": rejected})
    return st.read("tickers", TICKERS)


def _last_id(st: VersionedStore) -> int:
    """The largest id ever given to an account of this store; it never falls."""
    return int(st.props("accounts").get("last_id") or 0) if st.has("accounts") else 0


def load_accounts(spark: SparkSession, root: str, store: str | None = None, files: str | None = None) -> DataFrame:
    """Store accepted user rows, new users getting ids, and record the last id
    given so that ids are never reused. ``files`` names CSV files of new users
    (six fields, no header) to load in place of the accounts table."""
    st = _store(spark, store, "site-store")
    if files:
        accounts = load_users_csv(spark, files).withColumn("id", F.lit(None).cast("long"))
    else:
        accounts = read_table(spark, root, "accounts")
    tagged = materialize(spark, L.classify_accounts(accounts), "accounts-classified")
    given = _last_id(st)
    accepted, rejected = L.load_accounts(accounts, given, tagged)
    last = max(given, accepted.agg(F.max("id")).first()[0] or 0)
    st.write_and_publish(
        {"accounts": accepted, "quarantine_accounts": rejected}, props={"last_id": last}
    )
    return st.read("accounts", ACCOUNTS)


def assign_account_ids(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every user row with its id, null ids filled with new increasing ones."""
    st = _store(spark, store, "site-store")
    accounts = read_table(spark, root, "accounts")
    given = _last_id(st)
    filled = assign_ids(accounts, given, [F.col("username"), F.col("email")])
    last = max(given, filled.agg(F.max("id")).first()[0] or 0)
    st.write_and_publish({"accounts": filled}, props={"last_id": last})
    return st.read("accounts", ACCOUNTS)


def _vendor_quotes(spark: SparkSession, root: str) -> DataFrame:
    return Q.bars_as_quotes(Q.normalize_bars(read_table(spark, root, "minute_bars")))


def store_quotes(
    st: VersionedStore, rows: DataFrame, tickers: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Validate quote rows, refuse the batch in strict mode if any row is
    rejected, skip keys already stored, and publish the new quotes (split by week, as one
    more part of the quote table) with the quarantined rows."""
    spark = st.spark
    stored = st.read("quote", QUOTE).select(*Q.QUOTE_COLUMNS) if st.has("quote") else None
    tagged = materialize(spark, L.classify_quotes(rows, tickers), "quotes-classified")
    accepted, rejected = L.load_quotes(rows, tickers, stored, tagged)
    if strict and rejected.limit(1).count() > 0:
        raise IntegrityError("quote batch refused: it holds rejected rows")
    version = new_version()
    st.publish(version, {"quote": st.add("quote", accepted, version, "time"), "quarantine_quote": st.write("quarantine_quote", rejected, version)})
    return st.read("quote", QUOTE), rejected


def load_quote_files(
    spark: SparkSession, root: str, store: str | None = None, strict: bool = False, files: str | None = None
) -> DataFrame:
    """Load the cleaned vendor bars into the quote store: validate, collapse exact
    repeats, refuse null times, unknown symbols and conflicting keys, and store
    the accepted quotes split by week. ``files`` names CSV files of quotes (time,
    symbol, four prices, no header) to load in place of the bars; a malformed
    field fails the load before anything is published."""
    st = _store(spark, store, "site-store")
    rows = load_quotes_csv(spark, files) if files else _vendor_quotes(spark, root)
    quotes, _ = store_quotes(st, rows, read_table(spark, root, "tickers"), strict)
    return quotes.select(*Q.QUOTE_COLUMNS)


def load_quote_csv(spark: SparkSession, root: str, store: str | None = None, files: str | None = None) -> DataFrame:
    """Load quote CSV files into the quote store, each whole or not at all, as if one after
    another in the order of their names. Refused files are reported in ``refused_files`` with
    the reason. ``files`` names a folder to load in place of the quote_lines table.
    Returns every quote loaded so, with its file; loading the same files again adds none."""
    st = _store(spark, store, "site-store")
    lines = read_lines(spark, files) if files else read_table(spark, root, "quote_lines")
    stored = st.read("quote", QUOTE) if st.has("quote") else None
    quotes, refused = load_files(lines, read_table(spark, root, "tickers"), stored)
    version = new_version()
    st.publish(version, {"quote": st.add("quote", quotes, version, "time"), "refused_files": st.write("refused_files", refused, version)})
    named = T.StructType([T.StructField("source_file", T.StringType()), *QUOTE.fields])
    return st.read("quote", named).where("source_file is not null").select(named.fieldNames())


def initialize_site_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bootstrap the store in key order: create missing tables empty, load symbols,
    then quotes checked against the symbols just loaded, then users, and report
    rows read, stored and refused per table."""
    st = _store(spark, store, "site-store")
    empty = {"tickers": TICKERS, "quote": QUOTE, "accounts": ACCOUNTS}
    missing = {name: empty_frame(spark, schema) for name, schema in empty.items() if not st.has(name)}
    if missing:
        st.write_and_publish(missing, week_split={"quote": "time"} if "quote" in missing else {}, props={"last_id": _last_id(st)})
    raw_tickers = read_table(spark, root, "tickers")
    tickers = load_tickers(spark, root, st.root)
    ticker_rejects = st.read("quarantine_tickers")
    bars = _vendor_quotes(spark, root)
    quotes, quote_rejects = store_quotes(st, bars, tickers)
    raw_accounts = read_table(spark, root, "accounts")
    accounts = load_accounts(spark, root, st.root)
    account_rejects = st.read("quarantine_accounts")
    rows = [
        ("tickers", raw_tickers.count(), tickers.count(), ticker_rejects.count()),
        ("quote", bars.count(), quotes.count(), st.read("quarantine_quote").count()),
        ("accounts", raw_accounts.count(), accounts.count(), account_rejects.count()),
    ]
    return literal_rows(spark, rows, LOAD_REPORT)


def bars_to_daily_candles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run vendor bars through cleaning (clean CSV files), loading (validated
    quotes stored by week, refused rows quarantined) and daily candles, which
    are stored as well."""
    st = _store(spark, store, "site-store")
    bars = read_table(spark, root, "minute_bars")
    clean_dir = f"{st.root}/clean_bars/{new_version()}"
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
    write_clean_csv(clean, clean_dir, header=True, split_by="file")
    rows = Q.bars_as_quotes(read_clean_csv(spark, clean_dir))
    quotes, _ = store_quotes(st, rows, read_table(spark, root, "tickers"))
    daily = C.ohlc(quotes.select(*Q.QUOTE_COLUMNS), "1d")
    st.write_and_publish({"candles_1d": daily}, week_split={"candles_1d": "candle"})
    return read_week_split(spark, st.current_entry("candles_1d")["path"]).select(*C.CANDLE_COLUMNS)


def backfill_vendor_days(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the live quotes of every symbol and day that the vendor's bars cover by those
    bars, and return the stored candles of all widths afterwards. Bars that the quote loader
    refuses are set aside with the reason and cover nothing. The live feed is stored first
    where the store holds no quotes."""
    log = QuoteLog(spark, store or new_run_dir(spark, "quote-log"))
    tickers = read_table(spark, root, "tickers")
    if not log.store.has("quotes"):
        log.merge(read_table(spark, root, "quote_feed"), tickers)
    bars = _vendor_quotes(spark, root)
    tagged = materialize(spark, L.classify_quotes(bars, tickers), "bars-classified")
    accepted, rejected = L.load_quotes(bars, tickers, tagged=tagged)
    log.replace_days(accepted, rejected)
    return log.candles()
