"""Integrity jobs: column, uniqueness and reference checks over the site
tables, the combined report before a strict write, and restricted keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack.operators import integrity as I
from candlestack.schemas import MAX_LENGTH, NOT_NULL, ROW_KEY, UNIQUE
from candlestack.session import new_run_dir
from candlestack.sources.store import VersionedStore
from candlestack.sources.tables import read_table

CHECKED_TABLES = (
    "accounts",
    "algorithms",
    "backtests",
    "competitions",
    "submissions",
    "tickers",
    "quote_feed",
)

# SQL statements of the same checks, built from the same rule declarations.
_NOT_NULL_SQL = [
    f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, CAST({ROW_KEY[t]} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t in ("accounts", "algorithms", "backtests", "competitions", "tickers", "quote_feed")
    for c in NOT_NULL[t]
]
_LENGTH_SQL = [
    f"SELECT '{t}', 'max_length:{c}', CAST({ROW_KEY[t]} AS VARCHAR) FROM {t} WHERE length({c}) > {n}"
    for t, cols in MAX_LENGTH.items()
    for c, n in cols.items()
]
_BEST_KEY_SQL = [
    "SELECT 'backtests', 'best_key', CAST(id AS VARCHAR) FROM backtests "
    "WHERE score IS NOT NULL AND result IS NOT NULL AND (algo IS NULL OR "
    "(owner IS NULL AND algo IN (SELECT id FROM algorithms WHERE public)))"
]
CHECK_COLUMNS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(_NOT_NULL_SQL + _LENGTH_SQL + _BEST_KEY_SQL) + ")"

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'unique:{cols[0]}' AS rule, CAST({cols[0]} AS VARCHAR) AS row_key, "
    f"count(*) AS n_rows FROM {t} WHERE {cols[0]} IS NOT NULL GROUP BY {cols[0]} HAVING count(*) > 1"
    for t in ("accounts", "algorithms", "backtests", "competitions", "tickers")
    for cols in UNIQUE[t]
)

_REFERENCES = (
    ("algorithms", "owner", "accounts", "id"),
    ("backtests", "algo", "algorithms", "id"),
    ("backtests", "owner", "accounts", "id"),
    ("competitions", "owner", "accounts", "username"),
    ("submissions", "comp_id", "competitions", "id"),
    ("submissions", "owner", "accounts", "username"),
    ("submissions", "backtest_id", "backtests", "id"),
    ("quote_feed", "symbol", "tickers", "symbol"),
)
CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, 'fk:{col}' AS rule, CAST({ROW_KEY[child]} AS VARCHAR) AS row_key, "
    f"CAST({col} AS VARCHAR) AS ref_value FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
    for child, col, parent, pcol in _REFERENCES
) + ")"

INTEGRITY_REPORT_SQL = f"""
SELECT DISTINCT table_name, rule, row_key FROM (
  SELECT table_name, rule, row_key FROM ({CHECK_COLUMNS_SQL})
  UNION ALL SELECT table_name, rule, row_key FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT table_name, rule, row_key FROM ({CHECK_FOREIGN_KEYS_SQL}))
"""

RESTRICTED_KEYS_SQL = """
SELECT DISTINCT 'tickers' AS table_name, symbol AS ref_key FROM tickers
WHERE symbol IN (SELECT symbol FROM quote_feed)
UNION ALL
SELECT DISTINCT 'accounts', username FROM accounts
WHERE username IN (SELECT owner FROM competitions UNION ALL SELECT owner FROM submissions)
"""


def site_tables(spark: SparkSession, root: str, names=CHECKED_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking NOT NULL or length rules, and complete backtests without a
    best-table key."""
    return I.check_columns(
        site_tables(spark, root, ("accounts", "algorithms", "backtests", "competitions", "tickers", "quote_feed"))
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Values of key and unique columns held by more than one row."""
    return I.check_unique(
        site_tables(spark, root, ("accounts", "algorithms", "backtests", "competitions", "tickers"))
    )


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Non-null references with no parent row."""
    return I.check_foreign_keys(site_tables(spark, root))


def integrity_report(spark: SparkSession, root: str, store: str | None = None, strict: bool = False) -> DataFrame:
    """All checks over the site tables in one report, published in the store.
    With ``strict`` a report with violations is published and then refused with
    an error, for jobs that write only clean tables."""
    st = VersionedStore(spark, store or new_run_dir(spark, "site-store"))
    st.write_and_publish({"integrity_report": I.integrity_report(site_tables(spark, root))})
    report = st.read("integrity_report")
    if strict:
        I.require_clean(report)
    return report


def restricted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys that may not be deleted or renamed while other rows refer to them."""
    t = site_tables(spark, root, ("tickers", "quote_feed", "accounts", "competitions", "submissions"))
    return I.restricted_keys(t["tickers"], t["quote_feed"], t["accounts"], t["competitions"], t["submissions"])
