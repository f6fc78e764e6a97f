"""Declared schemas and table rules of the site store.

Every table has an explicit schema, and the integrity rules (NOT NULL, length
limits, unique columns, foreign keys, defaults) are declared here once, as
data, so that loaders and checks are driven from one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TICKERS = _struct(("symbol", _S), ("searchable_symbol", _S))

MINUTE_BARS = _struct(
    ("source_file", _S),
    ("row", _L),
    ("date", _TS),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _D),
    ("average", _D),
    ("bar_count", _L),
)

# Raw vendor bar file, fields bound by position after a skipped header line.
RAW_BAR_FILE = _struct(
    ("row", _L),
    ("date", _TS),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _D),
    ("average", _D),
    ("bar_count", _L),
)

CLEAN_BARS = _struct(
    ("date", _TS), ("symbol", _S), ("open", _D), ("high", _D), ("low", _D), ("close", _D)
)

PRICES = ("price_open", "price_high", "price_low", "price_close")

QUOTE = _struct(("time", _TS), ("symbol", _S), *[(p, _D) for p in PRICES])

CANDLE = _struct(("candle", _TS), ("symbol", _S), *[(p, _D) for p in PRICES])

QUOTE_FEED = _struct(
    ("msg_id", _L),
    ("symbol", _S),
    ("time", _TS),
    *[(p, _D) for p in PRICES],
    ("received_at", _TS),
)

ACCOUNTS = _struct(
    ("id", _L),
    ("username", _S),
    ("email", _S),
    ("hashed_password", _S),
    ("firstname", _S),
    ("lastname", _S),
    ("description", _S),
)

ALGORITHMS = _struct(
    ("id", _L),
    ("owner", _L),
    ("title", _S),
    ("code", _S),
    ("created", _TS),
    ("edited_at", _TS),
    ("public", _B),
)

BACKTESTS = _struct(
    ("id", _L),
    ("algo", _L),
    ("owner", _L),
    ("result", _S),
    ("score", _I),
    ("code_snapshot", _S),
    ("test_interval", _S),
    ("test_start", _TS),
    ("test_end", _TS),
    ("created", _TS),
)


def _change_feed(row: T.StructType) -> T.StructType:
    return _struct(
        ("seq", _L), ("op", _S), ("changed_at", _TS), ("before", row), ("after", row)
    )


BACKTEST_CHANGES = _change_feed(BACKTESTS)
ALGORITHM_CHANGES = _change_feed(ALGORITHMS)

COMPETITIONS = _struct(
    ("id", _L),
    ("title", _S),
    ("description", _S),
    ("owner", _S),
    ("created", _TS),
    ("edited_at", _TS),
    ("end_time", _TS),
    ("test_start", _TS),
    ("test_end", _TS),
)

SUBMISSIONS = _struct(
    ("submission_id", _L),
    ("comp_id", _L),
    ("owner", _S),
    ("backtest_id", _L),
    ("submitted_at", _TS),
)

# Text files line by line; lines are numbered from 1.
QUOTE_LINES = _struct(("source_file", _S), ("line_no", _L), ("line", _S))

ACCOUNT_CHANGES = _change_feed(ACCOUNTS)
COMPETITION_CHANGES = _change_feed(COMPETITIONS)

COMPETITION_ENTRY = _struct(
    ("comp_id", _L),
    ("owner", _S),
    ("backtest_id", _L),
    ("backtest_algo", _L),
    ("result", _S),
    ("score", _I),
    ("code_snapshot", _S),
    ("test_interval", _S),
    ("test_start", _TS),
    ("test_end", _TS),
    ("created", _TS),
)

BEST_ALGO = _struct(("algo_id", _L), ("backtest_id", _L), ("score", _I), ("created", _TS))

BEST_USER = _struct(
    ("owner", _L), ("backtest_id", _L), ("algo", _L), ("score", _I), ("created", _TS)
)

# Input tables of the site, as stored by the upstream systems.
SOURCE_TABLES: dict[str, T.StructType] = {
    "tickers": TICKERS,
    "minute_bars": MINUTE_BARS,
    "quote_feed": QUOTE_FEED,
    "accounts": ACCOUNTS,
    "algorithms": ALGORITHMS,
    "backtests": BACKTESTS,
    "backtest_changes": BACKTEST_CHANGES,
    "algorithm_changes": ALGORITHM_CHANGES,
    "competitions": COMPETITIONS,
    "submissions": SUBMISSIONS,
    "account_changes": ACCOUNT_CHANGES,
    "competition_changes": COMPETITION_CHANGES,
    "quote_lines": QUOTE_LINES,
}


# NOT NULL columns of each site table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "accounts": ("username", "email", "hashed_password"),
    "algorithms": ("id", "title", "code", "created", "edited_at", "public"),
    "backtests": ("id", "code_snapshot", "test_interval", "test_start", "test_end", "created"),
    "competitions": (
        "id",
        "title",
        "description",
        "created",
        "edited_at",
        "end_time",
        "test_start",
        "test_end",
    ),
    "tickers": ("symbol", "searchable_symbol"),
    "quote_feed": ("time", "symbol"),
    "quote": ("time", "symbol"),
    "competition_entry": (
        "comp_id",
        "owner",
        "result",
        "score",
        "code_snapshot",
        "test_interval",
        "test_start",
        "test_end",
        "created",
    ),
}

# Columns limited to 255 characters (VARCHAR(255)).
MAX_LENGTH: dict[str, dict[str, int]] = {"accounts": {"firstname": 255, "lastname": 255}}

# Primary keys and unique columns, each checked on its own.
UNIQUE: dict[str, tuple[tuple[str, ...], ...]] = {
    "accounts": (("id",), ("username",), ("email",)),
    "algorithms": (("id",),),
    "backtests": (("id",),),
    "competitions": (("id",),),
    "tickers": (("symbol",),),
    "quote": (("symbol", "time"),),
    "competition_entry": (("comp_id", "owner"),),
}

# The column that names a row in violation reports.
ROW_KEY: dict[str, str] = {
    "accounts": "username",
    "algorithms": "id",
    "backtests": "id",
    "competitions": "id",
    "tickers": "symbol",
    "quote_feed": "msg_id",
    "submissions": "submission_id",
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "set_null" or "restrict"


# References between site tables, with the action taken when the parent row goes.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("algorithms", "owner", "accounts", "id", "cascade"),
    ForeignKey("backtests", "algo", "algorithms", "id", "cascade"),
    ForeignKey("backtests", "owner", "accounts", "id", "cascade"),
    ForeignKey("competitions", "owner", "accounts", "username", "set_null"),
    ForeignKey("submissions", "comp_id", "competitions", "id", "cascade"),
    ForeignKey("submissions", "owner", "accounts", "username", "cascade"),
    ForeignKey("submissions", "backtest_id", "backtests", "id", "cascade"),
    ForeignKey("quote_feed", "symbol", "tickers", "symbol", "restrict"),
    ForeignKey("best_algo_backtest", "algo_id", "algorithms", "id", "cascade"),
    ForeignKey("best_algo_backtest", "backtest_id", "backtests", "id", "cascade"),
    ForeignKey("best_user_backtest", "owner", "accounts", "id", "cascade"),
    ForeignKey("best_user_backtest", "backtest_id", "backtests", "id", "cascade"),
    ForeignKey("competition_entry", "comp_id", "competitions", "id", "cascade"),
    ForeignKey("competition_entry", "owner", "accounts", "username", "cascade"),
    ForeignKey("competition_entry", "backtest_id", "backtests", "id", "set_null"),
    ForeignKey("competition_entry", "backtest_algo", "algorithms", "id", "set_null"),
)

# Defaults applied when an insert leaves a column out: "now" is the current time.
DEFAULTS: dict[str, dict[str, object]] = {
    "algorithms": {"created": "now", "edited_at": "now", "public": False},
    "backtests": {"created": "now"},
    "competitions": {"created": "now", "edited_at": "now"},
    "competition_entry": {"created": "now"},
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    **SOURCE_TABLES,
    "quote": QUOTE,
    "competition_entry": COMPETITION_ENTRY,
    "best_algo_backtest": BEST_ALGO,
    "best_user_backtest": BEST_USER,
}
