"""Column expressions used across the site's jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candle widths: name -> interval understood by ``F.window``.
WIDTHS: dict[str, str] = {
    "1m": "1 minute",
    "5m": "5 minutes",
    "15m": "15 minutes",
    "30m": "30 minutes",
    "1h": "1 hour",
    "1d": "1 day",
    "1w": "1 week",
}

# 1970-01-01 was a Thursday; weekly buckets start on Monday, four days later.
WEEK_START_OFFSET = "4 days"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete(score: str = "score", result: str = "result") -> Column:
    """A backtest is complete once both its score and its result are set."""
    return F.col(score).isNotNull() & F.col(result).isNotNull()


def symbol_from_source_file(source_file: str | Column = "source_file") -> Column:
    """Symbol of a vendor file ``.../SYMBOL_YYYYMMDD.csv``: the file name up to its
    first underscore, upper-cased."""
    file_name = F.substring_index(col(source_file), "/", -1)
    return F.upper(F.substring_index(file_name, "_", 1))


def bucket_start(time: str | Column, width: str) -> Column:
    """Start of the ``width`` bucket holding ``time``: buckets are aligned to
    1970-01-01 00:00, weeks to Monday 00:00, with no time zone."""
    interval = WIDTHS[width]
    start = WEEK_START_OFFSET if width == "1w" else None
    return F.window(col(time), interval, startTime=start).start


def week_of(time: str | Column) -> Column:
    """Date of the Monday on or before the date of ``time``."""
    return F.trunc(F.to_date(col(time)), "week")


def monday_of(value: dt.datetime | dt.date) -> dt.date:
    day = value.date() if isinstance(value, dt.datetime) else value
    return day - dt.timedelta(days=day.weekday())


def week_bounds(start: dt.datetime, end: dt.datetime) -> tuple[dt.date, dt.date]:
    """First and last week partition that can hold a time in ``[start, end)``."""
    return monday_of(start), monday_of(end - dt.timedelta(microseconds=1))


def best_first() -> list[Column]:
    """Order of preference among complete backtests: highest score, then the
    latest created, then the lowest id."""
    return [F.desc("score"), F.desc("created"), F.asc("id")]


def ntz(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session and process time zones."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")
