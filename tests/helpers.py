"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlestack.schemas import (
    ACCOUNTS,
    ALGORITHM_CHANGES,
    ALGORITHMS,
    BACKTEST_CHANGES,
    BACKTESTS,
    COMPETITIONS,
    QUOTE_FEED,
    SUBMISSIONS,
    TICKERS,
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def backtest_row(id, algo, owner, score, result, created, code="c"):
    day = ts(created) if isinstance(created, str) else created
    return (id, algo, owner, result, score, code, "1d", day, day, day)


def backtests_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([backtest_row(*r) for r in rows], BACKTESTS)


def algorithms_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, owner, public)"""
    t = ts("2024-01-01")
    return spark.createDataFrame(
        [(i, o, f"algo {i}", f"code {i}", t, t, p) for i, o, p in rows], ALGORITHMS
    )


def accounts_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, username); emails and password hashes are made up for tests."""
    return spark.createDataFrame(
        [(i, u, f"{u}@example.com", "hash-placeholder", None, None, None) for i, u in rows], ACCOUNTS
    )


def backtest_changes_df(spark: SparkSession, events) -> DataFrame:
    """events: (seq, op, before_row_or_None, after_row_or_None) with rows as for backtest_row."""
    out = []
    for seq, op, before, after in events:
        out.append(
            (
                seq,
                op,
                ts("2024-04-02"),
                backtest_row(*before) if before else None,
                backtest_row(*after) if after else None,
            )
        )
    return spark.createDataFrame(out, BACKTEST_CHANGES)


def algorithm_changes_df(spark: SparkSession, events) -> DataFrame:
    """events: (seq, op, before (id, owner, public) or None, after or None)."""
    t = ts("2024-01-01")

    def row(r):
        return (r[0], r[1], f"algo {r[0]}", f"code {r[0]}", t, t, r[2]) if r else None

    return spark.createDataFrame(
        [(seq, op, ts("2024-04-02"), row(b), row(a)) for seq, op, b, a in events], ALGORITHM_CHANGES
    )


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


__all__ = [
    "ts",
    "backtests_df",
    "algorithms_df",
    "accounts_df",
    "backtest_changes_df",
    "algorithm_changes_df",
    "empty",
    "QUOTE_FEED",
    "TICKERS",
    "COMPETITIONS",
    "SUBMISSIONS",
]
