"""Candles on hand-made quotes: the Sunday/Monday edge, half-open buckets, null
first open and last close, an all-null bucket, gaps, and roll-ups."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlestack.operators import candles as C
from candlestack.operators import quotes as Q
from candlestack.schemas import QUOTE, QUOTE_FEED, TICKERS
from helpers import ts

ROWS = [
    ("2024-01-07 23:59:00", "AAA", 10.0, 11.0, 9.0, 10.5),
    ("2024-01-08 00:00:00", "AAA", 20.0, 21.0, 19.0, 20.5),
    ("2024-01-08 09:30:00", "AAA", None, 32.0, 29.0, 31.0),
    ("2024-01-08 09:30:30", "AAA", 31.0, 35.0, 30.0, 33.0),
    ("2024-01-08 09:34:59.999999", "AAA", 33.0, None, 28.0, None),
    ("2024-01-08 09:35:00", "AAA", 34.0, 36.0, 33.0, 35.0),
    ("2024-01-08 09:30:00", "BBB", None, None, None, None),
]


def quotes(spark):
    return spark.createDataFrame([(ts(t), s, *p) for t, s, *p in ROWS], QUOTE)


def as_set(df):
    return {(r.candle.isoformat(sep=" "), r.symbol, r.price_open, r.price_high, r.price_low, r.price_close) for r in df.collect()}


def test_five_minute_edges(spark):
    got = as_set(C.ohlc(quotes(spark), "5m"))
    assert got == {
        ("2024-01-07 23:55:00", "AAA", 10.0, 11.0, 9.0, 10.5),
        ("2024-01-08 00:00:00", "AAA", 20.0, 21.0, 19.0, 20.5),
        ("2024-01-08 09:30:00", "AAA", None, 35.0, 28.0, None),
        ("2024-01-08 09:35:00", "AAA", 34.0, 36.0, 33.0, 35.0),
        ("2024-01-08 09:30:00", "BBB", None, None, None, None),
    }


def test_weeks_start_on_monday(spark):
    got = as_set(C.ohlc(quotes(spark), "1w"))
    assert got == {
        ("2024-01-01 00:00:00", "AAA", 10.0, 11.0, 9.0, 10.5),
        ("2024-01-08 00:00:00", "AAA", 20.0, 36.0, 19.0, 35.0),
        ("2024-01-08 00:00:00", "BBB", None, None, None, None),
    }


def test_rollup_equals_direct(spark):
    q = quotes(spark)
    finer = None
    for width, prev in C.ROLLUP_CHAIN:
        direct = C.ohlc(q, width)
        rolled = direct if prev is None else C.rollup(finer, width)
        assert as_set(rolled) == as_set(direct), width
        finer = direct


def test_refresh_recomputes_only_touched_buckets(spark):
    q = quotes(spark)
    stored = C.ohlc(q.where(F.col("time") < ts("2024-01-08 09:35:00")), "5m")
    late = q.where(F.col("time") >= ts("2024-01-08 09:35:00"))
    touched = C.touched_buckets(late, "5m")
    refreshed = C.refresh_candles(stored, q, touched, "5m")
    assert as_set(refreshed) == as_set(C.ohlc(q, "5m"))


def test_current_quotes_picks_latest_received(spark):
    # Made-up feed: a redelivery (same msg_id), a correction, an unknown and a
    # lower-case symbol, and a row without a time.
    t = ts("2024-01-02 10:00:00")
    feed = spark.createDataFrame(
        [
            (1, "AAA", t, 1.0, 1.0, 1.0, 1.0, ts("2024-01-02 10:00:01")),
            (1, "AAA", t, 1.0, 1.0, 1.0, 1.0, ts("2024-01-02 10:00:01")),
            (2, "AAA", t, None, 2.0, 2.0, 2.0, ts("2024-01-03 00:00:00")),
            (3, "AAA", t, 3.0, 3.0, 3.0, 3.0, ts("2024-01-02 12:00:00")),
            (4, "ZZZ", t, 4.0, 4.0, 4.0, 4.0, ts("2024-01-02 10:00:01")),
            (5, "aaa", t, 5.0, 5.0, 5.0, 5.0, ts("2024-01-02 10:00:01")),
            (6, " AAA", t, 6.0, 6.0, 6.0, 6.0, ts("2024-01-02 10:00:01")),
            (7, "AAA", None, 7.0, 7.0, 7.0, 7.0, ts("2024-01-02 10:00:01")),
        ],
        QUOTE_FEED,
    )
    tickers = spark.createDataFrame([("AAA", "X:AAA")], TICKERS)
    rows = Q.current_quotes(feed, tickers).collect()
    assert [(r.msg_id, r.price_open, r.price_high) for r in rows] == [(2, None, 2.0)]


def test_equal_received_at_breaks_on_msg_id(spark):
    t = ts("2024-01-02 10:00:00")
    r = ts("2024-01-02 10:00:05")
    feed = spark.createDataFrame(
        [(8, "AAA", t, 8.0, 8.0, 8.0, 8.0, r), (9, "AAA", t, 9.0, 9.0, 9.0, 9.0, r)], QUOTE_FEED
    )
    tickers = spark.createDataFrame([("AAA", "X:AAA")], TICKERS)
    assert [x.msg_id for x in Q.current_quotes(feed, tickers).collect()] == [9]
