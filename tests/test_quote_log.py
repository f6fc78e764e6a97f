"""A log of made-up quotes equals the candles of all of them, also after a stop."""

from __future__ import annotations

import pytest
from helpers import QUOTE_FEED, TICKERS, ts

from candlestack.operators import quote_log
from candlestack.operators.candles import CANDLE_COLUMNS, ROLLUP_CHAIN, ohlc
from candlestack.operators.quote_log import QuoteLog
from candlestack.operators.quotes import current_quotes
from candlestack.schemas import QUOTE


def _quote(msg, time, price, received, symbol="AAA"):
    return (msg, symbol, ts(time) if time else None, price, price and price + 1, price and price - 1, price, ts(received))


BATCHES = [
    [_quote(1, "2024-01-07 23:59:00", 10.0, "2024-01-07 23:59:01"), _quote(2, "2024-01-08 00:00:30", 11.0, "2024-01-08 00:00:31"), _quote(3, None, 1.0, "2024-01-08 00:01:00")],
    # A correction and a new quote, both late, a null price and an unlisted symbol.
    [_quote(4, "2024-01-07 23:59:00", 9.0, "2024-01-09 08:00:00"), _quote(5, "2024-01-01 12:00:00", 8.0, "2024-01-09 08:00:00"), _quote(6, "2024-01-08 00:00:40", None, "2024-01-09 08:00:00"), _quote(7, "2024-01-08 00:00:40", 5.0, "2024-01-09 08:00:00", "BBB")],
    # Nothing new: a redelivered quote and an outdated one.
    [_quote(2, "2024-01-08 00:00:30", 11.0, "2024-01-08 00:00:31"), _quote(0, "2024-01-07 23:59:00", 99.0, "2024-01-07 23:59:00")],
]


def test_batches_equal_all_quotes_and_survive_a_stop(spark, scratch, monkeypatch):
    tickers = spark.createDataFrame([("AAA", "X:AAA")], TICKERS)
    log = QuoteLog(spark, scratch)
    log.merge(spark.createDataFrame(BATCHES[0], QUOTE_FEED), tickers, 0)
    late = spark.createDataFrame(BATCHES[1], QUOTE_FEED)
    before = sorted(map(str, log.candles().collect()))
    with monkeypatch.context() as m:
        m.setattr(log.store, "publish", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped before the end")))
        with pytest.raises(OSError):
            log.merge(late, tickers, 1)
    log = QuoteLog(spark, scratch)
    assert sorted(map(str, log.candles().collect())) == before
    for _ in range(2):
        log.merge(late, tickers, 1)
    log.merge(spark.createDataFrame(BATCHES[2], QUOTE_FEED), tickers, 2)

    current = current_quotes(spark.createDataFrame(sum(BATCHES, []), QUOTE_FEED), tickers)
    want = sorted(str((w, *r)) for w, _ in ROLLUP_CHAIN for r in ohlc(current, w).select(*CANDLE_COLUMNS).collect())
    updates = log.updates().select("batch_id", "width", "symbol", "candle").collect()
    assert {r.batch_id for r in updates} == {0, 1} and len(updates) == len(set(updates))
    for _ in range(2):
        assert sorted(str(tuple(r)) for r in log.candles().collect()) == want
        assert sorted(map(str, log.quotes().collect())) == sorted(map(str, current.select(log.quotes().columns).collect()))
        log.compact()
    assert log.store.read("rejected").count() == 2


def test_replaced_days_delete_quotes_and_their_candles(spark, scratch):
    tickers = spark.createDataFrame([("AAA", "X:AAA"), ("BBB", "X:BBB")], TICKERS)
    log = QuoteLog(spark, scratch)
    first = [
        _quote(1, "2024-01-08 09:00:00", 1.0, "2024-01-08 09:00:01"),
        _quote(2, "2024-01-08 12:00:00", 2.0, "2024-01-08 12:00:01"),
        _quote(3, "2024-01-09 12:00:00", 3.0, "2024-01-09 12:00:01"),
        _quote(4, "2024-01-08 09:00:00", 4.0, "2024-01-08 09:00:01", "BBB"),
    ]
    log.merge(spark.createDataFrame(first, QUOTE_FEED), tickers, 0)
    given = [(ts("2024-01-08 12:00:00"), "AAA", 7.0, 8.0, 6.0, None), (ts("2024-01-08 12:01:00"), "AAA", 9.0, 9.0, 9.0, 9.0)]
    bars = spark.createDataFrame(given, QUOTE)

    def hours():
        return sorted((str(r.candle), r.symbol, r.price_open, r.price_close) for r in log.candles("1h").collect())

    want = [("2024-01-08 09:00:00", "BBB", 4.0, 4.0), ("2024-01-08 12:00:00", "AAA", 7.0, 9.0), ("2024-01-09 12:00:00", "AAA", 3.0, 3.0)]
    log.replace_days(bars)
    assert hours() == want and log.quotes().count() == 4
    changes = log.updates().count()
    log.replace_days(bars)
    # A redelivery brings no deleted or replaced quote back, also after compaction.
    for batch in (1, 2):
        log.merge(spark.createDataFrame(first, QUOTE_FEED), tickers, batch)
        assert hours() == want and log.quotes().count() == 4
        if batch == 1:
            assert log.updates().count() == changes
            log.compact()
    # A correction received later does.
    log.merge(spark.createDataFrame([_quote(9, "2024-01-08 09:00:00", 5.0, "2024-01-10 00:00:00")], QUOTE_FEED), tickers, 3)
    assert hours() == sorted([*want, ("2024-01-08 09:00:00", "AAA", 5.0, 5.0)])


def test_a_change_writes_only_its_own_parts(spark, scratch, monkeypatch):
    """Made-up quotes of two weeks; days without a change keep their candles as stored."""
    tickers = spark.createDataFrame([("AAA", "X:AAA")], TICKERS)
    log = QuoteLog(spark, scratch)
    copies = []
    monkeypatch.setattr("candlestack.session.new_run_dir", lambda spark, label: copies.append(label) or f"{scratch}/copy-{len(copies)}")
    log.merge(spark.createDataFrame(BATCHES[0] + BATCHES[1], QUOTE_FEED), tickers, 0)
    log.merge(spark.createDataFrame([_quote(8, "2024-01-01 12:00:30", 20.0, "2024-01-10 00:00:00")], QUOTE_FEED), tickers, 1)
    log.replace_days(spark.createDataFrame([(ts("2024-01-08 12:00:00"), "AAA", 7.0, 8.0, 6.0, None)], QUOTE))
    assert not copies
    changed = log.updates().where("batch_id = 1").select("width", "candle", "price_high").collect()
    assert sorted(r.width for r in changed) == sorted(log.widths) and {r.price_high for r in changed} == {21.0}


def test_new_quotes_are_searched_for_their_days_once(spark, scratch, monkeypatch):
    """Made-up quotes. The first ones have none before them, so their days aren't looked for at all."""
    tickers = spark.createDataFrame([("AAA", "X:AAA")], TICKERS)
    log = QuoteLog(spark, scratch)
    kept = []
    monkeypatch.setattr("candlestack.operators.quote_log.broadcast_if_small", lambda rows: kept.append(rows.storageLevel.useMemory) or rows)
    first = spark.createDataFrame(sum(BATCHES, []), QUOTE_FEED)
    log.merge(first, tickers)
    assert not kept
    current = current_quotes(first, tickers)
    want = sorted(str((w, *r)) for w, _ in ROLLUP_CHAIN for r in ohlc(current, w).select(*CANDLE_COLUMNS).collect())
    assert sorted(str(tuple(r)) for r in log.candles().collect()) == want
    log.replace_days(spark.createDataFrame([(ts("2024-01-08 12:00:00"), "AAA", 7.0, 8.0, 6.0, None)], QUOTE))
    assert kept == [True, True]


def test_a_log_can_start_with_replaced_days(spark, scratch):
    """Made-up quotes; days without any replace nothing, and a null price stays null."""
    log = QuoteLog(spark, scratch, ["1h", "1w"])
    log.replace_days(spark.createDataFrame([], QUOTE))
    assert log.candles().count() == 0
    for _ in range(2):
        log.replace_days(spark.createDataFrame([(ts("2024-01-08 12:00:00"), "AAA", None, None, None, 7.0)], QUOTE))
        assert sorted((r.width, r.price_open, r.price_high, r.price_close) for r in log.candles().collect()) == [("1h", None, None, 7.0), ("1w", None, None, 7.0)]


def test_a_batch_is_not_read_for_its_weeks_alone(spark, scratch, monkeypatch):
    """Made-up quotes; the pass that sets refused rows aside finds the weeks of the others."""
    tickers = spark.createDataFrame([("AAA", "X:AAA")], TICKERS)
    log = QuoteLog(spark, scratch, ["1h"])
    log.merge(spark.createDataFrame(BATCHES[0], QUOTE_FEED), tickers)
    searched, read = [], []
    weeks, latest = quote_log._weeks, log._latest_quotes
    monkeypatch.setattr(quote_log, "_weeks", lambda rows, *time: searched.append(rows.columns) or weeks(rows, *time))
    monkeypatch.setattr(log, "_latest_quotes", lambda some=None: read.append(sorted(map(str, some or []))) or latest(some))
    log.merge(spark.createDataFrame(BATCHES[1], QUOTE_FEED), tickers)
    refused = [_quote(8, None, 1.0, "2024-01-09 09:00:00"), _quote(9, "2024-03-04 00:00:00", 1.0, "2024-03-04 00:00:01", "BBB")]
    log.merge(spark.createDataFrame(refused, QUOTE_FEED), tickers)
    log.merge(spark.createDataFrame([], QUOTE_FEED), tickers)
    assert not [columns for columns in searched if "msg_id" in columns]
    assert read == [["2024-01-01", "2024-01-08"], [], []]
    assert log.store.read("rejected").count() == 4 and log.quotes().count() == 4
