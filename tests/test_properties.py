"""Randomized laws: coarse candles rolled up from fine ones equal candles
computed from the quotes; the incremental best-table handlers equal a full
recompute on the changed tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlestack.operators import best_tables as B
from candlestack.operators import candles as C
from candlestack.operators import changes as X
from candlestack.operators import rankings as R
from candlestack.schemas import QUOTE
from helpers import accounts_df, algorithms_df, backtest_changes_df, backtests_df

START = dt.datetime(2024, 1, 6, 22, 0)  # a Saturday night, so weeks and days are crossed

prices = st.one_of(st.none(), st.floats(min_value=1, max_value=100, allow_nan=False).map(lambda x: round(x, 2)))


@st.composite
def quote_sets(draw):
    offsets = draw(st.lists(st.integers(min_value=0, max_value=3 * 24 * 3600), unique=True, max_size=40))
    rows = []
    for off in offsets:
        sym = draw(st.sampled_from(["AAA", "BBB"]))
        rows.append((START + dt.timedelta(seconds=off), sym, draw(prices), draw(prices), draw(prices), draw(prices)))
    # (symbol, time) must be unique, as after de-duplication
    seen, unique = set(), []
    for r in rows:
        if (r[1], r[0]) not in seen:
            seen.add((r[1], r[0]))
            unique.append(r)
    return unique


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(quote_sets())
def test_rollup_equals_direct(spark, rows):
    quotes = spark.createDataFrame(rows, QUOTE)
    finer = None
    for width, prev in C.ROLLUP_CHAIN:
        direct = C.ohlc(quotes, width)
        if prev is not None:
            assert as_set(C.rollup(finer, width)) == as_set(direct), width
        finer = direct


SCORES = [None, 10, 20, 30]


@st.composite
def change_batches(draw):
    ids = list(range(1, 13))
    snapshot = [
        (i, draw(st.sampled_from([1, 2, 3])), draw(st.sampled_from([1, 2])), draw(st.sampled_from(SCORES)),
         draw(st.sampled_from(["ok", None])), f"2024-01-0{draw(st.integers(1, 3))}")
        for i in draw(st.lists(st.sampled_from(ids), unique=True, min_size=1, max_size=10))
    ]
    events = []
    for seq in range(1, draw(st.integers(1, 6)) + 1):
        bid = draw(st.sampled_from(ids))
        row = (bid, draw(st.sampled_from([1, 2, 3])), draw(st.sampled_from([1, 2])), draw(st.sampled_from(SCORES)),
               draw(st.sampled_from(["ok", None])), f"2024-01-0{draw(st.integers(1, 3))}")
        events.append((seq, draw(st.sampled_from(["insert", "update", "delete"])), row))
    return snapshot, events


ALGOS = [(1, 1, True), (2, 1, False), (3, 2, True)]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(change_batches())
def test_incremental_handlers_equal_recompute(spark, scenario):
    snapshot, events = scenario
    bt = backtests_df(spark, snapshot)
    algos = algorithms_df(spark, ALGOS)
    acc = accounts_df(spark, [(1, "u1"), (2, "u2")])
    feed = backtest_changes_df(
        spark, [(s, op, row if op == "delete" else None, None if op == "delete" else row) for s, op, row in events]
    )
    ups = X.upserted_backtests(feed)
    after_ups = X.with_upserts(bt, ups)
    best_algo = R.best_algo_backtest(bt, algos)
    best_user = R.best_user_backtest(bt, algos, acc)
    assert as_set(B.best_algo_on_upsert(best_algo, after_ups, algos, ups)) == as_set(
        R.best_algo_backtest(after_ups, algos)
    )
    assert as_set(B.best_user_on_upsert(best_user, after_ups, algos, acc, ups)) == as_set(
        R.best_user_backtest(after_ups, algos, acc)
    )
    deleted = X.deleted_backtest_ids(feed)
    after_del = bt.join(deleted, "id", "left_anti")
    assert as_set(B.best_algo_on_delete(best_algo, after_del, algos, deleted)) == as_set(
        R.best_algo_backtest(after_del, algos)
    )
    assert as_set(B.best_user_on_delete(best_user, after_del, algos, acc, deleted)) == as_set(
        R.best_user_backtest(after_del, algos, acc)
    )
