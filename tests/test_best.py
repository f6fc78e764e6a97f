"""The best backtest per algorithm and per user under twelve hand-traced changes.

Users 1 and 2. User 1 owns algorithms 10 (public), 11 (private) and 12
(public); user 2 owns 20 (public). Every case starts from the base state and
states only what changes. Each case runs through the batch refresh (affected
keys recomputed) and, where one applies, the dedicated incremental handler;
both must equal a full recompute."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candlestack.operators import best_tables as B
from candlestack.operators import changes as X
from candlestack.operators import rankings as R
from helpers import accounts_df, algorithm_changes_df, algorithms_df, backtest_changes_df, backtests_df

BACKTESTS = [
    (100, 10, 1, 50, "ok", "2024-01-01"),
    (101, 10, 1, 50, "ok", "2024-01-02"),
    (102, 11, 1, 90, "ok", "2024-01-03"),
    (103, 12, 1, 40, "ok", "2024-01-04"),
    (104, 12, 1, None, None, "2024-01-05"),
    (200, 20, 2, 90, "ok", "2024-01-06"),
    (201, 20, 2, 80, None, "2024-01-07"),
    (202, 20, 2, 70, "ok", "2024-01-08"),
]
ALGORITHMS = [(10, 1, True), (11, 1, False), (12, 1, True), (20, 2, True)]
BASE_ALGO = {10: 101, 11: 102, 12: 103, 20: 200}
BASE_USER = {1: 101, 2: 200}
ROW = {r[0]: r for r in BACKTESTS}
ALGO = {a[0]: a for a in ALGORITHMS}


def with_score(bid, score, result="ok"):
    r = ROW[bid]
    return (r[0], r[1], r[2], score, result, r[5])


CASES = {
    1: ([(1, "insert", None, (105, 10, 1, 60, "ok", "2024-01-09"))], [], {10: 105}, {1: 105}),
    2: ([(1, "update", ROW[104], with_score(104, 55))], [], {12: 104}, {1: 104}),
    3: ([(1, "insert", None, (106, 10, 1, 50, "ok", "2024-01-02"))], [], {}, {}),
    4: ([(1, "delete", ROW[101], None)], [], {10: 100}, {1: 100}),
    5: ([], [(1, "update", (10, 1, True), (10, 1, False))], {}, {1: 103}),
    6: ([], [(1, "update", (12, 1, True), (12, 1, False))], {}, {}),
    7: ([], [(1, "update", (11, 1, False), (11, 1, True))], {}, {1: 102}),
    8: ([(1, "delete", ROW[200], None)], [], {20: 202}, {2: 202}),
    9: ([(1, "update", ROW[101], with_score(101, 10))], [], {10: 100}, {1: 100}),
    10: (
        [(1, "delete", ROW[103], None), (2, "update", ROW[104], with_score(104, 55))],
        [],
        {12: 104},
        {1: 104},
    ),
    11: ([], [(1, "update", (20, 2, True), (20, 2, False))], {}, {2: None}),
    12: ([], [(1, "delete", (10, 1, True), None)], {10: None}, {1: 103}),
}


def expected(algo_delta, user_delta):
    algo = {**BASE_ALGO, **algo_delta}
    user = {**BASE_USER, **user_delta}
    return {k: v for k, v in algo.items() if v is not None}, {k: v for k, v in user.items() if v is not None}


def as_map(df, key):
    return {r[key]: r.backtest_id for r in df.collect()}


@pytest.fixture(scope="module")
def base(spark):
    return (
        backtests_df(spark, BACKTESTS),
        algorithms_df(spark, ALGORITHMS),
        accounts_df(spark, [(1, "u1"), (2, "u2")]),
    )


def test_base_state(base):
    bt, algos, acc = base
    assert as_map(R.best_algo_backtest(bt, algos), "algo_id") == BASE_ALGO
    assert as_map(R.best_user_backtest(bt, algos, acc), "owner") == BASE_USER


@pytest.mark.parametrize("case", sorted(CASES))
def test_batch_refresh(spark, base, case):
    bt_events, algo_events, algo_delta, user_delta = CASES[case]
    bt, algos, acc = base
    bt_changes = backtest_changes_df(spark, bt_events) if bt_events else None
    algo_changes = algorithm_changes_df(spark, algo_events) if algo_events else None
    old = X.SiteState.from_snapshot(bt, algos)
    new = old.merge(bt_changes, algo_changes)
    ids = X.backtest_log_rows(bt_changes).select("id") if bt_changes else spark.createDataFrame([], "id BIGINT")
    algo_ids = (
        X.algorithm_log_rows(algo_changes).select(F.col("id").alias("algo"))
        if algo_changes
        else spark.createDataFrame([], "algo BIGINT")
    )
    algo_keys, owner_keys = B.affected_keys(old.backtests(), new.backtests(), ids, algo_ids)
    best_algo, best_user = B.refresh_best(
        R.best_algo_backtest(bt, algos),
        R.best_user_backtest(bt, algos, acc),
        new.backtests(),
        new.algorithms(),
        acc,
        algo_keys,
        owner_keys,
    )
    want_algo, want_user = expected(algo_delta, user_delta)
    assert as_map(best_algo, "algo_id") == want_algo
    assert as_map(best_user, "owner") == want_user
    assert as_map(R.best_algo_backtest(new.backtests(), new.algorithms()), "algo_id") == want_algo


@pytest.mark.parametrize("case", [1, 2, 3, 9])
def test_upsert_handlers(spark, base, case):
    bt_events, _, algo_delta, user_delta = CASES[case]
    bt, algos, acc = base
    ups = X.upserted_backtests(backtest_changes_df(spark, bt_events))
    new_bt = X.with_upserts(bt, ups)
    want_algo, want_user = expected(algo_delta, user_delta)
    got_algo = B.best_algo_on_upsert(R.best_algo_backtest(bt, algos), new_bt, algos, ups)
    got_user = B.best_user_on_upsert(R.best_user_backtest(bt, algos, acc), new_bt, algos, acc, ups)
    assert as_map(got_algo, "algo_id") == want_algo
    assert as_map(got_user, "owner") == want_user


@pytest.mark.parametrize("case", [4, 8])
def test_delete_handlers(spark, base, case):
    bt_events, _, algo_delta, user_delta = CASES[case]
    bt, algos, acc = base
    deleted = X.deleted_backtest_ids(backtest_changes_df(spark, bt_events))
    remaining = bt.join(deleted, "id", "left_anti")
    want_algo, want_user = expected(algo_delta, user_delta)
    got_algo = B.best_algo_on_delete(R.best_algo_backtest(bt, algos), remaining, algos, deleted)
    got_user = B.best_user_on_delete(R.best_user_backtest(bt, algos, acc), remaining, algos, acc, deleted)
    assert as_map(got_algo, "algo_id") == want_algo
    assert as_map(got_user, "owner") == want_user


@pytest.mark.parametrize("case,public", [(5, False), (6, False), (7, True), (11, False)])
def test_visibility_handlers(spark, base, case, public):
    _, algo_events, _, user_delta = CASES[case]
    bt, algos, acc = base
    flips = X.published_ids(algorithm_changes_df(spark, algo_events), public=public)
    changed = X.set_public(algos, flips, public)
    best = R.best_user_backtest(bt, algos, acc)
    handler = B.best_user_on_publish if public else B.best_user_on_unpublish
    _, want_user = expected({}, user_delta)
    assert as_map(handler(best, bt, changed, acc, flips), "owner") == want_user


def test_another_users_backtest_is_never_chosen(spark):
    # Backtest 300 runs on user 1's public algorithm but is owned by user 2.
    bt = backtests_df(spark, [(300, 10, 2, 99, "ok", "2024-01-01"), (301, 10, 1, 10, "ok", "2024-01-02")])
    algos = algorithms_df(spark, [(10, 1, True)])
    acc = accounts_df(spark, [(1, "u1"), (2, "u2")])
    assert as_map(R.best_user_backtest(bt, algos, acc), "owner") == {1: 301, 2: 300}


def test_keys_missing_best(spark, base):
    bt, algos, acc = base
    best = R.best_algo_backtest(bt, algos).where("algo_id <> 12")
    got = [r.algo for r in R.keys_missing_best(bt, best, "algo", "algo_id").collect()]
    assert got == [12]
