"""The feed compaction equals a brute-force replay of the events one by one in
``seq`` order, for random snapshots and feeds, however the feed is split into
batches and in whatever order the batches arrive."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlestack.operators import changes as X
from helpers import algorithm_changes_df, algorithms_df, backtest_changes_df, backtests_df

DAY = "2024-01-0{}"


def replay(snapshot_bt, snapshot_algos, events):
    """Apply events in seq order to Python dicts, cascading algorithm deletes."""
    bts = {r[0]: r for r in snapshot_bt}
    algos = {a[0]: a for a in snapshot_algos}
    for ev in sorted(events, key=lambda e: e[1]):
        kind, seq, op, before, after = ev
        if kind == "bt":
            if op == "delete":
                bts.pop(before[0], None)
            else:
                bts[after[0]] = after
        else:
            if op == "delete":
                algos.pop(before[0], None)
                bts = {k: v for k, v in bts.items() if v[1] != before[0]}
            else:
                algos[after[0]] = after
    return bts, algos


@st.composite
def scenarios(draw):
    ids = list(range(1, 9))
    algo_ids = [1, 2, 3]
    snapshot = [
        (i, draw(st.sampled_from(algo_ids + [None])), 1, draw(st.sampled_from([None, 5, 7])), "ok", DAY.format(1))
        for i in draw(st.lists(st.sampled_from(ids), unique=True, max_size=6))
    ]
    algos = [(a, 1, True) for a in algo_ids]
    n = draw(st.integers(min_value=0, max_value=10))
    seqs = draw(st.permutations(list(range(1, n + 1))))
    events = []
    for seq in seqs:
        if draw(st.booleans()):
            bid = draw(st.sampled_from(ids))
            op = draw(st.sampled_from(["insert", "update", "delete"]))
            row = (bid, draw(st.sampled_from(algo_ids)), 1, draw(st.sampled_from([None, 5, 7])), "ok", DAY.format(2))
            events.append(("bt", seq, op, row if op == "delete" else None, None if op == "delete" else row))
        else:
            aid = draw(st.sampled_from(algo_ids))
            op = draw(st.sampled_from(["insert", "delete"]))
            row = (aid, 1, True)
            events.append(("algo", seq, op, row if op == "delete" else None, None if op == "delete" else row))
    split = draw(st.integers(min_value=1, max_value=3))
    return snapshot, algos, events, split


def _frames(spark, events):
    bt = [(s, op, b, a) for k, s, op, b, a in events if k == "bt"]
    al = [(s, op, b, a) for k, s, op, b, a in events if k == "algo"]
    return (
        backtest_changes_df(spark, bt) if bt else backtest_changes_df(spark, []),
        algorithm_changes_df(spark, al) if al else algorithm_changes_df(spark, []),
    )


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(scenarios())
def test_compaction_equals_replay(spark, scenario):
    snapshot, algos, events, split = scenario
    want_bt, want_algos = replay(snapshot, algos, events)
    state = X.SiteState.from_snapshot(backtests_df(spark, snapshot), algorithms_df(spark, algos))
    batches = [events[i::split] for i in range(split)]
    random.Random(len(events)).shuffle(batches)
    for batch in batches:
        bt_feed, algo_feed = _frames(spark, batch + batch[:1])  # the first event redelivered
        state = state.merge(bt_feed, algo_feed)
    got_bt = {r.id: (r.algo, r.score) for r in state.backtests().collect()}
    assert got_bt == {k: (v[1], v[3]) for k, v in want_bt.items()}
    assert {r.id for r in state.algorithms().collect()} == set(want_algos)
