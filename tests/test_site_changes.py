"""All change feeds together against a replay of made-up events, one by one."""

from __future__ import annotations

import random

import pytest
from helpers import ts

from candlestack.operators.changes import SiteState
from candlestack.schemas import ACCOUNT_CHANGES, ACCOUNTS, ALGORITHM_CHANGES, ALGORITHMS, BACKTEST_CHANGES, BACKTESTS, COMPETITION_CHANGES, COMPETITIONS

T0 = ts("2024-01-01")
KINDS = {"backtests": (BACKTESTS, BACKTEST_CHANGES), "algorithms": (ALGORITHMS, ALGORITHM_CHANGES), "accounts": (ACCOUNTS, ACCOUNT_CHANGES), "competitions": (COMPETITIONS, COMPETITION_CHANGES)}


def _row(kind: str, id_, owner=None, algo=None) -> tuple:
    return {
        "backtests": (id_, algo, owner, "r", 1, "c", "1d", T0, T0, T0),
        "algorithms": (id_, owner, "t", "c", T0, T0, True),
        "accounts": (id_, owner, "e", "h", None, None, None),
        "competitions": (id_, "t", "d", owner, T0, T0, T0, T0, T0),
    }[kind]


def _made_up(seed: int):
    """A small site whose ids and names often meet, and changes in random order, some twice."""
    rng = random.Random(seed)
    user, name = lambda: rng.choice([1, 2, 3, None]), lambda: rng.choice(["a", "A", "b", "z", None])
    tables = {
        "accounts": [_row("accounts", i, n) for i, n in ((1, "a"), (2, "a"), (3, "b"), (None, "z"))],
        "algorithms": [_row("algorithms", i, user()) for i in range(5)],
        "backtests": [_row("backtests", i, user(), rng.choice([0, 1, 2, 3, 4, 8, None])) for i in range(12)],
        "competitions": [_row("competitions", i, name()) for i in range(5)],
    }
    events = []
    for seq in range(1, 25):
        kind = rng.choice(list(KINDS))
        op = "delete" if kind == "accounts" else rng.choice(["insert", "update", "delete"])
        row = {
            "accounts": lambda: _row(kind, rng.choice([1, 2, 3, 9]), "a"),
            "algorithms": lambda: _row(kind, rng.randrange(6), user()),
            "backtests": lambda: _row(kind, rng.randrange(14), user(), rng.randrange(6)),
            "competitions": lambda: _row(kind, rng.randrange(6), name()),
        }[kind]()
        events.append((kind, (seq, op, ts(f"2024-04-01 00:00:{seq:02}"), row if op != "insert" else None, None if op == "delete" else row)))
    events += rng.sample(events, 5)
    rng.shuffle(events)
    return tables, events


def _replay(tables, events) -> dict:
    now = {k: {r[0]: list(r) for r in rows} for k, rows in tables.items()}
    for kind, (_, op, at, before, after) in sorted(dict(((e[1][0], e) for e in events)).values(), key=lambda e: e[1][0]):
        if op != "delete":
            now[kind][after[0]] = list(after)
            if op == "update" and kind in ("algorithms", "competitions"):
                now[kind][after[0]][5] = at
            continue
        gone = before[0]
        lost = now[kind].pop(gone, None)
        lost_algorithms = {gone} if kind == "algorithms" else set()
        if kind == "accounts":
            lost_algorithms = {i for i, r in now["algorithms"].items() if r[1] == gone}
            now["algorithms"] = {i: r for i, r in now["algorithms"].items() if i not in lost_algorithms}
            now["backtests"] = {i: r for i, r in now["backtests"].items() if r[2] != gone}
            if lost and not any(r[1] == lost[1] for r in now["accounts"].values()):
                for r in now["competitions"].values():
                    if r[3] == lost[1]:
                        r[3], r[5] = None, at
        now["backtests"] = {i: r for i, r in now["backtests"].items() if r[1] not in lost_algorithms}
    return {k: sorted(map(tuple, v.values()), key=str) for k, v in now.items()}


def _frames(spark, events) -> dict:
    names = {"backtests": "backtest_changes", "algorithms": "algorithm_changes", "accounts": "account_changes", "competitions": "competition_changes"}
    return {names[k]: spark.createDataFrame([e for kind, e in events if kind == k], feed) for k, (_, feed) in KINDS.items()}


@pytest.mark.parametrize("seed", range(6))
def test_resolved_changes_equal_a_replay(spark, seed):
    tables, events = _made_up(seed)
    state = SiteState({k: spark.createDataFrame(rows, KINDS[k][0]) for k, rows in tables.items()})
    for part in range(seed % 3 + 1):
        state = state.merge(**_frames(spark, events[part :: seed % 3 + 1]))
    want = _replay(tables, events)
    for kind in KINDS:
        assert sorted(map(tuple, getattr(state, kind)().collect()), key=str) == want[kind], kind
