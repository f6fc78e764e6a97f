"""Username requests against a replay of one after another; all rows are made up."""

from __future__ import annotations

import random

import pytest
from helpers import accounts_df, ts

from candlestack.operators.renames import judge_renames, renamed
from candlestack.plans.accounts import rename_usernames
from candlestack.schemas import ACCOUNT_CHANGES
from candlestack.sources.tables import read_table


def _one_by_one(accounts, requests, used) -> tuple[list, dict]:
    names, reasons = [n for _, n in accounts], {}
    for seq, id_, new in sorted(set(requests), key=lambda r: r[0]):
        rows = [i for i, (a, _) in enumerate(accounts) if a == id_ and id_ is not None]
        if len(rows) != 1:
            reasons[seq] = "unknown_account"
        elif new is None:
            reasons[seq] = "null_name"
        elif names[rows[0]] in used:
            reasons[seq] = "name_in_use"
        elif new in names[: rows[0]] + names[rows[0] + 1 :]:
            reasons[seq] = "name_taken"
        else:
            names[rows[0]], reasons[seq] = new, None
    return sorted(((a, n) for (a, _), n in zip(accounts, names)), key=str), reasons


def _judge(spark, accounts, requests, used) -> None:
    table = accounts_df(spark, accounts)
    row = lambda i, n: (i, n, "", "", None, None, None)
    feed = spark.createDataFrame([(s, "update", ts("2024-04-01"), row(i, "stale"), row(i, n)) for s, i, n in requests] + [(0, "delete", None, row(1, "a"), None)], ACCOUNT_CHANGES)
    judged = judge_renames(table, feed, spark.createDataFrame([(u,) for u in [*used, None]], "username string"))
    names, reasons = _one_by_one(accounts, requests, used)
    got = {r.seq: r.reason for r in judged.collect()}
    # Where several reasons hold, any of them may be told.
    assert {s: r is None for s, r in got.items()} == {s: r is None for s, r in reasons.items()}
    assert sorted(((r.id, r.username) for r in renamed(table, judged).collect()), key=str) == names


def test_swap_chain_and_freed_name(spark):
    accounts = [(1, "a"), (2, "b"), (3, "c"), (4, "kept"), (5, "e"), (6, "twice"), (6, "also"), (None, "new")]
    swap = [(1, 1, "tmp"), (2, 2, "a"), (3, 1, "b"), (3, 1, "b")]
    others = [(4, 3, "free"), (5, 5, "c"), (6, 4, "x"), (7, 6, "y"), (8, 9, "z"), (9, 5, None), (10, 5, "C"), (11, 3, "new"), (12, 3, "wanted"), (13, 3, "gone")]
    _judge(spark, accounts, swap + others, {"kept", "wanted"})


@pytest.mark.parametrize("seed", range(3))
def test_random_requests(spark, seed):
    rng = random.Random(seed)
    accounts = [(i if rng.random() < 0.9 else None, rng.choice("abcdefghijklm")) for i in range(10)]
    requests = [(s, rng.randrange(11), rng.choice([*"abcdefghijklmnop", None])) for s in range(1, 60)]
    _judge(spark, accounts, requests, set("aeo"))


def test_rename_job_on_odd_tables(spark, odd_dir, scratch):
    got = rename_usernames(spark, odd_dir, scratch)
    accounts = [(r.id, r.username) for r in read_table(spark, odd_dir, "accounts").collect()]
    requests = [(r.seq, r.before.id, r.after.username) for r in read_table(spark, odd_dir, "account_changes").where("op = 'update'").collect()]
    used = {r.owner for t in ("competitions", "submissions") for r in read_table(spark, odd_dir, t).select("owner").collect()} - {None}
    names, reasons = _one_by_one(accounts, requests, used)
    assert sorted(((r.id, r.username) for r in got.collect()), key=str) == names and None in reasons.values()
