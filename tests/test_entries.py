"""Competition entries: the latest valid submission wins whatever its score,
entries outlive their backtest, deletes cascade or clear links."""

from __future__ import annotations

import pytest

from candlestack.operators import changes as X
from candlestack.operators import competitions as E
from candlestack.operators import integrity as I
from candlestack.schemas import COMPETITIONS, SUBMISSIONS
from helpers import accounts_df, algorithm_changes_df, algorithms_df, backtest_changes_df, backtests_df, ts
from test_best import ALGORITHMS, BACKTESTS, ROW


@pytest.fixture(scope="module")
def tables(spark):
    comps = spark.createDataFrame(
        [(1, "Monthly", "January contest", "u1", ts("2024-01-01"), ts("2024-01-01"), ts("2024-01-31"),
          ts("2023-01-01"), ts("2024-01-01"))],
        COMPETITIONS,
    )
    subs = spark.createDataFrame(
        [
            (1, 1, "u1", 101, ts("2024-01-10")),
            (2, 1, "u1", 103, ts("2024-01-11")),
            (3, 1, "u1", 104, ts("2024-01-12")),  # incomplete backtest
            (4, 1, "u1", 100, ts("2024-02-01")),  # after the close
            (5, 1, "u2", 200, ts("2024-01-10")),
            (5, 1, "u2", 200, ts("2024-01-10")),  # redelivered
            (6, 1, "nobody", 200, ts("2024-01-10")),
            (7, 9, "u2", 200, ts("2024-01-10")),
        ],
        SUBMISSIONS,
    )
    return {
        "competitions": comps,
        "submissions": subs,
        "backtests": backtests_df(spark, BACKTESTS),
        "algorithms": algorithms_df(spark, ALGORITHMS),
        "accounts": accounts_df(spark, [(1, "u1"), (2, "u2")]),
    }


def entries(t):
    return E.build_entries(t["submissions"], t["competitions"], t["backtests"], t["accounts"])


def test_latest_valid_submission_wins(tables):
    got = {(r.owner, r.backtest_id, r.score) for r in entries(tables).collect()}
    assert got == {("u1", 103, 40), ("u2", 200, 90)}


def test_rejection_reasons(tables):
    rej = E.rejected_submissions(
        tables["submissions"], tables["competitions"], tables["backtests"], tables["accounts"]
    )
    assert {(r.submission_id, r.reason) for r in rej.collect()} == {
        (3, "incomplete_backtest"),
        (4, "after_close"),
        (6, "unknown_user"),
        (7, "unknown_competition"),
    }


def test_entry_keeps_values_when_backtest_goes(spark, tables):
    feed = backtest_changes_df(spark, [(1, "delete", ROW[200], None)])
    state = X.SiteState.from_snapshot(tables["backtests"], tables["algorithms"]).merge(feed, None)
    cleared = E.clear_links(entries(tables), state.backtests(), state.algorithms())
    row = [r for r in cleared.collect() if r.owner == "u2"][0]
    assert (row.backtest_id, row.backtest_algo, row.score) == (None, 20, 90)


def test_algorithm_delete_clears_algo_link(spark, tables):
    feed = algorithm_changes_df(spark, [(1, "delete", (12, 1, True), None)])
    state = X.SiteState.from_snapshot(tables["backtests"], tables["algorithms"]).merge(None, feed)
    cleared = E.clear_links(entries(tables), state.backtests(), state.algorithms())
    row = [r for r in cleared.collect() if r.owner == "u1"][0]
    assert (row.backtest_id, row.backtest_algo, row.score) == (None, None, 40)


def test_replace_equals_build_from_all(tables):
    subs, comps, bt, acc = tables["submissions"], tables["competitions"], tables["backtests"], tables["accounts"]
    early = subs.where("submitted_at < '2024-01-11'")
    late = subs.where("submitted_at >= '2024-01-11'")
    merged = E.replace_entries(E.build_entries(early, comps, bt, acc), E.snapshot_entries(late, comps, bt, acc))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, entries(tables).collect()))


def test_standings_share_ranks(spark):
    rows = [(1, f"u{i}", i, s, ts("2024-01-02")) for i, s in enumerate([90, 90, 80, 70, 70, 70, 10])]
    df = spark.createDataFrame(rows, "comp_id BIGINT, owner STRING, backtest_id BIGINT, score INT, created TIMESTAMP_NTZ")
    got = sorted((r.score, r.rank) for r in E.standings(df).collect())
    assert got == [(10, 7), (70, 4), (70, 4), (70, 4), (80, 3), (90, 1), (90, 1)]


def test_restricted_keys(spark, tables):
    t = tables
    quotes = spark.createDataFrame([("AAA",), ("AAA",)], "symbol STRING")
    tickers = spark.createDataFrame([("AAA", "X:AAA"), ("BBB", "X:BBB")], "symbol STRING, searchable_symbol STRING")
    got = {tuple(r) for r in I.restricted_keys(tickers, quotes, t["accounts"], t["competitions"], t["submissions"]).collect()}
    assert got == {("tickers", "AAA"), ("accounts", "u1"), ("accounts", "u2")}


def test_delete_user_cascades_and_clears(spark, tables):
    """Deleting user 1 removes their algorithms, backtests and entries, and
    keeps their competition with the owner cleared."""
    t = dict(tables)
    t["competition_entry"] = entries(tables)
    keys = spark.createDataFrame([(1,)], "id BIGINT")
    after, removed = I.delete_cascade(t, "accounts", keys)
    assert {r.id for r in after["algorithms"].collect()} == {20}
    assert {r.id for r in after["backtests"].collect()} == {200, 201, 202}
    assert {r.owner for r in after["competition_entry"].collect()} == {"u2"}
    assert [r.owner for r in after["competitions"].collect()] == [None]
    assert {r.submission_id for r in removed["submissions"].collect()} == {1, 2, 3, 4}
    assert {r.id for r in removed["backtests"].collect()} == {100, 101, 102, 103, 104}


def test_delete_competition_cascades_entries(spark, tables):
    t = dict(tables)
    t["competition_entry"] = entries(tables)
    after, _ = I.delete_cascade(t, "competitions", spark.createDataFrame([(1,)], "id BIGINT"))
    assert after["competition_entry"].count() == 0
    assert after["submissions"].where("comp_id = 1").count() == 0


def test_restricted_rename(spark, tables):
    names = spark.createDataFrame([("u2",), ("zoe",)], "owner STRING")
    refused = I.check_restricted(names, tables["submissions"], "owner", "owner")
    assert [r.owner for r in refused.collect()] == ["u2"]
