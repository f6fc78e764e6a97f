"""What must hold when jobs run again on a store they wrote before."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows

from candlestack.operators import rankings
from candlestack.operators.quote_log import QuoteLog
from candlestack.plans import accounts, candles, changes, loading, quotes, streams
from candlestack.sources.store import VersionedStore


def test_ids_are_never_given_twice(spark, sf_small, scratch):
    st = VersionedStore(spark, scratch)
    st.write_and_publish({"accounts": spark.range(0)}, props={"last_id": 10_000_000})
    for job in (loading.assign_account_ids, loading.load_accounts, loading.initialize_site_store):
        job(spark, sf_small, scratch)
        assert int(VersionedStore(spark, scratch).props("accounts")["last_id"]) >= 10_000_000


def test_a_failed_manifest_read_is_not_taken_for_a_missing_table(spark, scratch):
    assert not VersionedStore(spark, scratch).has("accounts")
    os.makedirs(f"{scratch}/x")
    st = VersionedStore(spark, scratch)
    st.current_entry = lambda name: (_ for _ in ()).throw(OSError("storage is away"))
    with pytest.raises(OSError):
        st.has("accounts")


def test_quote_stream_runs_again_on_its_store(spark, sf_small, scratch):
    first = streams.stream_candles_1h(spark, sf_small, scratch).count()
    assert streams.stream_candles_1h(spark, sf_small, scratch).count() == first > 0


def test_links_are_cleared_without_any_delete(spark, sf_small, scratch):
    st = changes.open_site_store(spark, sf_small, scratch)
    changes.apply_change_batch(st)
    entries = st.read("competition_entry").where("backtest_algo is not null")
    known = changes.read_table(spark, sf_small, "algorithms").selectExpr("id as backtest_algo")
    assert entries.join(known, "backtest_algo", "left_anti").count() == 0


def test_delete_users_cascade(spark, sf_small, scratch):
    report = accounts.delete_users_cascade(spark, sf_small, scratch)
    assert_same_rows(report, sf_small, accounts.DELETE_USERS_CASCADE_SQL)
    # Later changes don't bring deleted users back: all changes give the same site in any order.
    changes.refresh_best_tables(spark, sf_small, scratch)
    later = changes.apply_site_changes(spark, sf_small, scratch)
    once = changes.apply_site_changes(spark, sf_small, f"{scratch}-fresh")
    assert sorted(map(str, later.collect())) == sorted(map(str, once.collect()))
    derived = [(st.read("best_algo"), st.read("best_user"), st.read("competition_entry")) for st in (VersionedStore(spark, scratch), VersionedStore(spark, f"{scratch}-fresh"))]
    for left, right in zip(*derived):
        assert sorted(map(str, left.collect())) == sorted(map(str, right.select(left.columns).collect()))


def test_batches_of_all_feeds_give_the_same_site(spark, sf_small, scratch):
    once = changes.apply_site_changes(spark, sf_small, f"{scratch}/once")
    seqs = changes.read_table(spark, sf_small, "account_changes").approxQuantile("seq", [0.3, 0.7], 0)
    cuts = [None, *map(int, seqs), None]
    for first, last in zip(cuts, cuts[1:]):
        first = None if first is None else first + 1
        parts = changes.apply_site_changes(spark, sf_small, f"{scratch}/parts", first, last)
    # What was applied is skipped when it comes again.
    again = changes.apply_site_changes(spark, sf_small, f"{scratch}/parts", None, cuts[1])
    assert sorted(map(str, once.collect())) == sorted(map(str, parts.collect())) == sorted(map(str, again.collect()))
    best = [VersionedStore(spark, f"{scratch}/{name}").read("best_user") for name in ("once", "parts")]
    state = changes.site_state(VersionedStore(spark, f"{scratch}/once"))
    want = rankings.best_user_backtest(state.backtests(), state.algorithms(), state.accounts())
    assert len({str(sorted(map(tuple, t.select(want.columns).collect()))) for t in (*best, want)}) == 1


def test_a_replayed_batch_sets_its_refused_rows_aside_once(spark, sf_small, scratch):
    log = QuoteLog(spark, scratch, widths=("1h",))
    feed = changes.read_table(spark, sf_small, "quote_feed").limit(50).selectExpr("* except (symbol)", "'no such symbol' as symbol")
    tickers = changes.read_table(spark, sf_small, "tickers")
    for _ in range(2):
        log.merge(feed, tickers, batch_id=4)
        assert log.store.read("rejected").count() == 50
    log.merge(feed, tickers, batch_id=5)
    assert log.store.read("rejected").count() == 100


def test_refresh_and_daily_candles_run_again_on_their_store(spark, sf_small, scratch):
    for job in (candles.refresh_candles_1h, loading.bars_to_daily_candles, loading.backfill_vendor_days):
        first = {tuple(r) for r in job(spark, sf_small, store=f"{scratch}/{job.__name__}").collect()}
        assert {tuple(r) for r in job(spark, sf_small, store=f"{scratch}/{job.__name__}").collect()} == first != set()


def test_vendor_bars_come_as_files(spark, sf_small, scratch):
    """Made-up bars in two files; one name is in lower case."""
    os.makedirs(f"{scratch}/in")
    for name, line in (("aaa_20240108.csv", "0,2024-01-08 09:30:00,1,,0.5,1.5,10,1.2,3"), ("BBB_20240108.csv", "0,2024-01-08 09:31:00.000001,5,6,4,5.5,10,5.2,3")):
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(f"row,date,open,high,low,close,volume,average,barCount\n{line}\n{line}\n")
    clean = quotes.clean_bar_files(spark, sf_small, f"{scratch}/out", f"{scratch}/in")
    assert sorted((str(r.date), *r[1:]) for r in clean.collect()) == [("2024-01-08 09:30:00", "AAA", 1.0, None, 0.5, 1.5)] * 2 + [("2024-01-08 09:31:00.000001", "BBB", 5.0, 6.0, 4.0, 5.5)] * 2
    assert len([f for _, _, names in os.walk(f"{scratch}/out") for f in names if f.endswith(".csv")]) == 2


def test_jobs_load_csv_files(spark, sf_small, scratch):
    def written(name: str, text: str) -> str:
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
        return f"{scratch}/{name}"

    # Made-up rows: a symbol without a name, a user given twice, a price that is no number.
    symbol = changes.read_table(spark, sf_small, "tickers").first()["symbol"]
    tickers = loading.load_tickers(spark, sf_small, f"{scratch}/a", written("tickers.csv", "AAA,X:AAA\nBBB,\n"))
    assert [tuple(r) for r in tickers.collect()] == [("AAA", "X:AAA")]
    users = written("users.csv", "ann,a@x,h1,Ann,,\nbob,b@x,h2,,,\nbob,c@x,h3,,,\n")
    assert [(r.id, r.username, r.lastname) for r in loading.load_accounts(spark, sf_small, f"{scratch}/b", users).collect()] == [(1, "ann", None)]
    good = written("quotes.csv", f"2024-01-02 10:00:00,{symbol},1.5,2,1,\n2024-01-02 10:01:00,no such,1,1,1,1\n")
    for _ in range(2):
        quotes = loading.load_quote_files(spark, sf_small, f"{scratch}/c", files=good).collect()
        assert [(r.symbol, float(r.price_open), r.price_close) for r in quotes] == [(symbol, 1.5, None)]
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        loading.load_quote_files(spark, sf_small, f"{scratch}/d", files=written("bad.csv", f"2024-01-02 10:00:00,{symbol},1x,2,1,1\n"))
    assert not VersionedStore(spark, f"{scratch}/d").has("quote")
