"""Every job with a SQL statement of its result equals that SQL, run by DuckDB
over the same Parquet tables, at the smallest scale and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from candlestack.plans import browse, candles, changes, competitions, integrity, loading, quotes, rankings, streams
from oracle import assert_same_rows

JOBS = [
    (quotes.current_quotes, quotes.CURRENT_QUOTES_SQL),
    (quotes.quote_range, quotes.QUOTE_RANGE_SQL),
    (quotes.write_quotes_partitioned, quotes.WRITE_QUOTES_PARTITIONED_SQL),
    (quotes.normalize_bars, quotes.NORMALIZE_BARS_SQL),
    (quotes.quote_feed_rejects, quotes.QUOTE_FEED_REJECTS_SQL),
    (quotes.quote_key_conflicts, quotes.QUOTE_KEY_CONFLICTS_SQL),
    (quotes.clean_bar_files, quotes.NORMALIZE_BARS_SQL),
    (candles.candles_1m, candles.CANDLES_1M_SQL),
    (candles.candles_5m, candles.CANDLES_5M_SQL),
    (candles.candles_15m, candles.CANDLES_15M_SQL),
    (candles.candles_30m, candles.CANDLES_30M_SQL),
    (candles.candles_1h, candles.CANDLES_1H_SQL),
    (candles.candles_1d, candles.CANDLES_1D_SQL),
    (candles.candles_1w, candles.CANDLES_1W_SQL),
    (candles.materialize_candles, candles.MATERIALIZED_CANDLES_SQL),
    (candles.candle_range, candles.CANDLE_RANGE_SQL),
    (candles.refresh_candles_1h, candles.CANDLES_1H_SQL),
    (rankings.completed_backtests, rankings.COMPLETED_BACKTESTS_SQL),
    (rankings.backtests_with_algorithm, rankings.BACKTESTS_WITH_ALGORITHM_SQL),
    (rankings.public_backtests, rankings.PUBLIC_BACKTESTS_SQL),
    (rankings.top_score_backtests, rankings.TOP_SCORE_BACKTESTS_SQL),
    (rankings.best_algo_backtest, rankings.BEST_ALGO_BACKTEST_SQL),
    (rankings.best_user_backtest, rankings.BEST_USER_BACKTEST_SQL),
    (rankings.max_score_by_algo, rankings.MAX_SCORE_BY_ALGO_SQL),
    (rankings.max_public_score_by_owner, rankings.MAX_PUBLIC_SCORE_BY_OWNER_SQL),
    (rankings.algorithms_missing_best, rankings.ALGORITHMS_MISSING_BEST_SQL),
    (rankings.owners_missing_best, rankings.OWNERS_MISSING_BEST_SQL),
    (rankings.best_user_algorithm, rankings.BEST_USER_ALGORITHM_SQL),
    (rankings.user_public_bests, rankings.USER_PUBLIC_BESTS_SQL),
    (rankings.leaderboard, rankings.LEADERBOARD_SQL),
    (changes.apply_backtest_changes, changes.APPLY_BACKTEST_CHANGES_SQL),
    (changes.apply_algorithm_changes, changes.APPLY_ALGORITHM_CHANGES_SQL),
    (changes.refresh_best_tables, changes.REFRESH_BEST_TABLES_SQL),
    (changes.refresh_leaderboard, changes.REFRESH_LEADERBOARD_SQL),
    (changes.entries_after_deletes, changes.ENTRIES_AFTER_DELETES_SQL),
    (changes.delete_algorithms_cascade, changes.DELETE_ALGORITHMS_CASCADE_SQL),
    (changes.visibility_changes, changes.VISIBILITY_CHANGES_SQL),
    (changes.touch_edited_at, changes.TOUCH_EDITED_AT_SQL),
    (changes.best_algo_on_upsert, changes.BEST_ALGO_ON_UPSERT_SQL),
    (changes.best_algo_on_delete, changes.BEST_ALGO_ON_DELETE_SQL),
    (changes.best_user_on_upsert, changes.BEST_USER_ON_UPSERT_SQL),
    (changes.best_user_on_delete, changes.BEST_USER_ON_DELETE_SQL),
    (changes.best_user_on_publish, changes.BEST_USER_ON_PUBLISH_SQL),
    (changes.best_user_on_unpublish, changes.BEST_USER_ON_UNPUBLISH_SQL),
    (competitions.snapshot_entries, competitions.SNAPSHOT_ENTRIES_SQL),
    (competitions.build_competition_entries, competitions.BUILD_COMPETITION_ENTRIES_SQL),
    (competitions.replace_entries, competitions.REPLACE_ENTRIES_SQL),
    (competitions.competition_standings, competitions.COMPETITION_STANDINGS_SQL),
    (integrity.check_columns, integrity.CHECK_COLUMNS_SQL),
    (integrity.check_unique, integrity.CHECK_UNIQUE_SQL),
    (integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (integrity.integrity_report, integrity.INTEGRITY_REPORT_SQL),
    (integrity.restricted_keys, integrity.RESTRICTED_KEYS_SQL),
    (loading.load_tickers, loading.LOAD_TICKERS_SQL),
    (loading.load_quote_files, loading.LOAD_QUOTE_FILES_SQL),
    (loading.backfill_vendor_days, loading.BACKFILL_VENDOR_DAYS_SQL),
    (loading.initialize_site_store, loading.INITIALIZE_SITE_STORE_SQL),
    (loading.bars_to_daily_candles, loading.BARS_TO_DAILY_CANDLES_SQL),
    (browse.list_backtests_sorted, browse.LIST_BACKTESTS_SORTED_SQL),
    (browse.list_open_competitions, browse.LIST_OPEN_COMPETITIONS_SQL),
    (browse.search_algorithms, browse.SEARCH_ALGORITHMS_SQL),
    (browse.search_competitions, browse.SEARCH_COMPETITIONS_SQL),
    (browse.list_user_algorithms, browse.LIST_USER_ALGORITHMS_SQL),
    (browse.list_competition_entries, browse.LIST_COMPETITION_ENTRIES_SQL),
    (streams.stream_candles_1h, candles.CANDLES_1H_SQL),
    (streams.stream_ingest_quotes, quotes.CURRENT_QUOTES_SQL),
    (streams.stream_best_backtests, changes.REFRESH_BEST_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_small_scale(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql) >= 0


ODD = {"current_quotes", "quote_feed_rejects", "candles_1w", "best_user_backtest", "apply_backtest_changes", "refresh_best_tables",
       "build_competition_entries", "integrity_report", "load_quote_files", "backfill_vendor_days", "initialize_site_store"}


@pytest.mark.parametrize("job,sql", [j for j in JOBS if j[0].__name__ in ODD], ids=sorted(ODD, key=[j.__name__ for j, _ in JOBS].index))
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_accounts_ids_fill_without_reuse(spark, sf_small):
    filled = loading.assign_account_ids(spark, sf_small)
    assert filled.where("id IS NULL").count() == 0
    assert filled.select("id").distinct().count() == filled.count()
    loaded = loading.load_accounts(spark, sf_small)
    assert loaded.select("username").distinct().count() == loaded.count()
