"""Physical plans: candles shuffle once after the de-duplication with a partial
aggregate before it, range reads prune week folders, filters reach the scan,
and no Python UDF appears."""

from __future__ import annotations

from candlestack.plans import candles as PC
from candlestack.plans import quotes as PQ
from candlestack.plans import rankings as PR


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candles_partial_aggregate_and_two_exchanges(spark, sf_small):
    text = plan(PC.candles_1h(spark, sf_small))
    assert "partial_min_by" in text and "partial_max_by" in text
    assert text.count("Exchange hashpartitioning") == 2
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_best_uses_partial_top_one(spark, sf_small):
    text = plan(PR.best_algo_backtest(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_candle_range_prunes_weeks(spark, sf_small, scratch):
    df = PC.candle_range(spark, sf_small, store=scratch)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week" in text
    assert "week#" in text and ">= 2024-02-05" in text


def test_quote_range_pushes_filters(spark, sf_small):
    text = plan(PQ.quote_range(spark, sf_small))
    assert "PushedFilters: [IsNotNull(time), IsNotNull(symbol), In(symbol" in text or "In(symbol" in text
    assert "GreaterThanOrEqual(time" in text


def test_fold_does_not_shuffle_the_log(spark):
    from candlestack.operators import changes as X
    from helpers import backtest_changes_df, backtests_df

    log = X.snapshot_log(backtests_df(spark, [(1, 10, 1, 5, "ok", "2024-01-01")]), X.BACKTEST_COLUMNS)
    events = X.backtest_log_rows(backtest_changes_df(spark, [(1, "insert", None, (2, 10, 1, 6, "ok", "2024-01-02"))]))
    text = plan(X.fold(log, events))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
