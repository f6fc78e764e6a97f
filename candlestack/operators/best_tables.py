"""Keeping the best-backtest tables current under changes.

The stored tables hold, per key, the best backtest and the values it won on:
``best_algo`` (algo_id, backtest_id, score, created) and ``best_user`` (owner,
backtest_id, algo, score, created). Each handler reads only the holders and
the changed rows of the keys a batch affects and equals a full recompute:

* an insert, completion or re-score can only add a challenger, so the new best
  of a key is the better of its holder and its challengers;
* a holder that was changed (lowered, unscored, moved), deleted or made
  private cannot be judged from its own values, so its key is recomputed from
  the base table, restricted to that key by a semi-join;
* publishing an algorithm only adds challengers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.functions.frames import top_per_group
from candlestack.operators import rankings as R

def holder_order() -> list:
    """Preference among stored holders and challengers (same rule as ``best_first``)."""
    return [F.desc("score"), F.desc("created"), F.asc("backtest_id")]


def _as_algo_rows(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        F.col("algo").alias("algo_id"), F.col("id").alias("backtest_id"), "score", "created"
    )


def _as_user_rows(candidates: DataFrame) -> DataFrame:
    return candidates.select("owner", F.col("id").alias("backtest_id"), "algo", "score", "created")


def _merge(
    best: DataFrame,
    key: str,
    challengers: DataFrame,
    recompute_keys: DataFrame,
    recomputed_for,
) -> DataFrame:
    """Untouched holders, plus the better of holder and challengers for keys with
    challengers only, plus a recompute for ``recompute_keys``."""
    redo = recompute_keys.select(key).distinct()
    contest_keys = challengers.select(key).distinct().join(redo, key, "left_anti")
    contested = top_per_group(
        best.join(contest_keys, key, "left_semi").unionByName(
            challengers.join(contest_keys, key, "left_semi")
        ),
        [key],
        holder_order(),
    )
    untouched = best.join(redo.unionByName(contest_keys), key, "left_anti")
    return untouched.unionByName(contested).unionByName(recomputed_for(redo))


def holders_of(best: DataFrame, key: str, backtest_ids: DataFrame) -> DataFrame:
    """Keys whose holder is one of ``backtest_ids`` (column ``id``)."""
    ids = backtest_ids.select(F.col("id").alias("backtest_id"))
    return best.join(ids, "backtest_id", "left_semi").select(key)


def best_algo_on_upsert(
    best: DataFrame, backtests: DataFrame, algorithms: DataFrame, upserts: DataFrame
) -> DataFrame:
    """``best`` after ``upserts`` (new rows of inserted or updated backtests);
    ``backtests`` already holds them."""
    challengers = _as_algo_rows(R.algo_candidates(upserts, algorithms))
    redo = holders_of(best, "algo_id", upserts)

    def recompute(keys: DataFrame) -> DataFrame:
        rows = backtests.join(keys.select(F.col("algo_id").alias("algo")), "algo", "left_semi")
        return R.best_algo_backtest(rows, algorithms)

    return _merge(best, "algo_id", challengers, redo, recompute)


def best_algo_on_delete(
    best: DataFrame, backtests: DataFrame, algorithms: DataFrame, deleted_ids: DataFrame
) -> DataFrame:
    """``best`` after the backtests in ``deleted_ids`` were removed from ``backtests``."""
    redo = holders_of(best, "algo_id", deleted_ids)
    empty = best.limit(0)

    def recompute(keys: DataFrame) -> DataFrame:
        rows = backtests.join(keys.select(F.col("algo_id").alias("algo")), "algo", "left_semi")
        return R.best_algo_backtest(rows, algorithms)

    return _merge(best, "algo_id", empty, redo, recompute)


def _user_recompute(backtests: DataFrame, algorithms: DataFrame, accounts: DataFrame):
    def recompute(keys: DataFrame) -> DataFrame:
        rows = backtests.join(keys, "owner", "left_semi")
        return R.best_user_backtest(rows, algorithms, accounts)

    return recompute


def best_user_on_upsert(
    best: DataFrame, backtests: DataFrame, algorithms: DataFrame, accounts: DataFrame, upserts: DataFrame
) -> DataFrame:
    """``best`` per user after ``upserts``. Rows on private algorithms are no
    challengers; a moved holder makes its old owner's key recompute, and the
    new owner sees it as a challenger."""
    challengers = _as_user_rows(R.user_candidates(upserts, algorithms, accounts))
    redo = holders_of(best, "owner", upserts)
    return _merge(best, "owner", challengers, redo, _user_recompute(backtests, algorithms, accounts))


def best_user_on_delete(
    best: DataFrame, backtests: DataFrame, algorithms: DataFrame, accounts: DataFrame, deleted_ids: DataFrame
) -> DataFrame:
    """``best`` per user after backtests were deleted: only users who lost their
    holder are recomputed."""
    redo = holders_of(best, "owner", deleted_ids)
    return _merge(best, "owner", best.limit(0), redo, _user_recompute(backtests, algorithms, accounts))


def best_user_on_publish(
    best: DataFrame, backtests: DataFrame, algorithms: DataFrame, accounts: DataFrame, published: DataFrame
) -> DataFrame:
    """``best`` per user after the algorithms in ``published`` (column ``algo``)
    turned public: their complete backtests challenge their owners' holders."""
    rows = backtests.join(published.select("algo"), "algo", "left_semi")
    challengers = _as_user_rows(R.user_candidates(rows, algorithms, accounts))
    return _merge(best, "owner", challengers, best.limit(0).select("owner"), _user_recompute(backtests, algorithms, accounts))


def best_user_on_unpublish(
    best: DataFrame, backtests: DataFrame, algorithms: DataFrame, accounts: DataFrame, unpublished: DataFrame
) -> DataFrame:
    """``best`` per user after the algorithms in ``unpublished`` turned private:
    an owner is recomputed only if such an algorithm supplied their best, and
    is dropped when no candidate is left."""
    redo = best.join(unpublished.select("algo"), "algo", "left_semi").select("owner")
    return _merge(best, "owner", best.limit(0), redo, _user_recompute(backtests, algorithms, accounts))


def affected_keys(
    old_backtests: DataFrame,
    new_backtests: DataFrame,
    backtest_ids: DataFrame,
    algorithm_ids: DataFrame,
    owners: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Algorithm and owner keys whose candidates a batch may have changed: the
    old and new algorithm and owner of every backtest that the batch touched, that ran
    one of ``algorithm_ids`` (column ``algo``; those that came, went or changed
    visibility), or that belongs to one of ``owners`` (deleted accounts)."""
    keys = [(backtest_ids.select("id"), "id"), (algorithm_ids.select("algo"), "algo")]
    if owners is not None:
        keys.append((owners.select("owner"), "owner"))
    touched = [t.join(ids, key, "left_semi").select("algo", "owner") for t in (old_backtests, new_backtests) for ids, key in keys]
    rows = touched[0]
    for t in touched[1:]:
        rows = rows.unionByName(t)
    algo_keys = (
        rows.select(F.col("algo").alias("algo_id"))
        .unionByName(algorithm_ids.select(F.col("algo").alias("algo_id")))
        .where(F.col("algo_id").isNotNull())
        .distinct()
    )
    owner_keys = rows.select("owner").where(F.col("owner").isNotNull()).distinct()
    if owners is not None:
        owner_keys = owner_keys.unionByName(owners.select("owner")).distinct()
    return algo_keys, owner_keys


def refresh_best(
    best_algo: DataFrame,
    best_user: DataFrame,
    backtests: DataFrame,
    algorithms: DataFrame,
    accounts: DataFrame,
    algo_keys: DataFrame,
    owner_keys: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Both best tables with the affected keys recomputed from the new base tables."""
    algo_rows = backtests.join(algo_keys.select(F.col("algo_id").alias("algo")), "algo", "left_semi")
    new_algo = best_algo.join(algo_keys, "algo_id", "left_anti").unionByName(
        R.best_algo_backtest(algo_rows, algorithms)
    )
    user_rows = backtests.join(owner_keys, "owner", "left_semi")
    new_user = best_user.join(owner_keys, "owner", "left_anti").unionByName(
        R.best_user_backtest(user_rows, algorithms, accounts)
    )
    return new_algo, new_user


def scoped(best_algo: DataFrame, best_user: DataFrame) -> DataFrame:
    """Both best tables as one (scope, key_id, backtest_id, score, created) table."""
    cols = ["backtest_id", "score", "created"]
    return best_algo.select(F.lit("algo").alias("scope"), F.col("algo_id").alias("key_id"), *cols).unionByName(
        best_user.select(F.lit("user").alias("scope"), F.col("owner").alias("key_id"), *cols)
    )
