"""Backtest rankings: completed and public backtests, the best backtest per
algorithm and per user, and the leaderboard built on them.

The best of a group is its complete backtest with the highest score, then the
latest ``created``, then the lowest id. Ranking windows are planned as a
partial top-1 before the shuffle and a final one after it, so a hot algorithm
or user is reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import best_first, is_complete
from candlestack.functions.frames import top_per_group


def completed_backtests(backtests: DataFrame) -> DataFrame:
    """Backtests with both a score and a result (an empty result counts)."""
    return backtests.where(is_complete())


def account_ids(accounts: DataFrame) -> DataFrame:
    """Distinct non-null account ids, as a one-column ``owner`` table."""
    return accounts.where(F.col("id").isNotNull()).select(F.col("id").alias("owner")).distinct()


def public_algorithm_ids(algorithms: DataFrame) -> DataFrame:
    return algorithms.where(F.col("public")).select(F.col("id").alias("algo"))


def existing_algorithm_ids(algorithms: DataFrame) -> DataFrame:
    return algorithms.where(F.col("id").isNotNull()).select(F.col("id").alias("algo"))


def backtests_with_algorithm(backtests: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Each backtest whose algorithm exists, with that algorithm's owner and visibility."""
    algo = algorithms.select(
        F.col("id").alias("algo"), F.col("owner").alias("algo_owner"), "public"
    )
    return backtests.join(algo, "algo", "inner")


def public_backtests(backtests: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Backtests (complete or not) whose algorithm exists and is public."""
    return backtests.join(public_algorithm_ids(algorithms), "algo", "left_semi")


def top_score_backtests(backtests: DataFrame) -> DataFrame:
    """Every complete backtest reaching its algorithm's top score, ties included.
    Top scores are taken first and joined back, so the ties of one algorithm can be split over tasks."""
    done = completed_backtests(backtests).where(F.col("algo").isNotNull())
    top = done.groupBy("algo").agg(F.max("score").alias("score"))
    return done.join(top, ["algo", "score"], "left_semi").select(done.columns)


def best_per(candidates: DataFrame, key: str) -> DataFrame:
    """The best candidate per ``key``."""
    return top_per_group(candidates, [key], best_first())


def algo_candidates(backtests: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Complete backtests of existing algorithms."""
    return completed_backtests(backtests).join(existing_algorithm_ids(algorithms), "algo", "left_semi")


def user_candidates(backtests: DataFrame, algorithms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Complete backtests on public algorithms whose own owner is an account."""
    return (
        completed_backtests(backtests)
        .join(public_algorithm_ids(algorithms), "algo", "left_semi")
        .join(account_ids(accounts), "owner", "left_semi")
    )


def best_algo_backtest(backtests: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Every algorithm, public or not, with its best complete backtest. The best are
    picked before the join, so an algorithm's backtests are cut down where they are read."""
    done = completed_backtests(backtests).where(F.col("algo").isNotNull())
    best = best_per(done, "algo").join(existing_algorithm_ids(algorithms), "algo", "left_semi")
    return best.select(
        F.col("algo").alias("algo_id"), F.col("id").alias("backtest_id"), "score", "created"
    )


def best_user_backtest(backtests: DataFrame, algorithms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every user with their best complete backtest on a public algorithm,
    grouped by the backtest's own owner."""
    public = completed_backtests(backtests).join(public_algorithm_ids(algorithms), "algo", "left_semi")
    best = best_per(public.where(F.col("owner").isNotNull()), "owner").join(account_ids(accounts), "owner", "left_semi")
    return best.select("owner", F.col("id").alias("backtest_id"), "algo", "score", "created")


def max_score_by_algo(backtests: DataFrame) -> DataFrame:
    """Highest score per non-null algo, result or not; null if nothing is scored."""
    return (
        backtests.where(F.col("algo").isNotNull())
        .groupBy("algo")
        .agg(F.max("score").alias("max_score"))
    )


def max_public_score_by_owner(backtests: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Highest score per backtest owner over backtests of public algorithms."""
    return (
        public_backtests(backtests, algorithms)
        .where(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(F.max("score").alias("max_score"))
    )


def _count_without_complete(rows: DataFrame, key: str, out: str) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_backtests"),
            F.max(is_complete().cast("int")).alias("_any_complete"),
        )
        .where(F.col("_any_complete") == 0)
        .select(F.col(key).alias(out), "n_backtests")
    )


def algorithms_missing_best(backtests: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Existing algorithms that have backtests but no complete one."""
    none = _count_without_complete(backtests.where(F.col("algo").isNotNull()), "algo", "algo_id")
    return none.join(existing_algorithm_ids(algorithms).withColumnRenamed("algo", "algo_id"), "algo_id", "left_semi")


def owners_missing_best(backtests: DataFrame, algorithms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts owning backtests of public algorithms, none of them complete."""
    rows = public_backtests(backtests, algorithms).where(F.col("owner").isNotNull())
    return _count_without_complete(rows, "owner", "owner").join(account_ids(accounts), "owner", "left_semi")


def keys_missing_best(backtests: DataFrame, best: DataFrame, key: str, best_key: str) -> DataFrame:
    """Non-null ``key`` values of backtests that have no row in the ``best``
    table (keyed by ``best_key``): the keys a best table fails to cover."""
    present = best.select(F.col(best_key).alias(key))
    return backtests.where(F.col(key).isNotNull()).select(key).distinct().join(present, key, "left_anti")


def best_user_algorithm(best_user: DataFrame) -> DataFrame:
    """The algorithm behind each user's best public backtest."""
    return best_user.select("owner", "backtest_id", "algo")


def user_public_bests(algorithms: DataFrame, best_algo: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's public algorithms with the best backtest of each, as a
    profile page lists them."""
    public = (
        algorithms.where(F.col("public"))
        .join(account_ids(accounts), "owner", "left_semi")
        .select("owner", F.col("id").alias("algo_id"), "title")
    )
    return public.join(best_algo, "algo_id", "inner").select(
        "owner", "algo_id", "title", "backtest_id", "score", "created"
    )


def usernames(accounts: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """One username per account id (the smallest, should an id repeat),
    optionally only for the ids in ``owners`` (column ``owner``)."""
    rows = accounts.where(F.col("id").isNotNull()).withColumnRenamed("id", "owner")
    if owners is not None:
        rows = rows.join(owners.select("owner"), "owner", "left_semi")
    return rows.groupBy("owner").agg(F.min("username").alias("username"))


def leaderboard_order() -> list:
    return [F.desc("score"), F.desc("created"), F.asc("owner")]


def top_users(best_user: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of the per-user best table in leaderboard order."""
    return best_user.orderBy(*leaderboard_order()).limit(k)


def leaderboard(best_user: DataFrame, accounts: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` users by the score of their best public backtest, then its
    ``created`` (latest first), then owner. The top-k is taken before the
    username join, so only ``k`` rows are joined and numbered."""
    order = leaderboard_order()
    top = top_users(best_user, k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # At most k owners: a broadcast with a size bound given by k itself.
    names = usernames(accounts, F.broadcast(top.select("owner")))
    return ranked.join(names, "owner", "left").select(
        "rank", "owner", "username", "backtest_id", "algo", "score", "created"
    )
