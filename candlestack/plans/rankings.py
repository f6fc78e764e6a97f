"""Ranking jobs over the backtest, algorithm and account tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack.operators import rankings as R
from candlestack.sources.store import materialize
from candlestack.sources.tables import read_table

COMPLETED_BACKTESTS_SQL = """
SELECT id, algo, owner, score, result, created FROM backtests
WHERE score IS NOT NULL AND result IS NOT NULL
"""

BACKTESTS_WITH_ALGORITHM_SQL = """
SELECT b.id, b.algo, b.owner, a.owner AS algo_owner, a.public, b.score, b.created
FROM backtests b JOIN algorithms a ON a.id = b.algo
"""

PUBLIC_BACKTESTS_SQL = """
SELECT id, algo, owner, score, result, created FROM backtests
WHERE algo IN (SELECT id FROM algorithms WHERE public)
"""

TOP_SCORE_BACKTESTS_SQL = """
SELECT id, algo, score, created FROM (
  SELECT *, rank() OVER (PARTITION BY algo ORDER BY score DESC) AS r
  FROM backtests WHERE score IS NOT NULL AND result IS NOT NULL AND algo IS NOT NULL
) WHERE r = 1
"""

# The best complete backtest per algorithm: highest score, latest created, lowest id.
BEST_ALGO_BACKTEST_SQL = """
SELECT algo AS algo_id, id AS backtest_id, score, created FROM (
  SELECT *, row_number() OVER (PARTITION BY algo ORDER BY score DESC, created DESC, id) AS r
  FROM backtests
  WHERE score IS NOT NULL AND result IS NOT NULL AND algo IN (SELECT id FROM algorithms)
) WHERE r = 1
"""

BEST_USER_BACKTEST_SQL = """
SELECT owner, id AS backtest_id, algo, score, created FROM (
  SELECT *, row_number() OVER (PARTITION BY owner ORDER BY score DESC, created DESC, id) AS r
  FROM backtests
  WHERE score IS NOT NULL AND result IS NOT NULL
    AND algo IN (SELECT id FROM algorithms WHERE public)
    AND owner IN (SELECT id FROM accounts WHERE id IS NOT NULL)
) WHERE r = 1
"""

MAX_SCORE_BY_ALGO_SQL = """
SELECT algo, max(score) AS max_score FROM backtests WHERE algo IS NOT NULL GROUP BY algo
"""

MAX_PUBLIC_SCORE_BY_OWNER_SQL = """
SELECT owner, max(score) AS max_score FROM backtests
WHERE owner IS NOT NULL AND algo IN (SELECT id FROM algorithms WHERE public)
GROUP BY owner
"""

ALGORITHMS_MISSING_BEST_SQL = """
SELECT algo AS algo_id, count(*) AS n_backtests FROM backtests
WHERE algo IN (SELECT id FROM algorithms)
GROUP BY algo
HAVING count(*) FILTER (WHERE score IS NOT NULL AND result IS NOT NULL) = 0
"""

OWNERS_MISSING_BEST_SQL = """
SELECT owner, count(*) AS n_backtests FROM backtests
WHERE algo IN (SELECT id FROM algorithms WHERE public)
  AND owner IN (SELECT id FROM accounts WHERE id IS NOT NULL)
GROUP BY owner
HAVING count(*) FILTER (WHERE score IS NOT NULL AND result IS NOT NULL) = 0
"""

BEST_USER_ALGORITHM_SQL = f"SELECT owner, backtest_id, algo FROM ({BEST_USER_BACKTEST_SQL})"

USER_PUBLIC_BESTS_SQL = f"""
SELECT a.owner, a.id AS algo_id, a.title, b.backtest_id, b.score, b.created
FROM algorithms a JOIN ({BEST_ALGO_BACKTEST_SQL}) b ON b.algo_id = a.id
WHERE a.public AND a.owner IN (SELECT id FROM accounts WHERE id IS NOT NULL)
"""

LEADERBOARD_SQL = f"""
WITH best AS ({BEST_USER_BACKTEST_SQL}),
names AS (SELECT id, min(username) AS username FROM accounts WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, created DESC, owner) AS INTEGER) AS rank,
       owner, n.username, backtest_id, algo, score, created
FROM best LEFT JOIN names n ON n.id = best.owner
ORDER BY score DESC, created DESC, owner
LIMIT 100
"""


def completed_backtests(spark: SparkSession, root: str) -> DataFrame:
    """Backtests that have finished: both a score and a result."""
    return R.completed_backtests(read_table(spark, root, "backtests")).select(
        "id", "algo", "owner", "score", "result", "created"
    )


def backtests_with_algorithm(spark: SparkSession, root: str) -> DataFrame:
    """Backtests with their algorithm's owner and visibility."""
    return R.backtests_with_algorithm(
        read_table(spark, root, "backtests"), read_table(spark, root, "algorithms")
    ).select("id", "algo", "owner", "algo_owner", "public", "score", "created")


def public_backtests(spark: SparkSession, root: str) -> DataFrame:
    """Backtests whose algorithm exists and is public."""
    return R.public_backtests(
        read_table(spark, root, "backtests"), read_table(spark, root, "algorithms")
    ).select("id", "algo", "owner", "score", "result", "created")


def top_score_backtests(spark: SparkSession, root: str) -> DataFrame:
    """Every backtest reaching its algorithm's top score, ties included."""
    return R.top_score_backtests(read_table(spark, root, "backtests")).select(
        "id", "algo", "score", "created"
    )


def best_algo_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every algorithm pointed at its best and latest completed backtest."""
    return R.best_algo_backtest(
        read_table(spark, root, "backtests"), read_table(spark, root, "algorithms")
    )


def best_user_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every user pointed at their best completed backtest on a public algorithm."""
    return R.best_user_backtest(
        read_table(spark, root, "backtests"),
        read_table(spark, root, "algorithms"),
        read_table(spark, root, "accounts"),
    )


def max_score_by_algo(spark: SparkSession, root: str) -> DataFrame:
    """Each algorithm's highest backtest score."""
    return R.max_score_by_algo(read_table(spark, root, "backtests"))


def max_public_score_by_owner(spark: SparkSession, root: str) -> DataFrame:
    """Each user's highest backtest score over their public algorithms."""
    return R.max_public_score_by_owner(
        read_table(spark, root, "backtests"), read_table(spark, root, "algorithms")
    )


def algorithms_missing_best(spark: SparkSession, root: str) -> DataFrame:
    """Algorithms with backtests but no completed one."""
    return R.algorithms_missing_best(
        read_table(spark, root, "backtests"), read_table(spark, root, "algorithms")
    )


def owners_missing_best(spark: SparkSession, root: str) -> DataFrame:
    """Users with backtests on public algorithms but none completed."""
    return R.owners_missing_best(
        read_table(spark, root, "backtests"),
        read_table(spark, root, "algorithms"),
        read_table(spark, root, "accounts"),
    )


def best_user_algorithm(spark: SparkSession, root: str) -> DataFrame:
    """The algorithm behind each user's best public backtest."""
    return R.best_user_algorithm(best_user_backtest(spark, root))


def user_public_bests(spark: SparkSession, root: str) -> DataFrame:
    """Each user's public algorithms with the best backtest of each."""
    algorithms = read_table(spark, root, "algorithms")
    best_algo = R.best_algo_backtest(read_table(spark, root, "backtests"), algorithms)
    return R.user_public_bests(algorithms, best_algo, read_table(spark, root, "accounts"))


def leaderboard(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top ``k`` users by their best public backtest. The top ``k`` best rows are
    written once, so the ranking and the username lookup both read them
    instead of ranking every user twice."""
    top = R.top_users(best_user_backtest(spark, root), k)
    return R.leaderboard(materialize(spark, top, "leaderboard-top"), read_table(spark, root, "accounts"), k)
