"""Browse jobs: the site's sorted lists and substring searches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.functions.columns import ntz
from candlestack.operators import browse as W
from candlestack.operators import competitions as E
from candlestack.sources.tables import read_table

# Parameters of the browse pages.
LIST_OWNER = 1
LIST_SCORE_RANGE = (50, 100)
LIST_K = 50
OPEN_AT = dt.datetime(2024, 3, 1)
ALGORITHM_TERM = "breakout"
COMPETITION_TERM = "gap"

LIST_BACKTESTS_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created DESC, id) AS INTEGER) AS position,
       id, algo, score, created
FROM backtests WHERE owner = 1 AND score BETWEEN 50 AND 100
ORDER BY created DESC, id LIMIT 50
"""

LIST_OPEN_COMPETITIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY end_time, id) AS INTEGER) AS position,
       id, title, owner, created, end_time
FROM competitions
WHERE created <= TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-01 00:00:00' <= end_time
"""

SEARCH_ALGORITHMS_SQL = """
SELECT id, owner, title, public FROM algorithms
WHERE contains(title, 'breakout') OR contains(code, 'breakout')
"""

SEARCH_COMPETITIONS_SQL = """
SELECT id, title, owner, end_time FROM competitions
WHERE contains(title, 'gap') OR contains(description, 'gap')
"""


LIST_USER_ALGORITHMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY edited_at DESC, id) AS INTEGER) AS position,
       id, title, public, created, edited_at
FROM algorithms WHERE owner = 1
ORDER BY edited_at DESC, id LIMIT 50
"""

LIST_COMPETITION_ENTRIES_SQL = """
WITH v AS (
  SELECT s.submission_id, s.comp_id, s.owner, s.backtest_id, b.algo AS backtest_algo, b.score,
         s.submitted_at AS created
  FROM (SELECT DISTINCT * FROM submissions) s
  JOIN competitions c ON c.id = s.comp_id
  JOIN backtests b ON b.id = s.backtest_id
  WHERE b.score IS NOT NULL AND b.result IS NOT NULL
    AND s.owner IN (SELECT username FROM accounts)
    AND c.created <= s.submitted_at AND s.submitted_at <= c.end_time),
e AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY comp_id, owner
                                             ORDER BY created DESC, backtest_id DESC, submission_id DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, created, owner) AS INTEGER) AS position,
       comp_id, owner, backtest_id, backtest_algo, score, created
FROM e WHERE comp_id = (SELECT min(id) FROM competitions)
ORDER BY score DESC, created, owner LIMIT 50
"""


def list_backtests_sorted(
    spark: SparkSession,
    root: str,
    owner: int = LIST_OWNER,
    score_range: tuple[int, int] = LIST_SCORE_RANGE,
    k: int = LIST_K,
) -> DataFrame:
    """One user's backtests within a score range, newest first, first ``k``."""
    rows = W.list_sorted(
        read_table(spark, root, "backtests"),
        equals={"owner": owner},
        ranges={"score": score_range},
        order_by=[F.desc("created"), F.asc("id")],
        k=k,
    )
    return rows.select("position", "id", "algo", "score", "created")


def list_open_competitions(spark: SparkSession, root: str, t: dt.datetime = OPEN_AT) -> DataFrame:
    """All competitions open at ``t``, closing soonest first."""
    open_now = W.open_at(read_table(spark, root, "competitions"), ntz(t))
    rows = W.list_sorted(open_now, order_by=[F.asc("end_time"), F.asc("id")])
    return rows.select("position", "id", "title", "owner", "created", "end_time")


def search_algorithms(spark: SparkSession, root: str, term: str = ALGORITHM_TERM) -> DataFrame:
    """Algorithms whose title or code contains ``term`` (case-sensitive)."""
    rows = W.text_search(read_table(spark, root, "algorithms"), ["title", "code"], term)
    return rows.select("id", "owner", "title", "public")


def search_competitions(spark: SparkSession, root: str, term: str = COMPETITION_TERM) -> DataFrame:
    """Competitions whose title or description contains ``term`` (case-sensitive)."""
    rows = W.text_search(read_table(spark, root, "competitions"), ["title", "description"], term)
    return rows.select("id", "title", "owner", "end_time")


def list_user_algorithms(spark: SparkSession, root: str, owner: int = LIST_OWNER, k: int = LIST_K) -> DataFrame:
    """One user's algorithms, most recently edited first, as their profile
    page lists them."""
    rows = W.list_sorted(
        read_table(spark, root, "algorithms"),
        equals={"owner": owner},
        order_by=[F.desc("edited_at"), F.asc("id")],
        k=k,
    )
    return rows.select("position", "id", "title", "public", "created", "edited_at")


def list_competition_entries(
    spark: SparkSession, root: str, comp_id: int | None = None, k: int = LIST_K
) -> DataFrame:
    """One competition's entries (default: the competition with the smallest
    id), highest score first, then the earliest entry, then owner. The
    competition filter reaches the submissions scan, so only that
    competition's submissions are validated."""
    competitions = read_table(spark, root, "competitions")
    if comp_id is None:
        comp_id = competitions.agg(F.min("id")).first()[0]
    entries = E.build_entries(
        read_table(spark, root, "submissions"),
        competitions,
        read_table(spark, root, "backtests"),
        read_table(spark, root, "accounts"),
    )
    rows = W.list_sorted(
        entries.where(F.col("comp_id") == F.lit(comp_id)),
        order_by=[F.desc("score"), F.asc("created"), F.asc("owner")],
        k=k,
    )
    return rows.select("position", "comp_id", "owner", "backtest_id", "backtest_algo", "score", "created")
