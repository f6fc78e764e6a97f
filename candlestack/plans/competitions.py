"""Competition jobs: entry snapshots, the entry table, merging new submissions
and standings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.functions.columns import ntz
from candlestack.operators import competitions as E
from candlestack.session import new_run_dir
from candlestack.sources.store import VersionedStore, materialize
from candlestack.sources.tables import read_table

# Submissions before this time form the stored entries; later ones arrive as a batch.
REPLACE_CUTOFF = dt.datetime(2024, 3, 1)

VALID_SUBMISSIONS_SQL = """
SELECT s.submission_id, s.comp_id, s.owner, s.backtest_id, b.algo AS backtest_algo, b.result,
       b.score, b.code_snapshot, b.test_interval, b.test_start, b.test_end,
       s.submitted_at AS created
FROM (SELECT DISTINCT * FROM submissions) s
JOIN competitions c ON c.id = s.comp_id
JOIN backtests b ON b.id = s.backtest_id
WHERE b.score IS NOT NULL AND b.result IS NOT NULL
  AND s.owner IN (SELECT username FROM accounts)
  AND c.created <= s.submitted_at AND s.submitted_at <= c.end_time
"""

SNAPSHOT_ENTRIES_SQL = VALID_SUBMISSIONS_SQL

BUILD_COMPETITION_ENTRIES_SQL = f"""
SELECT comp_id, owner, backtest_id, backtest_algo, result, score, code_snapshot,
       test_interval, test_start, test_end, created
FROM ({VALID_SUBMISSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY comp_id, owner
                           ORDER BY created DESC, backtest_id DESC, submission_id DESC) = 1
"""

REPLACE_ENTRIES_SQL = BUILD_COMPETITION_ENTRIES_SQL

COMPETITION_STANDINGS_SQL = f"""
SELECT comp_id, owner, backtest_id, score, created,
       CAST(rank() OVER (PARTITION BY comp_id ORDER BY score DESC) AS INTEGER) AS rank
FROM ({BUILD_COMPETITION_ENTRIES_SQL})
"""


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "submissions"),
        read_table(spark, root, "competitions"),
        read_table(spark, root, "backtests"),
        read_table(spark, root, "accounts"),
    )


def snapshot_entries(spark: SparkSession, root: str) -> DataFrame:
    """One entry snapshot per valid competition submission."""
    return E.snapshot_entries(*_inputs(spark, root))


def build_competition_entries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Validate all submissions, set the refused ones aside with a reason, keep
    one entry per competition and user, and store both tables together."""
    st = VersionedStore(spark, store or new_run_dir(spark, "entry-store"))
    classified = materialize(spark, E.classify_submissions(*_inputs(spark, root)), "submissions-classified")
    st.write_and_publish(
        {
            "competition_entry": E.keep_latest(E.valid_snapshots(classified)),
            "rejected_submissions": E.refused(classified),
        }
    )
    return st.read("competition_entry")


def replace_entries(
    spark: SparkSession, root: str, cutoff: dt.datetime = REPLACE_CUTOFF, store: str | None = None
) -> DataFrame:
    """Store the entries of the submissions before ``cutoff``, then merge the
    later ones in as a new batch, upserting by (competition, user)."""
    st = VersionedStore(spark, store or new_run_dir(spark, "entry-store"))
    submissions, competitions, backtests, accounts = _inputs(spark, root)
    limit = ntz(cutoff)
    early = submissions.where(F.col("submitted_at") < limit)
    late = submissions.where(F.col("submitted_at") >= limit)
    st.write_and_publish({"competition_entry": E.build_entries(early, competitions, backtests, accounts)})
    new = E.snapshot_entries(late, competitions, backtests, accounts)
    st.write_and_publish({"competition_entry": E.replace_entries(st.read("competition_entry"), new)})
    return st.read("competition_entry")


def competition_standings(spark: SparkSession, root: str) -> DataFrame:
    """Each competition's entries ranked by score; equal scores share a rank.
    The entries' columns that the standings show are written once and read twice
    (the rows and the per-score counts)."""
    entries = E.build_entries(*_inputs(spark, root)).select("comp_id", "owner", "backtest_id", "score", "created")
    return E.standings(materialize(spark, entries, "entries"))
