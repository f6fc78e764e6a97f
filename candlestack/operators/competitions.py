"""Competition entries: validating submissions, snapshotting backtests into
entries, keeping one entry per competition and user, and standings.

An entry is a snapshot: it copies the backtest's result, score, code and test
window, so it outlives later changes to (or the deletion of) the backtest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import is_complete
from candlestack.functions.frames import broadcast_if_small, top_per_group

ENTRY_COLUMNS = (
    "comp_id",
    "owner",
    "backtest_id",
    "backtest_algo",
    "result",
    "score",
    "code_snapshot",
    "test_interval",
    "test_start",
    "test_end",
    "created",
)

SNAPSHOT_COLUMNS = ("submission_id", *ENTRY_COLUMNS)

def latest_submission() -> list:
    """Preference among valid submissions of one user to one competition."""
    return [F.desc("created"), F.desc("backtest_id"), F.desc_nulls_last("submission_id")]


def classify_submissions(
    submissions: DataFrame, competitions: DataFrame, backtests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Every distinct submission with its entry snapshot values and ``reason``:
    null when valid, otherwise why it is refused. Competitions are few and are
    broadcast after a size check, so submissions are never shuffled on their
    low-cardinality ``comp_id``."""
    comps = broadcast_if_small(
        competitions.select(
            F.col("id").alias("comp_id"),
            F.col("created").alias("_opens"),
            F.col("end_time").alias("_closes"),
            F.lit(True).alias("_comp"),
        )
    )
    users = (
        accounts.where(F.col("username").isNotNull())
        .select(F.col("username").alias("owner"))
        .distinct()
        .withColumn("_user", F.lit(True))
    )
    snaps = backtests.select(
        F.col("id").alias("backtest_id"),
        F.col("algo").alias("backtest_algo"),
        "result",
        "score",
        "code_snapshot",
        "test_interval",
        "test_start",
        "test_end",
        is_complete().alias("_complete"),
    )
    tagged = (
        submissions.distinct()
        .join(comps, "comp_id", "left")
        .join(users, "owner", "left")
        .join(snaps, "backtest_id", "left")
    )
    reason = (
        F.when(F.col("_comp").isNull(), "unknown_competition")
        .when(F.col("_user").isNull(), "unknown_user")
        .when(F.col("_complete").isNull(), "unknown_backtest")
        .when(~F.col("_complete"), "incomplete_backtest")
        .when(F.col("submitted_at") < F.col("_opens"), "before_open")
        .when(F.col("submitted_at") > F.col("_closes"), "after_close")
    )
    return tagged.select(
        "submission_id",
        "comp_id",
        "owner",
        "backtest_id",
        "backtest_algo",
        "result",
        "score",
        "code_snapshot",
        "test_interval",
        "test_start",
        "test_end",
        F.col("submitted_at").alias("created"),
        reason.alias("reason"),
    )


def valid_snapshots(classified: DataFrame) -> DataFrame:
    """The entry snapshots of classified submissions that are valid."""
    return classified.where(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)


def refused(classified: DataFrame) -> DataFrame:
    """Classified submissions that are refused, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "submission_id", "comp_id", "owner", "backtest_id", "created", "reason"
    )


def snapshot_entries(
    submissions: DataFrame, competitions: DataFrame, backtests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """One entry snapshot per valid submission."""
    return valid_snapshots(classify_submissions(submissions, competitions, backtests, accounts))


def rejected_submissions(
    submissions: DataFrame, competitions: DataFrame, backtests: DataFrame, accounts: DataFrame
) -> DataFrame:
    return refused(classify_submissions(submissions, competitions, backtests, accounts))


def keep_latest(snapshots: DataFrame) -> DataFrame:
    """One entry per (competition, user): the latest valid submission, then the
    highest backtest id, then the highest submission id."""
    return top_per_group(snapshots, ["comp_id", "owner"], latest_submission()).select(*ENTRY_COLUMNS)


def build_entries(
    submissions: DataFrame, competitions: DataFrame, backtests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """The entry table from all submissions."""
    return keep_latest(snapshot_entries(submissions, competitions, backtests, accounts))


def replace_entries(entries: DataFrame, new_snapshots: DataFrame) -> DataFrame:
    """Upsert stored entries with new valid snapshots: a later submission
    replaces the user's entry whatever its score; entries without a new
    submission are kept as they are."""
    stored = entries.select(*ENTRY_COLUMNS).withColumn("submission_id", F.lit(None).cast("long"))
    keys = new_snapshots.select("comp_id", "owner").distinct()
    untouched = entries.select(*ENTRY_COLUMNS).join(keys, ["comp_id", "owner"], "left_anti")
    contested = keep_latest(
        stored.join(keys, ["comp_id", "owner"], "left_semi").unionByName(
            new_snapshots.select(*SNAPSHOT_COLUMNS)
        )
    )
    return untouched.unionByName(contested)


def standings(entries: DataFrame) -> DataFrame:
    """Each entry with its competition rank: 1 + the number of entries of the same
    competition with a higher score, so equal scores share a rank.

    The count of higher scores comes from per-(competition, score) counts, a
    table bounded by the number of distinct scores, so no task ever holds a
    whole competition's entries."""
    counts = entries.groupBy("comp_id", "score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("comp_id").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        "comp_id",
        "score",
        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    return entries.join(broadcast_if_small(ranks), ["comp_id", "score"], "inner").select(
        "comp_id", "owner", "backtest_id", "score", "created", "rank"
    )


def clear_links(entries: DataFrame, backtests: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Entries with ``backtest_id`` cleared when that backtest no longer exists
    and ``backtest_algo`` cleared when that algorithm no longer exists; all
    other values, result and score included, stay."""
    live_bt = backtests.select(F.col("id").alias("backtest_id")).distinct().withColumn("_bt", F.lit(True))
    live_algo = (
        algorithms.select(F.col("id").alias("backtest_algo")).distinct().withColumn("_algo", F.lit(True))
    )
    joined = entries.join(live_bt, "backtest_id", "left").join(live_algo, "backtest_algo", "left")
    return joined.select(
        *[
            F.when(F.col("_bt"), F.col("backtest_id")).alias("backtest_id")
            if c == "backtest_id"
            else F.when(F.col("_algo"), F.col("backtest_algo")).alias("backtest_algo")
            if c == "backtest_algo"
            else F.col(c)
            for c in ENTRY_COLUMNS
        ]
    )
