"""Requests for another username, judged in the order in which they were made.

A request depends on earlier ones only if they concern the same account or a name that
it holds or asks for. Requests that can never succeed are judged at once; the others fall
into groups that share accounts or names, and each group is replayed by itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.sources.store import materialize

_JUDGED = "seq long, id long, old_name string, new_name string, reason string"


def _groups(links: DataFrame) -> DataFrame:
    """``id, group`` from ``id, name``: ids that share names, also through others, have one
    group. Each round passes the smallest id on from account to name to account."""
    spark = links.sparkSession
    now = materialize(spark, links.withColumn("group", F.col("id")), "rename-groups")
    while True:
        by_name = now.groupBy("name").agg(F.min("group").alias("near"))
        by_id = now.join(by_name, "name").groupBy("id").agg(F.min("near").alias("near"))
        ahead = materialize(spark, now.join(by_id, "id").select("id", "name", F.col("near").alias("group"), (F.col("near") < F.col("group")).alias("moved")), "rename-groups")
        now = ahead.select("id", "name", "group")
        if not ahead.where("moved").limit(1).count():
            return now.select("id", "group").distinct()


def _replay(requests: pd.DataFrame) -> pd.DataFrame:
    """Judge one group's requests. ``holders`` is how many accounts held the new name at
    first, ``old_held`` the same for the account's own name, ``used`` whether rows refer to
    the new name."""
    names = dict(zip(requests["id"], requests["old_name"]))
    held = dict(zip(requests["old_name"], requests["old_held"])) | dict(zip(requests["new_name"], requests["holders"]))
    used = dict(zip(requests["new_name"], requests["used"]))
    out = []
    for r in requests.sort_values("seq").itertuples():
        old, new, reason = names[r.id], r.new_name, None
        if used.get(old, False):
            reason = "name_in_use"
        elif old != new and held[new]:
            reason = "name_taken"
        elif old != new:
            held[old] = held.get(old, 0) - 1
            held[new] += 1
            names[r.id] = new
        out.append((r.seq, r.id, old, new, reason))
    return pd.DataFrame(out, columns=["seq", "id", "old_name", "new_name", "reason"])


def judge_renames(accounts: DataFrame, changes: DataFrame, used: DataFrame) -> DataFrame:
    """Every request of ``changes`` (updates of accounts) as ``seq, id, old_name, new_name,
    reason``, with the name the account had just then; ``reason`` is null if it was granted.

    Refused are requests for an id that not exactly one account has (``unknown_account``),
    for a null name (``null_name``), of an account whose name stands in ``used``
    (``name_in_use``), and for a name that another account holds (``name_taken``). Names are
    compared exactly. The requests of one group, a few short columns, meet in one task."""
    spark = changes.sparkSession
    asked = changes.where("op = 'update'").select("seq", F.col("before.id").alias("id"), F.col("after.username").alias("new_name")).dropDuplicates(["seq"])
    single = accounts.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.first("username").alias("old_name")).where("n = 1").drop("n")
    used = used.where("username is not null").select(F.col("username").alias("name")).distinct().withColumn("used", F.lit(True))
    asked = asked.join(single.withColumn("known", F.lit(True)), "id", "left").join(used.select(F.col("name").alias("old_name"), F.col("used").alias("old_used")), "old_name", "left")
    # An account whose first name is in use keeps it for good.
    reason = F.when(F.col("known").isNull(), "unknown_account").when(F.col("new_name").isNull(), "null_name").when(F.col("old_used"), "name_in_use")
    asked = materialize(spark, asked.select("seq", "id", "old_name", "new_name", reason.alias("reason")), "rename-requests")
    live = asked.where("reason is null").drop("reason")

    movable = live.select("id", F.lit(True).alias("movable")).distinct()
    wanted = live.select(F.col("new_name").alias("name")).unionByName(live.select(F.col("old_name").alias("name"))).distinct()
    holders = (
        accounts.select("id", F.col("username").alias("name")).join(wanted, "name", "left_semi").join(movable, "id", "left")
        .groupBy("name").agg(F.count(F.lit(1)).alias("holders"), F.count("movable").alias("movable"))
    )
    # Null names are no names; an account with one can still take another.
    tagged = (
        live.join(holders.select(F.col("name").alias("new_name"), "holders", "movable"), "new_name", "left")
        .join(holders.select(F.col("name").alias("old_name"), F.col("holders").alias("old_held")), "old_name", "left")
        .join(used.withColumnRenamed("name", "new_name"), "new_name", "left")
        .select("seq", "id", "old_name", "new_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("holders", "movable", "old_held")), F.coalesce("used", F.lit(False)).alias("used"))
    )
    tagged = materialize(spark, tagged, "rename-requests")
    links = tagged.select("id", F.col("new_name").alias("name")).unionByName(tagged.where("old_name is not null").select("id", F.col("old_name").alias("name"))).distinct()
    # A name that an account without requests holds never comes free, so it binds nobody together.
    fixed = tagged.where("holders > movable").select(F.col("new_name").alias("name")).distinct()
    groups = _groups(links.join(fixed, "name", "left_anti"))
    grouped = tagged.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    replayed = grouped.groupBy("group").applyInPandas(_replay, _JUDGED)
    return asked.where("reason is not null").unionByName(replayed)


def renamed(accounts: DataFrame, judged: DataFrame) -> DataFrame:
    """Accounts with the name that the last granted request gave them."""
    last = judged.where("reason is null").groupBy("id").agg(F.max(F.struct("seq", "new_name")).alias("last"))
    name = F.when(F.col("last").isNotNull(), F.col("last.new_name")).otherwise(F.col("username"))
    return accounts.join(last, "id", "left").select(*(name.alias(c) if c == "username" else F.col(c) for c in accounts.columns))
