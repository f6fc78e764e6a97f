"""Removing users and everything that depends on them, and renaming users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.operators.renames import judge_renames, renamed
from candlestack.plans.changes import apply_change_batch, open_site_store, site_state
from candlestack.plans.competitions import BUILD_COMPETITION_ENTRIES_SQL
from candlestack.session import new_run_dir
from candlestack.sources.store import VersionedStore, materialize
from candlestack.sources.tables import read_table

DELETE_USERS_CASCADE_SQL = f"""
WITH gone AS (SELECT DISTINCT before.id AS id FROM account_changes WHERE op = 'delete' AND before.id IS NOT NULL),
acc AS (SELECT id, username FROM accounts WHERE id IN (SELECT id FROM gone)),
names AS (
  SELECT username FROM acc
  EXCEPT SELECT username FROM accounts WHERE id IS NULL OR id NOT IN (SELECT id FROM gone)
),
algo AS (SELECT id FROM algorithms WHERE owner IN (SELECT id FROM gone)),
bt AS (SELECT id FROM backtests WHERE owner IN (SELECT id FROM gone) OR algo IN (SELECT id FROM algo)),
entries AS ({BUILD_COMPETITION_ENTRIES_SQL})
SELECT 'accounts' AS table_name, 'removed' AS action, id, CAST(NULL AS VARCHAR) AS owner FROM acc
UNION SELECT 'algorithms', 'removed', id, NULL FROM algo
UNION SELECT 'backtests', 'removed', id, NULL FROM bt
UNION SELECT 'competition_entries', 'removed', comp_id, owner FROM entries WHERE owner IN (SELECT username FROM names)
UNION SELECT 'competitions', 'cleared', id, NULL FROM competitions WHERE owner IN (SELECT username FROM names)
"""


def delete_users_cascade(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Delete the accounts that the account feed asks to delete, with their
    algorithms, backtests, best rows and entries; their competitions stay, without
    an owner and with ``edited_at`` stamped.

    The deletes go into the site store like any other change, so later batches keep to
    them. Returns each removed or cleared row as (table_name, action, id, owner). A username
    that another account still holds keeps its entries and competitions."""
    st = open_site_store(spark, root, store)
    old, old_entries = site_state(st), st.read("competition_entry").select("comp_id", "owner")
    apply_change_batch(st, account_changes=read_table(spark, root, "account_changes").where("op = 'delete'"))
    new = site_state(st)

    def report(table: str, action: str, rows: DataFrame, id_col: str = "id", owner: str | None = None) -> DataFrame:
        who = F.col(owner) if owner else F.lit(None).cast("string")
        return rows.select(F.lit(table).alias("table_name"), F.lit(action).alias("action"), F.col(id_col).alias("id"), who.alias("owner"))

    removed = lambda name: report(name, "removed", getattr(old, name)().where("id is not null").join(getattr(new, name)().select("id"), "id", "left_anti"))
    ownerless = new.competitions().where("owner is null").select("id")
    entries = st.read("competition_entry").select("comp_id", "owner")
    return (
        removed("accounts")
        .unionByName(removed("algorithms"))
        .unionByName(removed("backtests"))
        .unionByName(report("competition_entries", "removed", old_entries.join(entries, ["comp_id", "owner"], "left_anti"), "comp_id", "owner"))
        .unionByName(report("competitions", "cleared", old.competitions().where("owner is not null").join(ownerless, "id", "left_semi")))
        .distinct()
    )


def rename_usernames(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the account feed's requests for another username, in order, refusing those whose
    old name competitions or submissions refer to and those for a name that is held. Writes
    the new accounts and, as ``refused_renames``, the refused requests with the reason."""
    st = VersionedStore(spark, store or new_run_dir(spark, "site-store"))
    accounts = read_table(spark, root, "accounts")
    used = read_table(spark, root, "competitions").select("owner").unionByName(read_table(spark, root, "submissions").select("owner"))
    judged = materialize(spark, judge_renames(accounts, read_table(spark, root, "account_changes"), used.withColumnRenamed("owner", "username")), "renames")
    st.write_and_publish({"accounts": renamed(accounts, judged), "refused_renames": judged.where("reason is not null")})
    return st.read("accounts")
