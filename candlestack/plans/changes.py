"""Change-feed jobs: applying the backtest and algorithm feeds to the site
tables and keeping the best-backtest tables, the leaderboard and competition
entry links current.

The site store keeps the tables it began with, every batch of changes since as
a part of its own, both best tables and the competition entries. A batch adds
its changes and publishes them together with the derived tables, so readers never
see base and derived tables out of step. Now and then a batch folds all changes
into new tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.functions.columns import ntz
from candlestack.operators import best_tables as B
from candlestack.operators import changes as X
from candlestack.operators import competitions as E
from candlestack.operators import rankings as R
from candlestack.plans.competitions import BUILD_COMPETITION_ENTRIES_SQL
from candlestack.session import new_run_dir
from candlestack.sources.store import VersionedStore, materialize, new_version
from candlestack.sources.tables import read_table

# Time of the run used to stamp edited_at in touch_edited_at.
TOUCH_NOW = dt.datetime(2024, 5, 1)

_BT = "id, algo, owner, result, score, code_snapshot, test_interval, test_start, test_end, created"
_BT_AFTER = ", ".join(f"after.{c} AS {c}" for c in _BT.split(", "))
_ALGO = "id, owner, title, code, created, edited_at, public"

# The backtest and algorithm tables after both feeds (seq order, upserts by id,
# deletes, and backtests removed with the algorithm they had when it was deleted).
APPLIED_TABLES_SQL = f"""
bch AS (SELECT DISTINCT * FROM backtest_changes),
ach AS (SELECT DISTINCT * FROM algorithm_changes),
blast AS (
  SELECT CASE WHEN op = 'delete' THEN before.id ELSE after.id END AS key, * FROM bch
  WHERE (CASE WHEN op = 'delete' THEN before.id ELSE after.id END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
bstate AS (
  SELECT {_BT}, CAST(NULL AS BIGINT) AS last_seq FROM backtests
  WHERE id NOT IN (SELECT key FROM blast)
  UNION ALL
  SELECT {_BT_AFTER}, seq AS last_seq FROM blast WHERE op <> 'delete'),
adel AS (
  SELECT before.id AS algo, max(seq) AS del_seq FROM ach
  WHERE op = 'delete' AND before.id IS NOT NULL GROUP BY 1),
bt_final AS (
  SELECT {", ".join("s." + c for c in _BT.split(", "))} FROM bstate s LEFT JOIN adel d ON d.algo = s.algo
  WHERE d.del_seq IS NULL OR (s.last_seq IS NOT NULL AND s.last_seq > d.del_seq)),
alast AS (
  SELECT CASE WHEN op = 'delete' THEN before.id ELSE after.id END AS key, * FROM ach
  WHERE (CASE WHEN op = 'delete' THEN before.id ELSE after.id END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
algo_final AS (
  SELECT {_ALGO} FROM algorithms WHERE id NOT IN (SELECT key FROM alast)
  UNION ALL
  SELECT after.id, after.owner, after.title, after.code, after.created,
         CASE WHEN op = 'update' THEN changed_at ELSE after.edited_at END, after.public
  FROM alast WHERE op <> 'delete')
"""

APPLY_BACKTEST_CHANGES_SQL = f"WITH {APPLIED_TABLES_SQL} SELECT * FROM bt_final"

APPLY_ALGORITHM_CHANGES_SQL = f"WITH {APPLIED_TABLES_SQL} SELECT * FROM algo_final"

_BEST_ALGO_OVER = """
SELECT algo AS algo_id, id AS backtest_id, score, created FROM (
  SELECT *, row_number() OVER (PARTITION BY algo ORDER BY score DESC, created DESC, id) AS r
  FROM {bt} WHERE score IS NOT NULL AND result IS NOT NULL AND algo IN (SELECT id FROM {algos})
) WHERE r = 1
"""

_BEST_USER_OVER = """
SELECT owner, id AS backtest_id, algo, score, created FROM (
  SELECT *, row_number() OVER (PARTITION BY owner ORDER BY score DESC, created DESC, id) AS r
  FROM {bt} WHERE score IS NOT NULL AND result IS NOT NULL
    AND algo IN (SELECT id FROM {algos} WHERE public)
    AND owner IN (SELECT id FROM accounts WHERE id IS NOT NULL)
) WHERE r = 1
"""

REFRESH_BEST_TABLES_SQL = f"""
WITH {APPLIED_TABLES_SQL}
SELECT 'algo' AS scope, algo_id AS key_id, backtest_id, score, created
FROM ({_BEST_ALGO_OVER.format(bt="bt_final", algos="algo_final")})
UNION ALL
SELECT 'user', owner, backtest_id, score, created
FROM ({_BEST_USER_OVER.format(bt="bt_final", algos="algo_final")})
"""

REFRESH_LEADERBOARD_SQL = f"""
WITH {APPLIED_TABLES_SQL},
best AS ({_BEST_USER_OVER.format(bt="bt_final", algos="algo_final")}),
names AS (SELECT id, min(username) AS username FROM accounts WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, created DESC, owner) AS INTEGER) AS rank,
       owner, n.username, backtest_id, score, created
FROM best LEFT JOIN names n ON n.id = best.owner
ORDER BY score DESC, created DESC, owner
LIMIT 100
"""

VISIBILITY_CHANGES_SQL = """
SELECT seq, after.id AS id, after.owner AS owner, after.public AS public, changed_at
FROM (SELECT DISTINCT * FROM algorithm_changes)
WHERE op = 'update' AND before.public IS NOT NULL AND after.public IS NOT NULL
  AND before.public <> after.public
"""

TOUCH_EDITED_AT_SQL = """
WITH u AS (
  SELECT * FROM (SELECT DISTINCT * FROM algorithm_changes)
  WHERE op = 'update' AND after.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY after.id ORDER BY seq DESC) = 1)
SELECT a.id,
       CASE WHEN u.seq IS NULL THEN a.owner ELSE u.after.owner END AS owner,
       CASE WHEN u.seq IS NULL THEN a.title ELSE u.after.title END AS title,
       CASE WHEN u.seq IS NULL THEN a.code ELSE u.after.code END AS code,
       CASE WHEN u.seq IS NULL THEN a.created ELSE u.after.created END AS created,
       CASE WHEN u.seq IS NULL THEN a.edited_at ELSE TIMESTAMP '2024-05-01 00:00:00' END AS edited_at,
       CASE WHEN u.seq IS NULL THEN a.public ELSE u.after.public END AS public
FROM algorithms a LEFT JOIN u ON u.after.id = a.id
"""

DELETE_ALGORITHMS_CASCADE_SQL = """
WITH d AS (SELECT DISTINCT before.id AS id FROM algorithm_changes
           WHERE op = 'delete' AND before.id IS NOT NULL)
SELECT 'algorithms' AS table_name, id FROM algorithms WHERE id IN (SELECT id FROM d)
UNION ALL
SELECT 'backtests', id FROM backtests WHERE algo IN (SELECT id FROM d)
"""

_UPSERTED_SQL = f"""
ups AS (
  SELECT {_BT_AFTER} FROM (SELECT DISTINCT * FROM backtest_changes)
  WHERE op IN ('insert', 'update') AND after.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY after.id ORDER BY seq DESC) = 1),
bt_up AS (
  SELECT {_BT} FROM backtests WHERE id NOT IN (SELECT id FROM ups)
  UNION ALL SELECT {_BT} FROM ups)
"""

_DELETED_SQL = f"""
bt_del AS (
  SELECT {_BT} FROM backtests WHERE id NOT IN (
    SELECT before.id FROM backtest_changes WHERE op = 'delete' AND before.id IS NOT NULL))
"""

_FLIPPED_SQL = """
algo_flip AS (
  SELECT id, owner, title, code, created, edited_at,
         CASE WHEN id IN (
           SELECT after.id FROM algorithm_changes
           WHERE op = 'update' AND before.public = {before} AND after.public = {after}
             AND after.id IS NOT NULL) THEN {after} ELSE public END AS public
  FROM algorithms)
"""

BEST_ALGO_ON_UPSERT_SQL = f"""
WITH {_UPSERTED_SQL}
SELECT algo_id, backtest_id, score FROM ({_BEST_ALGO_OVER.format(bt="bt_up", algos="algorithms")})
"""

BEST_ALGO_ON_DELETE_SQL = f"""
WITH {_DELETED_SQL}
SELECT algo_id, backtest_id, score FROM ({_BEST_ALGO_OVER.format(bt="bt_del", algos="algorithms")})
"""

BEST_USER_ON_UPSERT_SQL = f"""
WITH {_UPSERTED_SQL}
SELECT owner, backtest_id, score FROM ({_BEST_USER_OVER.format(bt="bt_up", algos="algorithms")})
"""

BEST_USER_ON_DELETE_SQL = f"""
WITH {_DELETED_SQL}
SELECT owner, backtest_id, score FROM ({_BEST_USER_OVER.format(bt="bt_del", algos="algorithms")})
"""

BEST_USER_ON_PUBLISH_SQL = f"""
WITH {_FLIPPED_SQL.format(before="false", after="true")}
SELECT owner, backtest_id, score FROM ({_BEST_USER_OVER.format(bt="backtests", algos="algo_flip")})
"""

BEST_USER_ON_UNPUBLISH_SQL = f"""
WITH {_FLIPPED_SQL.format(before="true", after="false")}
SELECT owner, backtest_id, score FROM ({_BEST_USER_OVER.format(bt="backtests", algos="algo_flip")})
"""


ENTRIES_AFTER_DELETES_SQL = f"""
WITH {APPLIED_TABLES_SQL},
e AS ({BUILD_COMPETITION_ENTRIES_SQL})
SELECT comp_id, owner,
       CASE WHEN backtest_id IN (SELECT id FROM bt_final) THEN backtest_id END AS backtest_id,
       CASE WHEN backtest_algo IN (SELECT id FROM algo_final) THEN backtest_algo END AS backtest_algo,
       result, score, code_snapshot, test_interval, test_start, test_end, created
FROM e
"""

APPLY_COMPETITION_CHANGES_SQL = """
WITH last AS (
  SELECT CASE WHEN op = 'delete' THEN before.id ELSE after.id END AS key, * FROM competition_changes
  WHERE (CASE WHEN op = 'delete' THEN before.id ELSE after.id END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT * FROM competitions WHERE id NOT IN (SELECT key FROM last)
UNION ALL
SELECT after.id, after.title, after.description, after.owner, after.created,
       CASE WHEN op = 'update' THEN changed_at ELSE after.edited_at END,
       after.end_time, after.test_start, after.test_end
FROM last WHERE op <> 'delete'
"""

# Tables as they were taken over, and the feeds of changes since.
FEEDS = {"backtests": "backtest_changes", "algorithms": "algorithm_changes", "accounts": "account_changes", "competitions": "competition_changes"}


def site_state(store: VersionedStore) -> X.SiteState:
    """The site tables of a store: the snapshot it began with and all changes since."""
    tables = {name: store.read(f"base_{name}") for name in FEEDS}
    return X.SiteState(tables, {name: store.read(feed) for name, feed in FEEDS.items() if store.has(feed)})


def open_site_store(spark: SparkSession, root: str, store: str | None = None) -> VersionedStore:
    """The site store under ``store``; a new store starts from the snapshot tables."""
    st = VersionedStore(spark, store or new_run_dir(spark, "site-store"))
    if st.has("base_backtests"):
        return st
    tables = {name: read_table(spark, root, name) for name in FEEDS}
    backtests, algorithms, accounts = tables["backtests"], tables["algorithms"], tables["accounts"]
    entries = E.build_entries(read_table(spark, root, "submissions"), tables["competitions"], backtests, accounts)
    version = new_version()
    paths = {f"base_{name}": st.write(f"base_{name}", table, version) for name, table in tables.items()}
    paths["base_entries"] = paths["competition_entry"] = st.write("base_entries", entries, version)
    paths["best_algo"] = st.write("best_algo", R.best_algo_backtest(backtests, algorithms), version)
    paths["best_user"] = st.write("best_user", R.best_user_backtest(backtests, algorithms, accounts), version)
    st.publish(version, paths, props={"last_seq": None, "folded_seq": None})
    return st


def _ranked(spark: SparkSession, state: X.SiteState) -> tuple[DataFrame, DataFrame]:
    """The few short columns of backtests and algorithms that decide which is best, written
    once, as several joins read them."""
    has_result = F.when(F.col("result").isNotNull(), F.lit("")).alias("result")
    backtests = state.backtests().select("id", "algo", "owner", "score", has_result, "created")
    return materialize(spark, backtests, "backtests"), materialize(spark, state.algorithms().select("id", "owner", "public"), "algorithms")


def _affected(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame], changed: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The algorithms and owners whose best backtest a batch may change."""
    none = new[0].select("id").limit(0)
    ids = {name: feed.select(X.event_key().alias("id")).where("id is not null").distinct() for name, feed in changed.items()}
    # An algorithm counts only if it came, went, or turned public or private.
    before, after = old[1].select("id", F.col("public").alias("was"), F.lit(1).alias("old")), new[1].select("id", F.col("public").alias("is"), F.lit(1).alias("new"))
    flipped = before.join(after, "id", "full").where("not (was <=> is and old <=> new)").select(F.col("id").alias("algo"))
    users = ids["accounts"].withColumnRenamed("id", "owner") if "accounts" in ids else None
    return B.affected_keys(old[0], new[0], ids.get("backtests", none), flipped, users)


def current_entries(entries: DataFrame, state: X.SiteState) -> DataFrame:
    """Competition entries without those of deleted competitions and of names that went, and
    with links only to what still exists."""
    left = entries.join(state.deleted_competitions(), "comp_id", "left_anti").join(state.gone_names().select("owner"), "owner", "left_anti")
    return left.select(entries.columns)


def apply_change_batch(
    store: VersionedStore,
    backtest_changes: DataFrame | None = None,
    algorithm_changes: DataFrame | None = None,
    account_changes: DataFrame | None = None,
    competition_changes: DataFrame | None = None,
    props: dict | None = None,
    fold: bool = False,
) -> str:
    """Add one batch of feed rows to the store and publish, all at once, the new changes,
    both best tables with only the affected keys recomputed, and the entries.

    Only the batch itself is written, not the tables it changes; readers combine them.
    ``fold`` says that the feeds are complete up to the last ``seq`` here: the tables are
    then written whole, and rows up to that ``seq`` are skipped if they come again."""
    old = site_state(store)
    folded = store.props("base_backtests").get("folded_seq")
    given = dict(zip(FEEDS, (backtest_changes, algorithm_changes, account_changes, competition_changes)))
    fresh = {name: feed if folded is None else feed.where(F.col("seq") > folded) for name, feed in given.items() if feed is not None}
    last = {name: feed.agg(F.max("seq")).first()[0] for name, feed in fresh.items()}
    version = new_version()
    tables = [f"base_{name}" for name in (*FEEDS, "entries")] + [feed for feed in FEEDS.values() if store.has(feed)]
    paths = {name: store.current_entry(name)["path"] for name in [*tables, "best_algo", "best_user"]}
    changed = {name: feed for name, feed in fresh.items() if last[name] is not None}
    for name, feed in changed.items():
        paths[FEEDS[name]] = store.add(FEEDS[name], feed, version)
    read = lambda name: store.spark.read.parquet(*paths[name].split("\n"))
    new = X.SiteState(old.tables, {name: read(feed) for name, feed in FEEDS.items() if feed in paths})
    if changed:
        ranked = _ranked(store.spark, new)
        keys = [materialize(store.spark, k, "affected") for k in _affected(_ranked(store.spark, old), ranked, changed)]
        best = B.refresh_best(store.read("best_algo"), store.read("best_user"), *ranked, new.accounts(), *keys)
        paths["best_algo"], paths["best_user"] = (store.write(name, table, version) for name, table in zip(("best_algo", "best_user"), best))
    entries = current_entries(store.read("base_entries"), new)
    seqs = [store.props("base_backtests").get("last_seq"), *last.values()]
    last_seq = max((int(s) for s in seqs if s is not None), default=None)
    if fold:
        paths = {name: path for name, path in paths.items() if name not in FEEDS.values()}
        for name in FEEDS:
            paths[f"base_{name}"] = store.write(f"base_{name}", getattr(new, name)(), version)
        paths["base_entries"] = store.write("base_entries", entries, version)
        new = X.SiteState({name: read(f"base_{name}") for name in FEEDS})
        entries = read("base_entries")
        folded = last_seq
    left = ranked if changed else (new.backtests(), new.algorithms())
    paths["competition_entry"] = store.write("competition_entry", E.clear_links(entries, *left), version)
    gone = [feed for feed in FEEDS.values() if feed not in paths and store.has(feed)]
    store.publish(version, paths, props={"last_seq": last_seq, "folded_seq": folded, **(props or {})}, dropped=gone)
    return version


def _applied_store(spark: SparkSession, root: str, store: str | None = None) -> VersionedStore:
    st = open_site_store(spark, root, store)
    apply_change_batch(st, read_table(spark, root, "backtest_changes"), read_table(spark, root, "algorithm_changes"))
    return st


def apply_site_changes(spark: SparkSession, root: str, store: str | None = None, first: int | None = None, last: int | None = None) -> DataFrame:
    """Apply the account, algorithm, backtest and competition feeds in one order, with all
    that goes or changes along, and publish the new tables together. Of the accounts' feed
    only deletes apply. ``first`` and ``last`` bound the ``seq`` of a batch; batches must come
    in order. Returns what is left as (table_name, id, owner, edited_at)."""
    st = open_site_store(spark, root, store)
    within = F.coalesce(F.col("seq") >= first if first is not None else F.lit(True), F.lit(False))
    within = within & (F.col("seq") <= last if last is not None else F.lit(True))
    apply_change_batch(st, **{feed: read_table(spark, root, feed).where(within) for feed in FEEDS.values()}, fold=True)
    return site_rows(site_state(st))


def site_rows(state: X.SiteState) -> DataFrame:
    """All rows of the four site tables as (table_name, id, owner, edited_at)."""
    none = F.lit(None).cast("timestamp_ntz")
    columns = {
        "accounts": (state.accounts(), "username", none),
        "algorithms": (state.algorithms(), "owner", F.col("edited_at")),
        "backtests": (state.backtests(), "owner", none),
        "competitions": (state.competitions(), "owner", F.col("edited_at")),
    }
    parts = [t.select(F.lit(name).alias("table_name"), "id", F.col(owner).cast("string").alias("owner"), at.alias("edited_at")) for name, (t, owner, at) in columns.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def apply_competition_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The current competitions after their feed, ``edited_at`` stamped at each update; the
    entries of deleted competitions go with them."""
    st = open_site_store(spark, root, store)
    apply_change_batch(st, competition_changes=read_table(spark, root, "competition_changes"))
    return site_state(st).competitions()


def apply_backtest_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The current backtests after both change feeds, cascades included."""
    return site_state(_applied_store(spark, root, store)).backtests()


def apply_algorithm_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The current algorithms after the feed, ``edited_at`` stamped at each update."""
    return site_state(_applied_store(spark, root, store)).algorithms()


def refresh_best_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Both best-backtest tables after a change batch, as (scope, key_id, ...)."""
    st = _applied_store(spark, root, store)
    return B.scoped(st.read("best_algo"), st.read("best_user"))


def refresh_leaderboard(spark: SparkSession, root: str, store: str | None = None, k: int = 100) -> DataFrame:
    """The top-``k`` leaderboard published after a change batch."""
    st = _applied_store(spark, root, store)
    top = materialize(spark, R.top_users(st.read("best_user"), k), "leaderboard-top")
    board = R.leaderboard(top, read_table(spark, root, "accounts"), k)
    st.write_and_publish({"leaderboard": board.select("rank", "owner", "username", "backtest_id", "score", "created")})
    return st.read("leaderboard")


def entries_after_deletes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Competition entries after the change feeds, links to removed backtests
    and algorithms cleared and every other value kept."""
    return _applied_store(spark, root, store).read("competition_entry")


def delete_algorithms_cascade(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply only the algorithm deletes of the feed to the snapshot, publish the
    new tables, and report every removed algorithm and backtest row."""
    st = open_site_store(spark, root, store)
    before = site_state(st)
    old_algos, old_backtests = before.algorithms(), before.backtests()
    deletes = read_table(spark, root, "algorithm_changes").where(F.col("op") == "delete")
    apply_change_batch(st, algorithm_changes=deletes)
    after = site_state(st)
    removed_algos = old_algos.select("id").join(after.algorithms().select("id"), "id", "left_anti")
    removed_backtests = old_backtests.select("id").join(after.backtests().select("id"), "id", "left_anti")
    return removed_algos.select(F.lit("algorithms").alias("table_name"), "id").unionByName(
        removed_backtests.select(F.lit("backtests").alias("table_name"), "id")
    )


def visibility_changes(spark: SparkSession, root: str) -> DataFrame:
    """Algorithm updates that flipped between public and private."""
    return X.visibility_changes(read_table(spark, root, "algorithm_changes"))


def touch_edited_at(spark: SparkSession, root: str, now: dt.datetime = TOUCH_NOW) -> DataFrame:
    """Algorithm updates applied with ``edited_at`` stamped at the run's time."""
    return X.touch_edited_at(
        read_table(spark, root, "algorithms"), read_table(spark, root, "algorithm_changes"), ntz(now)
    )


def best_algo_on_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Best backtest per algorithm after the feed's inserts and updates."""
    backtests = read_table(spark, root, "backtests")
    algorithms = read_table(spark, root, "algorithms")
    upserts = materialize(spark, X.upserted_backtests(read_table(spark, root, "backtest_changes")), "upserts")
    best = materialize(spark, R.best_algo_backtest(backtests, algorithms), "best-algo")
    out = B.best_algo_on_upsert(best, X.with_upserts(backtests, upserts), algorithms, upserts)
    return out.select("algo_id", "backtest_id", "score")


def best_algo_on_delete(spark: SparkSession, root: str) -> DataFrame:
    """Best backtest per algorithm after the feed's deletes."""
    backtests = read_table(spark, root, "backtests")
    algorithms = read_table(spark, root, "algorithms")
    deleted = X.deleted_backtest_ids(read_table(spark, root, "backtest_changes"))
    best = materialize(spark, R.best_algo_backtest(backtests, algorithms), "best-algo")
    remaining = backtests.join(deleted, "id", "left_anti")
    return B.best_algo_on_delete(best, remaining, algorithms, deleted).select("algo_id", "backtest_id", "score")


def best_user_on_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Best public backtest per user after the feed's inserts and updates."""
    backtests = read_table(spark, root, "backtests")
    algorithms = read_table(spark, root, "algorithms")
    accounts = read_table(spark, root, "accounts")
    upserts = materialize(spark, X.upserted_backtests(read_table(spark, root, "backtest_changes")), "upserts")
    best = materialize(spark, R.best_user_backtest(backtests, algorithms, accounts), "best-user")
    out = B.best_user_on_upsert(best, X.with_upserts(backtests, upserts), algorithms, accounts, upserts)
    return out.select("owner", "backtest_id", "score")


def best_user_on_delete(spark: SparkSession, root: str) -> DataFrame:
    """Best public backtest per user after the feed's deletes."""
    backtests = read_table(spark, root, "backtests")
    algorithms = read_table(spark, root, "algorithms")
    accounts = read_table(spark, root, "accounts")
    deleted = X.deleted_backtest_ids(read_table(spark, root, "backtest_changes"))
    best = materialize(spark, R.best_user_backtest(backtests, algorithms, accounts), "best-user")
    remaining = backtests.join(deleted, "id", "left_anti")
    out = B.best_user_on_delete(best, remaining, algorithms, accounts, deleted)
    return out.select("owner", "backtest_id", "score")


def best_user_on_publish(spark: SparkSession, root: str) -> DataFrame:
    """Best public backtest per user after algorithms turned public."""
    backtests = read_table(spark, root, "backtests")
    algorithms = read_table(spark, root, "algorithms")
    accounts = read_table(spark, root, "accounts")
    flips = X.published_ids(read_table(spark, root, "algorithm_changes"), public=True)
    best = materialize(spark, R.best_user_backtest(backtests, algorithms, accounts), "best-user")
    now_public = X.set_public(algorithms, flips, True)
    out = B.best_user_on_publish(best, backtests, now_public, accounts, flips)
    return out.select("owner", "backtest_id", "score")


def best_user_on_unpublish(spark: SparkSession, root: str) -> DataFrame:
    """Best public backtest per user after algorithms turned private."""
    backtests = read_table(spark, root, "backtests")
    algorithms = read_table(spark, root, "algorithms")
    accounts = read_table(spark, root, "accounts")
    flips = X.published_ids(read_table(spark, root, "algorithm_changes"), public=False)
    best = materialize(spark, R.best_user_backtest(backtests, algorithms, accounts), "best-user")
    now_private = X.set_public(algorithms, flips, False)
    out = B.best_user_on_unpublish(best, backtests, now_private, accounts, flips)
    return out.select("owner", "backtest_id", "score")
