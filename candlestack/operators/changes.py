"""Change feeds of accounts, algorithms, backtests and competitions.

A feed row is ``(seq, op, changed_at, before, after)``; ``op`` is insert, update or
delete, and one increasing ``seq`` orders all feeds. Rows with the same ``seq`` are copies.

Tables are brought up to date by resolving all changes at once, not by replaying them:

* every row id keeps only its latest event by ``seq`` (an upsert carries the ``after``
  values, a delete leaves a tombstone); the snapshot row ranks below any event;
* what is deleted along with another row is found from the ``seq`` of that delete. An
  algorithm delete removes the backtests whose latest event is older. An account delete
  removes older backtests and algorithms of that owner, and the backtests of every
  algorithm that was theirs *at that moment*, whoever owned it before or after;
* a competition loses its owner when the last account with that name goes, unless a later
  event names an owner again.

All of these are maxima or minima over sets of events, so the result depends neither on
the order in which events arrive, nor on how feeds are split into batches, nor on replays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.frames import broadcast_if_small, latest_per_key
from candlestack.schemas import ALGORITHMS, BACKTESTS, COMPETITIONS

BACKTEST_COLUMNS = tuple(BACKTESTS.fieldNames())
ALGORITHM_COLUMNS = tuple(ALGORITHMS.fieldNames())
COMPETITION_COLUMNS = tuple(COMPETITIONS.fieldNames())


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Each change once: rows that share ``seq`` are copies."""
    return feed.dropDuplicates(["seq"])


def event_key() -> Column:
    """The row an event is about: ``before.id`` for a delete, else ``after.id``."""
    return F.when(F.col("op") == "delete", F.col("before.id")).otherwise(F.col("after.id"))


def _log_rows(feed: DataFrame, columns: tuple[str, ...], stamp_updates: bool) -> DataFrame:
    """Feed rows as log rows: the row's columns (null for a delete), ``last_seq``
    and a ``deleted`` flag. With ``stamp_updates`` an update's ``edited_at`` is
    its ``changed_at``, as the site stamps it. Copies stay; they never change a maximum."""
    is_delete = F.col("op") == "delete"
    values = []
    for name in columns:
        if name == "id":
            values.append(event_key().alias("id"))
            continue
        value = F.col(f"after.{name}")
        if stamp_updates and name == "edited_at":
            value = F.when(F.col("op") == "update", F.col("changed_at")).otherwise(value)
        values.append(F.when(is_delete, F.lit(None)).otherwise(value).alias(name))
    return (
        feed.where(event_key().isNotNull())
        .select(*values, F.col("seq").alias("last_seq"), (F.col("op") == "delete").alias("deleted"))
    )


def backtest_log_rows(feed: DataFrame) -> DataFrame:
    return _log_rows(feed, BACKTEST_COLUMNS, stamp_updates=False)


def algorithm_log_rows(feed: DataFrame) -> DataFrame:
    return _log_rows(feed, ALGORITHM_COLUMNS, stamp_updates=True)


def snapshot_log(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Snapshot rows as log rows that rank below every event."""
    return table.select(
        *columns, F.lit(None).cast("long").alias("last_seq"), F.lit(False).alias("deleted")
    )


def compact(log: DataFrame) -> DataFrame:
    """The latest log row per id (snapshot rows, with no ``seq``, rank last)."""
    return latest_per_key(log, ["id"], [F.desc_nulls_last("last_seq")])


def fold(log: DataFrame, events: DataFrame) -> DataFrame:
    """``log`` with a batch of event rows folded in. Only the ids the batch
    touches are ranked again; the other rows pass through an anti-join on those
    ids (broadcast when a count shows them small), so the whole log is scanned
    but not shuffled."""
    touched = broadcast_if_small(events.select("id").distinct())
    untouched = log.join(touched, "id", "left_anti")
    contested = log.join(touched, "id", "left_semi").unionByName(events)
    return untouched.unionByName(compact(contested))


def _deletes(feed: DataFrame, key: str) -> DataFrame:
    """The delete events of a feed: the deleted id as ``key``, ``del_seq`` and ``del_at``."""
    gone = feed.where((F.col("op") == "delete") & F.col("before.id").isNotNull())
    return gone.select(F.col("before.id").alias(key), F.col("seq").alias("del_seq"), F.col("changed_at").alias("del_at"))


def _outlived(rows: DataFrame, deletes: DataFrame, key: str) -> DataFrame:
    """Rows (with ``last_seq``) whose latest event is later than every delete of their ``key``."""
    latest = deletes.groupBy(key).agg(F.max("del_seq").alias("del_seq"))
    joined = rows.join(latest, key, "left")
    return joined.where(F.col("del_seq").isNull() | (F.col("last_seq") > F.col("del_seq"))).drop("del_seq")


@dataclass
class SiteState:
    """Snapshot tables and the changes since, each by table name. Tables and feeds that a
    job has no use for can be left out."""

    tables: dict[str, DataFrame]
    changes: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_snapshot(cls, backtests: DataFrame, algorithms: DataFrame, accounts: DataFrame | None = None, competitions: DataFrame | None = None) -> "SiteState":
        tables = {"backtests": backtests, "algorithms": algorithms, "accounts": accounts, "competitions": competitions}
        return cls({k: v for k, v in tables.items() if v is not None})

    def merge(
        self,
        backtest_changes: DataFrame | None = None,
        algorithm_changes: DataFrame | None = None,
        account_changes: DataFrame | None = None,
        competition_changes: DataFrame | None = None,
    ) -> "SiteState":
        """The state with more feed rows, which may be older than those it has."""
        new = {"backtests": backtest_changes, "algorithms": algorithm_changes, "accounts": account_changes, "competitions": competition_changes}
        changes = dict(self.changes)
        for name, feed in new.items():
            if feed is not None:
                changes[name] = changes[name].unionByName(feed) if name in changes else feed
        return SiteState(self.tables, changes)

    def _latest(self, name: str, columns: tuple[str, ...], stamp_updates: bool) -> DataFrame:
        """The latest row per id that isn't deleted, with the ``last_seq`` of its event."""
        log = snapshot_log(self.tables[name], columns)
        if name in self.changes:
            log = fold(log, _log_rows(self.changes[name], columns, stamp_updates))
        return log.where(~F.col("deleted")).drop("deleted")

    def _account_deletes(self, key: str = "owner") -> DataFrame | None:
        return _deletes(self.changes["accounts"], key) if "accounts" in self.changes else None

    def accounts(self) -> DataFrame:
        """Accounts that no change deletes; requests to rename them are not applied."""
        gone = self._account_deletes("id")
        return self.tables["accounts"] if gone is None else self.tables["accounts"].join(gone.select("id").distinct(), "id", "left_anti").select(self.tables["accounts"].columns)

    def algorithms(self) -> DataFrame:
        """Current algorithms."""
        rows, gone = self._latest("algorithms", ALGORITHM_COLUMNS, stamp_updates=True), self._account_deletes()
        return (rows if gone is None else _outlived(rows, gone, "owner")).select(*ALGORITHM_COLUMNS)

    def _algorithm_removals(self) -> DataFrame | None:
        """``algo, del_seq``: when algorithms were deleted, by themselves or with their owner."""
        removed = []
        if "algorithms" in self.changes:
            removed.append(_deletes(self.changes["algorithms"], "algo").select("algo", "del_seq"))
        owners = self._account_deletes()
        if owners is not None:
            held = self.tables["algorithms"].select("id", "owner", F.lit(-1).cast("long").alias("since"), F.lit(None).cast("long").alias("until"))
            if "algorithms" in self.changes:
                events = _log_rows(self.changes["algorithms"], ("id", "owner"), stamp_updates=False).select("id", "owner", F.col("last_seq").alias("since"))
                touched = events.select("id").distinct()
                following = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
                moved = held.drop("until").join(touched, "id", "left_semi").unionByName(events).withColumn("until", following)
                held = held.join(touched, "id", "left_anti").unionByName(moved)
            while_held = (F.col("del_seq") > F.col("since")) & (F.col("until").isNull() | (F.col("del_seq") < F.col("until")))
            # Only the first delete meets the algorithm; a later one finds it gone.
            first = held.join(owners, "owner").where(while_held).groupBy("id", "since").agg(F.min("del_seq").alias("del_seq"))
            removed.append(first.select(F.col("id").alias("algo"), "del_seq"))
        if not removed:
            return None
        return removed[0] if len(removed) == 1 else removed[0].unionByName(removed[1])

    def backtests(self) -> DataFrame:
        """Current backtests: not deleted, and not removed with their algorithm or owner."""
        rows = self._latest("backtests", BACKTEST_COLUMNS, stamp_updates=False)
        for gone, key in ((self._algorithm_removals(), "algo"), (self._account_deletes(), "owner")):
            if gone is not None:
                rows = _outlived(rows, gone, key)
        return rows.select(*BACKTEST_COLUMNS)

    def gone_names(self) -> DataFrame:
        """``owner, del_seq, del_at``: usernames that no account holds any more, and the delete
        that took the last one."""
        accounts, gone = self.tables["accounts"], self._account_deletes("id")
        if gone is None:
            return accounts.select(F.col("username").alias("owner"), F.lit(None).cast("long").alias("del_seq"), F.lit(None).cast("timestamp_ntz").alias("del_at")).limit(0)
        first = gone.groupBy("id").agg(F.min(F.struct("del_seq", "del_at")).alias("gone"))
        lost = accounts.join(first, "id", "left_semi").select("username").distinct()
        holders = accounts.select("id", "username").join(lost, "username", "left_semi").join(first, "id", "left")
        names = holders.groupBy(F.col("username").alias("owner")).agg(F.count(F.lit(1)).alias("_n"), F.count("gone").alias("_lost"), F.max("gone").alias("gone"))
        return names.where("_n = _lost").select("owner", "gone.del_seq", "gone.del_at")

    def competitions(self) -> DataFrame:
        """Current competitions; one whose owner went has no owner and the time of that delete
        as ``edited_at``."""
        rows = self._latest("competitions", COMPETITION_COLUMNS, stamp_updates=True)
        if "accounts" not in self.changes:
            return rows.select(*COMPETITION_COLUMNS)
        cleared = F.col("del_seq").isNotNull() & (F.col("last_seq").isNull() | (F.col("last_seq") < F.col("del_seq")))
        new = {"owner": F.when(~cleared, F.col("owner")), "edited_at": F.when(cleared, F.col("del_at")).otherwise(F.col("edited_at"))}
        return rows.join(self.gone_names(), "owner", "left").select(*(new.get(c, F.col(c)).alias(c) for c in COMPETITION_COLUMNS))

    def deleted_competitions(self) -> DataFrame:
        """``comp_id`` of every competition that was ever deleted."""
        if "competitions" not in self.changes:
            return self.tables["competitions"].select(F.col("id").alias("comp_id")).limit(0)
        return _deletes(self.changes["competitions"], "comp_id").select("comp_id").distinct()


def apply_algorithm_changes(algorithms: DataFrame, changes: DataFrame) -> DataFrame:
    """The algorithm table after the feed: upserts by id, deletes, and
    ``edited_at`` stamped with ``changed_at`` at every update."""
    log = snapshot_log(algorithms, ALGORITHM_COLUMNS).unionByName(algorithm_log_rows(changes))
    return compact(log).where(~F.col("deleted")).select(*ALGORITHM_COLUMNS)


def apply_backtest_changes(
    backtests: DataFrame, algorithms: DataFrame, backtest_changes: DataFrame, algorithm_changes: DataFrame
) -> DataFrame:
    """The backtest table after both feeds, cascaded deletes included."""
    return SiteState.from_snapshot(backtests, algorithms).merge(backtest_changes, algorithm_changes).backtests()


def visibility_changes(changes: DataFrame) -> DataFrame:
    """Algorithm updates that flipped ``public``: true for a publish, false for
    an unpublish."""
    return (
        distinct_changes(changes)
        .where(
            (F.col("op") == "update")
            & F.col("before.public").isNotNull()
            & F.col("after.public").isNotNull()
            & (F.col("before.public") != F.col("after.public"))
        )
        .select(
            "seq",
            F.col("after.id").alias("id"),
            F.col("after.owner").alias("owner"),
            F.col("after.public").alias("public"),
            "changed_at",
        )
    )


def touch_edited_at(table: DataFrame, changes: DataFrame, now: Column) -> DataFrame:
    """Apply update rows of a change feed (the latest per id) to ``table``
    (algorithms or competitions, keyed by ``id`` with an ``edited_at`` column)
    and stamp ``edited_at`` with ``now``, even when no value changed or the
    update carried another stamp. Updates of unknown ids are ignored."""
    updates = latest_per_key(
        distinct_changes(changes)
        .where((F.col("op") == "update") & F.col("after.id").isNotNull())
        .select(F.col("after.id").alias("_id"), "seq", "after"),
        ["_id"],
        [F.desc("seq")],
    )
    joined = table.join(updates, table["id"] == updates["_id"], "left")
    hit = F.col("_id").isNotNull()
    cols = []
    for name in table.columns:
        if name == "id":
            cols.append(table["id"])
        elif name == "edited_at":
            cols.append(F.when(hit, now).otherwise(table["edited_at"]).alias(name))
        else:
            cols.append(F.when(hit, F.col(f"after.{name}")).otherwise(table[name]).alias(name))
    return joined.select(*cols)


def upserted_backtests(changes: DataFrame) -> DataFrame:
    """The latest insert or update per backtest id, as backtest rows."""
    ups = distinct_changes(changes).where(
        F.col("op").isin("insert", "update") & F.col("after.id").isNotNull()
    )
    latest = latest_per_key(ups.select("seq", "after", F.col("after.id").alias("_id")), ["_id"], [F.desc("seq")])
    return latest.select(*[F.col(f"after.{c}").alias(c) for c in BACKTEST_COLUMNS])


def deleted_backtest_ids(changes: DataFrame) -> DataFrame:
    return (
        distinct_changes(changes)
        .where((F.col("op") == "delete") & F.col("before.id").isNotNull())
        .select(F.col("before.id").alias("id"))
        .distinct()
    )


def with_upserts(backtests: DataFrame, upserts: DataFrame) -> DataFrame:
    """Backtests with the given rows replacing (or adding) rows of the same id."""
    return backtests.join(upserts.select("id"), "id", "left_anti").unionByName(
        upserts.select(*BACKTEST_COLUMNS)
    )


def published_ids(changes: DataFrame, public: bool) -> DataFrame:
    """Ids of algorithms an update turned public (``public=True``) or private."""
    return (
        distinct_changes(changes)
        .where(
            (F.col("op") == "update")
            & (F.col("before.public") == F.lit(not public))
            & (F.col("after.public") == F.lit(public))
            & F.col("after.id").isNotNull()
        )
        .select(F.col("after.id").alias("algo"))
        .distinct()
    )


def set_public(algorithms: DataFrame, ids: DataFrame, public: bool) -> DataFrame:
    """Algorithms with ``public`` set for the listed ids, nothing else changed."""
    flagged = ids.select(F.col("algo").alias("_flip")).withColumn("_hit", F.lit(True))
    joined = algorithms.join(flagged, algorithms["id"] == flagged["_flip"], "left")
    return joined.select(
        *[
            F.when(F.col("_hit"), F.lit(public)).otherwise(F.col("public")).alias("public")
            if c == "public"
            else algorithms[c]
            for c in ALGORITHM_COLUMNS
        ]
    )
