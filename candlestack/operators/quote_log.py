"""Quotes and candles that only ever grow by what a change brought.

Each change adds one part with the quotes that became current or were deleted and one with
the candles that changed, and both become visible with one manifest file. Nothing stored is
replaced, so a stop at any point loses nothing, and a change writes in proportion to its own
size. Readers take the latest row per key; ``compact`` joins the parts now and then.

A deleted quote or candle is a row marked ``deleted``. The mark keeps the ``received_at`` and
``msg_id`` of the quote it stands for, so a redelivery doesn't bring the quote back, while a
correction received later does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestack.functions.columns import WIDTHS, bucket_start, week_of
from candlestack.functions.frames import broadcast_if_small, empty_frame, latest_per_key
from candlestack.operators.candles import CANDLE_COLUMNS
from candlestack.operators.quotes import STORED_QUOTE_COLUMNS, current_rows, split_feed
from candlestack.schemas import CANDLE, PRICES, QUOTE_FEED
from candlestack.sources.store import VersionedStore, new_version

# ``change`` numbers all changes; ``batch_id`` is set for those that a stream brought.
_MARKS = [T.StructField("deleted", T.BooleanType()), T.StructField("change", T.LongType())]
_WEEK = T.StructField("week", T.DateType())
_QUOTES = T.StructType([*(QUOTE_FEED[c] for c in STORED_QUOTE_COLUMNS), *_MARKS, _WEEK])
_CANDLES = T.StructType([T.StructField("width", T.StringType()), *CANDLE.fields, *_MARKS, T.StructField("batch_id", T.LongType()), _WEEK])


def _candle(side: str) -> Column:
    """The candle of a group's quotes before (``old``) or after (``now``) a change; null without any."""
    there = ~F.col(f"{side}_deleted")
    first, high, low, last = (F.col(f"{side}_{c}") for c in PRICES)
    at = F.when(there, F.col("time"))
    prices = F.min_by(first, at), F.max(F.when(there, high)), F.min(F.when(there, low)), F.max_by(last, at)
    return F.when(F.count(at) > 0, F.struct(*[p.alias(c) for p, c in zip(prices, PRICES)])).alias(side)


class QuoteLog:
    """Quotes and their candles of the given widths under one folder."""

    def __init__(self, spark: SparkSession, root: str, widths: Sequence[str] = tuple(WIDTHS)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.widths = [w for w in WIDTHS if w in widths]
        self.store = VersionedStore(spark, self.root)

    def _read(self, name: str, schema: T.StructType, weeks: list | None = None) -> DataFrame:
        rows = self.store.read(name, schema) if self.store.has(name) else empty_frame(self.spark, schema)
        return rows if weeks is None else rows.where(F.col("week").isin(weeks))

    def _props(self) -> dict:
        return self.store.props("quotes") if self.store.has("quotes") else {}

    def _latest_quotes(self, weeks: list | None = None) -> DataFrame:
        return latest_per_key(self._read("quotes", _QUOTES, weeks), ["symbol", "time"], [F.desc("change")])

    def quotes(self, weeks: list | None = None) -> DataFrame:
        """The current quotes, of the given weeks or all."""
        return self._latest_quotes(weeks).where("not deleted").select(*STORED_QUOTE_COLUMNS)

    def candles(self, width: str | None = None, weeks: list | None = None) -> DataFrame:
        """The current candles of one width or all, as ``width`` and the candle's columns."""
        rows = self.updates(weeks) if width is None else self.updates(weeks).where(F.col("width") == width)
        return latest_per_key(rows, ["width", "symbol", "candle"], [F.desc("change")]).where("not deleted").select("width", *CANDLE_COLUMNS)

    def updates(self, weeks: list | None = None) -> DataFrame:
        """Every change of a candle, with the ``change`` and ``batch_id`` that made it."""
        return self._read("candles", _CANDLES, weeks)

    def merge(self, batch: DataFrame, tickers: DataFrame, batch_id: int | None = None) -> None:
        """Take in a batch of feed rows, however late. A stream numbers its batches upwards;
        one that was published before is skipped. A quote that changes nothing stores nothing."""
        done = self._props().get("batch_id")
        if None not in (done, batch_id) and batch_id <= done:
            return
        weeks = Observation() if self.store.has("quotes") else None
        accepted, rejected = split_feed(batch, tickers, weeks)
        newer = current_rows(accepted).select(*STORED_QUOTE_COLUMNS)
        version = new_version()
        refused = {"rejected": self.store.add("rejected", rejected, version)}
        if weeks:
            rank = F.struct("received_at", "msg_id")
            known = self._latest_quotes(weeks.get["weeks"]).select("symbol", "time", rank.alias("known"))
            newer = newer.join(known, ["symbol", "time"], "left").where(F.col("known").isNull() | (rank > F.col("known")))
        self._apply(newer.select(*STORED_QUOTE_COLUMNS, F.lit(False).alias("deleted")), version, refused, batch_id)

    def replace_days(self, quotes: DataFrame, rejected: DataFrame | None = None) -> None:
        """Hold exactly ``quotes`` (one per symbol and time) for each symbol and day that they
        cover, deleting what else is stored there. Doing it again changes nothing. ``rejected``
        rows are set aside in ``rejected_days`` along with it."""
        day = F.to_date("time").alias("day")
        given = quotes.select("symbol", "time", F.struct(*PRICES).alias("given"))
        # Kept while it is in use, so that finding the weeks and the size doesn't read the quotes again.
        covered = quotes.select("symbol", day).distinct().persist()
        stored = self._read("quotes", _QUOTES, _weeks(covered, "day")).withColumn("day", day)
        near = stored.join(broadcast_if_small(covered), ["symbol", "day"], "left_semi")
        stored = latest_per_key(near, ["symbol", "time"], [F.desc("change")])
        held = stored.select("symbol", "time", "received_at", "msg_id", F.when(~F.col("deleted"), F.struct(*PRICES)).alias("held"))
        changed = held.join(given, ["symbol", "time"], "full").where(~F.col("held").eqNullSafe(F.col("given")))
        rows = changed.select("*", "given.*", F.col("given").isNull().alias("deleted"))
        version = new_version()
        refused = {} if rejected is None else {"rejected_days": self.store.add("rejected_days", rejected, version)}
        self._apply(rows.select(*STORED_QUOTE_COLUMNS, "deleted"), version, refused)
        covered.unpersist()

    def _apply(self, quotes: DataFrame, version: str, refused: dict[str, str], batch_id: int | None = None) -> None:
        """Store changed and deleted quotes with the candles that change by them, and publish
        both with the tables of ``refused`` rows (name -> written path)."""
        props = self._props()
        number = props.get("change", 0) + 1
        marks = F.lit(number).cast("long").alias("change")
        tables = {"quotes": self.store.add("quotes", quotes.select("*", marks), version, "time")}
        new = self.spark.read.schema(_QUOTES).parquet(self.store.table_path("quotes", version))
        days = new.groupBy("symbol", "week").agg(F.collect_set(F.to_date("time")).alias("days")).persist()
        weeks = _weeks(days, "week") if self.store.has("quotes") else []
        if weeks or not self.store.has("candles"):
            versions = self._versions(new, days, weeks, number) if weeks else _first_versions(new)
            candles = self._changed_candles(versions).select("*", marks, F.lit(batch_id).cast("long").alias("batch_id"))
            tables["candles"] = self.store.add("candles", candles, version, "candle", by_week=True)
        days.unpersist()
        self.store.publish(version, tables | refused, {"change": number, "batch_id": props.get("batch_id") if batch_id is None else batch_id})

    def _versions(self, new: DataFrame, days: DataFrame, weeks: list[dt.date], number: int) -> DataFrame:
        """The ``new`` quotes of change ``number`` and the stored ones near them, each as it is
        now and as it was before (``old``). Only ``days`` with a new quote are read, or their
        weeks for weekly candles."""
        columns = ["week", "symbol", "time", *PRICES, "deleted", "change"]
        near = F.array_contains("days", F.to_date("time")).alias("near")
        stored = self._read("quotes", _QUOTES, weeks).join(broadcast_if_small(days), ["symbol", "week"]).select(*columns, near)
        rows = stored.where(F.lit("1w" in self.widths) | F.col("near")).unionByName(new.select(*columns, F.lit(True).alias("near")))
        earlier = F.when(F.col("change") < number, F.col("change"))
        return rows.repartitionByRange("week", "symbol").groupBy("week", "symbol", "time").agg(
            F.max("near").alias("near"),
            *[F.max_by(c, order).alias(f"{side}_{c}") for side, order in (("now", F.col("change")), ("old", earlier)) for c in (*PRICES, "deleted")],
        )

    def _changed_candles(self, versions: DataFrame) -> DataFrame:
        """The candles of all widths that differ between the quotes as they are now and as they were.

        No candle reaches beyond its week, so the quotes of a symbol and week are brought
        together once, and every width is made there. The result lies by week, as it is stored."""
        for width in self.widths:
            versions = versions.withColumn(width, bucket_start("time", width))
        buckets = [F.when(F.col("near") | F.lit(w == "1w"), F.struct(F.lit(w).alias("width"), F.col(w).alias("candle"))) for w in self.widths]
        placed = versions.withColumn("bucket", F.explode(F.array_compact(F.array(*buckets)))).select("*", "bucket.*")
        sides = ["now", "old"] if "old_deleted" in versions.columns else ["now"]
        both = placed.groupBy("week", "symbol", "width", "candle").agg(*map(_candle, sides))
        changed = both.where(~F.col("now").eqNullSafe(F.col("old") if "old" in sides else F.lit(None)))
        return changed.select("width", "candle", "symbol", "now.*", F.col("now").isNull().alias("deleted"), "week")

    def compact(self) -> None:
        """Write the latest quotes and candles as one part each; old files stay as they are.
        Marks of deleted quotes are kept, since a redelivery may still come."""
        props = self._props()
        marks = [F.lit(False).alias("deleted"), F.lit(props["change"]).cast("long").alias("change"), F.lit(props["batch_id"]).cast("long").alias("batch_id")]
        tables = {"quotes": self._latest_quotes().drop("week"), "candles": self.candles().select("*", *marks)}
        self.store.write_and_publish(tables, {"quotes": "time", "candles": "candle"}, props)


def _first_versions(new: DataFrame) -> DataFrame:
    """The first quotes of a log; there are none before them to look up or compare with."""
    now = [F.col(c).alias(f"now_{c}") for c in (*PRICES, "deleted")]
    return new.select("week", "symbol", "time", F.lit(True).alias("near"), *now).repartitionByRange("week", "symbol")


def _weeks(rows: DataFrame, time: str = "time") -> list[dt.date]:
    """The weeks of some times or dates; bounded by the calendar."""
    return [r[0] for r in rows.select(week_of(time)).distinct().collect()]
