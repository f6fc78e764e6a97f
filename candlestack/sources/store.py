"""The site store on Parquet.

Tables are never changed in place. A job writes each new table into a folder
of its own version and then publishes the version: one manifest file per
publish lists the tables of that version. Readers take, per table, the entry of
the latest published version, so a job that stops half way leaves the last
published state intact, and a job that changes several tables (a cascade, a
change batch) makes them visible together.

Quotes and candles are split by week (``week=YYYY-MM-DD``, the Monday of the
row's date) so that range reads skip other weeks. Writes are rebalanced on
``week``: adaptive execution splits a week that holds a large share of the
rows over several tasks and merges small ones, from the shuffle's own
statistics, and every file is sorted by symbol and time.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestack.functions.columns import week_of
from candlestack.functions.frames import literal_rows

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("props", T.StringType()),
    ]
)


def new_version() -> str:
    """A sortable, unique version name."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def add_week(df: DataFrame, time_col: str) -> DataFrame:
    return df if "week" in df.columns else df.withColumn("week", week_of(time_col))


def write_week_split(
    df: DataFrame, path: str, time_col: str, mode: str = "errorifexists", by_week: bool = False
) -> None:
    """Write ``df`` split into one folder per week, files sorted by symbol and time.

    The rebalance on ``week`` keeps tasks balanced even when one symbol or one
    week holds a large share of the rows: a large week is split over several
    tasks (several files in its folder), small ones are merged. Rows that already
    lie in ranges of ``week`` (``by_week``) are written from where they are."""
    data = add_week(df, time_col)
    (
        (data if by_week else data.hint("rebalance", "week"))
        .sortWithinPartitions("week", "symbol", time_col)
        .write.mode(mode)
        .partitionBy("week")
        .parquet(path)
    )


def read_week_split(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a week-split table; ``week`` comes back as a DATE partition column."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(
            T.StructType([*schema.fields, T.StructField("week", T.DateType())])
        )
    return reader.parquet(path)


class VersionedStore:
    """Versioned tables under one root folder with a publish manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Entries this object published; with a single writer they are current.
        self._published: dict[str, dict] = {}

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def write(
        self,
        name: str,
        df: DataFrame,
        version: str,
        week_split_on: str | None = None,
        by_week: bool = False,
    ) -> str:
        """Write one table of ``version``; it is not visible until published."""
        path = self.table_path(name, version)
        if week_split_on:
            write_week_split(df, path, week_split_on, by_week=by_week)
        else:
            df.write.mode("errorifexists").parquet(path)
        return path

    def add(self, name: str, df: DataFrame, version: str, week_split_on: str | None = None, by_week: bool = False) -> str:
        """Write ``df`` as one more part of a table. The returned path, once published,
        stands for the parts that were current and the new one; old files stay as they are."""
        parts = [self.current_entry(name)["path"]] if self.has(name) else []
        return "\n".join([*parts, self.write(name, df, version, week_split_on, by_week)])

    def publish(
        self, version: str, tables: Mapping[str, str], props: Mapping[str, object] | None = None, dropped: Sequence[str] = ()
    ) -> None:
        """Make the given tables (name -> written path) current, all at once: the
        manifest of one version is a single file written by one job. ``dropped`` names
        tables that the store has no more from then on; their files stay."""
        tables = {**tables, **dict.fromkeys(dropped)}
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        payload = json.dumps(dict(props or {}), sort_keys=True, default=str)
        rows = [(version, name, path, stamp, payload) for name, path in tables.items()]
        (
            literal_rows(self.spark, rows, MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.manifest_path}/v={version}")
        )
        for name, path in tables.items():
            self._published[name] = {
                "version": version,
                "table_name": name,
                "path": path,
                "published_at": stamp,
                "props": dict(props or {}),
            }

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.manifest_path}/*")

    def current_entry(self, name: str) -> dict | None:
        if name in self._published:
            return self._published[name]
        rows = (
            self._manifest()
            .where(F.col("table_name") == name)
            .orderBy(F.desc("version"))
            .limit(1)
            .collect()
        )
        if not rows:
            return None
        row = rows[0].asDict()
        row["props"] = json.loads(row["props"] or "{}")
        self._published[name] = row
        return row

    def has(self, name: str) -> bool:
        """Whether a table was published. Only a missing manifest folder means that
        none was; any other failure is raised, so state is never taken for absent."""
        try:
            entry = self.current_entry(name)
            return entry is not None and entry["path"] is not None
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current published version of a table."""
        entry = self.current_entry(name)
        if entry is None or entry["path"] is None:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        parts = entry["path"].split("\n")
        # Several parts are read from the table's folder on, which adds their version as a column.
        reader = self.spark.read.option("basePath", parts[0] if len(parts) == 1 else f"{self.root}/{name}")
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.parquet(*parts)
        return rows if len(parts) == 1 else rows.drop("v")

    def props(self, name: str) -> dict:
        entry = self.current_entry(name)
        return entry["props"] if entry else {}

    def write_and_publish(
        self,
        tables: Mapping[str, DataFrame],
        week_split: Mapping[str, str] | None = None,
        props: Mapping[str, object] | None = None,
    ) -> str:
        """Write every table of one new version, then publish them together."""
        version = new_version()
        week_split = week_split or {}
        paths = {
            name: self.write(name, df, version, week_split.get(name))
            for name, df in tables.items()
        }
        self.publish(version, paths, props)
        return version


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage (a lost executor recomputes from these files, not from
    the start of the job) and lets a table be rewritten from data that was read
    from it."""
    from candlestack.session import new_run_dir

    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
