"""Integrity rules of the site tables, driven by the declarations in
``candlestack.schemas``: NOT NULL and length checks, uniqueness, references,
restricted deletes, cascades, defaults and id assignment.

Checks return violations as (table_name, rule, row_key) rows so that a strict
write can be refused whole when any exist.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.functions.columns import is_complete
from candlestack.functions.frames import number_rows
from candlestack.schemas import DEFAULTS, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, ROW_KEY, UNIQUE


class IntegrityError(ValueError):
    """A strict write was refused because of violations."""


def row_key(table: str, df: DataFrame) -> Column:
    """The text that names a row in reports: its key column (the username for
    accounts, otherwise the first column) as decimal text."""
    name = ROW_KEY.get(table, df.columns[0])
    return F.col(name).cast("string")


def check_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NOT NULL and length violations, one pass per table, plus ``best_key``:
    a complete backtest with no algorithm, or with no owner while its
    algorithm is public."""
    parts = []
    for table, df in tables.items():
        checks = [
            F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
            for c in NOT_NULL.get(table, ())
            if c in df.columns
        ] + [
            F.when(F.length(c) > limit, F.lit(f"max_length:{c}"))
            for c, limit in MAX_LENGTH.get(table, {}).items()
            if c in df.columns
        ]
        if not checks:
            continue
        broken = df.select(
            row_key(table, df).alias("row_key"),
            F.explode(F.array_compact(F.array(*checks))).alias("rule"),
        )
        parts.append(broken.select(F.lit(table).alias("table_name"), "rule", "row_key"))
    if "backtests" in tables and "algorithms" in tables:
        parts.append(best_key_violations(tables["backtests"], tables["algorithms"]))
    return _union(parts, tables, "table_name STRING, rule STRING, row_key STRING").distinct()


def best_key_violations(backtests: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Complete backtests that cannot be keyed in a best table."""
    public = algorithms.where(F.col("public")).select(F.col("id").alias("algo")).withColumn("_public", F.lit(True))
    done = backtests.where(is_complete()).join(public, "algo", "left")
    broken = done.where(
        F.col("algo").isNull() | (F.col("owner").isNull() & F.col("_public").isNotNull())
    )
    return broken.select(
        F.lit("backtests").alias("table_name"), F.lit("best_key").alias("rule"), F.col("id").cast("string").alias("row_key")
    )


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values of key and unique columns held by more than one row (nulls never
    violate), with the number of rows holding them."""
    parts = []
    for table, df in tables.items():
        for cols in UNIQUE.get(table, ()):
            if not set(cols) <= set(df.columns):
                continue
            key = F.col(cols[0]).cast("string") if len(cols) == 1 else F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
            counted = (
                df.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols] + [F.lit(0)]) == 0)
                .groupBy(*cols)
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1)
            )
            parts.append(
                counted.select(
                    F.lit(table).alias("table_name"),
                    F.lit(f"unique:{','.join(cols)}").alias("rule"),
                    key.alias("row_key"),
                    "n_rows",
                )
            )
    return _union(parts, tables, "table_name STRING, rule STRING, row_key STRING, n_rows BIGINT")


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null references with no parent row. The parent keys are reduced to
    their distinct values first; parent key sets grow with the data, so the
    join strategy is left to adaptive execution, which broadcasts a side only
    once its shuffled size is known to be small (no extra counting pass)."""
    parts = []
    for fk in FOREIGN_KEYS:
        if fk.child not in tables or fk.parent not in tables:
            continue
        child, parent = tables[fk.child], tables[fk.parent]
        keys = (
            parent.where(F.col(fk.parent_column).isNotNull())
            .select(F.col(fk.parent_column).alias("_ref"))
            .distinct()
        )
        orphans = child.where(F.col(fk.column).isNotNull()).join(
            keys, F.col(fk.column) == F.col("_ref"), "left_anti"
        )
        parts.append(
            orphans.select(
                F.lit(fk.child).alias("table_name"),
                F.lit(f"fk:{fk.column}").alias("rule"),
                row_key(fk.child, child).alias("row_key"),
                F.col(fk.column).cast("string").alias("ref_value"),
            )
        )
    return _union(parts, tables, "table_name STRING, rule STRING, row_key STRING, ref_value STRING").distinct()


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All column, uniqueness and reference violations as one report."""
    cols = ["table_name", "rule", "row_key"]
    return (
        check_columns(tables).select(*cols)
        .unionByName(check_unique(tables).select(*cols))
        .unionByName(check_foreign_keys(tables).select(*cols))
        .distinct()
    )


def require_clean(report: DataFrame) -> None:
    """Refuse a strict write whole when the report holds any violation."""
    if report.limit(1).count() > 0:
        sample = [tuple(r) for r in report.limit(5).collect()]
        raise IntegrityError(f"write refused: integrity violations, e.g. {sample}")


def restricted_keys(
    tickers: DataFrame, quotes: DataFrame, accounts: DataFrame, competitions: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Keys that may not be deleted or renamed while rows refer to them: symbols
    with quotes, and usernames that own competitions or submissions. Each
    referring table is first reduced to its distinct references (a map-side
    aggregate), so a hot symbol or user never crowds one task."""
    used_symbols = quotes.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    symbols = tickers.select("symbol").join(used_symbols, "symbol", "left_semi").distinct()
    used_names = (
        competitions.select(F.col("owner").alias("username"))
        .unionByName(submissions.select(F.col("owner").alias("username")))
        .where(F.col("username").isNotNull())
        .distinct()
    )
    names = accounts.select("username").join(used_names, "username", "left_semi").distinct()
    return symbols.select(F.lit("tickers").alias("table_name"), F.col("symbol").alias("ref_key")).unionByName(
        names.select(F.lit("accounts").alias("table_name"), F.col("username").alias("ref_key"))
    )


def check_restricted(keys: DataFrame, child: DataFrame, key: str, child_column: str) -> DataFrame:
    """The keys of a delete or rename that rows of ``child`` still refer to."""
    refs = child.where(F.col(child_column).isNotNull()).select(F.col(child_column).alias(key)).distinct()
    return keys.join(refs, key, "left_semi")


def apply_defaults(rows: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Fill the columns an insert leaves out: timestamps with ``now`` (the
    current time by default) and ``public`` with false. A column that is
    present keeps its value, an explicit null included."""
    stamp = now if now is not None else F.localtimestamp()
    fills = {
        col: (stamp if value == "now" else F.lit(value))
        for col, value in DEFAULTS.get(table, {}).items()
        if col not in rows.columns
    }
    return rows.withColumns(fills) if fills else rows


def assign_ids(rows: DataFrame, last_id: int, order: list[Column], id_col: str = "id") -> DataFrame:
    """Fill null ids with new ones, unique and increasing in ``order``, all
    greater than ``last_id`` and than every id present. Rows with an id keep it.
    The numbering runs distributed (``number_rows``); only one scalar, the
    largest id, is read back."""
    present = rows.agg(F.max(id_col)).first()[0]
    base = max(int(last_id or 0), int(present or 0))
    named = rows.where(F.col(id_col).isNotNull())
    new = number_rows(rows.where(F.col(id_col).isNull()), order, start=base)
    filled = new.withColumn(id_col, F.col("_number").cast("long")).drop("_number")
    return named.unionByName(filled.select(*rows.columns))


def _union(parts: list[DataFrame], tables: Mapping[str, DataFrame], schema: str) -> DataFrame:
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delete_cascade(
    tables: Mapping[str, DataFrame], table: str, keys: DataFrame
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete the rows of ``table`` whose key is in ``keys`` (one column named
    like the key column) and apply every declared reference action transitively:
    ``cascade`` removes dependent rows, ``set_null`` clears the reference.

    Returns the new tables and, per table, the removed rows. The reference
    graph has no cycle, so following it breadth-first from the deleted table
    reaches every dependant; each step is a semi- or anti-join on the parent's
    removed keys."""
    current = dict(tables)
    removed: dict[str, DataFrame] = {}
    key_col = keys.columns[0]
    pending = [(table, keys.select(F.col(key_col)).distinct(), key_col)]
    while pending:
        name, gone_keys, column = pending.pop(0)
        df = current[name]
        gone_rows = df.join(gone_keys, column, "left_semi")
        removed[name] = gone_rows if name not in removed else removed[name].unionByName(gone_rows)
        current[name] = df.join(gone_keys, column, "left_anti")
        for fk in FOREIGN_KEYS:
            if fk.parent != name or fk.child not in current:
                continue
            parent_values = gone_rows.select(F.col(fk.parent_column).alias(fk.column)).distinct()
            if fk.on_delete == "cascade":
                pending.append((fk.child, parent_values, fk.column))
            elif fk.on_delete == "set_null":
                flagged = parent_values.withColumn("_gone", F.lit(True))
                child = current[fk.child]
                joined = child.join(flagged, fk.column, "left")
                current[fk.child] = joined.select(
                    *[
                        F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == fk.column else F.col(c)
                        for c in child.columns
                    ]
                )
    return current, removed
