"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, root: str, sql: str, columns: list[str] | None = None) -> int:
    """The multiset of rows of ``df`` equals that of ``sql`` (columns by name)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    cols = columns or s_cols
    assert set(cols) <= set(d_cols), (cols, d_cols)
    si = [s_cols.index(c) for c in cols]
    di = [d_cols.index(c) for c in cols]
    left = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    right = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    missing = right - left
    extra = left - right
    assert not missing and not extra, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
    return len(s_rows)
