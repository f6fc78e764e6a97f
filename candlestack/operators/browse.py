"""Browse reads of the site: sorted lists with filters, open competitions and
substring search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.frames import number_rows


def list_sorted(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    ranges: Mapping[str, tuple[object, object]] | None = None,
    order_by: Sequence[Column] = (),
    k: int | None = None,
    position: str = "position",
) -> DataFrame:
    """Rows matching ``equals`` and the inclusive ``ranges``, in ``order_by``
    (which must end in a unique column), numbered from 1. With ``k`` only the
    first ``k`` are returned and numbered; without it all rows are numbered
    by a distributed range numbering."""
    cond = F.lit(True)
    for col, value in (equals or {}).items():
        cond = cond & (F.col(col) == F.lit(value))
    for col, (lo, hi) in (ranges or {}).items():
        cond = cond & F.col(col).isNotNull() & F.col(col).between(F.lit(lo), F.lit(hi))
    rows = df.where(cond)
    if k is not None:
        top = rows.orderBy(*order_by).limit(k)
        return top.withColumn(position, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    numbered = number_rows(rows, list(order_by))
    return numbered.withColumn(position, F.col("_number").cast("int")).drop("_number")


def text_search(df: DataFrame, columns: Sequence[str], term: str) -> DataFrame:
    """Rows whose listed text columns contain ``term`` (case-sensitive, exact)."""
    cond = F.lit(False)
    for col in columns:
        cond = cond | F.coalesce(F.col(col).contains(term), F.lit(False))
    return df.where(cond)


def open_at(competitions: DataFrame, t: Column) -> DataFrame:
    """Competitions open at ``t``: created <= t <= end_time."""
    return competitions.where((F.col("created") <= t) & (t <= F.col("end_time")))
