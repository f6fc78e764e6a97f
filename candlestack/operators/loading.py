"""Loaders: tickers, accounts and vendor quotes are validated as whole batches,
rejected rows are set aside with the rule they broke, and only accepted rows
are stored. Duplicate detection uses per-value counts (map-side aggregated)
joined back, never a window over a possibly huge group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.functions.frames import broadcast_if_small
from candlestack.operators.integrity import assign_ids
from candlestack.operators.quotes import QUOTE_COLUMNS


def _repeated(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, flagged."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(column, F.lit(True).alias(f"_dup_{column}"))
    )


def _reasons(*checks: Column) -> Column:
    """The broken rules of a row, comma-separated; null when none is broken."""
    reasons = F.array_compact(F.array(*checks))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, ","))


def classify_tickers(tickers: DataFrame) -> DataFrame:
    """Ticker rows with ``reason``: a null column or a symbol held by another row."""
    tagged = tickers.join(_repeated(tickers, "symbol"), "symbol", "left")
    reason = _reasons(
        F.when(F.col("symbol").isNull(), F.lit("not_null:symbol")),
        F.when(F.col("searchable_symbol").isNull(), F.lit("not_null:searchable_symbol")),
        F.when(F.col("_dup_symbol").isNotNull(), F.lit("unique:symbol")),
    )
    return tagged.select("symbol", "searchable_symbol", reason.alias("reason"))


def split_classified(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (without ``reason``) and rejected rows of a classified table."""
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def load_tickers(tickers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted ticker rows (values unchanged) and rejected ones."""
    tagged = classify_tickers(tickers)
    return (
        tagged.where(F.col("reason").isNull()).drop("reason"),
        tagged.where(F.col("reason").isNotNull()),
    )


ACCOUNT_COLUMNS = ("id", "username", "email", "hashed_password", "firstname", "lastname", "description")


def classify_accounts(accounts: DataFrame) -> DataFrame:
    """Account rows with ``reason``: NOT NULL, 255-character limits, or a
    username, email or non-null id that another row also holds (then every
    row holding it is refused). Comparisons are exact."""
    tagged = (
        accounts.join(_repeated(accounts, "username"), "username", "left")
        .join(_repeated(accounts, "email"), "email", "left")
        .join(_repeated(accounts, "id"), "id", "left")
    )
    reason = _reasons(
        *[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in ("username", "email", "hashed_password")],
        *[F.when(F.length(c) > 255, F.lit(f"max_length:{c}")) for c in ("firstname", "lastname")],
        *[F.when(F.col(f"_dup_{c}").isNotNull(), F.lit(f"unique:{c}")) for c in ("username", "email", "id")],
    )
    return tagged.select(*ACCOUNT_COLUMNS, reason.alias("reason"))


def load_accounts(
    accounts: DataFrame, last_id: int = 0, tagged: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Accepted accounts with new ids for those that had none (greater than
    every id in the input and than ``last_id``, increasing by username), and
    the rejected rows. ``tagged`` may pass an already classified (and stored)
    copy of ``accounts``."""
    tagged = tagged if tagged is not None else classify_accounts(accounts)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    present = accounts.agg(F.max("id")).first()[0]
    base = max(int(last_id or 0), int(present or 0))
    with_ids = assign_ids(accepted, base, [F.col("username"), F.col("email")])
    return with_ids, tagged.where(F.col("reason").isNotNull())


def classify_quotes(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Quote rows (from clean bars) with ``reason``: null time, unknown symbol,
    or a key conflict, i.e. a (symbol, time) that still has more than one
    distinct row once exact repeats count once. Every column is checked here,
    before anything is stored."""
    listed = broadcast_if_small(
        tickers.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    ).withColumn("_listed", F.lit(True))
    base = rows.join(listed, "symbol", "left")
    valid = base.where(F.col("time").isNotNull() & F.col("_listed").isNotNull())
    versions = (
        valid.select(*QUOTE_COLUMNS)
        .distinct()
        .groupBy("symbol", "time")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1)
        .select("symbol", "time", F.lit(True).alias("_conflict"))
    )
    tagged = base.join(versions, ["symbol", "time"], "left")
    reason = (
        F.when(F.col("time").isNull(), F.lit("null_time"))
        .when(F.col("_listed").isNull(), F.lit("unknown_symbol"))
        .when(F.col("_conflict").isNotNull(), F.lit("key_conflict"))
    )
    return tagged.select(*QUOTE_COLUMNS, reason.alias("reason"))


def load_quotes(
    rows: DataFrame,
    tickers: DataFrame,
    stored: DataFrame | None = None,
    tagged: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Accepted quotes, one row per (symbol, time), and the rejected input rows.
    Keys already in ``stored`` are skipped, so loading the same files again
    adds nothing. ``tagged`` may pass an already classified (and stored) copy
    of ``rows``."""
    tagged = tagged if tagged is not None else classify_quotes(rows, tickers)
    accepted = tagged.where(F.col("reason").isNull()).select(*QUOTE_COLUMNS).distinct()
    if stored is not None:
        accepted = accepted.join(stored.select("symbol", "time"), ["symbol", "time"], "left_anti")
    return accepted, tagged.where(F.col("reason").isNotNull())
