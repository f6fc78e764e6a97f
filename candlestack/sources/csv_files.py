"""Vendor and bootstrap CSV files.

Quote, symbol and user files are headerless and bound by position. An
unquoted empty field is NULL while a quoted ``""`` is an empty string. The CSV
parser hands back ``nullValue`` for an unquoted empty field and ``emptyValue``
for a quoted one, so ``nullValue`` is set to a character that never occurs in
the files: the unquoted field still reads as NULL, and ``""`` stays text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestack.functions.columns import symbol_from_source_file
from candlestack.schemas import CLEAN_BARS, QUOTE, RAW_BAR_FILE, TICKERS

# Stands for an unquoted empty field; the NUL character never occurs in text files.
NULL_SENTINEL = "\u0000"

# Timestamps are written and read with microseconds and no zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The six fields of a user file, in order; the id is given by the loader.
USER_FILE = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("username", "email", "hashed_password", "firstname", "lastname", "description")
    ]
)


def _reader(spark: SparkSession, schema: T.StructType, header: bool, mode: str):
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", mode)
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", True)
    )


def load_quotes_csv(
    spark: SparkSession, path: str | Sequence[str], header: bool = False, mode: str = "FAILFAST"
) -> DataFrame:
    """Quote rows (time, symbol, four prices) by position. One
    malformed row fails the read, unless ``mode`` says otherwise; note that Spark only parses the columns a
    query uses, so validate all columns before storing."""
    return _reader(spark, QUOTE, header, mode).csv(path)


def load_symbols_csv(spark: SparkSession, path: str | Sequence[str], header: bool = False) -> DataFrame:
    """Ticker rows: symbol and its exchange-qualified name."""
    return _reader(spark, TICKERS, header, "PERMISSIVE").csv(path)


def load_users_csv(spark: SparkSession, path: str | Sequence[str], header: bool = False) -> DataFrame:
    """Six-field user rows; ids are given later by ``assign_ids``."""
    return _reader(spark, USER_FILE, header, "PERMISSIVE").csv(path)


def read_raw_bars(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Nine-field vendor minute-bar files (header skipped, fields by position),
    with the file each row came from as ``source_file``."""
    return (
        _reader(spark, RAW_BAR_FILE, True, "PERMISSIVE")
        .csv(paths)
        .withColumn("source_file", F.col("_metadata.file_path"))
        .select("source_file", *RAW_BAR_FILE.fieldNames())
    )


def raw_bar_symbol(df: DataFrame) -> DataFrame:
    return df.withColumn("symbol", symbol_from_source_file("source_file"))


def write_clean_csv(
    bars: DataFrame,
    path: str,
    header: bool = True,
    split_by: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write clean bars as comma-separated files with microsecond timestamps and
    nulls as empty fields. With ``split_by``, one folder (and one file) per value
    of that column, so every input file gets one clean output."""
    data = bars
    writer_df = data.repartition(split_by) if split_by else data
    writer = (
        writer_df.write.mode(mode)
        .option("header", header)
        .option("timestampNTZFormat", WRITE_TIMESTAMP_FORMAT)
        .option("nullValue", "")
    )
    if split_by:
        writer = writer.partitionBy(split_by)
    writer.csv(path)


def read_clean_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Clean bar files (``write_clean_csv`` output, sub-folders included)."""
    return _reader(spark, CLEAN_BARS, header, "PERMISSIVE").option("recursiveFileLookup", True).csv(path)
