"""Quote CSV files, each loaded whole or not at all.

Files count as loaded one after another in the order of their names, so a file is
refused if a key of it is held by an earlier file that was itself accepted. This is
settled for all files at once, in rounds: a file that comes first for every key it holds
is accepted, and those it shares a key with are refused, which frees the files that only
they stood in the way of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.functions.frames import broadcast_if_small
from candlestack.operators.quotes import QUOTE_COLUMNS
from candlestack.schemas import PRICES
from candlestack.sources.store import materialize

HEADER = "date,symbol,open,high,low,close"
KEY = ["symbol", "time"]

# A field is wrapped in double quotes, or holds neither those nor a comma.
_FIELD = r'("(?:[^"]|"")*"|[^",]*)'
_LINE = "(?s)^" + ",".join([_FIELD] * 6) + "$"
_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, line_no, line`` of the text files under ``path``. A file is split
    within one task, so this is for files of one symbol and day or so."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    return files.select(F.col("_metadata.file_path").alias("source_file"), F.posexplode(lines).alias("line_no", "line")).withColumn("line_no", F.col("line_no") + F.lit(1).cast("long"))


def _field(i: int) -> Column:
    """A field's text without its quotes; null if it is empty and has none."""
    raw = F.regexp_extract("line", _LINE, i)
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), inner).when(raw != "", raw)


def parse_lines(lines: DataFrame, tickers: DataFrame) -> DataFrame:
    """Every line but a header in first place, as ``source_file, line_no``, the quote's
    columns and ``reason``: what is wrong with the line, null if nothing is. All fields are
    checked. Copies of a line count once."""
    text = lines.dropDuplicates(["source_file", "line_no"]).where(~((F.col("line_no") == 1) & (F.col("line") == HEADER)))
    blank = lambda c: F.btrim(c, F.lit(" \t"))
    names = ["time_text", "symbol", *(f"{p}_text" for p in PRICES)]
    fields = text.select("source_file", "line_no", F.col("line").rlike(_LINE).alias("whole"), *(_field(i + 1).alias(n) for i, n in enumerate(names)))
    at = blank(F.col("time_text"))
    time = F.when(at.rlike(_TIME), at.try_cast("timestamp_ntz"))
    prices = {p: blank(F.col(f"{p}_text")) for p in PRICES}
    listed = broadcast_if_small(tickers.select("symbol").where("symbol is not null").distinct()).withColumn("listed", F.lit(True))
    reason = F.when(~F.col("whole"), "malformed_line").when(F.col("time_text").isNull(), "null_time").when(time.isNull(), "malformed_time").when(F.col("listed").isNull(), "unknown_symbol")
    for text_ in prices.values():
        reason = reason.when(text_.isNotNull() & ~text_.rlike(_NUMBER), "malformed_price")
    values = [F.when(t.rlike(_NUMBER), t).try_cast("double").alias(p) for p, t in prices.items()]
    return fields.join(listed, "symbol", "left").select("source_file", "line_no", time.alias("time"), "symbol", *values, reason.alias("reason"))


def _settle(keys: DataFrame) -> DataFrame:
    """The files refused for a key of an earlier accepted one, from the ``source_file`` and
    key of all rows that several files hold."""
    spark = keys.sparkSession
    open_ = materialize(spark, keys, "contested-keys")
    refused = open_.select("source_file").limit(0)
    while open_.limit(1).count():
        first = open_.groupBy(*KEY).agg(F.min("source_file").alias("first"))
        free = open_.join(first, KEY).groupBy("source_file").agg(F.bool_and(F.col("source_file") == F.col("first")).alias("free"))
        accepted = materialize(spark, free.where("free").select("source_file"), "accepted-files")
        taken = open_.join(accepted, "source_file", "left_semi").select(*KEY).distinct()
        lost = open_.join(accepted, "source_file", "left_anti").join(taken, KEY, "left_semi").select("source_file").distinct()
        lost = materialize(spark, lost, "refused-files")
        refused = refused.unionByName(lost)
        open_ = materialize(spark, open_.join(accepted.unionByName(lost), "source_file", "left_anti").select("source_file", *KEY), "contested-keys")
    return refused


def load_files(lines: DataFrame, tickers: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The quotes of all accepted files, with their ``source_file``, and the refused files
    with the ``reason`` and, for a bad line, the first ``line_no``.

    A file is refused if a line is malformed, has no time or an unlisted symbol, or if a
    (symbol, time) comes twice in it, is ``stored`` already or stands in an earlier accepted
    file. A refused file keeps no other out."""
    spark = lines.sparkSession
    rows = materialize(spark, parse_lines(lines, tickers), "quote-lines")
    bad = rows.where("reason is not null").groupBy("source_file").agg(F.min(F.struct("line_no", "reason")).alias("bad")).select("source_file", "bad.reason", "bad.line_no")
    keys = rows.groupBy("source_file", *KEY).agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("line_no"))
    twice = keys.where("n > 1").groupBy("source_file").agg(F.lit("repeated_key").alias("reason"), F.min("line_no").alias("line_no"))
    found = bad.unionByName(twice.join(bad, "source_file", "left_anti"))
    if stored is not None:
        held = rows.join(stored.select(*KEY), KEY, "left_semi").groupBy("source_file").agg(F.lit("already_loaded").alias("reason"), F.min("line_no").alias("line_no"))
        found = found.unionByName(held.join(found, "source_file", "left_anti"))
    found = materialize(spark, found, "refused-files")
    sound = rows.join(found, "source_file", "left_anti")
    shared = sound.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    late = _settle(sound.select("source_file", *KEY).join(shared, KEY, "left_semi"))
    refused = found.unionByName(late.select("source_file", F.lit("already_loaded").alias("reason"), F.lit(None).cast("long").alias("line_no")))
    return sound.join(late, "source_file", "left_anti").select("source_file", *QUOTE_COLUMNS), refused
