"""From raw documents to packed training windows, one stage after another.

``run(spark, root)`` filters and cleans ``documents`` and packs what is left. Each
stage gets what the one before it kept, written as Parquet and read again, so a
stage can be repeated on its own and a lost executor never restarts the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm.decontaminate import find_leaks
from candlestack.llm.near_dup import near_duplicates
from candlestack.llm.packing import pack_documents
from candlestack.llm.queries import WINDOW, read_corpus, vocabulary_text
from candlestack.llm.samples import labelled_texts
from candlestack.llm.suffix_dedup import remove_repeats
from candlestack.llm.toxicity import LABELLED, drop_toxic, fit_toxicity
from candlestack.sources.store import materialize


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labels finds toxic."""
    labels = read_corpus(spark, root, "labels").select("doc_id", "toxic")
    return drop_toxic(docs, fit_toxicity(labelled_texts(docs, labels, LABELLED)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the smallest id. Rows
    that came twice are a group like any other, whether their texts are equal or near."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed, id_col="_key").select("_key", "component_id").distinct()
    first = keyed.select("_key", "doc_id").distinct().join(groups, "_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first"))
    return keyed.join(first.select("first._key"), "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of over 50 words that occur in several places from the texts.
    A character of which only a part would be left goes too. Every document stays,
    one without a text with an empty one; other columns are kept, whatever their names."""
    row = F.struct(*(F.col(c) for c in docs.columns))
    cut = remove_repeats(docs.select("doc_id", "text", row.alias("row")), keep=["row"], words=51)
    left = F.col("kept").cast("string")
    whole = F.translate(F.make_valid_utf8(left), "\ufffd", "")
    cut = cut.select("row", F.when(F.is_valid_utf8(left), left).otherwise(whole).alias("left"))
    new = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("left").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaked = find_leaks(docs, read_corpus(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in windows of equal length."""
    return pack_documents(docs, vocabulary_text(), end_id=2, window=WINDOW)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on ``<root>/documents.parquet``; returns the last one's rows."""
    docs = read_corpus(spark, root)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, root), name)
    return docs
