"""One query per corpus operator: it reads the tables under a folder, applies
the operator to all of them and derives the digest columns of its result.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm.decontaminate import find_leaks
from candlestack.llm.lm_score import score_texts
from candlestack.llm.near_dup import near_duplicates
from candlestack.llm.packing import pack_documents
from candlestack.llm.quality import EXAMPLES, fit_quality, score_quality
from candlestack.llm.rule_cascade import TEXT_COUNTS, apply_rules
from candlestack.llm.samples import labelled_texts
from candlestack.llm.sharding import interleave_shards
from candlestack.llm.source_audit import audit_sources
from candlestack.llm.spelling import TYPO_RATE, count_words, spelling_forms
from candlestack.llm.suffix_dedup import remove_repeats
from candlestack.llm.token_store import read_token_store, with_ids_crc32, write_token_store
from candlestack.llm.toxicity import LABELLED, fit_toxicity, score_toxicity
from candlestack.llm.web_archive import read_archive, record_type, refers_to, write_archive
from candlestack.session import new_run_dir
from candlestack.sources.tables import table_path

SHARDS = 40
WINDOW = 4096


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One of the corpus tables as it is stored."""
    return spark.read.parquet(table_path(root, name))


def vocabulary_text(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a tokenizers file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _remainder(n: int) -> Column:
    """The checksum of a document's id modulo ``n``, which sets texts apart for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def token_ids_stored(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into a token store and report what its files hold:
    each document's position in the stream of ids, its size and a checksum."""
    path = new_run_dir(spark, "tokens")
    write_token_store(read_corpus(spark, root), path, vocabulary_text(), end_id=1)
    return with_ids_crc32(read_token_store(spark, path)).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into windows of 4096 tokens; one row per piece."""
    return pack_documents(read_corpus(spark, root), vocabulary_text(), end_id=2, window=WINDOW)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 40 shards with the corpus's mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_corpus(spark, root).select(
        "doc_id",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleave_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents under a byte model of nine tenths of them."""
    scored = score_texts(read_corpus(spark, root), learn=_remainder(10) != 0)
    return scored.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose two-word shingles are at least 80 % alike."""
    return near_duplicates(read_corpus(spark, root), width=2, percent=80)


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove what any 400 bytes of the documents repeat, and describe the rest."""
    cut = remove_repeats(read_corpus(spark, root), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for toxicity; a quarter's labels are never learned from."""
    docs = read_corpus(spark, root)
    learn = read_corpus(spark, root, "labels").where(_remainder(4) != 2).select("doc_id", "toxic")
    weights = fit_toxicity(labelled_texts(docs, learn, LABELLED))
    return score_toxicity(docs, weights).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for quality; a fifth's labels are never learned from."""
    docs = read_corpus(spark, root)
    trusted = read_corpus(spark, root, "labels").where((_remainder(5) != 0) & (F.col("quality") == 1)).select("doc_id")
    model = fit_quality(labelled_texts(docs, trusted, EXAMPLES), docs)
    return score_quality(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by size, repetition and the rule cascade."""
    judged = apply_rules(read_corpus(spark, root).select("doc_id", "text"), counts=TEXT_COUNTS)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("failed_rule").isNull()).alias("kept"),
        "failed_rule",
    )


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """All pairs of documents and benchmark items that they hold."""
    return find_leaks(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The usual form of every repeated word of seven letters or more in all documents,
    some of which lose a letter first so that variants with known forms exist."""
    counts = count_words(read_corpus(spark, root), typo_rate=TYPO_RATE).where("n >= 2")
    return spelling_forms(counts, times=10)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages, each distinct payload once, and describe the records that
    the archive gives back."""
    path = new_run_dir(spark, "web-archive")
    pages = read_corpus(spark, root, "pages")
    write_archive(pages, path, captured=dt.datetime.now(dt.timezone.utc))
    return read_archive(spark, path).select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        record_type().alias("record_type"),
        refers_to().cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of all documents differ in their words, by language, and the
    terms that set each source apart."""
    return audit_sources(read_corpus(spark, root), least_docs=10, top=10)
