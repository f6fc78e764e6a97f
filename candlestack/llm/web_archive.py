"""Web pages as WARC records whose payloads are stored once.

An archive is two Parquet tables. ``payloads`` holds the compressed bytes of every
distinct payload under its SHA-256 digest; ``records`` holds the exact header of
each record. A join on the digest gives the original records back, each with its
whole payload, and checks the bytes against the digest.

The first record with a payload is a ``response``; later ones with the same payload
are ``revisit`` records that refer to it. ``write_warc_files`` turns an archive into
plain WARC files for other tools.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads shorter than this are repeated in full: a revisit record would save nothing.
LEAST_BYTES = 100
# Payload bytes a task holds before it hands them on.
BATCH_BYTES = 16 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _uri(id_: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(id_.cast("string")), F.lit("")), F.lit(">"))


def _header(captured: dt.datetime) -> tuple[Column, Column]:
    """The WARC header of a row (``id, url, digest, size, first``) and the HTTP header
    that begins its block. A null field is left out."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    is_revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("size"))
    lines = [
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _uri(F.col("id"))),
        line("WARC-Date", F.lit(captured.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        # A line break within an address would begin a field of its own.
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(is_revisit, F.concat(line("WARC-Profile", F.lit(_REVISIT_PROFILE)), line("WARC-Refers-To", _uri(F.col("first"))))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", block.cast("string")),
        F.lit("\r\n"),
    ]
    return F.concat(*(F.coalesce(x, F.lit("")) for x in lines)), http


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        body = pa.array([zlib.compress(x.as_buffer()) for x in batch.column("payload")], pa.binary())
        yield pa.record_batch([*batch.columns[:-1], body], names=[*batch.schema.names[:-1], "body"])


def write_archive(pages: DataFrame, path: str, captured: dt.datetime, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record for each row of ``pages`` into a new archive at ``path``.

    Of records with equal payloads of at least ``LEAST_BYTES``, those with the smallest
    id are responses and the others revisit them; a row that came twice gives two equal
    records, and one without an id never is the first unless all are. A null payload is
    empty, a null address is left out of the header, and columns other than the three
    are ignored. An empty table gives an empty archive."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    keyed = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).select(
        "id", "url", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size"), "payload"
    )
    kind = keyed.schema["id"].dataType.simpleString()
    packed = keyed.select("id", "digest", "size", F.xxhash64("payload").alias("check"), "payload").mapInArrow(
        _compress, f"id {kind}, digest string, size long, check long, body binary"
    )
    # Equal digests must stand for equal bytes; a second hash and the size tell if they don't.
    other = F.raise_error(F.concat(F.lit("different payloads have the digest "), F.col("digest")))
    same = F.col("least") == F.col("most")
    (
        packed.groupBy("digest")
        .agg(
            F.min("id").alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("size", "check")).alias("least"),
            F.max(F.struct("size", "check")).alias("most"),
            F.first("body").alias("body"),
        )
        .select("digest", "first", "copies", F.col("least.size").alias("size"), F.when(same, F.col("body")).otherwise(other).alias("body"))
        .write.parquet(f"{path}/payloads")
    )
    again = spark.read.parquet(f"{path}/payloads").where((F.col("copies") > 1) & (F.col("size") >= LEAST_BYTES)).select("digest", "first")
    header, http = _header(captured)
    revisits = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    records = keyed.drop("payload").join(again, "digest", "left").withColumn("first", revisits)
    records.select("id", "digest", header.alias("header"), http.alias("http_header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive: ``id, digest, header, http_header`` as written, and the
    whole ``payload``, for revisits too. Bytes that don't have their digest are refused."""
    records = spark.read.parquet(f"{path}/records")
    joined = records.join(spark.read.parquet(f"{path}/payloads").select("digest", "body"), "digest", "left")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, out, last = 0, 0, [], None
            for i, (digest, body) in enumerate(zip(batch.column("digest").to_pylist(), batch.column("body"))):
                if digest != last:
                    payload = zlib.decompress(body.as_buffer()) if body.is_valid else b""
                    if hashlib.sha256(payload).hexdigest() != digest or not body.is_valid:
                        raise ValueError(f"the archive lacks the payload {digest}")
                    last = digest
                out.append(payload)
                size += len(payload)
                if size > BATCH_BYTES or i == batch.num_rows - 1:
                    rows = batch.slice(first, len(out))
                    yield pa.record_batch([*rows.columns[:-1], pa.array(out, pa.binary())], names=[*names, "payload"])
                    first, size, out = i + 1, 0, []

    names = ["id", "digest", "header", "http_header"]
    schema = f"id {records.schema['id'].dataType.simpleString()}, digest string, header string, http_header string, payload binary"
    return joined.select(*names, "body").mapInArrow(unpack, schema)


def record_type(header: str = "header") -> Column:
    """``response`` or ``revisit``, from a record's header."""
    return F.regexp_extract(header, r"\r\nWARC-Type: (\w+)\r\n", 1)


def refers_to(header: str = "header") -> Column:
    """The id, as text, of the record that a revisit refers to; null for others."""
    return F.url_decode(F.nullif(F.regexp_extract(header, r"\r\nWARC-Refers-To: <urn:page:([^>]*)>\r\n", 1), F.lit("")))


def write_warc_files(spark: SparkSession, archive: str, path: str) -> None:
    """Write the records of an archive as plain WARC files; only responses hold their payload."""
    payload = F.when(record_type() == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(F.col("header").cast("binary"), F.col("http_header").cast("binary"), payload)
    # Two line breaks end a WARC record, so they serve as the writer's line separator.
    read_archive(spark, archive).select(record.cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").text(path)
