"""Archives of small made-up pages, read back record by record."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib

import pytest
from pyspark.sql import functions as F

from candlestack.llm.web_archive import read_archive, record_type, refers_to, write_archive, write_warc_files

CAPTURED = dt.datetime(2024, 4, 1)
LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20

PAGES = [
    (7, "http://a.example/", LONG),
    (3, "http://b.example/x\r\nWARC-Type: odd", LONG),
    (9, None, LONG),
    (9, None, LONG),
    (None, "http://c.example/", LONG),
    (4, "http://d.example/", "short"),
    (5, "http://e.example/", "short"),
    (6, "http://f.example/", None),
    (8, "http://g.example/", ""),
    (10, "http://h.example/", "x" * 300_000),
]


@pytest.fixture()
def archive(spark, scratch):
    pages = spark.createDataFrame([(*p, "other", 1) for p in PAGES], "page_id long, url string, html string, digest string, body int")
    write_archive(pages.repartition(3), f"{scratch}/archive", CAPTURED)
    return f"{scratch}/archive"


def test_records_come_back_whole(spark, archive):
    got = read_archive(spark, archive).select("id", "payload", "digest", record_type().alias("kind"), refers_to().alias("to")).collect()
    text = {i: (t or "").encode() for i, _, t in PAGES}
    assert sorted((r.id or 0) for r in got) == sorted((p[0] or 0) for p in PAGES)
    for r in got:
        assert bytes(r.payload) == text[r.id] and r.digest == hashlib.sha256(text[r.id]).hexdigest()
        again = r.id in (7, 9, None)
        assert (r.kind, r.to) == (("revisit", "3") if again else ("response", None))
    stored = spark.read.parquet(f"{archive}/payloads")
    assert stored.count() == len({t or "" for _, _, t in PAGES})


def test_warc_files_hold_the_records(spark, archive, scratch):
    """Parses the files by the sizes that their headers state, as other tools do."""
    write_warc_files(spark, archive, f"{scratch}/warc")
    found = []
    for name in glob.glob(f"{scratch}/warc/part-*"):
        data, at = open(name, "rb").read(), 0
        while at < len(data):
            end = data.index(b"\r\n\r\n", at) + 4
            fields = dict(x.split(": ", 1) for x in data[at:end].decode().strip().split("\r\n")[1:])
            block = data[end : end + int(fields["Content-Length"])]
            at = end + len(block) + 4
            assert data[at - 4 : at] == b"\r\n\r\n" and fields["WARC-Date"] == "2024-04-01T00:00:00Z"
            payload = block.split(b"\r\n\r\n", 1)[1]
            if fields["WARC-Type"] == "response":
                assert fields["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
            found.append((fields["WARC-Type"], len(payload)))
    full = [("response", len((t or "").encode())) for i, _, t in PAGES if i not in (7, 9, None)]
    assert sorted(found) == sorted(full + [("revisit", 0)] * 4)


def test_empty_table_and_damaged_payload(spark, archive, scratch):
    write_archive(spark.range(0).selectExpr("id as page_id", "'' as url", "'' as html"), f"{scratch}/none", CAPTURED)
    assert read_archive(spark, f"{scratch}/none").count() == 0
    stored = spark.read.parquet(f"{archive}/payloads")
    stored.withColumn("digest", F.reverse("digest")).write.parquet(f"{scratch}/bad/payloads")
    spark.read.parquet(f"{archive}/records").write.parquet(f"{scratch}/bad/records")
    with pytest.raises(Exception, match="lacks the payload"):
        read_archive(spark, f"{scratch}/bad").count()
