"""Loading: CSV round trips, null against empty text, header handling, quote
validation with quarantine, account rules, id assignment and defaults."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from candlestack.operators import integrity as I
from candlestack.operators import loading as L
from candlestack.schemas import ACCOUNTS, QUOTE, TICKERS
from candlestack.sources import csv_files as CSV
from helpers import algorithms_df, ts


def write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_quote_csv_null_and_header(spark, scratch):
    path = os.path.join(scratch, "quotes.csv")
    write(path, '2024-01-08 09:30:00,AAA,1.5,,1.0,""\n2024-01-08 09:31:00.250000,AAA,2,3,1,2\n')
    with pytest.raises(Exception):  # a quoted empty price is malformed, not a null
        CSV.load_quotes_csv(spark, path).collect()
    rows = CSV.load_quotes_csv(spark, path, mode="PERMISSIVE").orderBy("time").collect()
    assert rows[0].price_high is None and rows[0].price_close is None
    assert rows[1].time == ts("2024-01-08 09:31:00.250000")
    with_header = os.path.join(scratch, "quotes_header.csv")
    write(with_header, "time,symbol,o,h,l,c\n2024-01-08 09:30:00,AAA,1,2,0.5,1\n")
    assert CSV.load_quotes_csv(spark, with_header, header=True).count() == 1


def test_users_csv_keeps_empty_text(spark, scratch):
    path = os.path.join(scratch, "users.csv")
    # Made-up users: placeholder addresses and hashes.
    write(path, 'ann,ann@example.com,hash-1,,"",x\n')
    row = CSV.load_users_csv(spark, path).first()
    assert row.firstname is None and row.lastname == ""


def test_clean_csv_round_trip(spark, scratch):
    bars = spark.createDataFrame(
        [(ts("2024-01-08 09:30:00.000001"), "AAA", 1.0, None, 0.5, 1.25, "AAA_20240108")],
        "date TIMESTAMP_NTZ, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, file STRING",
    )
    out = os.path.join(scratch, "clean")
    CSV.write_clean_csv(bars, out, header=True, split_by="file")
    files = [f for _, _, fs in os.walk(out) for f in fs if f.endswith(".csv")]
    assert len(files) == 1
    text = open([os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".csv")][0]).read()
    assert text.splitlines()[0] == "date,symbol,open,high,low,close"
    assert text.splitlines()[1] == "2024-01-08 09:30:00.000001,AAA,1.0,,0.5,1.25"
    back = CSV.read_clean_csv(spark, out).collect()
    assert [tuple(r) for r in back] == [tuple(r)[:6] for r in bars.collect()]


def test_raw_bars_take_symbol_from_file_name(spark, scratch):
    folder = os.path.join(scratch, "vendor")
    os.makedirs(folder)
    header = "row,date,open,high,low,close,volume,average,barCount\n"
    write(os.path.join(folder, "aaa_20240108.csv"), header + "0,2024-01-08 09:30:00,1,2,0.5,1.5,10,1.2,3\n")
    write(os.path.join(folder, "BBB_20240108_v2.csv"), header + "0,2024-01-08 09:30:00,5,6,4,5.5,10,5.2,3\n")
    raw = CSV.raw_bar_symbol(CSV.read_raw_bars(spark, folder))
    assert sorted(r.symbol for r in raw.collect()) == ["AAA", "BBB"]


def quote_rows(spark, rows):
    return spark.createDataFrame([(ts(t) if t else None, s, *p) for t, s, *p in rows], QUOTE)


def test_quote_validation(spark):
    tickers = spark.createDataFrame([("AAA", "X:AAA")], TICKERS)
    rows = quote_rows(
        spark,
        [
            ("2024-01-08 09:30:00", "AAA", 1.0, 2.0, 0.5, 1.5),
            ("2024-01-08 09:30:00", "AAA", 1.0, 2.0, 0.5, 1.5),  # exact repeat
            ("2024-01-08 09:31:00", "AAA", 1.0, 2.0, 0.5, 1.5),
            ("2024-01-08 09:31:00", "AAA", 9.0, 2.0, 0.5, 1.5),  # conflicting price
            ("2024-01-08 09:32:00", "ZZZ", 1.0, 2.0, 0.5, 1.5),
            (None, "AAA", 1.0, 2.0, 0.5, 1.5),
            ("2024-01-08 09:33:00", "AAA", None, None, None, None),
        ],
    )
    accepted, rejected = L.load_quotes(rows, tickers)
    assert sorted(r.time.minute for r in accepted.collect()) == [30, 33]
    assert sorted(r.reason for r in rejected.collect()) == ["key_conflict", "key_conflict", "null_time", "unknown_symbol"]
    again, _ = L.load_quotes(rows, tickers, stored=accepted)
    assert again.count() == 0


def test_accounts_rules_and_ids(spark):
    long_name = "é" * 256
    rows = [
        (7, "ann", "ann@example.com", "h", None, None, None),
        (None, "bob", "bob@example.com", "h", "Bob", None, None),
        (None, "carl", "carl@example.com", "h", long_name, None, None),
        (None, "dora", "shared@example.com", "h", None, None, None),
        (None, "dan", "shared@example.com", "h", None, None, None),
        (None, "eve", "eve@example.com", None, None, None, None),
        (None, "abe", "abe@example.com", "h", "é" * 255, None, None),
    ]
    accepted, rejected = L.load_accounts(spark.createDataFrame(rows, ACCOUNTS), last_id=10)
    got = {r.username: r.id for r in accepted.collect()}
    assert got["ann"] == 7
    assert got["abe"] == 11 and got["bob"] == 12
    assert {r.username: r.reason for r in rejected.collect()} == {
        "carl": "max_length:firstname",
        "dora": "unique:email",
        "dan": "unique:email",
        "eve": "not_null:hashed_password",
    }


def test_assign_ids_is_stable_and_increasing(spark):
    rows = [(None, f"user{i:03d}", f"u{i}@example.com", "h", None, None, None) for i in range(50, 0, -1)]
    rows.append((100, "zed", "zed@example.com", "h", None, None, None))
    df = spark.createDataFrame(rows, ACCOUNTS)
    out = I.assign_ids(df, 120, [F.col("username"), F.col("email")])
    ids = [r.id for r in out.where("username <> 'zed'").orderBy("username").collect()]
    assert ids == list(range(121, 171))
    again = I.assign_ids(out, 170, [F.col("username")])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_defaults_fill_only_omitted_columns(spark):
    algos = algorithms_df(spark, [(1, 1, True)])
    sent = algos.drop("created", "edited_at", "public").withColumn("public", F.lit(None).cast("boolean"))
    filled = I.apply_defaults(sent.drop("public"), "algorithms", F.lit(ts("2024-05-01")).cast("timestamp_ntz")).first()
    assert filled.public is False and filled.created == ts("2024-05-01")
    kept = I.apply_defaults(sent, "algorithms", F.lit(ts("2024-05-01")).cast("timestamp_ntz")).first()
    assert kept.public is None
    report = I.check_columns({"algorithms": I.apply_defaults(sent, "algorithms")})
    assert [r.rule for r in report.collect()] == ["not_null:public"]


def test_strict_report_refuses(spark):
    tickers = spark.createDataFrame([("AAA", "X:AAA"), ("AAA", None)], TICKERS)
    report = I.integrity_report({"tickers": tickers})
    assert {r.rule for r in report.collect()} == {"not_null:searchable_symbol", "unique:symbol"}
    with pytest.raises(I.IntegrityError):
        I.require_clean(report)


def test_symbols_csv_without_final_newline(spark, scratch):
    path = os.path.join(scratch, "symbols.csv")
    write(path, "AAA,EXCH:AAA\nBBB,EXCH:BBB")
    assert [tuple(r) for r in CSV.load_symbols_csv(spark, path).orderBy("symbol").collect()] == [
        ("AAA", "EXCH:AAA"),
        ("BBB", "EXCH:BBB"),
    ]


def test_quote_csv_failfast_refuses_bad_price(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    write(path, "2024-01-08 09:30:00,AAA,not-a-number,2,1,1.5\n")
    with pytest.raises(Exception):
        CSV.load_quotes_csv(spark, path, mode="FAILFAST").collect()
