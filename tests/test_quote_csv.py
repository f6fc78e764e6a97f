"""Quote files against a load of one file after another; the files are made up."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest

from candlestack.operators.quote_csv import load_files, parse_lines
from candlestack.plans import loading
from candlestack.schemas import QUOTE_LINES, TICKERS
from candlestack.sources.store import VersionedStore
from candlestack.sources.tables import read_table


def _one_by_one(lines, listed) -> tuple[list, set]:
    files: dict[str, dict[int, str]] = {}
    for name, n, line in lines:
        files.setdefault(name, {})[n] = line
    held, loaded, refused = set(), [], set()
    for name in sorted(files, key=str.encode):
        rows, ok = [], True
        for n, line in sorted(files[name].items()):
            if n == 1 and line == "date,symbol,open,high,low,close":
                continue
            fields = next(csv.reader([line]), [])
            quoted = ['""' == f for f in line.split(",")]
            try:
                time = dt.datetime.fromisoformat(fields[0].strip())
                assert len(fields) == 6 and fields[1] in listed and re.match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", fields[0].strip())
                prices = [None if f == "" and not q else float(f) for f, q in zip(fields[2:], quoted[2:])]
            except (ValueError, AssertionError, IndexError):
                ok = False
                break
            rows.append((name, time, fields[1], *prices))
        keys = [r[1:3] for r in rows]
        if ok and len(set(keys)) == len(keys) and not held & set(keys):
            held |= set(keys)
            loaded += rows
        else:
            refused.add(name)
    return loaded, refused


def test_files_in_each_others_way(spark):
    """A refused file frees a later one: b is refused for a, so c loads, and d is refused for c."""
    day = lambda *minutes: [f"2024-01-01 00:{m:02}:00,AAA,1,2,.5,1." for m in minutes]
    files = {"d": day(4, 5), "a": day(1, 2), "b": day(2, 3), "c": day(3, 4), "e": day(6), "f": [*day(6), "oops"], "B": day(5), "g": day(9, 9)}
    lines = [(n, i, t) for n, rows in files.items() for i, t in enumerate(rows, 1)] * 2
    want, refused = _one_by_one(lines, {"AAA"})
    got, lost = load_files(spark.createDataFrame(lines, QUOTE_LINES), spark.createDataFrame([("AAA", "X")], TICKERS))
    assert sorted(map(tuple, got.collect())) == sorted(want) and {r.source_file for r in lost.collect()} == refused == {"b", "d", "f", "g"}


def test_every_field_is_checked(spark):
    good = ["2024-02-29 23:59:59.123456,AAA,1,2,3,4", ' 2024-01-01 00:00:00 ,"AAA", 1.5 ,,-2,+3', '"2024-01-01 00:00:00",AAA,"1",,,']
    bad = {
        "malformed_line": ["", "a", "2024-01-01 00:00:00,AAA,1,2,3", "2024-01-01 00:00:00,AAA,1,2,3,4,5", '2024-01-01 00:00:00,A"A,1,2,3,4'],
        "null_time": [",AAA,1,2,3,4"],
        "malformed_time": ['"",AAA,1,2,3,4', "2024-02-30 00:00:00,AAA,1,2,3,4", "2024-01-01,AAA,1,2,3,4", "2024-01-01 25:00:00,AAA,1,2,3,4", "date,symbol,open,high,low,close"],
        "unknown_symbol": ["2024-01-01 00:00:00,aaa,1,2,3,4", "2024-01-01 00:00:00, AAA,1,2,3,4", "2024-01-01 00:00:00,,1,2,3,4"],
        "malformed_price": ['2024-01-01 00:00:00,AAA,"",2,3,4', "2024-01-01 00:00:00,AAA,1,2,3,x", "2024-01-01 00:00:00,AAA,1,NaN,3,4", "2024-01-01 00:00:00,AAA,1, ,3,4"],
    }
    lines = [(t, None) for t in good] + [(t, reason) for reason, rows in bad.items() for t in rows]
    df = spark.createDataFrame([("f", i + 2, t) for i, (t, _) in enumerate(lines)], QUOTE_LINES)
    got = {r.line_no - 2: r for r in parse_lines(df, spark.createDataFrame([("AAA", "X")], TICKERS)).collect()}
    assert [got[i].reason for i in range(len(lines))] == [reason for _, reason in lines]
    assert tuple(got[1])[2:8] == (dt.datetime(2024, 1, 1), "AAA", 1.5, None, -2.0, 3.0)


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_load_equals_one_file_after_another(spark, request, scratch, scale):
    root = request.getfixturevalue(scale)
    lines = [tuple(r) for r in read_table(spark, root, "quote_lines").collect()]
    want, refused = _one_by_one(lines, {r.symbol for r in read_table(spark, root, "tickers").collect()})
    for _ in range(2):
        got = loading.load_quote_csv(spark, root, scratch)
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want)) and want
        if not _:
            assert {r.source_file for r in VersionedStore(spark, scratch).read("refused_files").collect()} == refused


def test_a_folder_of_files_loads(spark, sf_small, scratch):
    symbol = read_table(spark, sf_small, "tickers").first()["symbol"]
    os.makedirs(f"{scratch}/in")
    for name, text in {"a.csv": f"date,symbol,open,high,low,close\r\n2024-01-01 00:00:00,{symbol},1,2,3,\r\n", "b.csv": f"2024-01-01 00:01:00,{symbol},1,2,3,x\n"}.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
    got = loading.load_quote_csv(spark, sf_small, f"{scratch}/store", files=f"{scratch}/in").collect()
    assert [(r.source_file.rsplit("/", 1)[1], r.price_open, r.price_close) for r in got] == [("a.csv", 1.0, None)]
