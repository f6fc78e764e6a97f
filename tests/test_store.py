"""The versioned store: written but unpublished tables stay invisible, a
publish makes several tables current together, and unchanged tables can keep
their files across versions."""

from __future__ import annotations

import os

from candlestack.sources.store import VersionedStore, new_version, read_week_split, write_week_split
from candlestack.schemas import CANDLE
from helpers import ts


def test_publish_is_all_or_nothing(spark, scratch):
    st = VersionedStore(spark, os.path.join(scratch, "store"))
    first = st.write_and_publish({"a": spark.range(3), "b": spark.range(5)})
    version = new_version()
    st.write("a", spark.range(10), version)
    fresh = VersionedStore(spark, st.root)
    assert fresh.read("a").count() == 3
    st.publish(version, {"a": st.table_path("a", version), "b": fresh.current_entry("b")["path"]}, {"last_seq": 7})
    again = VersionedStore(spark, st.root)
    assert again.read("a").count() == 10 and again.read("b").count() == 5
    assert again.props("a") == {"last_seq": 7}
    assert again.current_entry("b")["path"].endswith(f"v={first}")


def test_week_split_round_trip(spark, scratch):
    rows = [
        (ts("2024-01-07 23:00:00"), "AAA", 1.0, 2.0, 0.5, 1.5),
        (ts("2024-01-08 00:00:00"), "AAA", 2.0, 3.0, 1.5, 2.5),
    ]
    df = spark.createDataFrame(rows, CANDLE)
    path = os.path.join(scratch, "split")
    write_week_split(df, path, "candle")
    assert sorted(os.listdir(path))[-2:] == ["week=2024-01-01", "week=2024-01-08"]
    back = read_week_split(spark, path, CANDLE)
    assert sorted((r.week.isoformat(), r.price_open) for r in back.collect()) == [
        ("2024-01-01", 1.0),
        ("2024-01-08", 2.0),
    ]


def test_parts_of_a_week_split_table_are_read_together(spark, scratch):
    store = VersionedStore(spark, scratch)
    for day in ("2024-01-01", "2024-01-09"):
        version = new_version()
        rows = spark.sql(f"select timestamp_ntz'{day} 00:00:00' as time, 'AAA' as symbol")
        store.publish(version, {"quote": store.add("quote", rows, version, "time")})
    got = store.read("quote")
    assert got.columns == ["time", "symbol", "week"] and [str(r.week) for r in got.orderBy("time").collect()] == ["2024-01-01", "2024-01-08"]
