"""Streaming jobs over a landing folder filled by the test, run in two sittings."""

from __future__ import annotations

import datetime as dt

from manaflow.streaming import jobs as ST

SCHEMA = "_loaded_at timestamp_ntz, _partition_date date, id string, popularity bigint, prices struct<usd:string>"


def _rows(*items):
    return [(dt.datetime.fromisoformat(ts), dt.date.fromisoformat(ts[:10]), i, pop, (usd,)) for ts, i, pop, usd in items]


def _deliver(spark, landing, rows, n):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{landing}-{n}")
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(f"{landing}-{n}")
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
    for status in fs.listStatus(src):
        if status.getPath().getName().endswith(".parquet"):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/part-{n:03d}.parquet"))


# Made-up arrivals: load 2 arrives before the late copy of load 1, with a repeated row.
FIRST = _rows(("2026-01-02 00:00:00", "a", 5, "2.00"), ("2026-01-02 00:00:00", "b", 1, " 1.50 "))
SECOND = _rows(("2026-01-01 00:00:00", "a", 3, "9.99"), ("2026-01-02 00:00:00", "b", 1, " 1.50 "),
               ("2026-01-03 00:00:00", "c", None, ""))


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_latest_prices_ignore_late_older_rows(spark, scratch):
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(spark, landing, FIRST, 1)
    ST.stream_latest_prices(spark, landing, _schema(spark), target, ckpt)
    _deliver(spark, landing, SECOND, 2)
    out = {r.id: (r._loaded_at.day, r.usd) for r in ST.stream_latest_prices(spark, landing, _schema(spark), target, ckpt).collect()}
    assert out["a"][0] == 2 and str(out["a"][1]) == "2.00"
    assert out["c"] == (3, None)


def test_files_that_arrive_together_are_merged_at_once(spark, scratch):
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(spark, landing, FIRST, 1)
    _deliver(spark, landing, SECOND, 2)
    out = ST.stream_latest_prices(spark, landing, _schema(spark), target, ckpt, files_per_trigger=2)
    assert {r.id: r._loaded_at.day for r in out.collect()} == {"a": 2, "b": 2, "c": 3}
    assert ST.VersionedTable(spark, target).versions() == [1]


def test_load_counts_include_late_rows(spark, scratch):
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(spark, landing, FIRST, 1)
    ST.stream_load_counts(spark, landing, _schema(spark), target, ckpt)
    _deliver(spark, landing, SECOND, 2)
    out = {r._partition_date.day: (r.rows, r.combos) for r in
           ST.stream_load_counts(spark, landing, _schema(spark), target, ckpt).collect()}
    assert out == {1: (1, 1), 2: (3, 2), 3: (1, 1)}


def test_popularity_orders_loads_by_stamp(spark, scratch):
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(spark, landing, FIRST, 1)
    ST.stream_combo_popularity(spark, landing, _schema(spark), target, ckpt)
    _deliver(spark, landing, SECOND, 2)
    out = {r.id: (r.popularity, r.prev_popularity, r.delta) for r in
           ST.stream_combo_popularity(spark, landing, _schema(spark), target, ckpt).collect()}
    assert out["a"] == (5, 3, 2)
    assert out["b"] == (1, None, None)
    assert out["c"] == (None, None, None)


def test_replayed_popularity_changes_nothing(spark, scratch):
    table = ST.VersionedTable(spark, f"{scratch}/out")
    for rows in (FIRST, SECOND, SECOND, FIRST):
        ST.merge_popularity(table, spark.createDataFrame(rows, SCHEMA).select("id", "_loaded_at", "popularity"))
    out = {r.id: (r._loaded_at.day, r.popularity, r.prev_popularity) for r in table.read().collect()}
    assert out == {"a": (2, 5, 3), "b": (2, 1, None), "c": (3, None, None)}


def test_ingest_lands_every_row_once(spark, scratch):
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(spark, landing, FIRST, 1)
    ST.stream_ingest(spark, landing, _schema(spark), target, ckpt)
    ST.stream_ingest(spark, landing, _schema(spark), target, ckpt)
    _deliver(spark, landing, SECOND, 2)
    landed = ST.stream_ingest(spark, landing, _schema(spark), target, ckpt)
    assert landed.count() == 5 and "prices.usd" in landed.columns
