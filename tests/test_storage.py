"""Stored tables: publishing, landing, retention, schema drift, paged ingest and layer rebuilds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from manaflow.jobs import sources as S
from manaflow.operators.graph import chain_lengths
from manaflow.sources import tables as TB


def test_reload_keeps_definition_and_rejects_new_columns(spark, scratch):
    target = f"{scratch}/t"
    first = spark.createDataFrame([(1, "a", 1.5)], "id int, name string, score double")
    table, created, _ = TB.reload_table(spark, first, target)
    assert created and table.count() == 1
    narrower = spark.createDataFrame([("b", 2), ("c", 3)], "name string, id bigint")
    table, created, kept = TB.reload_table(spark, narrower, target)
    assert not created and kept
    assert [tuple(r) for r in table.orderBy("id").collect()] == [(2, "b", None), (3, "c", None)]
    wider = spark.createDataFrame([(4, "d", 1.0, "x")], "id int, name string, score double, extra string")
    with pytest.raises(ValueError):
        TB.reload_table(spark, wider, target)
    assert TB.VersionedTable(spark, target).count() == 2


def test_replace_and_create_if_absent(spark, scratch):
    target = f"{scratch}/t"
    TB.replace_table(spark, spark.createDataFrame([(1,)], "a int"), target)
    out = TB.replace_table(spark, spark.createDataFrame([("x", 2.0)], "b string, c double"), target)
    assert out.columns == ["b", "c"] and out.count() == 1
    table, created = TB.create_if_absent(spark, spark.createDataFrame([(9,)], "z int"), target)
    assert not created and table.columns == ["b", "c"]
    table, created = TB.create_if_absent(spark, spark.createDataFrame([(9,)], "z int"), f"{scratch}/new")
    assert created and table.count() == 1


def _loads(spark, stamps_and_ids):
    rows = [(dt.datetime.fromisoformat(s), dt.date.fromisoformat(s[:10]), i, ("1.00",)) for s, i in stamps_and_ids]
    return spark.createDataFrame(rows, "_loaded_at timestamp_ntz, _partition_date date, id string, prices struct<usd:string>")


def test_landing_twice_adds_nothing_and_keeps_loads(spark, scratch):
    path = f"{scratch}/feed"
    batch = _loads(spark, [("2026-01-01 00:00:00", "a"), ("2026-01-01 00:00:00", "a"), ("2026-02-01 00:00:00", "b")])
    S.land_feed(spark, batch, path)
    S.land_feed(spark, batch, path)
    landed = TB.read_snapshots(spark, path)
    assert landed.count() == 3
    assert "prices.usd" in landed.columns


def test_schema_drift_append(spark, scratch):
    path = f"{scratch}/feed"
    TB.append_load(_loads(spark, [("2026-01-01 00:00:00", "a")]), path)
    later = _loads(spark, [("2026-02-01 00:00:00", "b")]).withColumn("description", F.lit("x"))
    table = TB.append_load(later, path)
    got = {r.id: r.description for r in table.collect()}
    assert got == {"a": None, "b": "x"}


def test_retention_drops_only_old_partitions(spark, scratch):
    path = f"{scratch}/feed"
    S.land_feed(spark, _loads(spark, [("2024-01-15 00:00:00", "a"), ("2024-01-16 00:00:00", "b"),
                                      ("2024-02-15 00:00:00", "c")]), path)
    dropped = TB.drop_partitions_before(spark, path, dt.date(2024, 2, 15) - dt.timedelta(days=30))
    assert dropped == ["2024-01-15"]
    assert sorted(r.id for r in TB.read_snapshots(spark, path).collect()) == ["b", "c"]


def test_delete_refuses_paths_not_made_by_this_run(spark):
    with pytest.raises(PermissionError):
        TB.delete_created(spark, "/tmp/not-made-by-this-run")


def test_chain_lengths_find_breaks(spark):
    # Made-up page links: load 1 is one chain, load 2 has a cycle, load 3 links to a missing page.
    links = spark.createDataFrame(
        [(1, "p1", "p2"), (1, "p2", "p3"), (1, "p3", None),
         (2, "q1", "q2"), (2, "q2", "q1"), (2, "q3", None),
         (3, "r1", "rX"), (3, "r2", None)],
        "load int, page string, next string",
    )
    got = {(r.load, r.page): r.length for r in chain_lengths(links, "load", "page", "next").collect()}
    assert got[(1, "p1")] == 3 and got[(1, "p3")] == 1
    assert got[(2, "q1")] is None and got[(2, "q3")] == 1
    assert got[(3, "r1")] is None


def test_page_chain_check_on_template_pages(spark, small_dir):
    from manaflow.sources.raw import read_raw

    checks = S.check_page_chains(read_raw(spark, small_dir, "template_pages")).collect()
    assert checks and all(r.valid for r in checks)


def test_paged_landing_resumes_without_repeats(spark, scratch, small_dir):
    from manaflow.sources.raw import read_raw

    variants = read_raw(spark, small_dir, "variants")
    path = f"{scratch}/variants"
    first = S.land_in_pages(spark, variants, path, page_size=10, pages_per_batch=2, stop_after_batches=2)
    assert first == 2
    S.land_in_pages(spark, variants, path, page_size=10, pages_per_batch=2)
    landed = spark.read.parquet(path).drop(TB.LOAD_ID, "_batch")
    assert landed.count() == variants.count()
    assert landed.groupBy("_loaded_at").count().orderBy("_loaded_at").collect() == \
        variants.groupBy("_loaded_at").count().orderBy("_loaded_at").collect()


def test_paged_landing_resumes_with_other_file_splits(spark, scratch, small_dir):
    from manaflow.sources.raw import read_raw

    variants = read_raw(spark, small_dir, "variants")
    variants = variants.union(variants.filter("crc32(id) % 7 = 0"))
    path = f"{scratch}/variants"
    assert S.land_in_pages(spark, variants.repartition(2, "id"), path, page_size=2, pages_per_batch=2, stop_after_batches=3) == 3
    assert S.land_in_pages(spark, variants.repartition(5, "identity"), path, page_size=2, pages_per_batch=2) > 0
    assert S.land_in_pages(spark, variants.coalesce(1), path, page_size=2, pages_per_batch=2) == 0
    landed = spark.read.parquet(path).select(variants.columns)
    assert landed.exceptAll(variants).count() == 0 and variants.exceptAll(landed).count() == 0


def test_bulk_ingest_skips_fetch_without_file(spark, small_dir):
    rows = {r.fetched_at: r for r in S.ingest_primary_bulk(spark, small_dir).collect()}
    missing = [r for r in rows.values() if r.status == "missing_file"]
    assert len(missing) == 1 and missing[0].rows == 0 and missing[0].download_uri is None


def test_refresh_twice_changes_nothing(spark, scratch, small_dir):
    first = {(r.layer, r.table): r.rows for r in S.refresh_all_layers(spark, small_dir, root=scratch).collect()}
    second = {(r.layer, r.table): r.rows for r in S.refresh_all_layers(spark, small_dir, root=scratch).collect()}
    assert first == second and len(first) == 14
    landed = TB.read_snapshots(spark, f"{scratch}/raw/printings").count()
    from manaflow.sources.raw import read_raw

    assert landed == read_raw(spark, small_dir, "printings").count()


def test_union_batches_and_retention_filter(spark):
    from manaflow.operators.sets import require_keys, retain_days, union_batches

    a = spark.createDataFrame([(1, dt.date(2024, 1, 15))], "id int, _partition_date date")
    b = spark.createDataFrame([(None, dt.date(2024, 2, 15), "x")], "id int, _partition_date date, extra string")
    both = union_batches([a, b])
    assert both.columns == ["id", "_partition_date", "extra"] and both.count() == 2
    none = union_batches([], both.schema)
    assert none.columns == both.columns and none.count() == 0 and union_batches([]).count() == 0
    assert [r.id for r in retain_days(both, dt.date(2024, 2, 15), 30).collect()] == [None]
    assert require_keys(both, ["id"]).count() == 1


def test_retention_may_leave_nothing(spark, small_dir):
    assert S.apply_retention(spark, small_dir, as_of="2030-01-01", days=30).collect() == []


def test_missing_tables_have_their_declared_columns(spark, small_dir):
    from manaflow.schemas import RAW_TABLE_SCHEMAS
    from manaflow.sources.raw import read_raw, read_table_or_empty

    for name, schema in RAW_TABLE_SCHEMAS.items():
        present = read_raw(spark, small_dir, name).schema
        assert [(f.name, f.dataType) for f in schema] == [(f.name, f.dataType) for f in present], name
    assert {r["table"]: r.rows for r in S.read_back_raw_tables(spark, f"{small_dir}/none").collect()} == dict.fromkeys(
        [*S.RAW_FEEDS, "missing_feed"], 0)
