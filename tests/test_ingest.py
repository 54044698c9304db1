"""Ingestion paths on files written by the tests: JSON round trips, page chains, merges, mart checks."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from manaflow.jobs import sources as S
from manaflow.plans import quality as Q
from manaflow.plans.history import current_printing_state, merge_current
from manaflow.schemas import TEMPLATE_PAGE_SCHEMA
from manaflow.sources.raw import read_raw
from manaflow.sources.tables import read_snapshots


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _pages_table(spark, path):
    # Made-up template feed: load 1 is a proper chain; load 2 has a page pointing nowhere.
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)

    def rec(i):
        return (i, f"T{i}", None, None)

    rows = [
        (t1, "u1", "u2", 3, [rec(1), rec(2)]), (t1, "u2", None, 3, [rec(3)]),
        (t1, "u2", None, 3, [rec(3)]),
        (t2, "v1", "v9", 2, [rec(1)]), (t2, "v2", None, 2, [rec(2)]),
    ]
    df = spark.createDataFrame(
        rows, "_loaded_at timestamp_ntz, page_url string, next string, count bigint, "
              "results array<struct<id:bigint, name:string, scryfallquery:string, scryfallapi:string>>")
    df.write.parquet(f"{path}/template_pages.parquet")


def test_broken_page_chain_is_not_landed(spark, scratch):
    _pages_table(spark, f"{scratch}/src")
    landed = S.ingest_paged_templates(spark, f"{scratch}/src", root=f"{scratch}/out")
    assert sorted((r._loaded_at.month, r.id) for r in landed.collect()) == [(1, 1), (1, 2), (1, 3)]
    checks = {r._loaded_at.month: r.valid for r in spark.read.parquet(f"{scratch}/out/load_checks").collect()}
    assert checks == {1: True, 2: False}


def test_template_on_two_pages_lands_once(spark, scratch):
    # Made-up pages: id 1 comes twice alike, id 2 with two names.
    stamp = dt.datetime(2026, 3, 1)
    rows = [(stamp, "u1", "u2", 2, [(1, "A", None, None), (2, "B", None, None)]), (stamp, "u2", None, 2, [(2, "b", None, None), (1, "A", None, None)])]
    df = spark.createDataFrame(rows, TEMPLATE_PAGE_SCHEMA)
    df.write.parquet(f"{scratch}/src/template_pages.parquet")
    landed = S.ingest_paged_templates(spark, f"{scratch}/src", root=f"{scratch}/out")
    assert sorted((r.id, r.name) for r in landed.collect()) == [(1, "A"), (2, "B")]
    assert [(r.id, r.versions) for r in spark.read.parquet(f"{scratch}/out/differing_records").collect()] == [(2, 2)]


def test_no_valid_template_load_lands_nothing(spark, scratch):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1), "u1", "u2", 1, [(1, "A", None, None)])], TEMPLATE_PAGE_SCHEMA)
    df.write.parquet(f"{scratch}/src/template_pages.parquet")
    assert S.ingest_paged_templates(spark, f"{scratch}/src", root=f"{scratch}/out").collect() == []


def test_current_state_merge_ignores_arrival_order(spark, small_dir):
    rows = current_printing_state(read_raw(spark, small_dir, "printings"))
    loads = sorted(r[0] for r in rows.select("last_seen").distinct().collect())

    def merged(order):
        state = spark.createDataFrame([], rows.schema)
        for stamp in order:
            state = merge_current(state, rows.filter(F.col("last_seen") == F.lit(stamp.isoformat(" ")).cast("timestamp_ntz")))
        return state

    forward = merged(loads).select("id", "last_seen", "usd")
    backward = merged(list(reversed(loads))).select("id", "last_seen", "usd")
    assert forward.exceptAll(backward).count() == 0 and backward.exceptAll(forward).count() == 0


def test_mart_checks_flag_broken_marts(spark):
    # Made-up marts: a duplicated card, a card missing from the catalog, an unknown combo, bad numbers.
    catalog = spark.createDataFrame(
        [("c1", 7, 7, 1.0, 0.5), ("c1", 7, 7, 1.0, 0.5), ("c2", 1, 0, -2.0, 1.5)],
        "oracle_id string, legal_formats_count int, banned_formats_count int, best_usd_price double, "
        "price_percentile_in_set_rarity double",
    )
    lookup = spark.createDataFrame([("v1", 1), ("v9", 0)], "variant_id string, card_position int")
    combos = spark.createDataFrame([("v1",)], "variant_id string")
    primary = spark.createDataFrame([("c1",), ("c3",)], "oracle_id string")
    secondary = spark.createDataFrame([("c2",)], "oracle_id string")
    got = {r.check: r.failing for r in Q.mart_checks(catalog, lookup, combos, primary, secondary).collect()}
    assert got == {
        "catalog_key_unique": 1, "catalog_covers_feeds": 1, "status_counts_bounded": 2,
        "lookup_positions_valid": 1, "lookup_combos_known": 1, "prices_non_negative": 1, "percentile_in_range": 1,
    }
