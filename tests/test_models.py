"""Staging, intermediate and mart models: edge cases, invariants and plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from manaflow.jobs import models as J
from manaflow.operators.dedup import latest_per_key
from manaflow.operators.peers import with_peer_stats
from manaflow.plans import intermediate as I
from manaflow.plans import marts as M


def test_latest_printing_prefers_undated(spark):
    # Made-up printings of one card: dated 2020, 2023 and undated.
    df = spark.createDataFrame(
        [("c", "a", "2020-01-01", dt.datetime(2026, 1, 1)), ("c", "b", "2023-01-01", dt.datetime(2026, 1, 1)),
         ("c", "z", None, dt.datetime(2026, 1, 1))],
        "oracle_id string, id string, released_at string, _loaded_at timestamp_ntz",
    )
    out = latest_per_key(df, ["oracle_id"], [F.col("released_at").desc_nulls_first(), F.col("_loaded_at").desc(), F.col("id")])
    assert [r.id for r in out.collect()] == ["z"]


def test_peer_stats_on_known_group(spark):
    df = spark.createDataFrame(
        [("s", "r", Decimal(v) if v is not None else None) for v in ("1", "2", "3", None, None)] + [("t", "r", Decimal("5"))],
        "set_name string, rarity string, usd decimal(18,2)",
    )
    out = with_peer_stats(df, ["set_name", "rarity"], "usd", "sd", "pr").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.set_name, []).append((r.usd, r.sd, r.pr))
    s = sorted(by_group["s"], key=lambda x: (x[0] is None, x[0] or 0))
    assert [x[2] for x in s] == [0.0, 0.25, 0.5, None, None]
    assert abs(s[0][1] - 1.0) < 1e-12
    assert by_group["t"] == [(Decimal("5.00"), None, 0.0)]


def test_member_positions_keep_gaps(spark):
    df = spark.createDataFrame([("v1", ["Zed", "Ab", "Orb"])], "variant_id string, combo_cards array<string>")
    rows = {r.card_name: r.card_position for r in M.combo_members(df).collect()}
    assert rows == {"Orb": 2, "Zed": 3}


def test_catalog_has_one_row_per_card(spark, small_dir):
    m = J.models(spark, small_dir)
    catalog = m.mart_card_catalog()
    assert len(catalog.columns) == 99
    ids = m.stg_primary_cards().select("oracle_id").union(m.stg_secondary_cards().select("oracle_id")).distinct()
    assert catalog.count() == catalog.select("oracle_id").distinct().count() == ids.count()


def test_column_counts_follow_the_published_layouts(spark, small_dir):
    m = J.models(spark, small_dir)
    assert len(m.stg_primary_cards().columns) == 55
    assert len(m.stg_secondary_cards().columns) == 46
    assert len(m.stg_variants().columns) == 36
    assert len(m.int_unified_cards().columns) == 73
    assert len(m.int_card_legalities().columns) == 27
    assert len(m.int_price_analysis().columns) == 34
    assert len(m.int_combo_enrichment().columns) == 36
    assert len(m.mart_format_legalities().columns) == 39
    assert len(m.mart_price_trends().columns) == 32
    assert len(m.mart_combo_analysis().columns) == 45
    assert len(m.mart_card_combo_lookup().columns) == 46


def test_legal_plus_banned_at_most_thirteen(spark, small_dir):
    legal = J.models(spark, small_dir).int_card_legalities()
    assert legal.filter(F.col("legal_formats_count") + F.col("banned_formats_count") > 13).count() == 0


def test_secondary_only_card_keeps_its_set_only_for_peers(spark, small_dir):
    m = J.models(spark, small_dir)
    pa = m.int_price_analysis().select("oracle_id", F.col("set_name").alias("peer"))
    cat = m.mart_card_catalog().filter(F.col("data_coverage") == "cs_only").select("oracle_id", "set_name")
    joined = cat.join(pa, "oracle_id").collect()
    assert joined and all(r.set_name is None for r in joined)


def test_fused_catalog_matches_joined_intermediates(spark, small_dir):
    m = J.models(spark, small_dir)
    unified, pa, legal = m.int_unified_cards(), m.int_price_analysis(), m.int_card_legalities()
    joined = unified.join(pa.select("oracle_id", "best_usd_price", "price_tier"), "oracle_id", "left").join(
        legal.select("oracle_id", "legal_formats_count"), "oracle_id", "left"
    ).select("oracle_id", "best_usd_price", "price_tier", "legal_formats_count")
    fused = m.mart_card_catalog().select("oracle_id", "best_usd_price", "price_tier", "legal_formats_count")
    assert joined.exceptAll(fused).count() == 0 and fused.exceptAll(joined).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from manaflow.sources.raw import Feeds

    feeds = Feeds(spark, small_dir)
    a = J.Models(feeds).mart_card_catalog()
    shuffled = Feeds(spark, small_dir)
    for name in ("printings", "combo_cards"):
        shuffled._cache[name] = shuffled.table(name).repartition(7)
    b = J.Models(shuffled).mart_card_catalog()
    cols = ["oracle_id", "best_usd_price", "price_volatility", "price_percentile_in_set_rarity", "legal_formats_count"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0


def test_lookup_is_sorted(spark, small_dir):
    rows = J.models(spark, small_dir).mart_card_combo_lookup().select(
        "card_name_lower", "search_priority", "popularity", "estimated_card_count").collect()
    keys = [(r.card_name_lower, r.search_priority, -(r.popularity if r.popularity is not None else 10**12),
             r.estimated_card_count) for r in rows]
    assert keys == sorted(keys)


def test_core_models_run_without_python_workers(spark, small_dir):
    m = J.models(spark, small_dir)
    for df in (m.mart_card_catalog(), m.mart_card_combo_lookup(), m.mart_price_trends()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_staging_limits_each_card_before_the_shuffle(spark, small_dir):
    df = J.models(spark, small_dir).stg_primary_cards()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    df = J.stage_primary_cards(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(oracle_id)" in plan
    assert "collector_number" not in plan


def test_as_of_changes_release_era(spark, small_dir):
    early = J.price_analysis(spark, small_dir, as_of=I.DEFAULT_AS_OF).select("oracle_id", "release_era")
    late = J.price_analysis(spark, small_dir, as_of=dt.date(2040, 1, 1)).select("oracle_id", "release_era")
    assert late.filter(F.col("release_era") == "recent").count() <= early.filter(F.col("release_era") == "recent").count()
