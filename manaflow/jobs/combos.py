"""Combo graph and market-basket jobs over a folder of raw feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from manaflow.jobs.models import models
from manaflow.plans import combos as C
from manaflow.plans.reports import combo_item_sets


def frequent_card_sets(spark: SparkSession, source_dir: str, min_support: int = 5) -> DataFrame:
    return C.frequent_card_sets(combo_item_sets(models(spark, source_dir).stg_variants()), min_support)


def association_rules_cards(
    spark: SparkSession, source_dir: str, min_support: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    items = combo_item_sets(models(spark, source_dir).stg_variants())
    return C.association_rules(items, min_support, min_confidence)


def combo_connected_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.combo_connected_components(models(spark, source_dir).mart_card_combo_lookup(sort=False))


def card_combo_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.card_combo_pagerank(models(spark, source_dir).mart_card_combo_lookup(sort=False))
