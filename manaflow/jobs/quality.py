"""Validation, name matching and approximate-summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from manaflow.jobs.models import models
from manaflow.plans import approx as A
from manaflow.plans import quality as Q
from manaflow.plans.reports import secondary_to_primary_name_match as name_match
from manaflow.session import work_dir
from manaflow.sources.raw import Feeds


def validate_primary_feed(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Count rule failures on raw printings; unstageable rows go to quarantine, the rest pass on.

    Both outputs keep the load partitioning, so later jobs read only the
    loads they need.
    """
    root = root or work_dir(spark, "validate_primary")
    counts, quarantine, passed = Q.validate_primary_feed(Feeds(spark, source_dir).printings)
    quarantine.write.mode("errorifexists").partitionBy("_partition_date").parquet(f"{root}/quarantine_printings")
    passed.write.mode("errorifexists").partitionBy("_partition_date").parquet(f"{root}/printings")
    return counts


def validate_combo_feeds(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Count rule failures on the secondary card and variant feeds; quarantine cards without ids."""
    root = root or work_dir(spark, "validate_combo")
    feeds = Feeds(spark, source_dir)
    counts, quarantine = Q.validate_combo_feeds(feeds.combo_cards, feeds.variants)
    quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine_combo_cards")
    return counts


class MartCheckFailed(RuntimeError):
    """Raised when a mart build breaks one of its invariants."""


def validate_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the marts' invariants; raise if any fails, else return the report."""
    m = models(spark, source_dir)
    report = Q.mart_checks(
        m.mart_card_catalog(), m.mart_card_combo_lookup(sort=False), m.mart_combo_analysis(),
        m.stg_primary_cards(), m.stg_secondary_cards(),
    )
    rows = report.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise MartCheckFailed(f"mart checks failed: {failed}")
    return spark.createDataFrame(rows, report.schema)


def secondary_to_primary_name_match(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return name_match(feeds.combo_cards, models(spark, source_dir).stg_primary_cards())


def approx_distinct_cards_per_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_distinct_cards_per_set(Feeds(spark, source_dir).printings)


def approx_price_quantiles_by_rarity(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_price_quantiles_by_rarity(Feeds(spark, source_dir).printings)


def approx_heavy_hitter_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.heavy_hitter_names(models(spark, source_dir).stg_variants())
