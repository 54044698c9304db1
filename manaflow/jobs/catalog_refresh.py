"""Keeping the published card catalog up to date without rebuilding it.

Next to the catalog, the refresh stores the one raw record per card that each
feed currently contributes. New loads are compared with these records alone,
so history is never read again, and only cards that the new loads mention are
recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.jobs.models import catalog_columns
from manaflow.operators.materialize import materialize
from manaflow.operators.sets import require_keys
from manaflow.plans import intermediate as I
from manaflow.plans.marts import card_classes
from manaflow.plans.staging import newest_printings, newest_combo_cards, stage_primary_cards, stage_secondary_cards
from manaflow.session import work_dir
from manaflow.sources.raw import Feeds
from manaflow.sources.tables import VersionedTable

# Feed -> its card key and how it picks the current record of a card.
CURRENT = {"printings": ("oracle_id", newest_printings), "combo_cards": ("oracleid", newest_combo_cards)}


def catalog_of(printings: DataFrame, combo_cards: DataFrame) -> DataFrame:
    """Key columns of the card catalog."""
    attributes = I.card_attributes(stage_primary_cards(printings), stage_secondary_cards(combo_cards))
    return catalog_columns(card_classes(attributes))


def refresh_catalog(spark: SparkSession, loads: dict[str, DataFrame], root: str) -> DataFrame:
    """Apply new raw rows of both card feeds to the catalog under ``root``; returns the cards that changed.

    ``loads`` maps ``printings`` and ``combo_cards`` to new rows. The result has
    ``change`` (inserted or updated) and the catalog's new values. Applying the
    same rows again changes nothing, also after a run that stopped halfway: the
    catalog is published before the records it came from.
    """
    catalog = VersionedTable(spark, f"{root}/catalog")
    records = {feed: VersionedTable(spark, f"{root}/current_{feed}") for feed in CURRENT}
    touched = None
    for feed, (key, _) in CURRENT.items():
        keys = require_keys(loads[feed], [key]).select(F.col(key).alias("oracle_id"))
        touched = keys if touched is None else touched.union(keys)
    touched = materialize(touched.distinct())

    merged, rest = {}, {}
    for feed, (key, newest) in CURRENT.items():
        known = records[feed].read() if records[feed].exists() else loads[feed].limit(0)
        mentioned = touched.withColumnRenamed("oracle_id", key)
        merged[feed] = materialize(newest(known.join(mentioned, key, "left_semi").unionByName(loads[feed], allowMissingColumns=True)))
        rest[feed] = known.join(mentioned, key, "left_anti")

    # Stored first: the comparison below names every column several times, and each mention would repeat all rules behind it.
    after = materialize(catalog_of(merged["printings"], merged["combo_cards"]))
    before = catalog.read() if catalog.exists() else after.limit(0)
    values = [c for c in after.columns if c != "oracle_id"]
    old = before.select("oracle_id", F.struct(*values).alias("old"))
    change = F.when(F.col("old").isNull(), "inserted").when(~F.col("old").eqNullSafe(F.struct(*values)), "updated")
    changes = materialize(after.join(old, "oracle_id", "left").select("oracle_id", change.alias("change"), *values).filter("change is not null"))

    catalog.write_version(before.join(changes, "oracle_id", "left_anti").unionByName(changes.drop("change")))
    for feed, table in records.items():
        table.write_version(rest[feed].unionByName(merged[feed], allowMissingColumns=True))
    return changes


def incremental_catalog_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the catalog of all earlier days, then apply the newest day's loads; returns the cards that changed."""
    root = root or work_dir(spark, "catalog")
    feeds = Feeds(spark, source_dir)
    tables = {feed: feeds.table(feed) for feed in CURRENT}
    days = [table.select(F.max("_partition_date")).first()[0] for table in tables.values()]
    newest = max((day for day in days if day is not None), default=None)
    day = F.col("_partition_date")
    refresh_catalog(spark, {feed: table.filter(day < F.lit(newest)) for feed, table in tables.items()}, root)
    return refresh_catalog(spark, {feed: table.filter(day == F.lit(newest)) for feed, table in tables.items()}, root)
