"""From the providers' JSON files to published tables that SQL finds by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.jobs.sources import land_feed
from manaflow.plans import intermediate as I
from manaflow.plans.layers import Warehouse, build_intermediate_layer, build_mart_layer, build_staging_layer
from manaflow.schemas import COMBO_CARD_SCHEMA, FEATURE_SCHEMA, PRINTING_SCHEMA, TEMPLATE_RECORD, VARIANT_SCHEMA
from manaflow.sources.deliveries import read_delivery, read_paged_delivery
from manaflow.sources.landing import assign_to_fetch, choose_bulk_files, landing_form
from manaflow.sources.tables import read_snapshots

PAGED_FEEDS = {
    "combo_cards": COMBO_CARD_SCHEMA, "variants": VARIANT_SCHEMA, "features": FEATURE_SCHEMA, "templates": TEMPLATE_RECORD,
}


def check_fetches(manifest: DataFrame, loads: DataFrame) -> DataFrame:
    """(fetched_at, download_uri, status, _loaded_at): each fetch with the bulk loads that belong to it.

    ``loads`` has one ``_loaded_at`` per delivered bulk load. ``status`` is
    ``missing_file`` for a fetch that offered no file of all cards; its loads
    must not land.
    """
    chosen = choose_bulk_files(manifest)
    owner = assign_to_fetch(loads, chosen.select("fetched_at"))
    status = F.when(F.col("download_uri").isNull(), "missing_file").otherwise("offered")
    return chosen.join(owner, "fetched_at", "left").select("fetched_at", "download_uri", status.alias("status"), "_loaded_at")


def land_json_feeds(spark: SparkSession, delivery: str, manifest: DataFrame, raw_root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Land every load of a delivery that has not landed yet; returns feed -> landed table and the fetch report.

    A load is one partition, written whole or not at all, so a run that
    stopped halfway is simply repeated.
    """
    printings = read_delivery(spark, f"{delivery}/printings", PRINTING_SCHEMA)
    # Loads are read from folder names alone: no column of the files is needed.
    fetches = check_fetches(manifest, printings.select("_loaded_at").distinct())
    offered = fetches.filter("status = 'offered'").select("_loaded_at")
    records = {"printings": printings.join(F.broadcast(offered), "_loaded_at", "left_semi")}
    records |= {feed: read_paged_delivery(spark, f"{delivery}/{feed}", schema) for feed, schema in PAGED_FEEDS.items()}
    landed = {}
    for feed, frame in records.items():
        land_feed(spark, frame, f"{raw_root}/{feed}")
        landed[feed] = read_snapshots(spark, f"{raw_root}/{feed}", landing_form(frame).schema)
    return landed, fetches


def load_json_feeds(
    spark: SparkSession, delivery: str, manifest: DataFrame, root: str, database: str = "manaflow", as_of=I.DEFAULT_AS_OF
) -> None:
    """Land a delivery and publish all layers from the landed loads as ``<database>.<table>``.

    ``<database>.bulk_fetches`` reports every fetch and whether it offered a
    file. Running again on the same files changes no table's rows.
    """
    landed, fetches = land_json_feeds(spark, delivery, manifest, f"{root}/raw")
    warehouse = Warehouse(spark, f"{root}/warehouse", database)
    warehouse.publish("reports", "bulk_fetches", fetches)
    build_staging_layer(warehouse, landed)
    build_intermediate_layer(warehouse, as_of)
    build_mart_layer(warehouse)


def published_lookup(spark: SparkSession, database: str = "manaflow") -> DataFrame:
    """The key columns of the published card-to-combo lookup, found by its name."""
    return spark.table(f"{database}.mart_card_combo_lookup").select(
        "variant_id", "card_position", "oracle_id", "card_name", "card_name_lower", "card_role", "card_price",
        "combo_type", "price_tier", "search_priority",
    )
