"""Report and history jobs over a folder of raw feed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.functions.text import ntz_literal
from manaflow.jobs.models import catalog_columns, models
from manaflow.plans import decks, feeds as across
from manaflow.plans import history as H
from manaflow.plans import reports as RP
from manaflow.plans import templates as T
from manaflow.session import work_dir
from manaflow.sources.raw import Feeds
from manaflow.sources.tables import write_partitioned


def cheapest_printing_per_card(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.cheapest_printing_per_card(Feeds(spark, source_dir).printings).select("oracle_id", "id", "set", "usd")


def set_rarity_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.set_rarity_price_stats(models(spark, source_dir).int_price_analysis())


def format_legality_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.format_legality_matrix(models(spark, source_dir).int_card_legalities())


def keyword_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.keyword_frequency(models(spark, source_dir).int_unified_cards())


def color_identity_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return RP.color_identity_distribution(m.card_classes(), m.mart_combo_analysis())


def set_release_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.set_release_timeline(Feeds(spark, source_dir).printings)


def bracket_color_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.bracket_color_summary(models(spark, source_dir).stg_variants())


def feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return RP.feature_usage(m.stg_variants(), m.stg_features())


def template_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return RP.template_usage(m.stg_variants(), m.stg_templates())


def combo_text_search(spark: SparkSession, source_dir: str, term: str = "sacrifice") -> DataFrame:
    return RP.combo_text_search(models(spark, source_dir).mart_combo_analysis(), term)


def combo_card_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return RP.combo_card_usage(m.mart_card_combo_lookup(sort=False), m.card_classes())


def top_combo_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return RP.top_combo_cards(RP.combo_card_usage(m.mart_card_combo_lookup(sort=False), m.card_classes()))


def card_pair_cooccurrence(spark: SparkSession, source_dir: str, min_combos: int = 2) -> DataFrame:
    return RP.card_pair_cooccurrence(models(spark, source_dir).mart_card_combo_lookup(sort=False), min_combos)


def format_legal_combos(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return RP.format_legal_combos(m.mart_card_combo_lookup(sort=False), m.int_card_legalities())


def combo_cost_from_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return RP.combo_cost_from_cards(m.mart_card_combo_lookup(sort=False), m.mart_combo_analysis())


def card_lookup_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.card_lookup_by_name(models(spark, source_dir).mart_card_combo_lookup(sort=False))


def unmatched_combo_members(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return RP.unmatched_combo_members(m.stg_variants(), m.card_classes())


def price_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.price_coverage_report(Feeds(spark, source_dir).printings)


def latest_snapshot_per_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return RP.latest_snapshot_per_feed(
        {name: feeds.table(name) for name in ("printings", "combo_cards", "variants", "features")}
    )


def catalog_as_of(
    spark: SparkSession, source_dir: str, cutoff: str = "2026-11-16 23:59:59", as_of: str | None = None
) -> DataFrame:
    """The card catalog rebuilt from raw rows stamped at or before ``cutoff``."""
    cut = dt.datetime.fromisoformat(cutoff)
    as_of_date = dt.date.fromisoformat(as_of) if as_of else cut.date()
    feeds = Feeds(spark, source_dir)
    for name in ("printings", "combo_cards"):
        feeds._cache[name] = feeds.table(name).filter(F.col("_loaded_at") <= ntz_literal(cut))
    from manaflow.jobs.models import Models

    return catalog_columns(Models(feeds, as_of_date).mart_card_catalog())


def cards_matching_templates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The cards that satisfy each requirement template; ``<root>/unresolved`` lists the templates left out."""
    m = models(spark, source_dir)
    matched, left_out = T.cards_matching_templates(m.stg_templates(), m.stg_primary_cards())
    left_out.write.mode("errorifexists").parquet(f"{root or work_dir(spark, 'templates')}/unresolved")
    return matched


def cheapest_combo_per_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cheapest combo for every effect and every set of deck colours."""
    m = models(spark, source_dir)
    costs = RP.combo_cost_from_cards(m.mart_card_combo_lookup(sort=False), m.mart_combo_analysis())
    return decks.cheapest_combo_per_effect(m.stg_variants(), costs, m.stg_features())


def feed_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the two card feeds differ about a card that both know."""
    m = models(spark, source_dir)
    return across.feed_disagreements(m.stg_primary_cards(), m.stg_secondary_cards())


def card_format_rotation_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards that left Standard with the newest load, by set."""
    return across.cards_rotated_out(Feeds(spark, source_dir).printings)


# ---------------------------------------------------------------- history

def snapshot_changes(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Change records, written as a table partitioned by load date and read back."""
    changes = H.snapshot_changes(Feeds(spark, source_dir).printings)
    target = target or work_dir(spark, "snapshot_changes")
    stored = write_partitioned(
        changes.withColumn("_partition_date", F.to_date("_loaded_at")), target, "_partition_date"
    )
    return stored.select("_loaded_at", "id", "change")


def printing_history_scd2(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Version table of each printing's price and commander status, kept as a stored table.

    The table is built from every load but the newest, stored, and then
    extended with the newest load by closing and opening versions, the way a
    new load is applied; the stored result equals a rebuild over all loads.
    """
    from manaflow.sources.tables import VersionedTable

    printings = Feeds(spark, source_dir).printings
    newest = printings.select(F.max("_loaded_at")).first()[0]
    table = VersionedTable(spark, target or work_dir(spark, "printing_history"))
    earlier = printings.filter(F.col("_loaded_at") < ntz_literal(newest))
    table.write_version(H.printing_history_scd2(earlier))
    load = H.printing_states(printings.filter(F.col("_loaded_at") == ntz_literal(newest)))
    extended = table.write_version(H.extend_history(table.read(), load.select("id", "usd", "commander"), newest))
    return extended.select("id", "valid_from", "valid_to", "usd", "commander")


def price_history_per_printing(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.price_history_per_printing(Feeds(spark, source_dir).printings)


def price_movers_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.price_movers_top_k(Feeds(spark, source_dir).printings)


def card_price_volatility_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.card_price_volatility_over_time(Feeds(spark, source_dir).printings)


def legality_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.legality_changes(Feeds(spark, source_dir).printings)


def new_printings_per_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.new_printings_per_load(Feeds(spark, source_dir).printings)


def price_index_by_set_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.price_index_by_set_over_time(Feeds(spark, source_dir).printings)


def reprint_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.reprint_summary(Feeds(spark, source_dir).printings)


def upsert_current_printings(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge every primary load, in arrival order, into a stored current-state table."""
    from manaflow.sources.tables import merge_loads_in_arrival_order

    target = target or work_dir(spark, "current_printings")
    printings = Feeds(spark, source_dir).printings
    state = merge_loads_in_arrival_order(spark, printings, target)
    newest = state.select(F.max("last_seen")).scalar()
    return state.select(
        "id", "oracle_id", "name", "usd", "last_seen", (F.col("last_seen") == newest).alias("is_current")
    )


def combo_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed best price of every combo at each variant load, with its change."""
    return H.combo_price_history(Feeds(spark, source_dir).variants)


def set_value_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per set and load: priced cards, total and median cheapest price."""
    return H.set_value_index(Feeds(spark, source_dir).printings)
