"""Jobs for the fourteen models, each over a folder of raw feed tables.

Every job takes ``(spark, source_dir)`` and returns the model's key columns
(the full tables are what the layer jobs publish). The model functions in
:mod:`manaflow.plans` stay ``DataFrame -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.plans import intermediate as I
from manaflow.plans import marts as M
from manaflow.plans import staging as S
from manaflow.sources.raw import Feeds


class Models:
    """All fourteen models over one set of raw feeds, built lazily and shared."""

    def __init__(self, feeds: Feeds, as_of=I.DEFAULT_AS_OF):
        self.feeds = feeds
        self.as_of = as_of
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # staging
    def stg_primary_cards(self):
        return self._get("p", lambda: S.stage_primary_cards(self.feeds.printings))

    def stg_secondary_cards(self):
        return self._get("s", lambda: S.stage_secondary_cards(self.feeds.combo_cards))

    def stg_variants(self):
        return self._get("v", lambda: S.stage_variants(self.feeds.variants))

    def stg_features(self):
        return self._get("f", lambda: S.stage_features(self.feeds.features))

    def stg_templates(self):
        return self._get("t", lambda: S.stage_templates(self.feeds.template_pages))

    # intermediate
    def card_base(self):
        return self._get(
            "base", lambda: I.card_base(self.stg_primary_cards(), self.stg_secondary_cards(), self.as_of)
        )

    def card_attributes(self):
        return self._get(
            "attrs", lambda: I.card_attributes(self.stg_primary_cards(), self.stg_secondary_cards(), self.as_of)
        )

    def int_unified_cards(self):
        return I.unified_cards(self.card_attributes())

    def int_card_legalities(self):
        return I.card_legalities(self.card_attributes())

    def int_price_analysis(self):
        return I.price_analysis(self.card_base())

    def int_combo_enrichment(self):
        return self._get("enriched", lambda: I.combo_enrichment(self.stg_variants()))

    # marts
    def mart_card_catalog(self):
        return self._get("catalog", lambda: M.card_catalog(self.card_base()))

    def mart_format_legalities(self):
        return M.format_legalities(self.card_attributes())

    def mart_price_trends(self):
        return M.price_trends(self.mart_card_catalog())

    def mart_combo_analysis(self):
        return self._get("combos", lambda: M.combo_analysis(self.int_combo_enrichment()))

    def card_classes(self):
        """Card attributes with classifications, without peer statistics."""
        return self._get("classes", lambda: M.card_classes(self.card_attributes()))

    def mart_card_combo_lookup(self, sort: bool = True):
        return M.card_combo_lookup(self.mart_combo_analysis(), self.card_classes(), sort=sort)


def models(spark: SparkSession, source_dir: str, as_of=I.DEFAULT_AS_OF) -> Models:
    return Models(Feeds(spark, source_dir), as_of)


def stage_primary_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest printing per card, cleaned."""
    return models(spark, source_dir).stg_primary_cards().select(
        "oracle_id", "scryfall_id", "card_name", "released_date", "set_name", "rarity",
        "color_identity", "legal_commander", "legal_modern", "price_usd", "price_eur", "price_tix",
        "image_small",
    )


def stage_secondary_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current secondary record per card, cleaned."""
    return models(spark, source_dir).stg_secondary_cards().select(
        "oracle_id", "cs_card_id", "card_name", "color_identity", "cmc", "latest_printing_set",
        "keywords_array", "legal_commander", "price_tcgplayer", "is_gamechanger",
    )


def stage_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current record per combo variant, cleaned."""
    return models(spark, source_dir).stg_variants().select(
        "variant_id", "status", "color_identity", "is_spoiler", "combo_cards", "mana_value_needed",
        "popularity", "legal_commander", "price_tcgplayer", "price_cardmarket", "price_cardkingdom",
    )


def stage_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current record per combo effect."""
    return models(spark, source_dir).stg_features().select(
        "feature_id", "feature_name", "is_uncountable", "status", "_loaded_at"
    )


def stage_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current record per card requirement template."""
    return models(spark, source_dir).stg_templates().select(
        "template_id", "template_name", "scryfall_query", "scryfall_api_url", "_loaded_at"
    )


def unified_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """One merged record per card with its coverage label."""
    return models(spark, source_dir).int_unified_cards().select(
        "oracle_id", "card_name", "type_line", "cmc", "color_identity", "keywords", "is_reprint",
        "image_border_crop", "data_coverage",
    )


def card_legalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized statuses and legal/banned counts per card."""
    return models(spark, source_dir).int_card_legalities().select(
        "oracle_id", "commander_legality", "modern_legality", "paupercommandermain_legality",
        "legal_formats_count", "banned_formats_count", "is_commander_legal", "is_modern_legal",
        "is_pauper_legal",
    )


def price_analysis(spark: SparkSession, source_dir: str, as_of=I.DEFAULT_AS_OF) -> DataFrame:
    """Best price, tier, foil premium, peer volatility and percentile, era per card."""
    return models(spark, source_dir, as_of).int_price_analysis().select(
        "oracle_id", "set_name", "rarity", "price_source_count", "best_usd_price", "price_tier",
        "foil_premium_percent", "price_volatility",
        F.col("price_percentile_in_set_rarity").alias("price_percentile"), "release_era",
    )


def combo_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member and effect counts per combo."""
    return models(spark, source_dir).int_combo_enrichment().select(
        "variant_id", "estimated_card_count", "estimated_feature_count", "mana_value_needed", "popularity"
    )


def card_catalog(spark: SparkSession, source_dir: str, as_of=I.DEFAULT_AS_OF) -> DataFrame:
    """The unified card catalog."""
    return catalog_columns(models(spark, source_dir, as_of).mart_card_catalog())


def catalog_columns(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "oracle_id", "card_name", "set_name", "data_coverage", "best_usd_price", "price_tier",
        "legal_formats_count", "primary_type", "cmc_tier", "color_complexity",
    )


def format_legalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legality labels per card."""
    return models(spark, source_dir).mart_format_legalities().select(
        "oracle_id", "legal_formats_count", "banned_formats_count", "format_availability",
        "ban_status", "primary_format", "power_level",
    )


def price_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market indicators per card."""
    return models(spark, source_dir).mart_price_trends().select(
        "oracle_id", "price_availability_score", "market_coverage", "volatility_level",
        "relative_price_position", "price_range", "investment_profile", "market_position",
    )


def combo_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels per combo variant."""
    return models(spark, source_dir).mart_combo_analysis().select(
        "variant_id", "complexity_level", "mana_efficiency", "best_price", "price_tier",
        "legal_formats_count", "color_complexity", "popularity_tier", "difficulty_level",
        "format_availability",
    )


def card_combo_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card-to-combo inverted index in lookup order."""
    return models(spark, source_dir).mart_card_combo_lookup().select(
        "variant_id", "card_position", "oracle_id", "card_name", "card_name_lower", "card_role",
        "card_price", "combo_type", "price_tier", "search_priority",
    )
