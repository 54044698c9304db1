"""Mart layer: the five published analytics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.functions import rules as R
from manaflow.functions.text import name_key, search_key, valid_token
from manaflow.plans.intermediate import ENRICHED_COMBO_COLUMNS, PRICE_FLAGS
from manaflow.schemas import ALL_FORMATS, COMBO_COUNT_FORMATS, FLAG_FORMATS

CATALOG_COLUMNS = [
    "oracle_id", "scryfall_id", "cs_card_id", "card_name", "type_line", "oracle_text", "mana_cost",
    "cmc", "power", "toughness", "loyalty", "defense", "keywords", "is_reserved",
    "has_content_warning", "layout", "hand_modifier", "life_modifier", "colors", "color_identity",
    "color_indicator", "set", "set_name", "set_type", "rarity", "released_date",
    "latest_printing_set", "variant_count", "image_small", "image_normal", "image_large",
    "image_png", "image_art_crop", "image_border_crop", "image_uri_back_png",
    "image_uri_back_large", "image_uri_back_normal", "image_uri_back_small",
    "image_uri_back_art_crop", "price_usd", "price_usd_foil", "price_usd_etched", "price_eur",
    "price_eur_foil", "price_tix", "price_tcgplayer", "price_cardkingdom", "price_cardmarket",
    "best_usd_price", "price_tier", "foil_premium_percent", "price_source_count",
    *[f"has_{x}_price" for x in PRICE_FLAGS], "price_volatility",
    "price_percentile_in_set_rarity", "release_era", "is_digital", "is_promo", "is_reprint",
    "is_variation", "games", "is_spoiler", "is_gamechanger", "is_tutor", "is_extraturn",
    "is_masslanddenial", *[f"legal_{f}" for f in ALL_FORMATS], "legal_formats_count",
    "banned_formats_count", *[f"is_{f}_legal" for f in FLAG_FORMATS], "features",
    "data_coverage", "primary_type", "cmc_tier", "color_complexity",
]

FORMAT_LEGALITY_COLUMNS = [
    "oracle_id", "card_name", "type_line", "color_identity", "cmc", "rarity", "set_name",
    "released_date", "best_usd_price", "price_tier", "primary_type", "cmc_tier",
    "color_complexity", "legal_formats_count", "banned_formats_count",
    *[f"{f}_legality" for f in ALL_FORMATS], *[f"is_{f}_legal" for f in FLAG_FORMATS],
    "format_availability", "ban_status", "primary_format", "power_level",
]

PRICE_TREND_COLUMNS = [
    "oracle_id", "card_name", "type_line", "color_identity", "rarity", "set_name", "released_date",
    "best_usd_price", "price_tier", "foil_premium_percent", "price_source_count",
    "price_availability_score", "market_coverage", "price_volatility", "volatility_level",
    "price_percentile_in_set_rarity", "relative_price_position",
    *[f"has_{x}_price" for x in PRICE_FLAGS], "primary_type", "cmc_tier", "color_complexity",
    "release_era", "price_range", "foil_premium_level", "investment_profile", "market_position",
]

COMBO_ANALYSIS_COLUMNS = [
    "variant_id", "status", "is_spoiler", "color_identity", "description", "notes", "mana_needed",
    "variant_count", "mana_value_needed", "easy_prerequisites", "notable_prerequisites",
    "popularity", "bracket_tag", "price_tcgplayer", "price_cardmarket", "price_cardkingdom",
    "best_price", "price_tier", "estimated_card_count", "estimated_feature_count",
    "complexity_level", "mana_efficiency", "color_complexity", "popularity_tier",
    *[f"legal_{f}" for f in ALL_FORMATS], "legal_formats_count", "combo_cards", "combo_uses",
    "combo_includes", "combo_produces", "combo_requires", "difficulty_level",
    "format_availability",
]

LOOKUP_LEGAL_FORMATS = FLAG_FORMATS + ["brawl", "oathbreaker", "paupercommander"]

LOOKUP_COLUMNS = [
    "variant_id", "card_name", "card_name_lower", "card_position", "card_role", "oracle_id",
    "type_line", "color_identity", "cmc", "rarity", "set_name", "card_price", "primary_type",
    "cmc_tier", "color_complexity", "description", "description_lower", "notes", "notes_lower",
    "complexity_level", "difficulty_level", "combo_type", "price_tier", "legal_formats_count",
    "estimated_card_count", "estimated_feature_count", "mana_value_needed", "popularity",
    "bracket_tag", "best_price", *[f"legal_{f}" for f in LOOKUP_LEGAL_FORMATS], "combo_cards",
    "combo_uses", "combo_includes", "combo_produces", "combo_requires", "search_priority",
]

# Catalog columns a combo member picks up from its matched card.
LOOKUP_CARD_COLUMNS = [
    "oracle_id", "type_line", "color_identity", "cmc", "rarity", "set_name", "primary_type",
    "cmc_tier", "color_complexity",
]


def card_catalog(base: DataFrame) -> DataFrame:
    """Unified catalog: every card with prices, legality counts and classifications; 99 columns.

    ``set_name`` is the primary feed's (NULL for cards only the secondary feed
    knows), unlike the peer set used by the price statistics.
    """
    return card_classes(base).select(*CATALOG_COLUMNS)


def card_classes(cards: DataFrame) -> DataFrame:
    """Adds primary type, cost tier and colour complexity to card-level rows.

    Enough for consumers that need card attributes and prices but not the
    peer statistics (the combo lookup and its reports), so they skip them.
    """
    return cards.select(
        "*",
        R.primary_type(F.col("type_line")).alias("primary_type"),
        R.cmc_tier(F.col("cmc")).alias("cmc_tier"),
        R.color_complexity(F.col("color_identity")).alias("color_complexity"),
    )


def _flags(prefix: str = "is_", suffix: str = "_legal") -> dict:
    return {f: F.col(f"{prefix}{f}{suffix}") for f in FLAG_FORMATS}


def format_legalities(catalog_with_statuses: DataFrame) -> DataFrame:
    """One wide row per card: statuses, counts and four legality labels; 39 columns.

    Takes the card base (or any frame holding the catalog columns and the
    thirteen ``<fmt>_legality`` columns) so no second join is needed.
    """
    df = catalog_with_statuses
    if "primary_type" not in df.columns:
        df = card_classes(df)
    flags = _flags()
    return df.select(
        "*",
        R.card_format_availability(F.col("legal_formats_count")).alias("format_availability"),
        R.ban_status(F.col("banned_formats_count")).alias("ban_status"),
        R.primary_format(flags).alias("primary_format"),
        R.power_level(flags).alias("power_level"),
    ).select(*FORMAT_LEGALITY_COLUMNS)


def price_trends(catalog: DataFrame) -> DataFrame:
    """Eight market indicators per card from its prices, peers and era; 32 columns."""
    volatility = R.volatility_level(F.col("price_volatility"))
    return (
        catalog.select(
            "*",
            R.count_true([F.col(f"has_{x}_price") for x in PRICE_FLAGS]).alias("price_availability_score"),
            R.market_coverage(F.col("price_source_count")).alias("market_coverage"),
            volatility.alias("volatility_level"),
            R.relative_price_position(F.col("price_percentile_in_set_rarity")).alias("relative_price_position"),
            R.price_range(F.col("best_usd_price")).alias("price_range"),
            R.foil_premium_level(F.col("foil_premium_percent")).alias("foil_premium_level"),
        )
        .select(
            "*",
            R.investment_profile(F.col("best_usd_price"), F.col("volatility_level"), F.col("price_tier"))
            .alias("investment_profile"),
            R.market_position(F.col("release_era"), F.col("price_tier"), F.col("volatility_level"))
            .alias("market_position"),
        )
        .select(*PRICE_TREND_COLUMNS)
    )


def combo_analysis(enriched: DataFrame) -> DataFrame:
    """Every combo with complexity, mana, price, legality, colour, popularity and difficulty labels; 45 columns."""
    best = R.combo_best_price(F.col("price_tcgplayer"), F.col("price_cardmarket"), F.col("price_cardkingdom"))
    labelled = enriched.select(
        *ENRICHED_COMBO_COLUMNS,
        R.complexity_level(F.col("estimated_card_count")).alias("complexity_level"),
        R.mana_efficiency(F.col("mana_value_needed")).alias("mana_efficiency"),
        best.alias("best_price"),
        R.combo_price_tier(best).alias("price_tier"),
        R.count_true([R.is_status(F.col(f"legal_{f}"), "LEGAL") for f in COMBO_COUNT_FORMATS])
        .alias("legal_formats_count"),
        R.color_complexity(F.col("color_identity")).alias("color_complexity"),
        R.popularity_tier(F.col("popularity")).alias("popularity_tier"),
        R.combo_format_availability(F.col("legal_commander"), F.col("legal_modern"), F.col("legal_legacy"))
        .alias("format_availability"),
    )
    return labelled.select(
        "*", R.difficulty_level(F.col("complexity_level"), F.col("mana_efficiency")).alias("difficulty_level")
    ).select(*COMBO_ANALYSIS_COLUMNS)


def combo_members(combos: DataFrame) -> DataFrame:
    """One row per kept member of each combo, with its 1-based position.

    Positions rank the untrimmed names in binary order (equal names take
    consecutive positions) and are assigned before names shorter than three
    characters are dropped, so gaps stay. NULL or empty lists give no row.
    Sorting happens inside each row's array: no shuffle and no window.
    """
    exploded = combos.select(
        "*", F.posexplode(F.array_sort(F.col("combo_cards"))).alias("_pos", "_member")
    )
    return (
        exploded.filter(valid_token(F.col("_member")))
        .withColumn("card_name", F.trim(F.col("_member")))
        .withColumn("card_position", (F.col("_pos") + 1).cast("int"))
        .drop("_pos", "_member")
    )


def card_combo_lookup(combos: DataFrame, catalog: DataFrame, sort: bool = True) -> DataFrame:
    """Card-to-combo inverted index: one row per combo member; 46 columns.

    Members are matched to catalog cards by trimmed, lower-cased name; an
    unmatched member keeps NULL card columns and a name shared by k cards
    gives k rows. ``card_price`` is the card's best price, ``price_tier`` the
    combo's. With ``sort`` the rows come in lookup order (name, priority,
    popularity descending, member count).

    The member side is skewed (staple cards sit in many combos) while the
    catalog side is one row per card; the join is left to AQE, which
    broadcasts the pruned catalog when its measured size allows and splits
    skewed partitions otherwise.
    """
    keep = [c for c in combos.columns if c not in LOOKUP_CARD_COLUMNS]
    members = combo_members(combos.select(*keep)).withColumn("_name_key", F.lower(F.col("card_name")))
    cards = catalog.select(
        name_key(F.col("card_name")).alias("_card_key"),
        *LOOKUP_CARD_COLUMNS,
        F.col("best_usd_price").alias("card_price"),
    ).filter(F.col("_card_key").isNotNull())
    joined = members.join(cards, members["_name_key"] == cards["_card_key"], "left").drop("_name_key", "_card_key")
    role = R.card_role(F.col("card_position"))
    out = joined.select(
        "*",
        search_key(F.col("card_name")).alias("card_name_lower"),
        role.alias("card_role"),
        R.combo_type(F.col("estimated_card_count")).alias("combo_type"),
        search_key(F.col("description")).alias("description_lower"),
        search_key(F.col("notes")).alias("notes_lower"),
        R.search_priority(role, F.col("complexity_level")).alias("search_priority"),
    ).select(*LOOKUP_COLUMNS)
    if sort:
        out = out.orderBy(*lookup_order())
    return out


def lookup_order():
    """Storage order of the lookup table.

    Name, priority, popularity (descending) and member count give the lookup
    order; combo id and position make the key unique, so the range
    partitioning behind the sort can split a staple card's rows across tasks
    and the stored order is deterministic.
    """
    return [
        F.col("card_name_lower").asc_nulls_last(),
        F.col("search_priority").asc_nulls_last(),
        F.col("popularity").desc_nulls_first(),
        F.col("estimated_card_count").asc_nulls_last(),
        F.col("variant_id").asc(),
        F.col("card_position").asc(),
    ]
