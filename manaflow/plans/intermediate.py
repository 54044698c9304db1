"""Intermediate layer: merged cards, legalities, prices and enriched combos.

Unified cards, card legalities and price analysis all read the same full
outer join of the two staged card feeds. Since both staged feeds hold one
row per ``oracle_id``, that join is done once (:func:`card_base`) and each
table is a projection of it; the only further work is the peer statistics,
built from aggregates (see :mod:`manaflow.operators.peers`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manaflow.functions import rules as R
from manaflow.functions.lists import count_items
from manaflow.functions.money import percent_change
from manaflow.functions.rules import is_status
from manaflow.functions.text import normalize_status
from manaflow.operators.joins import merge_sources, prefer, source_coverage
from manaflow.operators.materialize import materialize
from manaflow.operators.peers import with_peer_stats
from manaflow.schemas import ALL_FORMATS, FLAG_FORMATS, PRIMARY_FORMATS

DEFAULT_AS_OF = dt.date(2026, 12, 31)

PRICE_FLAGS = ["usd", "usd_foil", "eur", "tix", "tcgplayer", "cardkingdom", "cardmarket"]

UNIFIED_COLUMNS = [
    "oracle_id", "scryfall_id", "cs_card_id", "card_name", "type_line", "oracle_text", "mana_cost",
    "cmc", "power", "toughness", "loyalty", "defense", "keywords", "is_reserved",
    "has_content_warning", "layout", "hand_modifier", "life_modifier", "colors", "color_identity",
    "color_indicator", "set", "set_name", "set_type", "rarity", "released_date",
    "latest_printing_set", "variant_count", "image_small", "image_normal", "image_large",
    "image_png", "image_art_crop", "image_border_crop", "image_uri_back_png",
    "image_uri_back_large", "image_uri_back_normal", "image_uri_back_small",
    "image_uri_back_art_crop", "price_usd", "price_usd_foil", "price_usd_etched", "price_eur",
    "price_eur_foil", "price_tix", "price_tcgplayer", "price_cardkingdom", "price_cardmarket",
    "is_digital", "is_promo", "is_reprint", "is_variation", "games", "is_spoiler",
    "is_gamechanger", "is_tutor", "is_extraturn", "is_masslanddenial",
    *[f"legal_{f}" for f in ALL_FORMATS], "features", "data_coverage",
]

LEGALITY_COLUMNS = [
    "oracle_id", "card_name", "type_line", "color_identity", "cmc",
    *[f"{f}_legality" for f in ALL_FORMATS],
    "legal_formats_count", "banned_formats_count",
    *[f"is_{f}_legal" for f in FLAG_FORMATS],
]

PRICE_ANALYSIS_COLUMNS = [
    "oracle_id", "card_name", "type_line", "color_identity", "rarity", "set_name", "released_date",
    "is_reserved", "is_reprint", "is_promo", "is_digital", "price_usd", "price_usd_foil",
    "price_usd_etched", "price_eur", "price_eur_foil", "price_tix", "price_tcgplayer",
    "price_cardkingdom", "price_cardmarket", *[f"has_{x}_price" for x in PRICE_FLAGS],
    "price_source_count", "best_usd_price", "price_tier", "foil_premium_percent",
    "price_volatility", "price_percentile_in_set_rarity", "release_era",
]

ENRICHED_COMBO_COLUMNS = [
    "variant_id", "status", "is_spoiler", "color_identity", "description", "notes", "mana_needed",
    "variant_count", "mana_value_needed", "easy_prerequisites", "notable_prerequisites",
    "popularity", "bracket_tag", "price_tcgplayer", "price_cardmarket", "price_cardkingdom",
    "estimated_card_count", "estimated_feature_count", "combo_cards", "combo_uses",
    "combo_includes", "combo_produces", "combo_requires", *[f"legal_{f}" for f in ALL_FORMATS],
]


def _as_of(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def card_attributes(primary: DataFrame, secondary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every card in either staged feed with its derived card-level columns.

    Holds the unified columns, the normalized legalities and their counts and
    the price metrics, except the peer statistics (see :func:`card_base`).
    ``peer_set_name`` is the primary set name falling back to the secondary
    feed's latest printing set; it defines price peers.
    """
    def p(c: str) -> Column:
        return F.col(f"p.{c}")

    def s(c: str) -> Column:
        return F.col(f"s.{c}")

    m = merge_sources(primary, secondary, "oracle_id")

    legal = {f: prefer(p(f"legal_{f}"), s(f"legal_{f}")) for f in PRIMARY_FORMATS}
    legal["paupercommandermain"] = s("legal_paupercommandermain")
    images = {
        "small": prefer(p("image_small"), s("image_uri_front_small")),
        "normal": prefer(p("image_normal"), s("image_uri_front_normal")),
        "large": prefer(p("image_large"), s("image_uri_front_large")),
        "png": prefer(p("image_png"), s("image_uri_front_png")),
        "art_crop": prefer(p("image_art_crop"), s("image_uri_front_art_crop")),
        "border_crop": prefer(p("image_border_crop"), s("image_uri_front_small")),
    }
    unified = m.select(
        prefer(p("oracle_id"), s("oracle_id")).alias("oracle_id"),
        p("scryfall_id").alias("scryfall_id"),
        s("cs_card_id").alias("cs_card_id"),
        prefer(p("card_name"), s("card_name")).alias("card_name"),
        prefer(p("type_line"), s("type_line")).alias("type_line"),
        prefer(p("oracle_text"), s("oracle_text")).alias("oracle_text"),
        p("mana_cost").alias("mana_cost"),
        prefer(p("cmc"), s("cmc")).alias("cmc"),
        *[p(c).alias(c) for c in ("power", "toughness", "loyalty", "defense")],
        prefer(p("keywords"), s("keywords_array")).alias("keywords"),
        prefer(p("is_reserved"), s("is_reserved")).alias("is_reserved"),
        *[p(c).alias(c) for c in ("has_content_warning", "layout", "hand_modifier", "life_modifier", "colors")],
        prefer(p("color_identity"), s("color_identity")).alias("color_identity"),
        p("color_indicator").alias("color_indicator"),
        *[p(c).alias(c) for c in ("set", "set_name", "set_type", "rarity", "released_date")],
        s("latest_printing_set").alias("latest_printing_set"),
        s("variant_count").alias("variant_count"),
        *[v.alias(f"image_{k}") for k, v in images.items()],
        *[s(f"image_uri_back_{k}").alias(f"image_uri_back_{k}")
          for k in ("png", "large", "normal", "small", "art_crop")],
        *[p(f"price_{k}").alias(f"price_{k}")
          for k in ("usd", "usd_foil", "usd_etched", "eur", "eur_foil", "tix")],
        *[s(f"price_{k}").alias(f"price_{k}") for k in ("tcgplayer", "cardkingdom", "cardmarket")],
        p("is_digital").alias("is_digital"),
        p("is_promo").alias("is_promo"),
        prefer(p("is_reprint"), s("is_reprinted")).alias("is_reprint"),
        p("is_variation").alias("is_variation"),
        p("games").alias("games"),
        *[s(c).alias(c) for c in ("is_spoiler", "is_gamechanger", "is_tutor", "is_extraturn", "is_masslanddenial")],
        *[legal[f].alias(f"legal_{f}") for f in ALL_FORMATS],
        s("features").alias("features"),
        source_coverage(p("oracle_id"), s("oracle_id")).alias("data_coverage"),
        prefer(p("set_name"), s("latest_printing_set")).alias("peer_set_name"),
    )

    status = {f: normalize_status(F.col(f"legal_{f}")) for f in ALL_FORMATS}
    usd, foil, eur, tix = (F.col(f"price_{k}") for k in ("usd", "usd_foil", "eur", "tix"))
    tcg, ck, cm = (F.col(f"price_{k}") for k in ("tcgplayer", "cardkingdom", "cardmarket"))
    derived = unified.select(
        "*",
        *[status[f].alias(f"{f}_legality") for f in ALL_FORMATS],
        R.count_true([is_status(status[f], "LEGAL") for f in ALL_FORMATS]).alias("legal_formats_count"),
        R.count_true([is_status(status[f], "BANNED") for f in ALL_FORMATS]).alias("banned_formats_count"),
        *[is_status(status[f], "LEGAL").alias(f"is_{f}_legal") for f in FLAG_FORMATS],
        *[F.col(f"price_{x}").isNotNull().alias(f"has_{x}_price") for x in PRICE_FLAGS],
        R.price_source_count(usd, eur, tix, tcg, ck, cm).alias("price_source_count"),
        R.best_usd_price(usd, eur, tcg, ck, cm, tix).alias("best_usd_price"),
        R.card_price_tier(R.best_usd_price_without_tix(usd, eur, tcg, ck, cm)).alias("price_tier"),
        percent_change(foil, usd).alias("foil_premium_percent"),
        R.release_era(F.col("released_date"), _as_of(as_of)).alias("release_era"),
    )
    return derived


def card_base(primary: DataFrame, secondary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """:func:`card_attributes` plus peer volatility and percentile.

    Peers share ``peer_set_name`` and ``rarity`` and are compared by USD price.
    ``price_volatility`` is their rounded sample deviation, shown only for cards
    with at least two price sources. The statistics read their peers several
    times, so the four columns they need are stored once; texts, images and all
    other columns are not.
    """
    attributes = card_attributes(primary, secondary, as_of)
    peers = materialize(attributes.select("oracle_id", "peer_set_name", "rarity", "price_usd"))
    stats = with_peer_stats(
        peers, ["peer_set_name", "rarity"], "price_usd",
        stddev_col="_peer_stddev", rank_col="price_percentile_in_set_rarity",
    ).select("oracle_id", "_peer_stddev", "price_percentile_in_set_rarity")
    return attributes.join(stats, "oracle_id", "left").withColumn(
        "price_volatility",
        F.when(F.col("price_source_count") >= 2, F.round(F.col("_peer_stddev"), 2)),
    ).drop("_peer_stddev")


def unified_cards(base: DataFrame) -> DataFrame:
    """One merged record per card, primary values first; 73 columns."""
    return base.select(*UNIFIED_COLUMNS)


def card_legalities(base: DataFrame) -> DataFrame:
    """Thirteen normalized statuses per card with legal and banned counts; 27 columns.

    The feeds are coalesced before normalisation, so a primary ``NOT_LEGAL``
    hides a secondary ``LEGAL``.
    """
    return base.select(*LEGALITY_COLUMNS)


def price_analysis(base: DataFrame) -> DataFrame:
    """Best price, tier, foil premium, peer volatility and percentile, era; 34 columns."""
    return base.select(
        *[F.col("peer_set_name").alias("set_name") if c == "set_name" else c for c in PRICE_ANALYSIS_COLUMNS]
    )


def combo_enrichment(staged_variants: DataFrame) -> DataFrame:
    """Adds member and effect counts to each staged combo; 36 columns, stamps dropped."""
    return staged_variants.select(
        *[
            count_items(F.col("combo_cards")).alias(c) if c == "estimated_card_count"
            else count_items(F.col("combo_produces")).alias(c) if c == "estimated_feature_count"
            else c
            for c in ENRICHED_COMBO_COLUMNS
        ]
    )
