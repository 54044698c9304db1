"""Staging layer: one clean, current record per key for each feed.

Each model is a ``DataFrame -> DataFrame`` function over a raw snapshot
table. Raw tables may hold nested objects (``prices.usd`` as a struct field)
or flattened dotted columns (a column literally named ``prices.usd``, as the
landing job writes them); :func:`sub` reads either form.

Every load is a full snapshot and loads accumulate, so each model keeps one
row per key: the newest delivery (for the primary feed, the newest printing).
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.functions.lists import as_string_list
from manaflow.functions.money import parse_money
from manaflow.functions.text import blank_to_null, status_text, trim_text
from manaflow.operators.dedup import latest_per_key
from manaflow.operators.sets import require_keys
from manaflow.schemas import (
    ALL_FORMATS,
    PRIMARY_FORMATS,
    PRIMARY_IMAGES,
    PRIMARY_PRICES,
    SECONDARY_CARD_PRICES,
    SECONDARY_IMAGE_SIZES,
    SECONDARY_STATUS_ORDER,
    VARIANT_PRICES,
)


_LAYOUTS: "weakref.WeakKeyDictionary[DataFrame, dict[str, T.DataType]]" = weakref.WeakKeyDictionary()


def layout(df: DataFrame) -> dict[str, T.DataType]:
    """Column name -> type of ``df``, fetched from the JVM once per DataFrame.

    Reading ``df.schema`` costs a round trip and a parse of the whole
    (nested) schema, so helpers that inspect many fields share this.
    """
    if df not in _LAYOUTS:
        _LAYOUTS[df] = {f.name: f.dataType for f in df.schema.fields}
    return _LAYOUTS[df]


def sub_type(df: DataFrame, parent: str, child: str) -> T.DataType | None:
    """Type of ``parent.child`` in either the nested or the flattened layout."""
    cols = layout(df)
    flat = f"{parent}.{child}"
    if flat in cols:
        return cols[flat]
    st = cols.get(parent)
    if isinstance(st, T.StructType) and child in st.fieldNames():
        return st[child].dataType
    return None


def sub(df: DataFrame, parent: str, child: str) -> Column:
    """``parent.child`` from either layout; a missing field reads as NULL."""
    flat = f"{parent}.{child}"
    if flat in layout(df):
        return F.col(f"`{flat}`")
    if sub_type(df, parent, child) is not None:
        return F.col(parent).getField(child)
    return F.lit(None).cast("string")


def _status(df: DataFrame, fmt: str) -> Column:
    dtype = sub_type(df, "legalities", fmt) or T.StringType()
    return status_text(sub(df, "legalities", fmt), dtype)


def _col_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    return F.col(f"`{name}`") if name in layout(df) else F.lit(None).cast(dtype)


# ---------------------------------------------------------------- primary cards

def newest_printings(printings: DataFrame) -> DataFrame:
    """The raw row of each card's newest printing (see :func:`stage_primary_cards`)."""
    return latest_per_key(
        require_keys(printings, ["oracle_id"]), ["oracle_id"],
        [F.col("released_at").desc_nulls_first(), F.col("_loaded_at").desc(), F.col("id").asc()],
    )


def stage_primary_cards(printings: DataFrame) -> DataFrame:
    """Newest printing per ``oracle_id`` with normalized statuses, prices and images.

    Printings without ``oracle_id`` are dropped. The newest printing is the one
    with the latest ``released_at``, an undated printing ranking first; ties
    go to the latest load, then the smallest printing id. 55 columns, stamps
    dropped.
    """
    p = newest_printings(printings)
    return p.select(
        "oracle_id",
        F.col("id").alias("scryfall_id"),
        F.col("name").alias("card_name"),
        "type_line", "oracle_text", "mana_cost", "cmc", "power", "toughness", "loyalty", "defense",
        F.col("keywords").cast("array<string>").alias("keywords"),
        F.col("reserved").alias("is_reserved"),
        F.col("content_warning").alias("has_content_warning"),
        "layout", "hand_modifier", "life_modifier", "colors",
        F.array_join("color_identity", "").alias("color_identity"),
        "color_indicator",
        *[_status(p, f).alias(f"legal_{f}") for f in PRIMARY_FORMATS],
        "set", "set_name", "set_type", "rarity", "released_at",
        *[blank_to_null(sub(p, "image_uris", i)).alias(f"image_{i}") for i in PRIMARY_IMAGES],
        *[parse_money(sub(p, "prices", c)).alias(f"price_{c}") for c in PRIMARY_PRICES],
        F.col("digital").alias("is_digital"),
        F.col("promo").alias("is_promo"),
        F.col("reprint").alias("is_reprint"),
        F.col("variation").alias("is_variation"),
        "games",
        F.to_date("released_at").alias("released_date"),
    )


# ---------------------------------------------------------------- secondary cards

def newest_combo_cards(combo_cards: DataFrame) -> DataFrame:
    """The raw row that each card of the secondary feed currently has."""
    return latest_per_key(
        require_keys(combo_cards, ["oracleid"]), ["oracleid"], [F.col("_loaded_at").desc(), F.col("id").asc()]
    )


def stage_secondary_cards(combo_cards: DataFrame) -> DataFrame:
    """Current record per ``oracle_id`` of the secondary card feed; 46 columns.

    The newest load wins, ties to the smallest card id. Text is trimmed of
    spaces, identity upper-cased, keyword text parsed into an array, boolean
    statuses mapped to ``LEGAL``/``NOT_LEGAL`` and prices typed.
    """
    c = newest_combo_cards(combo_cards)
    images = []
    for side in ("front", "back"):
        for raw, std in SECONDARY_IMAGE_SIZES:
            images.append(
                blank_to_null(_col_or_null(c, f"imageuri{side}{raw}")).alias(f"image_uri_{side}_{std}")
            )
    return c.select(
        "_loaded_at", "_partition_date",
        F.col("id").alias("cs_card_id"),
        trim_text(F.col("name")).alias("card_name"),
        F.col("oracleid").alias("oracle_id"),
        F.upper(trim_text(F.col("identity"))).alias("color_identity"),
        F.col("manavalue").cast("double").alias("cmc"),
        F.col("spoiler").cast("boolean").alias("is_spoiler"),
        trim_text(F.col("typeline")).alias("type_line"),
        trim_text(F.col("oracletext")).alias("oracle_text"),
        as_string_list(F.col("keywords"), layout(c)["keywords"]).alias("keywords_array"),
        trim_text(F.col("latestprintingset")).alias("latest_printing_set"),
        F.col("variantcount").cast("int").alias("variant_count"),
        *[F.col(x).cast("boolean").alias(f"is_{x}")
          for x in ("reserved", "reprinted", "gamechanger", "tutor", "extraturn", "masslanddenial")],
        *images,
        _col_or_null(c, "features").alias("features"),
        *[_status(c, f).alias(f"legal_{f}") for f in SECONDARY_STATUS_ORDER],
        *[parse_money(sub(c, "prices", p)).alias(f"price_{p}") for p in SECONDARY_CARD_PRICES],
    )


# ---------------------------------------------------------------- combo variants

def stage_variants(variants: DataFrame) -> DataFrame:
    """Current record per combo ``variant_id``; 36 columns.

    Lists stay lists (``of`` becomes ``combo_cards`` and so on), counts become
    integers, text is trimmed with blanks kept as ``''``.
    """
    v = require_keys(variants, ["id"])
    v = latest_per_key(v, ["id"], [F.col("_loaded_at").desc()])
    return v.select(
        "_loaded_at", "_partition_date",
        F.col("id").alias("variant_id"),
        trim_text(F.col("status")).alias("status"),
        F.col("spoiler").cast("boolean").alias("is_spoiler"),
        trim_text(F.col("identity")).alias("color_identity"),
        F.col("of").alias("combo_cards"),
        F.col("uses").alias("combo_uses"),
        F.col("includes").alias("combo_includes"),
        F.col("produces").alias("combo_produces"),
        F.col("requires").alias("combo_requires"),
        trim_text(F.col("notes")).alias("notes"),
        trim_text(F.col("description")).alias("description"),
        trim_text(F.col("mananeeded")).alias("mana_needed"),
        F.col("variantcount").cast("int").alias("variant_count"),
        F.col("manavalueneeded").cast("int").alias("mana_value_needed"),
        trim_text(F.col("easyprerequisites")).alias("easy_prerequisites"),
        trim_text(F.col("notableprerequisites")).alias("notable_prerequisites"),
        F.col("popularity").cast("int").alias("popularity"),
        trim_text(F.col("brackettag")).alias("bracket_tag"),
        *[parse_money(sub(v, "prices", p)).alias(f"price_{p}") for p in VARIANT_PRICES],
        *[_status(v, f).alias(f"legal_{f}") for f in ALL_FORMATS],
    )


# ---------------------------------------------------------------- dictionaries

def stage_features(features: DataFrame) -> DataFrame:
    """Current record per combo effect; a feature missing from the newest load keeps its last row."""
    f = latest_per_key(require_keys(features, ["id"]), ["id"], [F.col("_loaded_at").desc()])
    return f.select(
        "_loaded_at", "_partition_date",
        F.col("id").alias("feature_id"),
        trim_text(F.col("name")).alias("feature_name"),
        F.col("uncountable").cast("boolean").alias("is_uncountable"),
        trim_text(F.col("status")).alias("status"),
    )


def template_records(template_pages: DataFrame) -> DataFrame:
    """One row per template record inside the page envelopes, stamped with its page's load."""
    return template_pages.select(
        "_loaded_at", F.to_date("_loaded_at").alias("_partition_date"), F.inline("results")
    )


def stage_templates(template_pages: DataFrame) -> DataFrame:
    """Current record per card requirement template; the search string is stored, not run.

    Accepts the page envelopes as delivered or the landed template records.
    """
    records = template_records(template_pages) if "results" in layout(template_pages) else template_pages
    t = require_keys(records, ["id"])
    t = latest_per_key(t, ["id"], [F.col("_loaded_at").desc()])
    return t.select(
        "_loaded_at", "_partition_date",
        F.col("id").alias("template_id"),
        trim_text(F.col("name")).alias("template_name"),
        trim_text(F.col("scryfallquery")).alias("scryfall_query"),
        trim_text(F.col("scryfallapi")).alias("scryfall_api_url"),
    )
