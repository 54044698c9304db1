"""Format lists, feed names and declared schemas of the raw feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve play formats the primary card feed reports, in feed order.
PRIMARY_FORMATS = [
    "brawl", "predh", "legacy", "modern", "pauper", "pioneer", "vintage", "standard",
    "commander", "premodern", "oathbreaker", "paupercommander",
]
# The combo feeds add one more format.
ALL_FORMATS = PRIMARY_FORMATS + ["paupercommandermain"]
# Formats with an ``is_<fmt>_legal`` flag on cards.
FLAG_FORMATS = ["commander", "modern", "legacy", "vintage", "pauper", "pioneer", "standard"]
# Formats counted for a combo's legal_formats_count.
COMBO_COUNT_FORMATS = FLAG_FORMATS + ["brawl", "oathbreaker", "paupercommander"]
# Secondary card feed column order for its statuses.
SECONDARY_STATUS_ORDER = [
    "commander", "paupercommandermain", "paupercommander", "oathbreaker", "predh", "brawl",
    "vintage", "legacy", "premodern", "modern", "pioneer", "standard", "pauper",
]
# Image sizes of the primary feed and the secondary feed's naming.
PRIMARY_IMAGES = ["small", "normal", "large", "png", "art_crop", "border_crop"]
SECONDARY_IMAGE_SIZES = [("png", "png"), ("large", "large"), ("normal", "normal"),
                         ("small", "small"), ("artcrop", "art_crop")]
PRIMARY_PRICES = ["usd", "usd_foil", "usd_etched", "eur", "eur_foil", "tix"]
SECONDARY_CARD_PRICES = ["tcgplayer", "cardkingdom", "cardmarket"]
VARIANT_PRICES = ["tcgplayer", "cardmarket", "cardkingdom"]

# Raw snapshot tables, each led by the load stamps.
SNAPSHOT_FEEDS = ["printings", "combo_cards", "variants", "features"]
RAW_FEEDS = SNAPSHOT_FEEDS + ["template_pages"]
LOAD_STAMPS = ["_loaded_at", "_partition_date"]

_S = T.StringType()
_STR_LIST = T.ArrayType(_S)


def _struct(names, t=_S):
    return T.StructType([T.StructField(n, t) for n in names])


PRINTING_SCHEMA = T.StructType([
    T.StructField("id", _S), T.StructField("oracle_id", _S), T.StructField("name", _S),
    T.StructField("lang", _S), T.StructField("layout", _S), T.StructField("mana_cost", _S),
    T.StructField("cmc", T.DoubleType()), T.StructField("type_line", _S),
    T.StructField("oracle_text", _S), T.StructField("power", _S), T.StructField("toughness", _S),
    T.StructField("loyalty", _S), T.StructField("defense", _S), T.StructField("hand_modifier", _S),
    T.StructField("life_modifier", _S), T.StructField("colors", _STR_LIST),
    T.StructField("color_identity", _STR_LIST), T.StructField("color_indicator", _STR_LIST),
    T.StructField("keywords", _STR_LIST), T.StructField("legalities", _struct(PRIMARY_FORMATS)),
    T.StructField("games", _STR_LIST), T.StructField("reserved", T.BooleanType()),
    T.StructField("content_warning", T.BooleanType()), T.StructField("digital", T.BooleanType()),
    T.StructField("promo", T.BooleanType()), T.StructField("reprint", T.BooleanType()),
    T.StructField("variation", T.BooleanType()), T.StructField("set", _S),
    T.StructField("set_name", _S), T.StructField("set_type", _S),
    T.StructField("collector_number", _S), T.StructField("rarity", _S),
    T.StructField("released_at", _S), T.StructField("image_uris", _struct(PRIMARY_IMAGES)),
    T.StructField("prices", _struct(PRIMARY_PRICES)),
])
"""One printing as the bulk card file delivers it (no load stamps)."""

_FLAG = T.BooleanType()

COMBO_CARD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    *[T.StructField(c, _S) for c in ("name", "oracleid", "identity")],
    T.StructField("manavalue", T.DoubleType()), T.StructField("spoiler", _FLAG),
    *[T.StructField(c, _S) for c in ("typeline", "oracletext", "keywords", "latestprintingset")],
    T.StructField("variantcount", T.LongType()),
    *[T.StructField(c, _FLAG) for c in ("reserved", "reprinted", "gamechanger", "tutor", "extraturn", "masslanddenial")],
    *[T.StructField(f"imageuri{side}{size}", _S) for side in ("front", "back") for size in ("png", "large", "normal", "small", "artcrop")],
    T.StructField("features", _S), T.StructField("legalities", _struct(ALL_FORMATS, _FLAG)),
    T.StructField("prices", _struct(SECONDARY_CARD_PRICES)),
])
"""One card as the paged combo card feed delivers it."""


def _counted(kind: str) -> T.ArrayType:
    """A list of (<kind>_id, <kind>_name, quantity)."""
    return T.ArrayType(T.StructType([
        T.StructField(f"{kind}_id", T.LongType()), T.StructField(f"{kind}_name", _S), T.StructField("quantity", T.IntegerType()),
    ]))


VARIANT_SCHEMA = T.StructType([
    T.StructField("id", _S), T.StructField("status", _S), T.StructField("spoiler", _FLAG), T.StructField("identity", _S),
    T.StructField("of", _STR_LIST),
    T.StructField("uses", T.ArrayType(T.StructType([*_counted("card").elementType.fields, T.StructField("zone", _S)]))),
    T.StructField("includes", _STR_LIST), T.StructField("produces", _counted("feature")), T.StructField("requires", _counted("template")),
    *[T.StructField(c, _S) for c in ("notes", "description", "mananeeded")],
    T.StructField("manavalueneeded", T.LongType()), T.StructField("variantcount", T.LongType()),
    T.StructField("easyprerequisites", _S), T.StructField("notableprerequisites", _S), T.StructField("popularity", T.LongType()),
    T.StructField("brackettag", _S), T.StructField("legalities", _struct(ALL_FORMATS, _FLAG)), T.StructField("prices", _struct(VARIANT_PRICES)),
])
"""One combo as the paged variant feed delivers it."""

FEATURE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", _S), T.StructField("uncountable", _FLAG), T.StructField("status", _S),
])
"""One combo effect as the paged feature feed delivers it."""

TEMPLATE_RECORD = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", _S),
    T.StructField("scryfallquery", _S), T.StructField("scryfallapi", _S),
])

TEMPLATE_PAGE_SCHEMA = T.StructType([
    T.StructField("_loaded_at", T.TimestampNTZType()), T.StructField("page_url", _S),
    T.StructField("next", _S), T.StructField("count", T.LongType()),
    T.StructField("results", T.ArrayType(TEMPLATE_RECORD)),
])
"""One page envelope of the paged template feed."""

MANIFEST_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("position", T.IntegerType()),
    T.StructField("type", _S), T.StructField("download_uri", _S),
    T.StructField("updated_at", T.TimestampNTZType()), T.StructField("size", T.LongType()),
    T.StructField("content_type", _S), T.StructField("content_encoding", _S),
])

STAMP_FIELDS = [T.StructField("_loaded_at", T.TimestampNTZType()), T.StructField("_partition_date", T.DateType())]

RAW_TABLE_SCHEMAS = {
    name: T.StructType(STAMP_FIELDS + schema.fields)
    for name, schema in [
        ("printings", PRINTING_SCHEMA), ("combo_cards", COMBO_CARD_SCHEMA), ("variants", VARIANT_SCHEMA), ("features", FEATURE_SCHEMA),
    ]
} | {"template_pages": TEMPLATE_PAGE_SCHEMA, "bulk_manifest": MANIFEST_SCHEMA}
"""Declared schema of every raw table."""
