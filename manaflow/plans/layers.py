"""Building and publishing the staging, intermediate and mart layers.

Each layer reads the previous layer's published tables, so every model is
computed once per build and later layers scan compact tables instead of raw
history. Tables are published as new versions (see
:mod:`manaflow.sources.tables`), so a build never overwrites what it reads
and a rebuild replaces tables whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from manaflow.plans import intermediate as I
from manaflow.plans import marts as M
from manaflow.plans import staging as S
from manaflow.sources.tables import VersionedTable

STAGING_TABLES = ["stg_primary_cards", "stg_secondary_cards", "stg_variants", "stg_features", "stg_templates"]
INTERMEDIATE_TABLES = ["int_unified_cards", "int_card_legalities", "int_price_analysis", "int_combo_enrichment"]
MART_TABLES = [
    "mart_card_catalog", "mart_format_legalities", "mart_price_trends", "mart_combo_analysis",
    "mart_card_combo_lookup",
]
LAYERS = {"staging": STAGING_TABLES, "intermediate": INTERMEDIATE_TABLES, "marts": MART_TABLES}


class Warehouse:
    """Published tables under one root: ``<root>/<layer>/<table>``.

    With a ``database``, SQL also finds each table as ``<database>.<table>``:
    a view of the newest complete version, replaced when a new one is there.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/names'")

    def table(self, layer: str, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{layer}/{name}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        table = self.table(layer, name)
        published = table.write_version(df)
        if self.database:
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS SELECT * FROM parquet.`{table.current_path()}`")
        return published


def build_staging_layer(wh: Warehouse, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish the five staging tables from raw feed tables.

    ``raw`` maps printings, combo_cards, variants, features and templates
    (page envelopes or landed records) to DataFrames.
    """
    models = {
        "stg_primary_cards": S.stage_primary_cards(raw["printings"]),
        "stg_secondary_cards": S.stage_secondary_cards(raw["combo_cards"]),
        "stg_variants": S.stage_variants(raw["variants"]),
        "stg_features": S.stage_features(raw["features"]),
        "stg_templates": S.stage_templates(raw["templates"]),
    }
    return {name: wh.publish("staging", name, df) for name, df in models.items()}


def build_intermediate_layer(wh: Warehouse, as_of=I.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Publish unified cards, card legalities, price analysis and combo enrichment."""
    primary, secondary = wh.read("staging", "stg_primary_cards"), wh.read("staging", "stg_secondary_cards")
    attributes = I.card_attributes(primary, secondary, as_of)
    out = {
        "int_unified_cards": wh.publish("intermediate", "int_unified_cards", I.unified_cards(attributes)),
        "int_card_legalities": wh.publish("intermediate", "int_card_legalities", I.card_legalities(attributes)),
    }
    base = I.card_base(primary, secondary, as_of)
    out["int_price_analysis"] = wh.publish("intermediate", "int_price_analysis", I.price_analysis(base))
    out["int_combo_enrichment"] = wh.publish(
        "intermediate", "int_combo_enrichment", I.combo_enrichment(wh.read("staging", "stg_variants"))
    )
    return out


def published_cards(wh: Warehouse) -> DataFrame:
    """All card columns of the intermediate layer side by side.

    Where tables share a column, the unified cards' one counts: the price
    analysis names the set that a card's price peers share.
    """
    out = wh.read("intermediate", "int_unified_cards")
    for name in ("int_card_legalities", "int_price_analysis"):
        more = wh.read("intermediate", name)
        out = out.join(more.select("oracle_id", *[c for c in more.columns if c not in out.columns]), "oracle_id")
    return out


def build_mart_layer(wh: Warehouse) -> dict[str, DataFrame]:
    """Publish the five marts from the intermediate layer; the lookup is stored in lookup order."""
    base = published_cards(wh)
    out = {"mart_card_catalog": wh.publish("marts", "mart_card_catalog", M.card_catalog(base))}
    out["mart_format_legalities"] = wh.publish("marts", "mart_format_legalities", M.format_legalities(base))
    catalog = out["mart_card_catalog"]
    out["mart_price_trends"] = wh.publish("marts", "mart_price_trends", M.price_trends(catalog))
    combos = wh.publish(
        "marts", "mart_combo_analysis", M.combo_analysis(wh.read("intermediate", "int_combo_enrichment"))
    )
    out["mart_combo_analysis"] = combos
    out["mart_card_combo_lookup"] = wh.publish(
        "marts", "mart_card_combo_lookup", M.card_combo_lookup(combos, catalog, sort=True)
    )
    return out


def layer_counts(wh: Warehouse, layers=("staging", "intermediate", "marts")) -> list[tuple[str, str, int]]:
    """(layer, table, rows) for every published table of ``layers``."""
    return [(layer, name, wh.table(layer, name).count()) for layer in layers for name in LAYERS[layer]]
