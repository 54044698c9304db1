"""Combos seen from a player's side: what a deck's colours or a card collection allow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manaflow.functions.text import name_key

COLORS = "WUBRG"


def color_mask(identity: Column) -> Column:
    """The colours of an identity as bits, W first; NULL if it has a letter that is no colour."""
    letters = F.upper(identity)
    bits = [F.when(F.contains(letters, F.lit(c)), 1 << i).otherwise(0) for i, c in enumerate(COLORS)]
    return F.when(~F.translate(letters, COLORS + "C", "").rlike("[A-Z]"), sum(bits[1:], bits[0]))


def cheapest_combo_per_effect(staged_variants: DataFrame, combo_costs: DataFrame, staged_features: DataFrame) -> DataFrame:
    """The cheapest fully priced combo per effect and deck colours, for all 32 sets of colours a deck can have.

    Combos are first reduced to the best one per effect and exact colours. The
    at most 32 that are left of an effect then serve every deck that has their
    colours, so no combo is joined to the decks it fits.
    """
    costs = combo_costs.filter("complete").select("variant_id", "cards_total")
    offers = staged_variants.select(
        "variant_id", color_mask(F.col("color_identity")).alias("mask"),
        F.explode(F.array_distinct(F.transform("combo_produces", lambda p: p["feature_id"]))).alias("feature_id"),
    ).filter("mask is not null and feature_id is not null")
    best = offers.join(costs, "variant_id").groupBy("feature_id", "mask").agg(F.min(F.struct("cards_total", "variant_id")).alias("offer"))
    effects = best.groupBy("feature_id").agg(F.collect_list(F.struct("mask", "offer")).alias("offers"))
    decks = effects.select("feature_id", "offers", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("deck"))
    fitting = F.filter("offers", lambda o: o["mask"].bitwiseAND(F.col("deck")) == o["mask"])
    chosen = decks.select("feature_id", "deck", F.array_min(F.transform(fitting, lambda o: o["offer"])).alias("offer")).filter("offer is not null")
    letters = F.concat(*[F.when(F.col("deck").bitwiseAND(1 << i) > 0, c).otherwise("") for i, c in enumerate(COLORS)])
    return chosen.join(staged_features.select("feature_id", "feature_name"), "feature_id", "left").select(
        "feature_id", F.when(F.col("deck") == 0, "C").otherwise(letters).alias("deck_colors"), "feature_name",
        F.col("offer.variant_id").alias("variant_id"), F.col("offer.cards_total").alias("cards_total"),
    )


def combos_for_collection(owned: DataFrame, staged_variants: DataFrame) -> DataFrame:
    """Combos that a collection completes or misses by one card: (collection, variant_id, members, missing).

    ``owned`` has (collection, name). A collection that lacks at most one
    member owns one of any two, so candidates come only through a combo's two
    members found in the fewest collections. Staple cards, which most
    collections own and many combos use, are looked up for these candidates alone.
    """
    have = owned.select("collection", name_key(F.col("name")).alias("name")).filter("collection is not null and name <> ''").distinct()
    names = F.array_distinct(F.filter(F.transform("combo_cards", name_key), lambda n: n != ""))
    combos = staged_variants.select("variant_id", names.alias("names")).filter("size(names) > 0")
    members = combos.select("variant_id", F.size("names").alias("members"), F.posexplode("names").alias("place", "name"))
    owners = have.groupBy("name").agg(F.count(F.lit(1)).alias("owners"))
    rarest = Window.partitionBy("variant_id").orderBy(F.coalesce("owners", F.lit(0)), "name")
    rare = members.join(owners, "name", "left").withColumn("_rank", F.row_number().over(rarest)).filter("_rank <= 2")
    candidates = rare.join(have, "name").select("collection", "variant_id").distinct()
    hits = candidates.join(members, "variant_id").join(have, ["collection", "name"], "left_semi")
    # The places of all members add up to a known sum; what is left of it is the missing one.
    counted = hits.groupBy("collection", "variant_id", "members").agg(F.count(F.lit(1)).alias("found"), F.sum("place").alias("places"))
    near = counted.filter("found >= members - 1")
    absent = (F.col("members") * (F.col("members") - 1) / 2 - F.col("places")).cast("int")
    return near.join(combos, "variant_id").select(
        "collection", "variant_id", "members", F.when(F.col("found") < F.col("members"), F.get("names", absent)).alias("missing")
    )
