"""Combo graph and market-basket analytics over the card-to-combo lookup."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.operators.graph import connected_components, cooccurrence_pagerank
from manaflow.operators.materialize import materialize
from manaflow.plans.reports import matched_members

BASKETS_PER_TASK = 5_000


def combo_connected_components(lookup: DataFrame) -> DataFrame:
    """Clusters of catalog cards linked through shared combos."""
    return connected_components(matched_members(lookup), "variant_id", "oracle_id")


def card_combo_pagerank(lookup: DataFrame, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of cards in the combo co-occurrence graph."""
    return cooccurrence_pagerank(matched_members(lookup), "variant_id", "oracle_id", damping)


def frequent_item_sets(item_sets: DataFrame, min_support: int = 5) -> DataFrame:
    """All item sets (any size) contained in at least ``min_support`` baskets, with their support.

    Runs Spark's parallel FP-growth; the fractional threshold is set a hair
    below the exact count and the exact count is re-applied afterwards. Each
    task builds the tree of its share of the items in memory, so the number of
    shares grows with the baskets.
    """
    n = item_sets.count()
    if n == 0:
        return item_sets.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    parts = 1 + n // BASKETS_PER_TASK
    fp = FPGrowth(itemsCol="items", minSupport=max((min_support - 0.5) / n, 0.0), minConfidence=1.0, numPartitions=parts)
    model = fp.fit(item_sets.filter(F.size("items") > 0).repartition(parts))
    # Stored, as every read of the model's sets would mine them again.
    return materialize(model.freqItemsets.filter(F.col("freq") >= min_support))


def frequent_card_sets(item_sets: DataFrame, min_support: int = 5) -> DataFrame:
    """Sets of two or more cards occurring together in at least ``min_support`` combos."""
    sets = frequent_item_sets(item_sets, min_support)
    return sets.filter(F.size("items") >= 2).select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").alias("support"),
    )


def association_rules(item_sets: DataFrame, min_support: int = 5, min_confidence: float = 0.5) -> DataFrame:
    """Rules X -> y from frequent sets: support, confidence and lift, exactly counted.

    Every frequent set S of size >= 2 yields one candidate per member y with
    X = S - {y}; X is frequent too, so its support is found by joining on the
    sorted item array.
    """
    n = item_sets.count()
    sets = frequent_item_sets(item_sets, min_support).select(F.array_sort("items").alias("items"), "freq")
    big = sets.filter(F.size("items") >= 2)
    rules = big.select(
        "items", F.col("freq").alias("support"), F.explode("items").alias("consequent")
    ).select(
        F.array_sort(F.array_remove("items", F.col("consequent"))).alias("antecedent"), "consequent", "support"
    )
    ante = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_ante"))
    single = sets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("_cons")
    )
    out = rules.join(ante, "antecedent").join(single, "consequent")
    confidence = F.col("support") / F.col("_ante")
    return out.select(
        "antecedent", "consequent", "support",
        confidence.cast("double").alias("confidence"),
        (confidence / (F.col("_cons") / F.lit(n))).cast("double").alias("lift"),
    ).filter(F.col("confidence") >= min_confidence)
