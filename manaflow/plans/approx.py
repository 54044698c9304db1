"""Approximate summaries with stated error bounds, computed in one distributed pass."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.plans.reports import newest_load, usd_of

# 2^14 registers: relative standard error about 0.8%, so 5% is over six sigma.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_cards_per_set(printings: DataFrame) -> DataFrame:
    """Rows and an HLL estimate of distinct cards per set code.

    The per-set sketches are mergeable, so the same estimate can be kept
    per load and combined later; repeated rows and loads cannot inflate it.
    """
    rows = printings.filter(F.col("oracle_id").isNotNull())
    return rows.groupBy("set").agg(
        F.count(F.lit(1)).alias("printings_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("oracle_id", HLL_LG_K)).alias("approx_cards"),
    )


def approx_price_quantiles_by_rarity(printings: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile USD price per rarity in the newest load.

    Spark's quantile summary returns values present in the data, with rank
    error at most ``n / QUANTILE_ACCURACY``.
    """
    latest = newest_load(printings).dropDuplicates(["_loaded_at", "id"])
    priced = latest.select("rarity", usd_of(latest).cast("double").alias("usd")).filter(F.col("usd").isNotNull())
    q = F.percentile_approx("usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return priced.groupBy("rarity").agg(F.count(F.lit(1)).alias("priced"), q.alias("_q")).select(
        "rarity", "priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_names(staged_variants: DataFrame, share: float = 0.01) -> DataFrame:
    """Member names used by at least ``share`` of combos, with their combo counts.

    Counting distinct (name, combo) pairs is one aggregation pass with
    map-side partial counts, so a name used by most combos is never gathered
    in one task; the counts are exact, which is within any error bound.
    """
    combos = staged_variants.select("variant_id", "combo_cards")
    n = combos.count()
    names = combos.select(
        "variant_id", F.explode(F.array_distinct(F.transform("combo_cards", lambda x: F.lower(F.trim(x))))).alias("name")
    ).filter(F.col("name").isNotNull())
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("approx_combos"))
    return counts.filter(F.col("approx_combos") >= F.lit(share * n))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalization (Arrow batches)."""
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else x)


def normalized_name(c):
    """NFC, outer white space removed, inner runs collapsed to one space, lower-cased.

    The NFC step runs in Python workers; callers ship the package first
    (:func:`manaflow.session.ship_package`).
    """
    return F.lower(F.regexp_replace(F.regexp_replace(nfc(c), r"^\s+|\s+$", ""), r"\s+", " "))
