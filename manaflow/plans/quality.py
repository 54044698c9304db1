"""Feed and mart validation: rule counts, quarantine and invariant checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manaflow.operators.sets import union_batches
from manaflow.plans.staging import sub
from manaflow.schemas import PRIMARY_FORMATS, PRIMARY_PRICES, SECONDARY_CARD_PRICES, VARIANT_PRICES

KNOWN_STATUS_TEXT = ["legal", "not_legal", "banned", "restricted"]
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Rules whose rows cannot be staged and go to quarantine.
QUARANTINE_RULES = ["missing_oracle_id", "bad_price", "bad_release_date"]


def _any(flags: list[Column]) -> Column:
    out = F.lit(False)
    for f in flags:
        out = out | F.coalesce(f, F.lit(False))
    return out


def _blank(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) == "")


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _legalities_missing(df: DataFrame, formats) -> Column:
    if "legalities" in df.columns:
        return F.col("legalities").isNull()
    return ~_any([sub(df, "legalities", f).isNotNull() for f in formats])


def repeated_rows(df: DataFrame) -> DataFrame:
    """Number of extra exact copies (every column equal, nested values whole)."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("rows")
    )


def primary_rule_flags(printings: DataFrame) -> dict[str, Column]:
    prices = [sub(printings, "prices", p) for p in PRIMARY_PRICES]
    released = F.col("released_at")
    statuses = [sub(printings, "legalities", f) for f in PRIMARY_FORMATS]
    return {
        "missing_oracle_id": F.col("oracle_id").isNull(),
        "blank_price": _any([_blank(p) for p in prices]),
        "bad_price": _any([(F.trim(p) != "") & ~F.trim(p).rlike(PRICE_PATTERN) for p in prices]),
        "missing_release_date": released.isNull(),
        "bad_release_date": released.isNotNull() & (
            ~released.rlike(DATE_PATTERN) | F.try_to_date(released, "yyyy-MM-dd").isNull()
        ),
        "unknown_status": _any([
            s.isNotNull() & ~F.lower(F.trim(s)).isin(*KNOWN_STATUS_TEXT) for s in statuses
        ]),
        "missing_legalities": _legalities_missing(printings, PRIMARY_FORMATS),
    }


def validate_primary_feed(printings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rule counts, quarantined rows (with their rules) and the rows passed on.

    Returns ``(counts, quarantine, passed)``; ``counts`` has all eight rules.
    """
    flags = primary_rule_flags(printings)
    flagged = printings.select("*", *[f.alias(f"_rule_{k}") for k, f in flags.items()])
    counts = flagged.agg(*[F.count_if(F.col(f"_rule_{k}")).alias(k) for k in flags])
    stacked = ", ".join(f"'{k}', `{k}`" for k in flags)
    counts = counts.select(F.expr(f"stack({len(flags)}, {stacked}) as (rule, rows)")).unionByName(
        repeated_rows(printings).select(F.lit("repeated_row").alias("rule"), "rows")
    )
    rules = F.filter(
        F.array(*[F.when(F.col(f"_rule_{k}"), F.lit(k)) for k in QUARANTINE_RULES]), lambda x: x.isNotNull()
    )
    tagged = flagged.withColumn("rules", rules).drop(*[f"_rule_{k}" for k in flags])
    quarantine = tagged.filter(F.size("rules") > 0)
    passed = tagged.filter(F.size("rules") == 0).drop("rules")
    return counts, quarantine, passed


def validate_combo_feeds(combo_cards: DataFrame, variants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (feed, rule) failing rows, and the secondary cards without ``oracleid`` to quarantine."""
    ident = F.upper(_strip_ws(F.col("identity")))
    card_rules = {
        "missing_oracle_id": F.col("oracleid").isNull(),
        "padded_name": F.col("name") != _strip_ws(F.col("name")),
        "bad_identity": F.coalesce((ident == "") | ident.rlike("[^WUBRGC]"), F.lit(True)),
        "blank_price": _any([_blank(sub(combo_cards, "prices", p)) for p in SECONDARY_CARD_PRICES]),
        "missing_legalities": _legalities_missing(combo_cards, PRIMARY_FORMATS),
    }
    members = F.col("of")
    variant_rules = {
        "empty_members": members.isNull() | (F.size(members) == 0),
        "padded_member": F.exists(members, lambda x: x != _strip_ws(x)),
        "repeated_member": F.size(F.array_distinct(F.transform(members, lambda x: F.lower(_strip_ws(x)))))
        < F.size(members),
        "missing_popularity": F.col("popularity").isNull(),
        "blank_price": _any([_blank(sub(variants, "prices", p)) for p in VARIANT_PRICES]),
        "missing_legalities": _legalities_missing(variants, PRIMARY_FORMATS),
    }
    parts = []
    for feed, df, rules in (("combo_cards", combo_cards, card_rules), ("variants", variants, variant_rules)):
        counts = df.agg(*[F.count_if(F.coalesce(r, F.lit(False))).alias(k) for k, r in rules.items()])
        stacked = ", ".join(f"'{k}', `{k}`" for k in rules)
        parts.append(counts.select(F.lit(feed).alias("feed"), F.expr(f"stack({len(rules)}, {stacked}) as (rule, rows)")))
        parts.append(repeated_rows(df).select(F.lit(feed).alias("feed"), F.lit("repeated_row").alias("rule"), "rows"))
    return union_batches(parts), combo_cards.filter(card_rules["missing_oracle_id"])


def mart_checks(
    catalog: DataFrame, lookup: DataFrame, combos: DataFrame, primary: DataFrame, secondary: DataFrame
) -> DataFrame:
    """Invariants of a mart build: one row per check with the offending row count."""
    feed_ids = primary.select("oracle_id").unionByName(secondary.select("oracle_id")).distinct()
    checks = [
        ("catalog_key_unique",
         catalog.agg((F.count(F.lit(1)) - F.countDistinct("oracle_id")).alias("failing"))),
        ("catalog_covers_feeds",
         feed_ids.join(catalog.select("oracle_id"), "oracle_id", "left_anti").agg(F.count(F.lit(1)).alias("failing"))),
        ("status_counts_bounded",
         catalog.agg(F.count_if(F.col("legal_formats_count") + F.col("banned_formats_count") > 13).alias("failing"))),
        ("lookup_positions_valid", lookup.agg(F.count_if(F.col("card_position") < 1).alias("failing"))),
        ("lookup_combos_known",
         lookup.join(combos.select("variant_id"), "variant_id", "left_anti").agg(F.count(F.lit(1)).alias("failing"))),
        ("prices_non_negative", catalog.agg(F.count_if(F.col("best_usd_price") < 0).alias("failing"))),
        ("percentile_in_range",
         catalog.agg(F.count_if(
             (F.col("price_percentile_in_set_rarity") < 0) | (F.col("price_percentile_in_set_rarity") > 1)
         ).alias("failing"))),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), F.col("failing").cast("long").alias("failing"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("failing") == 0)
