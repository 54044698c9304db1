"""Analytics reports over the published models and the raw snapshots.

Each function is ``DataFrames -> DataFrame``; :mod:`manaflow.jobs.reports`
wires them to raw feed folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manaflow.functions.money import parse_money
from manaflow.functions.text import contains_ci, name_key, valid_token
from manaflow.operators.aggregates import left_join_skipping_null_keys
from manaflow.operators.dedup import latest_per_key
from manaflow.operators.materialize import materialize
from manaflow.operators.sets import union_batches
from manaflow.plans.marts import combo_members
from manaflow.schemas import ALL_FORMATS, FLAG_FORMATS, PRIMARY_PRICES


def usd_of(printings: DataFrame):
    """USD price of a raw printing row, typed (works on nested or flattened rows)."""
    from manaflow.plans.staging import sub

    return parse_money(sub(printings, "prices", "usd"))


def newest_load(df: DataFrame, stamp: str = "_loaded_at") -> DataFrame:
    """Rows of the newest load, found by a scalar subquery (no join, no collect)."""
    return df.filter(F.col(stamp) == df.select(F.max(stamp)).scalar())


# ---------------------------------------------------------------- card reports

def cheapest_printing_per_card(printings: DataFrame) -> DataFrame:
    """Cheapest priced printing per card in the newest snapshot; ties to the smallest id."""
    latest = newest_load(printings).filter(F.col("oracle_id").isNotNull())
    priced = latest.select("oracle_id", "id", "set", usd_of(latest).alias("usd")).filter(F.col("usd").isNotNull())
    return latest_per_key(priced, ["oracle_id"], [F.col("usd").asc(), F.col("id").asc()])


def set_rarity_price_stats(price_analysis: DataFrame) -> DataFrame:
    """Counts, mean, spread and range of USD prices per (set, rarity); NULLs group together."""
    usd = F.col("price_usd")
    return price_analysis.groupBy("set_name", "rarity").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count(usd).alias("priced_cards"),
        F.avg(usd.cast("double")).alias("mean_usd"),
        F.stddev_samp(usd).cast("double").alias("stddev_usd"),
        F.min(usd).alias("min_usd"),
        F.max(usd).alias("max_usd"),
    )


def format_legality_matrix(card_legalities: DataFrame) -> DataFrame:
    """Cards per (format, normalized status), NULL status reported as ``NONE``."""
    pairs = ", ".join(f"'{f}', `{f}_legality`" for f in ALL_FORMATS)
    long = card_legalities.select(F.expr(f"stack({len(ALL_FORMATS)}, {pairs}) as (format, status)"))
    return long.groupBy("format", F.coalesce(F.col("status"), F.lit("NONE")).alias("status")).agg(
        F.count(F.lit(1)).alias("cards")
    )


def _strip_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def keyword_frequency(unified: DataFrame) -> DataFrame:
    """Cards per keyword, keywords compared trimmed and lower-cased."""
    kw = unified.select("oracle_id", F.explode("keywords").alias("k")).select(
        "oracle_id", F.lower(_strip_ws(F.col("k"))).alias("keyword")
    ).filter(F.col("keyword") != "")
    return kw.groupBy("keyword").agg(F.countDistinct("oracle_id").alias("cards"))


def color_identity_distribution(catalog: DataFrame, combos: DataFrame) -> DataFrame:
    """Cards and combos per colour-complexity label."""
    cards = catalog.groupBy("color_complexity").agg(F.count(F.lit(1)).alias("cards"))
    combo = combos.groupBy("color_complexity").agg(F.count(F.lit(1)).alias("combos"))
    both = cards.join(combo, "color_complexity", "full_outer")
    return both.select(
        "color_complexity",
        F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        F.coalesce("combos", F.lit(0)).cast("long").alias("combos"),
    )


def set_release_timeline(printings: DataFrame) -> DataFrame:
    """Every set in the newest snapshot: name, first release, printings and priced printings."""
    latest = newest_load(printings)
    usd = usd_of(latest)
    return latest.groupBy("set").agg(
        F.min("set_name").alias("set_name"),
        F.min(F.to_date("released_at")).alias("released"),
        F.countDistinct("id").alias("printings"),
        F.countDistinct(F.when(usd.isNotNull(), F.col("id"))).alias("priced"),
    )


def price_coverage_report(printings: DataFrame) -> DataFrame:
    """Per load and price source: printings, priced printings and their share."""
    from manaflow.plans.staging import sub

    recs = printings.select(
        "_loaded_at", "id",
        *[(F.nullif(F.trim(sub(printings, "prices", p)), F.lit("")).isNotNull()).cast("int").alias(p)
          for p in PRIMARY_PRICES],
    ).dropDuplicates(["_loaded_at", "id"])
    per_load = recs.groupBy("_loaded_at").agg(
        F.count(F.lit(1)).alias("printings"), *[F.sum(p).alias(p) for p in PRIMARY_PRICES]
    )
    pairs = ", ".join(f"'{p}', `{p}`" for p in PRIMARY_PRICES)
    long = per_load.select(
        "_loaded_at", "printings", F.expr(f"stack({len(PRIMARY_PRICES)}, {pairs}) as (source, priced)")
    )
    return long.select(
        "_loaded_at", "source", "printings", F.col("priced").cast("long").alias("priced"),
        (F.col("priced") / F.col("printings")).cast("double").alias("share"),
    )


def latest_snapshot_per_feed(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest load, its distinct records and the number of loads, per snapshot table."""
    parts = []
    for name, df in tables.items():
        newest = df.select(F.max("_loaded_at")).scalar()
        parts.append(
            df.agg(
                F.max("_loaded_at").alias("latest_loaded_at"),
                F.countDistinct(F.when(F.col("_loaded_at") == newest, F.col("id"))).alias("records"),
                F.countDistinct("_loaded_at").alias("loads"),
            ).select(F.lit(name).alias("table"), "latest_loaded_at", "records", "loads")
        )
    return union_batches(parts)


# ---------------------------------------------------------------- combo reports

def bracket_color_summary(staged_variants: DataFrame) -> DataFrame:
    """Combos, mean and max popularity per (bracket tag, colour identity)."""
    return staged_variants.groupBy("bracket_tag", "color_identity").agg(
        F.count(F.lit(1)).alias("combos"),
        F.avg("popularity").cast("double").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"),
    )


def feature_usage(staged_variants: DataFrame, staged_features: DataFrame) -> DataFrame:
    """Distinct combos producing each effect, with its dictionary name."""
    produced = staged_variants.select(
        "variant_id", F.explode("combo_produces.feature_id").alias("feature_id")
    ).filter(F.col("feature_id").isNotNull())
    counts = produced.groupBy("feature_id").agg(F.countDistinct("variant_id").alias("combos"))
    names = staged_features.select("feature_id", "feature_name")
    return counts.join(names, "feature_id", "left").select("feature_id", "feature_name", "combos")


def template_usage(staged_variants: DataFrame, staged_templates: DataFrame) -> DataFrame:
    """Distinct combos requiring each card template, with its name."""
    required = staged_variants.select(
        "variant_id", F.explode("combo_requires.template_id").alias("template_id")
    ).filter(F.col("template_id").isNotNull())
    counts = required.groupBy("template_id").agg(F.countDistinct("variant_id").alias("combos"))
    names = staged_templates.select("template_id", "template_name")
    return counts.join(names, "template_id", "left").select("template_id", "template_name", "combos")


def combo_text_search(combos: DataFrame, term: str = "sacrifice") -> DataFrame:
    """Combos whose description or notes mention ``term``, ignoring case."""
    flagged = combos.select(
        "variant_id",
        contains_ci(F.col("description"), term).alias("in_description"),
        contains_ci(F.col("notes"), term).alias("in_notes"),
    )
    return flagged.filter(F.col("in_description") | F.col("in_notes"))


def matched_members(lookup: DataFrame) -> DataFrame:
    """Distinct (combo, card) memberships of lookup rows matched to a catalog card."""
    return lookup.filter(F.col("oracle_id").isNotNull()).select("variant_id", "oracle_id").distinct()


def combo_card_usage(lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct combos using each catalog card."""
    counts = matched_members(lookup).groupBy("oracle_id").agg(F.count(F.lit(1)).alias("combos"))
    return counts.join(catalog.select("oracle_id", "card_name"), "oracle_id", "left").select(
        "oracle_id", "card_name", "combos"
    )


def top_combo_cards(usage: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` cards used in the most combos (a top-k: per-partition heaps, then a merge)."""
    order = [F.col("combos").desc(), F.col("card_name").asc_nulls_last(), F.col("oracle_id").asc()]
    top = usage.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "oracle_id", "card_name", "combos",
    )


def _ordered_pairs(m):
    """All (m[i], m[j]) with i < j of a sorted array, built inside the row; empty below two elements."""
    n = F.size(m)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            lambda i: F.transform(
                F.sequence(i + 1, F.greatest(n - 1, i + 1)),
                lambda j: F.struct(F.element_at(m, i + 1).alias("a"), F.element_at(m, j + 1).alias("b")),
            ),
        )
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<struct<a:string,b:string>>"))


def card_pair_cooccurrence(lookup: DataFrame, min_combos: int = 2, chunk_size: int = 256) -> DataFrame:
    """Pairs of distinct catalog cards sharing at least ``min_combos`` combos.

    A pair can only reach ``min_combos`` if each card does, so cards below it
    are dropped first. Each combo's members are then hashed into chunks of
    about ``chunk_size`` cards (one chunk for ordinary combos); chunk pairs
    are joined on (combo, chunk), so even a combo with a huge member list
    spreads its pairs over many tasks and no member list is gathered whole.
    Pairs are counted with a partial aggregate. The memberships feed four
    branches, so they are checkpointed once.
    """
    members = materialize(matched_members(lookup))
    frequent = members.groupBy("oracle_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_combos)
    kept = members.join(frequent.select("oracle_id"), "oracle_id", "left_semi")
    sizes = kept.groupBy("variant_id").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") >= 2).select(
        "variant_id", F.ceil(F.col("_k") / F.lit(chunk_size)).cast("int").alias("_chunks")
    )
    chunked = kept.join(sizes, "variant_id").withColumn(
        "_chunk", F.pmod(F.xxhash64("oracle_id"), F.col("_chunks")).cast("int")
    )
    chunks = chunked.groupBy("variant_id", "_chunk", "_chunks").agg(F.array_sort(F.collect_list("oracle_id")).alias("m"))
    left = chunks.select(
        "variant_id", F.col("_chunk").alias("_ci"), F.col("m").alias("mi"),
        F.explode(F.sequence(F.col("_chunk"), F.col("_chunks") - 1)).alias("_cj"),
    )
    right = chunks.select("variant_id", F.col("_chunk").alias("_cj"), F.col("m").alias("mj"))
    paired = left.join(right, ["variant_id", "_cj"])
    # Within one chunk: each unordered pair once, by array position.
    same = (
        paired.filter(F.col("_ci") == F.col("_cj"))
        .select(F.posexplode("mi").alias("_pa", "a"), "mi")
        .select("_pa", "a", F.posexplode("mi").alias("_pb", "b"))
        .filter(F.col("_pa") < F.col("_pb"))
    )
    # Across two chunks: every member of one with every member of the other.
    across = (
        paired.filter(F.col("_ci") < F.col("_cj"))
        .select(F.explode("mi").alias("x"), "mj")
        .select("x", F.explode("mj").alias("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )
    pairs = same.select("a", "b").unionByName(across)
    counted = pairs.groupBy(F.col("a").alias("card_a"), F.col("b").alias("card_b")).agg(
        F.count(F.lit(1)).alias("combos")
    )
    return counted.filter(F.col("combos") >= min_combos)


def format_legal_combos(lookup: DataFrame, card_legalities: DataFrame) -> DataFrame:
    """Per format, combos whose every member is a catalog card legal in it."""
    statuses = card_legalities.select("oracle_id", *[f"{f}_legality" for f in FLAG_FORMATS])
    rows = left_join_skipping_null_keys(lookup.select("variant_id", "oracle_id"), statuses, "oracle_id")
    per_combo = rows.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.min(F.coalesce(F.col(f"{f}_legality") == "LEGAL", F.lit(False)).cast("int")).alias(f)
          for f in FLAG_FORMATS],
    )
    pairs = ", ".join(f"'{f}', `{f}`" for f in FLAG_FORMATS)
    long = per_combo.select("variant_id", "members", F.expr(f"stack({len(FLAG_FORMATS)}, {pairs}) as (format, ok)"))
    return long.filter(F.col("ok") == 1).select("format", "variant_id", "members")


def combo_cost_from_cards(lookup: DataFrame, combos: DataFrame) -> DataFrame:
    """Members, priced members and summed member prices per combo, against its listed price."""
    per_combo = lookup.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("card_price").alias("priced_members"),
        F.sum("card_price").alias("cards_total"),
    )
    out = combos.select("variant_id", "best_price").join(per_combo, "variant_id", "left")
    members = F.coalesce("members", F.lit(0)).cast("long")
    priced = F.coalesce("priced_members", F.lit(0)).cast("long")
    return out.select(
        "variant_id",
        members.alias("members"),
        priced.alias("priced_members"),
        F.col("cards_total").cast("decimal(31,3)").alias("cards_total"),
        ((members > 0) & (priced == members)).alias("complete"),
        "best_price",
    )


def card_lookup_by_name(lookup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best combos per card name in lookup order.

    The per-name window is a top-k, which Catalyst limits per map partition
    before the shuffle, so a staple card's many combos never meet in one task.
    """
    best = lookup.groupBy("card_name_lower", "variant_id").agg(
        F.min("search_priority").alias("search_priority"),
        F.max("popularity").alias("popularity"),
        F.max("estimated_card_count").alias("estimated_card_count"),
    )
    w = Window.partitionBy("card_name_lower").orderBy(
        F.col("search_priority").asc_nulls_last(), F.col("popularity").desc_nulls_first(),
        F.col("estimated_card_count").asc_nulls_last(), F.col("variant_id").asc(),
    )
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("card_name_lower", "rank", "variant_id", "search_priority", "popularity")


def unmatched_combo_members(combos: DataFrame, catalog: DataFrame) -> DataFrame:
    """Member names matching no catalog card, with the distinct combos using each."""
    members = combo_members(combos.select("variant_id", "combo_cards")).select(
        "variant_id", F.lower(F.col("card_name")).alias("member_name_lower")
    )
    names = catalog.select(name_key(F.col("card_name")).alias("member_name_lower")).filter(
        F.col("member_name_lower").isNotNull()
    ).distinct()
    unmatched = members.join(names, "member_name_lower", "left_anti")
    return unmatched.groupBy("member_name_lower").agg(F.countDistinct("variant_id").alias("combos"))


def combo_item_sets(staged_variants: DataFrame) -> DataFrame:
    """Each combo's member names trimmed and lower-cased, short names dropped, repeats merged."""
    items = F.array_distinct(
        F.filter(F.transform("combo_cards", lambda x: F.lower(F.trim(x))), lambda x: valid_token(x))
    )
    return staged_variants.select("variant_id", F.coalesce(items, F.array().cast("array<string>")).alias("items"))


def secondary_to_primary_name_match(combo_cards: DataFrame, staged_primary: DataFrame) -> DataFrame:
    """Link secondary cards unknown to the primary feed to primary cards by normalized name.

    Candidates are the newest row per secondary card id whose ``oracleid`` is
    NULL or absent from the staged primary cards. Primary names are grouped
    first (count and the only id), so each candidate joins one row.
    """
    from manaflow.plans.approx import normalized_name
    from manaflow.session import ship_package

    ship_package(combo_cards.sparkSession)
    newest = latest_per_key(combo_cards, ["id"], [F.col("_loaded_at").desc()])
    known = staged_primary.select(F.col("oracle_id").alias("oracleid"))
    candidates = newest.join(known, "oracleid", "left_anti").select(
        F.col("id").alias("cs_card_id"), normalized_name(F.col("name")).alias("_key")
    )
    primary = staged_primary.select(normalized_name(F.col("card_name")).alias("_key"), "oracle_id").groupBy("_key").agg(
        F.count(F.lit(1)).alias("matches"), F.min("oracle_id").alias("_only")
    )
    out = candidates.join(primary, "_key", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("int")
    return out.select(
        "cs_card_id", matches.alias("matches"), F.when(matches == 1, F.col("_only")).alias("matched_oracle_id")
    )
