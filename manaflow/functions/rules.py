"""Business classifications as ``Column`` expressions.

Every rule is a first-match-wins ladder. A NULL input falls through to the
final label unless the rule names a NULL branch, exactly as a SQL ``CASE``
would. Thresholds and labels are plain data next to each rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from manaflow.functions.money import EUR_TO_USD, TIX_TO_USD, convert_currency

_OPS = {
    "<": lambda c, b: c < b,
    "<=": lambda c, b: c <= b,
    ">=": lambda c, b: c >= b,
    "=": lambda c, b: c == b,
}


def bucket(
    c: Column,
    op: str,
    steps: Sequence[tuple[object, str]],
    default: str,
    null_label: str | None = None,
) -> Column:
    """Ordered threshold ladder: the first ``c <op> bound`` wins."""
    test = _OPS[op]
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for bound, label in steps:
        cond = test(c, F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def decision_table(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """First matching predicate wins; NULL predicates count as false."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def count_true(flags: Sequence[Column]) -> Column:
    """Number of flags that are true (NULL counts as false), as int."""
    total = F.lit(0)
    for f in flags:
        total = total + F.when(f, 1).otherwise(0)
    return total.cast("int")


def is_status(c: Column, value: str) -> Column:
    """Null-safe equality with a status code; NULL gives false."""
    return F.coalesce(c == F.lit(value), F.lit(False))


# ---------------------------------------------------------------- card prices

def price_source_count(usd, eur, tix, tcgplayer, cardkingdom, cardmarket) -> Column:
    """Non-NULL prices among six sources (foil prices excluded)."""
    return count_true([x.isNotNull() for x in (usd, eur, tix, tcgplayer, cardkingdom, cardmarket)])


def best_usd_price_without_tix(usd, eur, tcgplayer, cardkingdom, cardmarket) -> Column:
    return F.coalesce(usd, convert_currency(eur, EUR_TO_USD), tcgplayer, cardkingdom, cardmarket)


def best_usd_price(usd, eur, tcgplayer, cardkingdom, cardmarket, tix) -> Column:
    """First available of usd, eur*1.1, tcgplayer, cardkingdom, cardmarket, tix*0.1.

    It is a preference order, not a minimum, and it is never rounded.
    """
    return F.coalesce(
        usd, convert_currency(eur, EUR_TO_USD), tcgplayer, cardkingdom, cardmarket,
        convert_currency(tix, TIX_TO_USD),
    ).cast("decimal(21,3)")


# Card price tiers, on the best price without the tix fallback.
CARD_PRICE_TIERS = [(1, "budget"), (10, "moderate"), (50, "expensive")]


def card_price_tier(price_without_tix: Column) -> Column:
    return bucket(price_without_tix, "<", CARD_PRICE_TIERS, "premium")


def within_years(date: Column, as_of: Column, years: int) -> Column:
    """On or after ``as_of`` minus ``years`` calendar years (future dates included)."""
    return date >= F.add_months(as_of, -12 * years)


def release_era(released: Column, as_of: Column) -> Column:
    """recent (1 year, or in the future), modern (3), established (10), else vintage."""
    return decision_table(
        [
            (within_years(released, as_of, 1), "recent"),
            (within_years(released, as_of, 3), "modern"),
            (within_years(released, as_of, 10), "established"),
        ],
        "vintage",
    )


# ---------------------------------------------------------------- catalog

# Card types tested in order, case-insensitively, as substrings of the type line.
PRIMARY_TYPES = ["Creature", "Planeswalker", "Instant", "Sorcery", "Artifact", "Enchantment", "Land"]


def primary_type(type_line: Column) -> Column:
    return decision_table(
        [(type_line.ilike(f"%{t.lower()}%"), t) for t in PRIMARY_TYPES], "Other"
    )


def cmc_tier(cmc: Column) -> Column:
    return decision_table(
        [(cmc == 0, "0"), (cmc <= 2, "1-2"), (cmc <= 4, "3-4"), (cmc <= 6, "5-6")], "7+"
    )


# Labels by the length of the colour-identity string.
COLOR_COMPLEXITY = [(1, "Mono"), (2, "Two-color"), (3, "Three-color"), (4, "Four-color"), (5, "Five-color")]


def color_complexity(identity: Column) -> Column:
    n = F.length(identity)
    rules = [(identity.isNull() | (identity == ""), "Colorless")]
    rules += [(n == k, label) for k, label in COLOR_COMPLEXITY]
    return decision_table(rules, "Multi-color")


# ---------------------------------------------------------------- legality

FORMAT_AVAILABILITY = [(8, "Universal"), (5, "Multi-format"), (3, "Limited"), (1, "Single-format")]
BAN_STATUS = [(5, "Heavily Banned"), (3, "Moderately Banned"), (1, "Somewhat Banned")]


def card_format_availability(legal_count: Column) -> Column:
    return bucket(legal_count, ">=", FORMAT_AVAILABILITY, "Banned")


def ban_status(banned_count: Column) -> Column:
    return bucket(banned_count, ">=", BAN_STATUS, "Not Banned")


def primary_format(f: dict[str, Column]) -> Column:
    """Most permissive format family from the seven ``is_<fmt>_legal`` flags."""
    return decision_table(
        [
            (f["commander"] & f["modern"] & f["legacy"], "Eternal"),
            (f["commander"] & f["modern"], "Modern+"),
            (f["commander"], "Commander"),
            (f["modern"], "Modern"),
            (f["legacy"], "Legacy"),
            (f["pioneer"], "Pioneer"),
            (f["standard"], "Standard"),
            (f["pauper"], "Pauper"),
        ],
        "Other",
    )


def power_level(f: dict[str, Column]) -> Column:
    return decision_table(
        [
            (f["vintage"] & f["legacy"] & f["modern"], "High Power"),
            (f["legacy"] & f["modern"], "Medium-High Power"),
            (f["modern"] & f["pioneer"], "Medium Power"),
            (f["pioneer"] & f["standard"], "Low-Medium Power"),
            (f["standard"], "Low Power"),
            (f["pauper"], "Pauper Power"),
        ],
        "Variable Power",
    )


# ---------------------------------------------------------------- price trends

MARKET_COVERAGE = [(5, "High Coverage"), (3, "Medium Coverage"), (1, "Low Coverage")]
VOLATILITY_LEVEL = [(5, "Stable"), (15, "Moderate"), (30, "Volatile")]
RELATIVE_PRICE_POSITION = [(0.25, "Budget"), (0.5, "Below Average"), (0.75, "Above Average")]
PRICE_RANGE = [
    (1, "Under $1"), (5, "$1-$5"), (10, "$5-$10"), (25, "$10-$25"), (50, "$25-$50"), (100, "$50-$100"),
]
FOIL_PREMIUM_LEVEL = [
    (0, "Negative Premium"), (25, "Low Premium"), (50, "Moderate Premium"), (100, "High Premium"),
]


def market_coverage(price_source_count: Column) -> Column:
    return bucket(price_source_count, ">=", MARKET_COVERAGE, "No Coverage")


def volatility_level(volatility: Column) -> Column:
    return bucket(volatility, "<=", VOLATILITY_LEVEL, "Highly Volatile", null_label="Unknown")


def relative_price_position(percentile: Column) -> Column:
    return bucket(percentile, "<=", RELATIVE_PRICE_POSITION, "Premium", null_label="Unknown")


def price_range(best_price: Column) -> Column:
    return bucket(best_price, "<", PRICE_RANGE, "Over $100", null_label="No Price Data")


def foil_premium_level(foil_premium: Column) -> Column:
    return bucket(foil_premium, "<=", FOIL_PREMIUM_LEVEL, "Extreme Premium", null_label="Unknown")


def investment_profile(best_price: Column, volatility: Column, tier: Column) -> Column:
    return decision_table(
        [
            (best_price.isNull(), "Unknown"),
            ((volatility == "Stable") & tier.isin("expensive", "premium"), "Safe Investment"),
            ((volatility == "Moderate") & tier.isin("moderate", "expensive"), "Moderate Risk"),
            (volatility.isin("Volatile", "Highly Volatile"), "High Risk"),
            ((tier == "budget") & (volatility == "Stable"), "Budget Stable"),
        ],
        "Variable",
    )


def market_position(era: Column, tier: Column, volatility: Column) -> Column:
    return decision_table(
        [
            ((era == "recent") & tier.isin("expensive", "premium"), "New Hot"),
            ((era == "modern") & (volatility == "Stable"), "Established"),
            ((era == "established") & (tier == "budget"), "Budget Staple"),
            ((era == "vintage") & tier.isin("expensive", "premium"), "Vintage Staple"),
        ],
        "Standard",
    )


# ---------------------------------------------------------------- combos

COMPLEXITY_LEVEL = [(2, "Simple"), (4, "Moderate"), (6, "Complex")]
MANA_EFFICIENCY = [(3, "Low"), (6, "Medium"), (9, "High")]
COMBO_PRICE_TIER = [(10, "Budget"), (50, "Moderate"), (100, "Expensive")]
POPULARITY_TIER = [(2, "Low"), (5, "Medium"), (8, "High")]
COMBO_TYPE = [(2, "Simple Combo"), (4, "Moderate Combo"), (6, "Complex Combo")]


def complexity_level(card_count: Column) -> Column:
    return bucket(card_count, "<=", COMPLEXITY_LEVEL, "Very Complex")


def mana_efficiency(mana_value: Column) -> Column:
    return bucket(mana_value, "<=", MANA_EFFICIENCY, "Very High")


def combo_best_price(tcgplayer: Column, cardmarket: Column, cardkingdom: Column) -> Column:
    """Combos prefer cardmarket over cardkingdom, unlike single cards."""
    return F.coalesce(tcgplayer, cardmarket, cardkingdom)


def combo_price_tier(best_price: Column) -> Column:
    return bucket(best_price, "<", COMBO_PRICE_TIER, "Premium")


def popularity_tier(popularity: Column) -> Column:
    return bucket(popularity, "<=", POPULARITY_TIER, "Very High")


def difficulty_level(complexity: Column, efficiency: Column) -> Column:
    return decision_table(
        [
            ((complexity == "Simple") & (efficiency == "Low"), "Beginner"),
            (complexity.isin("Simple", "Moderate") & efficiency.isin("Low", "Medium"), "Intermediate"),
            (complexity.isin("Moderate", "Complex") & efficiency.isin("Medium", "High"), "Advanced"),
        ],
        "Expert",
    )


def combo_format_availability(commander: Column, modern: Column, legacy: Column) -> Column:
    c, m, lg = (is_status(x, "LEGAL") for x in (commander, modern, legacy))
    return decision_table(
        [
            (c & m & lg, "Universal"),
            (c & m, "Modern+"),
            (c, "Commander Only"),
            (m, "Modern Only"),
            (lg, "Legacy Only"),
        ],
        "Limited",
    )


def card_role(position: Column) -> Column:
    return decision_table(
        [(position == 1, "Primary"), (position == 2, "Secondary"), (position <= 4, "Supporting")],
        "Additional",
    )


def combo_type(card_count: Column) -> Column:
    return bucket(card_count, "<=", COMBO_TYPE, "Very Complex Combo")


def search_priority(role: Column, complexity: Column) -> Column:
    return decision_table(
        [
            ((role == "Primary") & (complexity == "Simple"), 1),
            ((role == "Primary") & (complexity == "Moderate"), 2),
            ((role == "Primary") & (complexity == "Complex"), 3),
            ((role == "Secondary") & (complexity == "Simple"), 4),
            ((role == "Secondary") & (complexity == "Moderate"), 5),
        ],
        6,
    ).cast("int")
