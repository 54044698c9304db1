"""Column functions and business rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.functions import rules as R
from manaflow.functions.lists import count_items, parse_list_text
from manaflow.functions.money import parse_money, percent_change
from manaflow.functions.text import blank_to_null, normalize_status, status_text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_money_rounds_half_away_from_zero(spark):
    rows = one_col(spark, ["1.005", "-1.005", "  2.5 ", "", None]).select(parse_money(F.col("x")).alias("v")).collect()
    assert [r.v for r in rows] == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.50"), None, None]


def test_parse_money_rejects_malformed_text(spark):
    with pytest.raises(Exception):
        one_col(spark, ["abc"]).select(parse_money(F.col("x"))).collect()


def test_blank_to_null_keeps_tabs(spark):
    rows = one_col(spark, ["  a ", "   ", "\tb\t"]).select(blank_to_null(F.col("x")).alias("v")).collect()
    assert [r.v for r in rows] == ["a", None, "\tb\t"]


def test_parse_list_text(spark):
    rows = one_col(spark, [None, "", "[]", "['A b', 'C']", "Haste", "['Flying' , 'Haste']"]).select(
        parse_list_text(F.col("x")).alias("v")
    ).collect()
    assert [r.v for r in rows] == [[], [], [], ["A b", "C"], ["Haste"], ["Flying", "Haste"]]


def test_count_items_counts_elements_not_commas(spark):
    df = spark.createDataFrame([(["Ann, the Bold", "Orb"],), ([],), (None,)], "x array<string>")
    assert [r.v for r in df.select(count_items(F.col("x")).alias("v")).collect()] == [2, 0, 0]


def test_status_text_from_booleans_and_text(spark):
    b = spark.createDataFrame([(True,), (False,), (None,)], "x boolean")
    assert [r.v for r in b.select(status_text(F.col("x"), T.BooleanType()).alias("v")).collect()] == [
        "LEGAL", "NOT_LEGAL", None]
    s = one_col(spark, [" legal ", "", "banned"])
    assert [r.v for r in s.select(status_text(F.col("x"), T.StringType()).alias("v")).collect()] == [
        "LEGAL", None, "BANNED"]


def test_normalize_status_keeps_three_values(spark):
    rows = one_col(spark, ["LEGAL", "not_legal", "Restricted", None]).select(
        normalize_status(F.col("x")).alias("v")).collect()
    assert [r.v for r in rows] == ["LEGAL", None, "RESTRICTED", None]


def test_best_price_and_tier(spark):
    df = spark.createDataFrame(
        [(None, Decimal("9.09"), None), (None, None, Decimal("5.00"))],
        "usd decimal(18,2), eur decimal(18,2), tix decimal(18,2)",
    )
    none = F.lit(None).cast("decimal(18,2)")
    rows = df.select(
        R.best_usd_price(F.col("usd"), F.col("eur"), none, none, none, F.col("tix")).alias("best"),
        R.card_price_tier(R.best_usd_price_without_tix(F.col("usd"), F.col("eur"), none, none, none)).alias("tier"),
    ).collect()
    assert [(r.best, r.tier) for r in rows] == [(Decimal("9.999"), "moderate"), (Decimal("0.500"), "premium")]


def test_foil_premium(spark):
    df = spark.createDataFrame(
        [(Decimal("3"), Decimal("4")), (Decimal("2"), Decimal("2")), (Decimal("0"), Decimal("5"))],
        "usd decimal(18,2), foil decimal(18,2)",
    )
    rows = df.select(
        percent_change(F.col("foil"), F.col("usd")).alias("p"),
    ).select("p", R.foil_premium_level(F.col("p")).alias("level")).collect()
    assert [(r.p, r.level) for r in rows] == [
        (Decimal("33.33"), "Moderate Premium"), (Decimal("0.00"), "Negative Premium"), (None, "Unknown")]


def test_release_era_uses_calendar_years(spark):
    df = spark.createDataFrame([(dt.date(2023, 2, 28),), (dt.date(2023, 2, 27),), (None,)], "d date")
    rows = df.select(R.release_era(F.col("d"), F.lit(dt.date(2024, 2, 29))).alias("e")).collect()
    assert [r.e for r in rows] == ["recent", "modern", "vintage"]


def test_primary_type_cmc_tier_and_colors(spark):
    df = spark.createDataFrame([("Artifact Creature", 0.5, ""), ("Land", None, "W"), (None, 7.0, "UW")],
                               "t string, cmc double, c string")
    rows = df.select(R.primary_type(F.col("t")).alias("p"), R.cmc_tier(F.col("cmc")).alias("m"),
                     R.color_complexity(F.col("c")).alias("k")).collect()
    assert [(r.p, r.m, r.k) for r in rows] == [
        ("Creature", "1-2", "Colorless"), ("Land", "7+", "Mono"), ("Other", "7+", "Two-color")]


@pytest.mark.parametrize("column,op,steps", [
    ("v", ">=", R.FORMAT_AVAILABILITY), ("v", "<=", R.COMPLEXITY_LEVEL), ("v", "<", R.COMBO_PRICE_TIER),
])
def test_ladders_at_their_boundaries(spark, column, op, steps):
    bounds = [b for b, _ in steps]
    values = sorted({x for b in bounds for x in (b - 1, b, b + 1)})
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = [r.l for r in df.select(R.bucket(F.col(column), op, steps, "ELSE").alias("l")).collect()]
    tests = {"<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}[op]
    expected = []
    for v in values:
        expected.append(next((label for b, label in steps if tests(v, b)), "ELSE"))
    assert got == expected + ["ELSE"]


def test_primary_format_and_power_level_over_all_flag_sets(spark):
    formats = ["commander", "modern", "legacy", "vintage", "pauper", "pioneer", "standard"]
    rows = list(itertools.product([False, True], repeat=7))
    df = spark.createDataFrame(rows, ", ".join(f"{f} boolean" for f in formats))
    flags = {f: F.col(f) for f in formats}
    out = df.select(*formats, R.primary_format(flags).alias("pf"), R.power_level(flags).alias("pl")).collect()
    assert len(out) == 128
    for r in out:
        c, m, lg, v, pa, pi, s = (r[f] for f in formats)
        pf = ("Eternal" if c and m and lg else "Modern+" if c and m else "Commander" if c else "Modern" if m
              else "Legacy" if lg else "Pioneer" if pi else "Standard" if s else "Pauper" if pa else "Other")
        pl = ("High Power" if v and lg and m else "Medium-High Power" if lg and m else "Medium Power" if m and pi
              else "Low-Medium Power" if pi and s else "Low Power" if s else "Pauper Power" if pa else "Variable Power")
        assert (r.pf, r.pl) == (pf, pl)


def test_difficulty_expert_for_two_cards_with_high_mana(spark):
    df = spark.createDataFrame([(2, 8)], "cards int, mana int")
    row = df.select(R.difficulty_level(R.complexity_level(F.col("cards")), R.mana_efficiency(F.col("mana"))).alias("d")).first()
    assert row.d == "Expert"


def labels(spark, rows, columns, rule):
    """The rule's label for each made-up row."""
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"i int, {columns}")
    return [r[0] for r in df.orderBy("i").select(rule).collect()]


def test_investment_profile(spark):
    rows = [
        (None, "Stable", "premium"), (60.0, "Stable", "premium"), (12.0, "Stable", "expensive"), (0.5, "Stable", "budget"),
        (3.0, "Stable", "moderate"), (3.0, "Moderate", "moderate"), (60.0, "Moderate", "premium"), (0.5, "Volatile", "budget"),
        (0.5, "Highly Volatile", "budget"), (0.5, "Unknown", "budget"),
    ]
    found = labels(spark, rows, "price double, volatility string, tier string",
                   R.investment_profile(F.col("price"), F.col("volatility"), F.col("tier")))
    assert found == ["Unknown", "Safe Investment", "Safe Investment", "Budget Stable", "Variable", "Moderate Risk", "Variable",
                     "High Risk", "High Risk", "Variable"]


def test_market_position(spark):
    rows = [
        ("recent", "premium", "Volatile"), ("recent", "budget", "Stable"), ("modern", "budget", "Stable"), ("modern", "premium", "Moderate"),
        ("established", "budget", "Volatile"), ("established", "premium", "Stable"), ("vintage", "expensive", "Unknown"), (None, None, None),
    ]
    found = labels(spark, rows, "era string, tier string, volatility string",
                   R.market_position(F.col("era"), F.col("tier"), F.col("volatility")))
    assert found == ["New Hot", "Standard", "Established", "Standard", "Budget Staple", "Standard", "Vintage Staple", "Standard"]


def test_difficulty_of_every_size_and_mana(spark):
    rows = [(cards, mana) for cards in (2, 4, 6, 7) for mana in (3, 6, 9, 10)]
    found = labels(spark, rows, "cards int, mana int",
                   R.difficulty_level(R.complexity_level(F.col("cards")), R.mana_efficiency(F.col("mana"))))
    assert found == ["Beginner", "Intermediate", "Expert", "Expert", "Intermediate", "Intermediate", "Advanced", "Expert",
                     "Expert", "Advanced", "Advanced", "Expert", "Expert", "Expert", "Expert", "Expert"]


def test_combo_format_availability(spark):
    on, off = "LEGAL", "NOT_LEGAL"
    rows = [(on, on, on), (on, on, off), (on, off, on), (off, on, on), (off, off, on), (off, off, off), (None, None, None), (on, None, None)]
    found = labels(spark, rows, "c string, m string, l string",
                   R.combo_format_availability(F.col("c"), F.col("m"), F.col("l")))
    assert found == ["Universal", "Modern+", "Commander Only", "Modern Only", "Legacy Only", "Limited", "Limited", "Commander Only"]
