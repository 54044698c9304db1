"""Money expressions: parsing price text and the fixed conversions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from manaflow.functions.text import blank_to_null

PRICE_TYPE = "decimal(18,2)"

# Fixed conversion rates to US dollars used by the best-price rule.
EUR_TO_USD = "1.1"
TIX_TO_USD = "0.1"


def parse_money(c: Column) -> Column:
    """Price text to ``decimal(18,2)``.

    Spaces are trimmed and blank text is NULL. The cast rounds half away from
    zero; malformed text raises under ANSI mode rather than vanishing.
    """
    return blank_to_null(c.cast("string")).cast(PRICE_TYPE)


def convert_currency(c: Column, rate: str) -> Column:
    """Exact decimal product with a fixed rate given as text (never a float)."""
    return c * F.lit(Decimal(rate))


def percent_change(new: Column, base: Column, scale: int = 2) -> Column:
    """(new - base) / base * 100, rounded; NULL unless both exist and base > 0."""
    return F.when(
        new.isNotNull() & base.isNotNull() & (base > 0),
        F.round((new - base) / base * F.lit(100), scale),
    ).cast(PRICE_TYPE)
