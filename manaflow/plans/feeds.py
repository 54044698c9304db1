"""Checks across card feeds and loads: disagreeing providers and cards that rotate out of a format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manaflow.plans.staging import sub
from manaflow.schemas import PRIMARY_FORMATS


def _folded(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def _letters(identity: Column) -> Column:
    """The set of colour letters of an identity, C aside."""
    return F.array_sort(F.array_distinct(F.split(F.regexp_replace(F.upper(identity), "[^A-Z]|C", ""), "")))


def feed_disagreements(staged_primary: DataFrame, staged_secondary: DataFrame) -> DataFrame:
    """(oracle_id, field, primary_value, secondary_value) where both feeds know a card and differ.

    Names and types are compared without case and outer white space, colours
    as sets, and a format status only by whether it is ``LEGAL``. A field that
    is null on either side is skipped.
    """
    p, s = (lambda c: F.col(f"p.{c}")), (lambda c: F.col(f"s.{c}"))
    one_decimal = lambda c: c.cast("decimal(30,1)").cast("string")
    as_is = lambda c: c
    rules = [(c, _folded, as_is) for c in ("card_name", "type_line")]
    rules += [("cmc", as_is, one_decimal), ("color_identity", _letters, as_is)]
    rules += [(f"legal_{f}", lambda c: c == "LEGAL", as_is) for f in PRIMARY_FORMATS]
    found = [
        F.when(form(p(field)) != form(s(field)), F.struct(
            F.lit(field).alias("field"), shown(p(field)).alias("primary_value"), shown(s(field)).alias("secondary_value")))
        for field, form, shown in rules
    ]
    both = staged_primary.alias("p").join(staged_secondary.alias("s"), p("oracle_id") == s("oracle_id"))
    return both.select(p("oracle_id").alias("oracle_id"), F.inline(F.array_compact(F.array(*found))))


def cards_rotated_out(printings: DataFrame, play_format: str = "standard") -> DataFrame:
    """(set, oracle_id, name, printings): cards whose every printing went from legal to not legal with the newest load.

    A printing is compared with the previous load that holds it; one seen for
    the first time has not turned.
    """
    status = F.lower(F.trim(sub(printings, "legalities", play_format)))
    rows = printings.select("id", "_loaded_at", "oracle_id", "set", "name", status.alias("status"))
    newest = printings.select(F.max("_loaded_at")).scalar()
    per_load = Window.partitionBy("id").orderBy(F.desc("_loaded_at"))
    # Copies of a row share its rank, so the two newest loads of an id have the ranks 1 and 2.
    recent = rows.withColumn("age", F.dense_rank().over(per_load)).filter("age <= 2")
    pick = lambda age, c: F.max(F.when(F.col("age") == age, F.col(c)))
    turned = recent.groupBy("id").agg(
        pick(1, "_loaded_at").alias("seen"), *[pick(1, c).alias(c) for c in ("oracle_id", "set", "name")],
        F.coalesce((pick(1, "status") == "not_legal") & (pick(2, "status") == "legal"), F.lit(False)).alias("turned"),
    ).filter(F.col("seen") == newest).filter("oracle_id is not null")
    per_set = turned.groupBy("oracle_id", "set").agg(
        F.min_by("name", "id").alias("name"), F.count(F.lit(1)).alias("printings"), F.min("turned").alias("all_turned"))
    staying = per_set.filter("not all_turned").select("oracle_id").distinct()
    return per_set.join(staying, "oracle_id", "left_anti").select("set", "oracle_id", "name", "printings")
