"""Snapshot history of the primary card feed.

Every primary load is a full snapshot stamped ``_loaded_at``. Loads are
ordered by stamp, never by arrival: an old snapshot delivered late sorts by
its stamp. Rows equal in (``_loaded_at``, ``id``) are copies and collapse.

Per-printing comparisons use one shuffle by ``id`` and ``lag``/``lead`` over
that id's loads, so a window partition holds at most one row per load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manaflow.functions.text import normalize_code, ntz_literal
from manaflow.operators.aggregates import exact_median
from manaflow.operators.dedup import latest_per_key
from manaflow.plans.reports import usd_of
from manaflow.plans.staging import sub
from manaflow.schemas import LOAD_STAMPS, PRIMARY_FORMATS

STAMP = "_loaded_at"


def load_index(df: DataFrame) -> DataFrame:
    """Distinct loads with their 1-based position in stamp order.

    The window runs over distinct stamps only (one row per load), which is
    why it needs no partitioning.
    """
    loads = df.select(STAMP).distinct()
    return loads.withColumn("load_idx", F.row_number().over(Window.orderBy(STAMP)))


def load_records(printings: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """One row per (load, id) with ``columns`` and the load's position."""
    recs = printings.select(STAMP, "id", *columns).dropDuplicates([STAMP, "id"])
    return recs.join(load_index(printings), STAMP)


def _newest_idx(printings: DataFrame) -> Column:
    return printings.select(F.countDistinct(STAMP)).scalar()


def _payload(printings: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in printings.columns if c not in LOAD_STAMPS])


def snapshot_changes(printings: DataFrame) -> DataFrame:
    """Change records between consecutive loads: inserted, deleted or updated ids.

    An id present at a load but not the one before is ``inserted``; present
    before but not now, ``deleted`` (at the later load); present in both with
    any differing field (nested values compared whole, NULLs equal),
    ``updated``. The earliest load yields no records.
    """
    recs = load_records(printings, [_payload(printings).alias("v")])
    last = _newest_idx(printings)
    w = Window.partitionBy("id").orderBy("load_idx")
    flagged = recs.select(
        "id", F.col("load_idx").alias("idx"),
        F.lag("load_idx").over(w).alias("prev_idx"), F.lead("load_idx").over(w).alias("next_idx"),
        F.coalesce(~F.col("v").eqNullSafe(F.lag("v").over(w)), F.lit(False)).alias("differs"),
    )
    idx, prev_i, next_i = F.col("idx"), F.col("prev_idx"), F.col("next_idx")
    marked = flagged.select(
        "id", "idx",
        ((idx > 1) & (prev_i.isNull() | (prev_i < idx - 1))).alias("ins"),
        ((prev_i == idx - 1) & F.col("differs")).alias("upd"),
        F.coalesce(next_i > idx + 1, idx < F.lit(last)).alias("dele"),
    )
    events = marked.select(
        "id",
        F.filter(
            F.array(
                F.struct(idx.alias("at"), F.lit("inserted").alias("change"), F.col("ins").alias("on")),
                F.struct(idx.alias("at"), F.lit("updated").alias("change"), F.col("upd").alias("on")),
                F.struct((idx + 1).alias("at"), F.lit("deleted").alias("change"), F.col("dele").alias("on")),
            ),
            lambda e: e["on"],
        ).alias("e"),
    ).select("id", F.explode("e").alias("e"))
    loads = load_index(printings).withColumnRenamed("load_idx", "at")
    return events.select("id", F.col("e.at").alias("at"), F.col("e.change").alias("change")).join(
        loads, "at"
    ).select(STAMP, "id", "change")


def printing_states(printings: DataFrame) -> DataFrame:
    """(usd, commander status) of each printing at each load holding it."""
    return load_records(
        printings,
        [usd_of(printings).alias("usd"), normalize_code(sub(printings, "legalities", "commander")).alias("commander")],
    )


def printing_history_scd2(printings: DataFrame) -> DataFrame:
    """Validity intervals of each printing's (USD price, commander status).

    A version is a maximal run of consecutive loads (among all loads) holding
    the id with an equal state, NULLs equal. ``valid_to`` is the load right
    after the run, NULL when the run reaches the newest load.
    """
    recs = printing_states(printings)
    last = _newest_idx(printings)
    w = Window.partitionBy("id").orderBy("load_idx")
    state = F.struct("usd", "commander")
    starts = recs.withColumn(
        "_start",
        (
            F.lag("load_idx").over(w).isNull()
            | (F.lag("load_idx").over(w) != F.col("load_idx") - 1)
            | ~state.eqNullSafe(F.lag(state).over(w))
        ).cast("int"),
    )
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy("id", "_run").agg(
        F.min("load_idx").alias("from_idx"),
        F.max("load_idx").alias("to_idx"),
        F.first("usd").alias("usd"),
        F.first("commander").alias("commander"),
    )
    loads = load_index(printings)
    starts_at = loads.select(F.col("load_idx").alias("from_idx"), F.col(STAMP).alias("valid_from"))
    ends_at = loads.select((F.col("load_idx") - 1).alias("to_idx"), F.col(STAMP).alias("valid_to"))
    out = versions.join(starts_at, "from_idx").join(ends_at, "to_idx", "left")
    return out.select(
        "id", "valid_from",
        F.when(F.col("to_idx") < F.lit(last), F.col("valid_to")).alias("valid_to"),
        "usd", "commander",
    )


def extend_history(history: DataFrame, load: DataFrame, loaded_at) -> DataFrame:
    """Apply one new (newest) load's states to a version table.

    Open versions whose id is absent from the load, or whose state changed,
    are closed at ``loaded_at``; changed and new ids open a version there.
    ``load`` holds one row per id with ``usd`` and ``commander``.
    """
    stamp = ntz_literal(loaded_at)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull()).alias("o")
    new = load.select("id", "usd", "commander").alias("n")
    j = open_.join(new, F.col("o.id") == F.col("n.id"), "full_outer")
    same = F.struct("o.usd", "o.commander").eqNullSafe(F.struct("n.usd", "n.commander"))
    has_old, has_new = F.col("o.id").isNotNull(), F.col("n.id").isNotNull()
    kept_or_closed = j.filter(has_old).select(
        F.col("o.id").alias("id"), F.col("o.valid_from").alias("valid_from"),
        F.when(has_new & same, F.lit(None).cast("timestamp_ntz")).otherwise(stamp).alias("valid_to"),
        F.col("o.usd").alias("usd"), F.col("o.commander").alias("commander"),
    )
    opened = j.filter(has_new & (~has_old | ~same)).select(
        F.col("n.id").alias("id"), stamp.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.col("n.usd").alias("usd"), F.col("n.commander").alias("commander"),
    )
    return closed.unionByName(kept_or_closed).unionByName(opened)


def price_history_per_printing(printings: DataFrame) -> DataFrame:
    """Each printing's USD price per load with its previous price and the change."""
    recs = load_records(printings, [usd_of(printings).alias("usd")])
    w = Window.partitionBy("id").orderBy("load_idx")
    prev = F.lag("usd").over(w)
    return recs.select(
        "id", STAMP, "usd", prev.alias("prev_usd"),
        (F.col("usd") - prev).cast("decimal(19,2)").alias("change"),
    )


def price_movers_top_k(printings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` biggest USD risers and fallers between the two newest loads."""
    newest = printings.select(F.max(STAMP)).scalar()
    before = printings.filter(F.col(STAMP) < newest).select(F.max(STAMP)).scalar()
    recs = printings.select(STAMP, "id", "name", usd_of(printings).alias("usd"))
    new = recs.filter(F.col(STAMP) == newest).dropDuplicates(["id"]).alias("n")
    old = recs.filter(F.col(STAMP) == before).dropDuplicates(["id"]).alias("o")
    both = new.join(old, "id").filter((F.col("n.usd") > 0) & (F.col("o.usd") > 0)).select(
        "id", F.col("n.name").alias("name"), F.col("o.usd").alias("old_usd"), F.col("n.usd").alias("new_usd"),
        ((F.col("n.usd") - F.col("o.usd")) / F.col("o.usd") * 100).cast("double").alias("pct_change"),
    )
    parts = []
    for direction, cond, order in (
        ("up", F.col("pct_change") > 0, F.col("pct_change").desc()),
        ("down", F.col("pct_change") < 0, F.col("pct_change").asc()),
    ):
        top = both.filter(cond).orderBy(order, F.col("id").asc()).limit(k)
        parts.append(
            top.select(
                F.lit(direction).alias("direction"),
                F.row_number().over(Window.orderBy(order, F.col("id").asc())).cast("int").alias("rank"),
                "id", "name", "old_usd", "new_usd", "pct_change",
            )
        )
    return parts[0].unionByName(parts[1])


def card_price_volatility_over_time(printings: DataFrame) -> DataFrame:
    """Per card: loads with a price, mean and spread of its cheapest USD price per load."""
    priced = printings.filter(F.col("oracle_id").isNotNull()).select(
        "oracle_id", STAMP, usd_of(printings).alias("usd")
    )
    per_load = priced.groupBy("oracle_id", STAMP).agg(F.min("usd").alias("min_usd")).filter(
        F.col("min_usd").isNotNull()
    )
    return per_load.groupBy("oracle_id").agg(
        F.count(F.lit(1)).cast("int").alias("priced_loads"),
        F.avg(F.col("min_usd").cast("double")).alias("mean_min_usd"),
        F.stddev_samp("min_usd").cast("double").alias("stddev_min_usd"),
    )


def legality_changes(printings: DataFrame) -> DataFrame:
    """Every format status change of a printing between its consecutive loads."""
    statuses = F.struct(
        *[F.nullif(F.lower(F.trim(sub(printings, "legalities", f))), F.lit("")).alias(f) for f in PRIMARY_FORMATS]
    )
    recs = load_records(printings, [statuses.alias("s")])
    w = Window.partitionBy("id").orderBy("load_idx")
    prev = F.lag("s").over(w)
    pairs = recs.select(
        "id", STAMP, prev.alias("p"), "s", F.lag(STAMP).over(w).isNotNull().alias("has_prev")
    ).filter("has_prev")
    diffs = pairs.select(
        "id", STAMP,
        F.explode(
            F.filter(
                F.array(*[
                    F.struct(F.lit(f).alias("format"), F.col("p")[f].alias("old_status"), F.col("s")[f].alias("new_status"))
                    for f in PRIMARY_FORMATS
                ]),
                lambda e: ~e["old_status"].eqNullSafe(e["new_status"]),
            )
        ).alias("d"),
    )
    return diffs.select("id", F.col("d.format").alias("format"), STAMP,
                        F.col("d.old_status").alias("old_status"), F.col("d.new_status").alias("new_status"))


def new_printings_per_load(printings: DataFrame) -> DataFrame:
    """Printings seen for the first time, per load and set."""
    first = printings.groupBy("id").agg(
        F.min(STAMP).alias(STAMP), F.min_by("set", F.col(STAMP)).alias("set")
    )
    return first.groupBy(STAMP, "set").agg(F.count(F.lit(1)).alias("new_printings"))


def price_index_by_set_over_time(printings: DataFrame) -> DataFrame:
    """Exact median USD price of each set at each load, over distinct printings."""
    recs = printings.select(STAMP, "id", "set", usd_of(printings).alias("usd")).dropDuplicates([STAMP, "id"])
    med = exact_median(recs, ["set", STAMP], "usd", out="median_usd")
    return med.select("set", STAMP, F.col("n").alias("priced_printings"), "median_usd")


def reprint_summary(printings: DataFrame) -> DataFrame:
    """Per card: printings, sets, first and last release and cheapest current USD price."""
    cards = printings.filter(F.col("oracle_id").isNotNull()).select(
        "oracle_id", "id", "set", "released_at", STAMP, usd_of(printings).alias("usd")
    )
    current = latest_per_key(cards, ["id"], [F.col(STAMP).desc()])
    return current.groupBy("oracle_id").agg(
        F.count(F.lit(1)).alias("printings"),
        F.countDistinct("set").alias("sets"),
        F.min(F.to_date("released_at")).alias("first_released"),
        F.max(F.to_date("released_at")).alias("last_released"),
        F.min("usd").alias("min_usd"),
    )


def current_printing_state(printings: DataFrame) -> DataFrame:
    """Per id, the fields of the newest load holding it (the merge target's rows)."""
    rows = printings.select("id", "oracle_id", "name", usd_of(printings).alias("usd"), F.col(STAMP).alias("last_seen"))
    return rows


def merge_current(state: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert one load into the current-state table by id.

    The newer stamp wins, so applying an older load after a newer one, or the
    same load twice, changes nothing: the merge is order-independent.
    """
    both = state.unionByName(load)
    return latest_per_key(both, ["id"], [F.col("last_seen").desc()])


def combo_price_history(variants: DataFrame) -> DataFrame:
    """Each combo's listed best price at every load holding it, with the change from its previous load.

    The best price is the first of tcgplayer, cardmarket and cardkingdom; copies
    within a load collapse. One shuffle by combo id, at most one row per load.
    """
    from manaflow.functions.money import parse_money
    from manaflow.functions.rules import combo_best_price

    best = combo_best_price(*[parse_money(sub(variants, "prices", p)) for p in ("tcgplayer", "cardmarket", "cardkingdom")])
    recs = variants.select(F.col("id").alias("variant_id"), STAMP, best.alias("best_price")).dropDuplicates(
        ["variant_id", STAMP]
    )
    w = Window.partitionBy("variant_id").orderBy(STAMP)
    prev = F.lag("best_price").over(w)
    return recs.select(
        "variant_id", STAMP, "best_price", prev.alias("prev_best_price"),
        (F.col("best_price") - prev).cast("decimal(19,2)").alias("change"),
    )


def set_value_index(printings: DataFrame) -> DataFrame:
    """Per set and load: priced cards, their summed cheapest USD price and its exact median.

    A card's value in a set at a load is its cheapest priced printing there.
    """
    recs = printings.filter(F.col("oracle_id").isNotNull()).select(
        "set", STAMP, "oracle_id", usd_of(printings).alias("usd")
    )
    per_card = recs.groupBy("set", STAMP, "oracle_id").agg(F.min("usd").alias("card_usd")).filter(
        F.col("card_usd").isNotNull()
    )
    totals = per_card.groupBy("set", STAMP).agg(
        F.count(F.lit(1)).alias("priced_cards"), F.sum("card_usd").cast("decimal(28,2)").alias("total_value")
    )
    med = exact_median(per_card, ["set", STAMP], "card_usd", out="median_card_usd").drop("n")
    return totals.join(med, ["set", STAMP]).select("set", STAMP, "priced_cards", "total_value", "median_card_usd")
