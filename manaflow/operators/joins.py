"""Join operators.

Join strategy is left to Catalyst and adaptive execution: at run time AQE
turns a sort-merge join into a broadcast hash join only when the measured
shuffle output of one side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
and splits skewed partitions otherwise. Nothing here forces a broadcast of a
side whose size is not known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_sources(primary: DataFrame, secondary: DataFrame, key: str) -> DataFrame:
    """Full outer equi-join of two feeds keyed on ``key``.

    The result exposes the sides as ``p.<col>`` and ``s.<col>``; callers pick
    survivorship with :func:`prefer`. With unique keys on both sides each key
    appears exactly once.
    """
    return primary.alias("p").join(secondary.alias("s"), F.col(f"p.{key}") == F.col(f"s.{key}"), "full_outer")


def prefer(*cols: Column) -> Column:
    """Field-level survivorship: the first non-NULL value in source order."""
    return F.coalesce(*cols)


def source_coverage(primary_key: Column, secondary_key: Column) -> Column:
    """``both``, ``scryfall_only`` or ``cs_only`` from the keys before coalescing."""
    return (
        F.when(primary_key.isNotNull() & secondary_key.isNotNull(), F.lit("both"))
        .when(primary_key.isNotNull(), F.lit("scryfall_only"))
        .when(secondary_key.isNotNull(), F.lit("cs_only"))
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (groups with NULL keys).

    The right side's key columns are renamed first so the output keeps one
    copy of each key, as a ``USING`` join would.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def small_side(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark a stored join side for broadcast if its values take at most ``max_bytes``.

    A larger side is returned as it is and joined by shuffling. ``df`` should
    be narrow and already materialised, because all its rows are measured.
    """
    values = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    size = df.agg(F.sum(sum(values, F.lit(8 * len(values))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
