"""Aggregates that stay distributed when one group holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manaflow.operators.joins import null_safe_join


def exact_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    Values are first counted per (group, value), a partial aggregate, so the
    ranking runs over distinct values rather than rows. No group is ever
    collected into one task's memory. NULL values are ignored; groups without
    a value give no row. Also returns the count as ``n``.
    """
    groups = list(groups)
    counted = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    upto = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    ranked = counted.select(
        *groups, value,
        (F.sum("_c").over(upto) - F.col("_c")).alias("_lo"),
        F.sum("_c").over(upto).alias("_hi"),
        F.sum("_c").over(whole).alias("n"),
    )
    # 1-based positions of the middle element(s): floor((n+1)/2) and floor(n/2)+1.
    lower_pos = F.floor((F.col("n") + 1) / 2)
    upper_pos = F.floor(F.col("n") / 2) + 1

    def holds(pos: Column) -> Column:
        return (F.col("_lo") < pos) & (pos <= F.col("_hi"))

    picked = ranked.filter(holds(lower_pos) | holds(upper_pos)).select(
        *groups, "n",
        F.when(holds(lower_pos), F.col(value).cast("double")).alias("_low"),
        F.when(holds(upper_pos), F.col(value).cast("double")).alias("_up"),
    )
    return picked.groupBy(*groups).agg(
        F.first("n").alias("n"),
        ((F.max("_low") + F.max("_up")) / 2).alias(out),
    )


def left_join_skipping_null_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where rows with a NULL key bypass the join.

    NULL keys can never match, yet a shuffle join would hash all of them to
    one partition. They are split off, given NULL right-hand columns and put
    back with ``unionByName``.
    """
    matched = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    right_cols = [c for c in right.columns if c != key]
    unmatched = left.filter(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    )
    return matched.unionByName(unmatched)


def group_stats_join(df: DataFrame, groups: Sequence[str], stats: DataFrame) -> DataFrame:
    """Attach per-group statistics to rows, NULL group keys matching each other."""
    return null_safe_join(df, stats, list(groups))
