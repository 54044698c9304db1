"""Totals and positions over a global order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manaflow.operators.materialize import materialize


def part_offsets(parts: DataFrame, part: str, value: str, out: str) -> DataFrame:
    """For each part of a range-partitioned table, the sum of ``value`` over all parts before it.

    The window runs over one row per part, so its size follows the number of
    partitions and not the number of rows.
    """
    totals = parts.groupBy(part).agg(F.sum(value).alias("_total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias(out))


def with_total_before(df: DataFrame, order: list[Column], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows that come before a row in ``order``.

    Rows are dealt to partitions by ranges of ``order``; each partition sums
    its own rows and adds the total of the partitions before it. The dealt
    rows are stored first, because range bounds are sampled and a second run
    could draw them elsewhere.
    """
    keys = {f"_key{i}": c for i, c in enumerate(order)}
    dealt = materialize(
        df.withColumns({**keys, "_value": value}).repartitionByRange(*keys).withColumn("_part", F.spark_partition_id())
    )
    within = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(F.broadcast(part_offsets(dealt, "_part", "_value", "_before")), "_part")
        .withColumn(out, F.col("_before") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_part", "_before", "_value", *keys)
    )
