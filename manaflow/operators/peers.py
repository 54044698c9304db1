"""Statistics of a row against its peer group, without a per-group sort.

A window partitioned by a low-cardinality peer key puts a whole group in one
task, so one hot group would bound the job. Both statistics here are built
from aggregates instead: the spread comes from a grouped ``stddev_samp``
(partially aggregated before the shuffle) and the percent rank from counts
per distinct value, whose running sum runs over distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manaflow.operators.joins import null_safe_join


def with_peer_stats(
    df: DataFrame,
    peers: Sequence[str],
    value: str,
    stddev_col: str = "_peer_stddev",
    rank_col: str = "_peer_percent_rank",
) -> DataFrame:
    """Add the peers' sample deviation of ``value`` and the row's percent rank.

    Peers are rows with equal ``peers`` values, NULLs grouping together. The
    percent rank is ``(r - 1) / (n - 1)`` with ``r`` the rank of the row's value
    in ascending order (ties share a rank) and ``n`` every peer, priced or not;
    it is 0 for a group of one and NULL where the value is NULL. The deviation
    is NULL under two non-NULL values.
    """
    peers = list(peers)
    groups = df.groupBy(*peers).agg(
        F.count(F.lit(1)).alias("_peer_n"),
        F.stddev_samp(value).alias(stddev_col),
    )
    by_value = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*peers, value)
        .agg(F.count(F.lit(1)).alias("_peer_same"))
    )
    below = Window.partitionBy(*peers).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    by_value = by_value.withColumn("_peer_below", F.coalesce(F.sum("_peer_same").over(below), F.lit(0)))
    by_value = by_value.withColumnRenamed(value, "_peer_value").drop("_peer_same")

    out = null_safe_join(df, groups, peers)
    renamed = by_value
    for k in peers:
        renamed = renamed.withColumnRenamed(k, f"_v_{k}")
    # Rows without a value cannot match a per-value count; keeping them out of
    # that join stops them from piling onto one shuffle partition.
    priced = out.filter(F.col(value).isNotNull())
    cond = [priced[k].eqNullSafe(renamed[f"_v_{k}"]) for k in peers] + [priced[value] == renamed["_peer_value"]]
    priced = priced.join(renamed, cond, "left").drop(*[f"_v_{k}" for k in peers], "_peer_value")
    unpriced = out.filter(F.col(value).isNull()).withColumn("_peer_below", F.lit(None).cast("long"))
    out = priced.unionByName(unpriced)
    rank = F.when(
        F.col(value).isNotNull(),
        F.when(F.col("_peer_n") <= 1, F.lit(0.0)).otherwise(
            F.col("_peer_below").cast("double") / (F.col("_peer_n") - 1).cast("double")
        ),
    )
    return out.withColumn(rank_col, rank).drop("_peer_n", "_peer_below")
