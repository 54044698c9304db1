"""Keeping one record per key.

``latest_per_key`` is a ``row_number() == 1`` window. Catalyst rewrites it
(InferWindowGroupLimit) into a partial group limit before the shuffle and a
final one after it, so a key holding a large share of the rows sends at most
one row per map partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (a total order makes it deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def newest_row_per_key(df: DataFrame, key: str, stamp: str = "_loaded_at") -> DataFrame:
    """Row with the greatest load stamp per key; ties (identical repeats) broken by key."""
    return latest_per_key(df, [key], [F.col(stamp).desc()])


def collapse_repeats(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (all columns equal, nested values whole).

    Map-side partial aggregation means a value repeated many times is reduced
    before the shuffle, so hot duplicates cost one row per map partition.
    """
    return df.dropDuplicates()


def collapse_repeats_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key tuple; use only where equal keys imply equal rows."""
    return df.dropDuplicates(list(keys))
