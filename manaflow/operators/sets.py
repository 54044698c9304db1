"""Row-set helpers: key filters, batch unions, retention windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column (an empty string passes)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def tag_source(df: DataFrame, label: str, column: str = "data_source") -> DataFrame:
    """Add a constant column naming where the rows came from."""
    return df.withColumn(column, F.lit(label))


def union_batches(batches: Iterable[DataFrame], schema: T.StructType = T.StructType()) -> DataFrame:
    """Union by column name, NULL for columns a batch lacks; without any batch an empty table of ``schema``."""
    out = None
    for b in batches:
        out = b if out is None else out.unionByName(b, allowMissingColumns=True)
    return SparkSession.active().createDataFrame([], schema) if out is None else out


def retain_days(df: DataFrame, as_of: dt.date, days: int = 30, column: str = "_partition_date") -> DataFrame:
    """Rows whose date is on or after ``as_of - days``; later dates are kept too.

    On a table partitioned by ``column`` the filter prunes whole partitions.
    """
    return df.filter(F.col(column) >= F.lit(as_of - dt.timedelta(days=days)))
