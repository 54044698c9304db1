"""Cutting lineage where a result is read by several branches of one plan.

Catalyst does not share a sub-plan between branches that prune it
differently, so a frame read three times is computed three times, raw scans
included. :func:`materialize` writes it once to the shared checkpoint
folder (a reliable checkpoint, which survives executor loss) and returns a
frame reading it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from manaflow.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` under ``spark.checkpoint.dir``."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
