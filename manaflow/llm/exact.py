"""Exact deduplication with a separate path for frequent texts.

Texts are compared by SHA-256 digest. A Misra-Gries style frequency sketch
finds every digest that could hold a large share of the rows; their winners
are counted exactly with partial aggregates and broadcast, so rows of a hot
digest are settled where they are read. All other digests are dealt out by
an ordinary shuffle, where no group is larger than the sketch's bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manaflow.operators.materialize import materialize

TRACKED = 1024


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (doc_id, keep_id, group_size, kept, text_sha256).

    The largest id of equal texts stays. A null text counts as empty. Rows
    that repeat both id and text count as group members and share the id that
    stays, so all of them are marked kept. In a group whose ids are all null,
    ``keep_id`` is null and every row is marked kept. An empty table gives an
    empty result; other columns are ignored.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("short"),
    ))
    winner = (F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    frequent = rows.agg(F.expr(f"approx_top_k(short, {TRACKED // 2}, {TRACKED})").alias("top"), F.count(F.lit(1)).alias("n"))
    # The sketch misses no digest that holds more than n / (0.75 * TRACKED) rows.
    suspects = frequent.select("n", F.explode("top").alias("top")).filter(F.col("top.count") * TRACKED > F.col("n"))
    hot = F.broadcast(suspects.select(F.col("top.item").alias("short")))
    hot_winners = materialize(rows.join(hot, "short", "left_semi").groupBy("digest").agg(*winner))

    marked = rows.drop("short").join(F.broadcast(hot_winners), "digest", "left")
    same = Window.partitionBy("digest")
    rest = marked.filter(F.col("group_size").isNull()).select(
        "doc_id", "digest", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    settled = marked.filter(F.col("group_size").isNotNull()).select("doc_id", "digest", "keep_id", "group_size")
    return settled.union(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
