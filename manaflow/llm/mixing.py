"""Mixing of sources to target weights by repeating or thinning documents.

Word counts are summed per source and give each source a target; a document
is then taken floor(rate) times, plus once more with a probability equal to
the fraction, drawn from a hash of its id. Reruns and retried tasks draw alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manaflow.operators.joins import small_side
from manaflow.operators.materialize import materialize
from manaflow.operators.ordering import with_total_before

WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: float) -> DataFrame:
    """(source, source_size, target) with one row per source, the null source included.

    Sources in code point order, null last, get the weights in turn, again
    and again. The targets add up to the size of all sources. None exceeds
    ``max_repeats`` times its source's size: what is cut off is shared again
    by weight among the others until all fit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.coalesce("source", F.lit(""))]
    ranked = with_total_before(sources, order, F.lit(1), "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    capped = F.col("source_size") * F.lit(float(max_repeats))
    shares = materialize(ranked.select(
        "source", "source_size", F.get(cycle, F.col("rank") % len(weights)).alias("weight"), capped.alias("most")
    ))
    level, before = 0.0, -1.0
    while level > before:
        before = level
        full = F.col("most") <= F.col("weight") * F.lit(level)
        sums = shares.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        total, fixed, open_weight = (float(x or 0) for x in sums)
        if open_weight:
            level = max(level, (total - fixed) / open_weight)
    return shares.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(
    docs: DataFrame, weights: list[float], max_repeats: int = 3, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every row of ``docs``.

    ``copies`` is how often the mix holds the document, 0 to ``max_repeats``.
    A source without words has the target 0 and its documents are left out.
    Rows with equal ids draw alike. An empty table gives an empty result.
    """
    sizes = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")
    ))
    targets = small_side(materialize(source_targets(sizes, weights, max_repeats)).withColumnRenamed("source", "_source"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", F.least(copies, F.lit(max_repeats)).cast("int").alias("copies")
    )


def repeat_documents(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``copies`` says, with their own columns.

    Rows with equal ids are repeated alike; rows without an id are left out.
    """
    plan = copies.filter("copies > 0").select(F.col("doc_id").alias("_mix_id"), F.col("copies").alias("_mix_copies")).dropDuplicates(["_mix_id"])
    repeated = docs.join(plan, F.col(id_col) == F.col("_mix_id"))
    return repeated.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), "_mix_copies"))).select(*[docs[c] for c in docs.columns])
