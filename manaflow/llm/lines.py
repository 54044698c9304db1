"""Removal of lines that repeat across documents, as bitmaps of dropped lines.

Lines are compared by a 96-bit hash of their key: white space stripped at
both ends and A-Z lower-cased. How many documents hold a line, and the one
document that keeps it, are partial aggregates; the occurrences then meet
those facts in a join that can be split, so a line found in every document
does not sit in one task. The decision is a sparse bitmap per document, not
the text; :func:`drop_lines` applies it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
_WORD = 64


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """(doc_id, dropped): which lines to drop from each document that loses any.

    A line whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents stays only in the largest doc_id holding it,
    with all its occurrences there. ``dropped`` maps a word number w to 64
    bits; bit b stands for line 64 w + b, counted from 0. Rows with a null id
    neither count nor lose lines. Rows that share an id are one document.
    """
    lines = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.posexplode(text_lines(F.col(text_col))).alias("pos", "line")
    )
    keys = (
        lines.filter(F.char_length("line") >= min_chars)
        .withColumn("key", F.btrim("line", F.lit(WHITE))).filter(F.char_length("key") >= min_chars)
        .withColumn("key", F.translate("key", string.ascii_uppercase, string.ascii_lowercase))
    )
    found = keys.groupBy(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"), "doc_id").agg(
        F.collect_set("pos").alias("places")
    )
    holders = found.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
    repeated = holders.filter(F.col("n_docs") >= min_docs).drop("n_docs")
    places = (
        found.join(repeated, ["h1", "h2"]).filter("doc_id <> keeper")
        .select("doc_id", F.explode("places").alias("pos"))
    )
    words = places.groupBy("doc_id", F.expr(f"pos div {_WORD}").cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, pos % {_WORD})")).alias("bits")
    )
    return words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def kept_lines(lines: Column, dropped: Column) -> Column:
    """The lines that a bitmap leaves; a null bitmap leaves all."""

    def stays(_line: Column, i: Column) -> Column:
        bits = F.try_element_at(dropped, F.floor(i / _WORD).cast("int"))
        return F.coalesce(F.getbit(bits, i % _WORD), F.lit(0)) == 0

    return F.when(dropped.isNull(), lines).otherwise(F.filter(lines, stays))


def drop_lines(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_lines, n_dropped, text): every row of ``docs`` with its remaining lines.

    A text that loses all lines, or was null, becomes the empty text.
    """
    kept = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(dropped, "doc_id", "left")
        .select("doc_id", text_lines(F.col("text")).alias("lines"), "dropped")
        .select("doc_id", F.size("lines").cast("long").alias("n_lines"), kept_lines(F.col("lines"), F.col("dropped")).alias("kept"))
    )
    return kept.select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text")
    )
