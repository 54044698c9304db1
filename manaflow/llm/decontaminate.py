"""Benchmark decontamination by winnowed word fingerprints.

Every run of ``K`` words is hashed; of each ``SPAN`` consecutive hashes the
least is kept as a fingerprint. Two texts that share ``K + SPAN - 1`` words in
a row therefore share a fingerprint at the same place of the shared run.
Documents keep the places whose fingerprint some benchmark item has. Each hit
is extended to all runs of ``WINDOW`` words around it, and those are looked up
among the items' runs by a digest of all their words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manaflow.operators.joins import small_side
from manaflow.operators.materialize import materialize

WINDOW = 10
K = 5
SPAN = WINDOW - K + 1

# A fingerprint is 34 bits of hash followed by 30 bits of position, which is
# more than the words that a 2 GB string can hold.
_PLACE = 30
_HASH = ~((1 << _PLACE) - 1)

_OTHER = "".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).isalpha()))


def text_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all non-ASCII characters, with A-Z lower-cased."""
    plain = F.translate(text, string.ascii_uppercase + _OTHER, string.ascii_lowercase + " " * len(_OTHER))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _grams(words: Column, size: int) -> Column:
    """Hash and position of every run of ``size`` words."""

    def gram(i: Column) -> Column:
        hashed = F.xxhash64(F.lit(size), *[F.get(words, i + j) for j in range(size)])
        return hashed.bitwiseAND(F.lit(_HASH)).bitwiseOR(i.cast("long"))

    places = F.sequence(F.lit(0), F.size(words) - size)
    return F.when(F.size(words) >= size, F.transform(places, gram)).otherwise(F.array().cast("array<bigint>"))


def _with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst may move an ordinary column's expression into the lambda that
    reads it, where it would run again for every word. It leaves the output of
    a generator alone.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _winnowed(words: Column, grams: Column) -> Column:
    windows = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    least = F.transform(windows, lambda i: F.array_min(F.slice(grams, i, SPAN)))
    return F.when(F.size(words) >= WINDOW, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))


def _fingerprints(texts: DataFrame, short: list[int]) -> DataFrame:
    """Explode ``words`` into (…, hash, place): winnowed, plus every run of the lengths in ``short``."""
    prints = _with_once(texts, "grams", _grams(F.col("words"), K))
    prints = prints.withColumn("prints", _winnowed(F.col("words"), F.col("grams")))
    if short:
        prints = prints.withColumn("prints", F.concat("prints", *[_grams(F.col("words"), n) for n in short]))
    keep = [c for c in texts.columns if c != "words"]
    # explode() would add a filter on the array's size that computes it twice.
    return prints.select(*keep, F.explode_outer("prints").alias("print")).filter("print is not null").select(
        *keep, F.shiftright("print", _PLACE).alias("hash"), F.col("print").bitwiseAND(F.lit(~_HASH)).cast("int").alias("place")
    )


def _run(words: Column, start: Column, width: Column | int) -> Column:
    """A digest of ``width`` words from ``start`` on; words hold no spaces, so equal digests mean equal words."""
    return F.md5(F.concat_ws(" ", F.slice(words, start + 1, width)))


def _runs_around(words: Column, hits: Column) -> Column:
    """(start, width, run) of every run of words that holds a hit and is as long as the hit's windows."""

    def starts(hit: Column) -> Column:
        first = F.when(hit["width"] < WINDOW, hit["place"]).otherwise(F.greatest(hit["place"] - SPAN + 1, F.lit(0)))
        last = F.least(hit["place"], F.size(words) - hit["width"])
        found = F.transform(F.sequence(first, last), lambda start: start.cast("long") * 16 + hit["width"])
        return F.when(first <= last, found).otherwise(F.array().cast("array<bigint>"))

    def run(code: Column) -> Column:
        start, width = F.shiftright(code, 4).cast("int"), code.bitwiseAND(F.lit(15)).cast("int")
        return F.struct(start.alias("start"), width.alias("width"), _run(words, start, width).alias("run"))

    # Start and width share a number, as Spark finds distinct numbers by hashing but compares structs pair by pair.
    return F.transform(F.array_distinct(F.flatten(F.transform(hits, starts))), run)


def _covered(spans: Column) -> Column:
    """How many places the (start, width) spans cover together."""

    def extend(seen: Column, span: Column) -> Column:
        end = span["start"] + span["width"]
        new = F.greatest(end - F.greatest(seen["end"], span["start"]), F.lit(0))
        return F.struct((seen["total"] + new).alias("total"), F.greatest(seen["end"], end).alias("end"))

    nothing = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), nothing, extend, lambda seen: seen["total"].cast("long"))


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of 10 consecutive words
    of an item; an item of fewer words counts when it occurs whole. ``items``
    are the ids of the items found, as sorted strings. Null and empty texts
    have no words, items without words match nothing, and an item without an
    id counts towards ``n_hit`` but is not listed. A row with a null id gets
    no hits, and repeated rows have equal results. Work grows with the words
    of a text, also where one word fills it.
    """
    items = materialize(
        benchmark.select(F.col(item_col).cast("string").alias("item"), text_words(F.col(item_text_col)).alias("words"))
        .filter(F.size("words") > 0).distinct().withColumn("width", F.least(F.size("words"), F.lit(WINDOW)))
    )
    short = [r[0] for r in items.filter(F.col("width") < WINDOW).select("width").distinct().collect()]
    whole = F.coalesce(*[F.when(F.size("words") == n, _grams(F.col("words"), n)) for n in short or [1]])
    wanted = materialize(
        _fingerprints(items.filter(F.col("width") == WINDOW).select("width", "words"), []).select("hash", "width")
        .union(items.filter(F.col("width") < WINDOW).select(F.explode(F.transform(whole, lambda x: F.shiftright(x, _PLACE))), "width")).distinct()
    )
    starts = F.sequence(F.lit(0), F.size("words") - F.col("width"))
    runs = materialize(
        items.select("item", F.explode(F.transform(starts, lambda i: _run(F.col("words"), i, F.col("width")))).alias("run")).distinct()
    )

    # Rows may share an id, so a text's own hash goes with it.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    row = ["doc_id", "text_key"]
    hits = (
        _fingerprints(_with_once(texts, "words", text_words(F.col("text"))).select(*row, "words"), short)
        .join(small_side(wanted), "hash")
        .groupBy(*row).agg(F.collect_set(F.struct("place", "width")).alias("hits"))
    )
    # A long document's hits are extended where its words are.
    extended = materialize(
        _with_once(texts.join(hits, row, "left"), "words", text_words(F.col("text")))
        .select(*row, F.size("words").cast("long").alias("n_words"), _runs_around(F.col("words"), F.col("hits")).alias("near"))
    )
    near = extended.filter("near is not null").dropDuplicates(row).select(*row, F.inline("near"))
    spans = (
        near.join(small_side(materialize(runs.select("run").distinct())), "run", "left_semi")
        .groupBy(*row).agg(F.collect_list(F.struct("start", "width")).alias("spans"), F.collect_set("run").alias("runs"))
        .select(*row, _covered(F.col("spans")).alias("n_hit"), "runs")
    )
    spans = materialize(spans)
    named = (
        spans.select(*row, F.explode("runs").alias("run")).join(small_side(runs), "run")
        .groupBy(*row).agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return extended.select(*row, "n_words").join(spans.drop("runs").join(named, row), row, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
