"""Grouping of spelling variants by permuterm rotations.

A word is marked with a terminator and rotated, so that every place in it
comes to the end of some rotation once. Two words that differ in one replaced
character have rotations that agree in all but their last character, and a
word without one character of another equals such a rotation without its
last one. Sorting the rotations by what is left when their last character is
skipped therefore puts all neighbours side by side. A group holds at most one
word for each character of the alphabet, so no group grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manaflow.operators.materialize import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
_END = "$"  # no letter


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the letter runs in the ``text`` of all rows that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    words = runs.select(lower_ascii(F.col("run")).alias("word")).filter(F.char_length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """(stem, word, n, skips, first): the groups that each word of ``words`` (word, n) belongs to.

    With ``skips``, the word's rotation has one more character than ``stem``;
    without, it equals ``stem``. Of equal characters in a row, ``first`` marks
    one, since leaving out any of them gives the same word.
    """
    at = F.col("at")
    before, after = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 1)")
    whole = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at")).select(
        F.concat(after, F.lit(_END), before).alias("stem"), "word", "n", F.lit(False).alias("skips"), F.lit(True).alias("first")
    )
    rest = F.expr("substring(word, at + 2)")
    cut = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("at")).select(
        F.concat(rest, F.lit(_END), before).alias("stem"), "word", "n", F.lit(True).alias("skips"),
        ((at == 0) | (F.expr("substring(word, at, 1)") != F.expr("substring(word, at + 1, 1)"))).alias("first"),
    )
    return whole.union(cut)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near): how many words of ``words`` (word, n) are one edit away, and the most frequent of them.

    ``near`` is (n, word); the first word in code-point order wins ties. Words
    without any near word have no row.
    """
    member = F.struct((-F.col("n")).alias("minus"), "word", "skips", "first")
    groups = rotations(words).groupBy("stem").agg(F.collect_list(member).alias("members")).filter(F.size("members") > 1)

    def others(one: Column) -> Column:
        replaced = lambda other: one["skips"] & other["skips"] & (one["word"] != other["word"])
        inserted = lambda other: (one["skips"] != other["skips"]) & one["first"] & other["first"]
        found = F.filter("members", lambda other: replaced(other) | inserted(other))
        best = F.array_min(F.transform(found, lambda other: F.struct(other["minus"], other["word"])))
        return F.struct(one["word"].alias("word"), F.size(found).alias("found"), best.alias("best"))

    scanned = groups.select(F.inline(F.transform("members", others))).filter("found > 0")
    return scanned.groupBy("word").agg(F.sum("found").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.minus")).alias("n"), F.col("best.word").alias("word")).alias("near")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where each word ends when forms are followed to the last.

    Every round doubles the steps taken. A form must be more frequent than its
    word, so there are no circles.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if stepped.filter("next is not null").isEmpty():
            return stepped.drop("next")
        links = stepped.drop("next")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per word of ``words`` (word, n): (word, form, root, n, n_near, form_n).

    Two words are near if one inserted, deleted or replaced character turns one
    into the other. A word's form is its most frequent near word, if that is
    at least ``ratio`` times (more than once) as frequent; the first in
    code-point order wins ties. ``root`` follows the forms to the last one and
    is the word itself if it has none. Words must be distinct and made of
    letters. An empty table gives an empty result.
    """
    words = materialize(words.select("word", "n"))
    found = words.join(near_words(words), "word", "left").withColumn("form", F.when(F.col("near.n") >= ratio * F.col("n"), F.col("near")))
    found = materialize(found.select(
        "word", F.col("form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("form.n").alias("form_n")
    ))
    roots = follow_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
