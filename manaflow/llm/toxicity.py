"""Toxicity scores from a weighted lexicon.

Texts are folded first: accents and invisible characters go, and full-width
or look-alike letters and digits that stand for letters become plain ones.
Aho-Corasick finds all entries in one pass over a text.
Entries inside an exception phrase don't count, and the summed weight is
divided by the logarithm of the text's length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.llm.batches import map_texts
from manaflow.llm.shingles import shingle_set
from manaflow.operators.materialize import materialize

# Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
# A 1 stands for i or l, so all three fold to i.
LOOKALIKES = str.maketrans("асеорхуіјѕԁһкмтвиɡαοερτικν" + "013457@$l", "aceopxyijsdhkmtbugaoeptikv" + "oieastasi")
# Combining accents, soft hyphens, zero-width characters and marks of writing direction.
_UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]")
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "pond scum")
_WORD = re.compile(r"[^\W_]+")
_SHORTEST, _LONGEST = 4, 8


def fold_letters(text: str) -> str:
    """A text with plain lower-case letters in place of all that look or stand for them."""
    if not text.isascii():
        text = _UNSEEN.sub("", unicodedata.normalize("NFKD", text))
    return text.lower().translate(LOOKALIKES)


def fold(text: str | None) -> list[str]:
    """The folded words of a text."""
    return _WORD.findall(fold_letters(text or ""))


def beginnings(pattern: str) -> set[str]:
    """The shorter patterns that a whole word or a beginning of words goes on from."""
    return {pattern[: n + 1] for n in range(_SHORTEST, min(_LONGEST, len(pattern) - 2) + 1)}


def word_patterns(words: list[str]) -> set[str]:
    """What may enter the lexicon: beginnings of words (" tras") and whole words (" trash ")."""
    found = {f" {word} " for word in set(words)}
    return found.union(*map(beginnings, found))


def strongest_patterns(telling: list[tuple[str, float, float]]) -> dict[str, float]:
    """Weights of the (pattern, gain, weight) rows that tell most, none of which begins another one.

    Of equally telling patterns the longest wins, so a word that is toxic
    doesn't bring in all words that begin like it.
    """
    weights: dict[str, float] = {}
    passed: set[str] = set()
    for pattern, _, weight in sorted(telling, key=lambda row: (-row[1], -len(row[0]), row[0])):
        if pattern not in passed and weights.keys().isdisjoint(beginnings(pattern)):
            weights[pattern] = weight
            passed |= beginnings(pattern)
    return weights


@dataclass(frozen=True)
class Lexicon:
    """Weights of patterns, phrases that excuse them and the weight per length at which a text is toxic."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    threshold: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        entries = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            entries.add_word(fold_letters(pattern), (len(pattern), weight))
        for phrase in self.exceptions:
            pattern = f" {' '.join(fold(phrase))} "
            entries.add_word(pattern, (len(pattern), None))
        if len(entries):
            entries.make_automaton()
        return entries


def density(entries: ahocorasick.Automaton, text: str | None) -> float:
    """Weight of the entries in a text, over the logarithm of its length in words."""
    words = fold(text)
    if not words or not len(entries):
        return 0.0
    found = [(end - size + 1, end, weight) for end, (size, weight) in entries.iter(f" {' '.join(words)} ")]
    excused = [(start, end) for start, end, weight in found if weight is None]
    total, place = 0.0, 0
    for start, end, weight in sorted((x for x in found if x[2] is not None), key=lambda x: x[0]):
        while place < len(excused) and excused[place][1] <= start:
            place += 1
        if place == len(excused) or not excused[place][0] <= start < end <= excused[place][1]:
            total += weight
    return total / math.log2(len(words) + 2)


def learn_lexicon(labelled: DataFrame, max_docs: int = 20_000, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn from (doc_id, text, toxic) rows; rows without a label are ignored.

    About ``max_docs`` rows are used, chosen by a hash of their id, and one of
    each group of near copies, which also bounds the lexicon. A pattern enters
    if its documents are toxic far more often than chance allows among so many
    patterns, and if none that it begins or goes on from tells more.
    ``exceptions`` are phrases whose words don't count. Without toxic examples
    the lexicon is empty.
    """
    rows = labelled.filter("toxic is not null")
    share = max_docs / max(rows.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def marks(texts: list[str | None]) -> dict[str, list]:
        sets = [shingle_set((text or "").encode("utf-8", "replace")) for text in texts]
        return {"mark": [int(s[0].astype(np.int64)) if len(s) else 0 for s in sets], "text": texts}

    sample = materialize(
        map_texts(rows.filter(draw < share), marks, "toxic int, mark bigint, text string", ("toxic",))
        .groupBy("mark").agg(F.min(F.struct("text", "toxic")).alias("x")).select("x.*")
    )
    sizes = dict(sample.groupBy("toxic").count().collect())
    bad, good = sizes.get(1, 0), sizes.get(0, 0)

    def patterns(texts: list[str | None]) -> dict[str, list]:
        return {"patterns": [sorted(word_patterns(fold(text))) for text in texts]}

    counts = materialize(
        map_texts(sample, patterns, "toxic int, patterns array<string>", ("toxic",))
        .select("toxic", F.explode("patterns").alias("pattern"))
        .groupBy("pattern").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    rate = bad / max(bad + good, 1)
    if not 0 < rate < 1:
        return Lexicon({}, exceptions)
    n = F.col("bad") + F.col("good")
    gain = 2 * (
        F.col("bad") * F.log(F.col("bad") / n / rate)
        + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / n / (1 - rate))).otherwise(0.0)
    )
    weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    telling = (
        counts.filter("bad > 2").select("pattern", gain.alias("gain"), weight.alias("weight"))
        .filter((F.col("gain") > 2 * math.log(counts.count() + 1)) & (F.col("weight") > 2)).collect()
    )
    weights = strongest_patterns(telling)

    entries = Lexicon(weights, exceptions).automaton()
    measured = map_texts(
        sample, lambda texts: {"density": [density(entries, text) for text in texts]}, "toxic int, density double", ("toxic",)
    ).groupBy("density").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).orderBy("density").toPandas()
    return Lexicon(weights, exceptions, _best_threshold(measured["density"], measured["bad"], measured["n"]))


def _best_threshold(densities, bad, n) -> float:
    """The density that parts toxic from other texts with the fewest errors, between two seen values."""
    densities = np.asarray(densities, float)
    bad, good = np.asarray(bad, float), np.asarray(n, float) - np.asarray(bad, float)
    errors = np.cumsum(bad) + good.sum() - np.cumsum(good)
    best = int(errors.argmin())
    after = densities[best + 1] if best + 1 < len(densities) else densities[best] + 1
    return max(float(densities[best] + after) / 2, 1e-9)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: 0.5 at the lexicon's threshold, towards 1 above it.

    A null or empty text scores 0.
    """
    entries = lexicon.automaton()

    def scores(texts: list[str | None]) -> dict[str, list]:
        found = [density(entries, text) for text in texts]
        return {"score": [x / (x + lexicon.threshold) for x in found]}

    return map_texts(docs, scores, "doc_id bigint, score double", ("doc_id",))
