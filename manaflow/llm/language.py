"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts, up to three bytes long, with the
counts of the byte that follows. A byte is coded by the longest context that
has seen it; every longer one first pays for an escape. The language whose
frozen counts give a text the shortest code is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.llm.batches import map_texts

ORDER = 3
UNKNOWN = "und"
# Plain bytes take 8 bits. Held-out clean texts need up to 4.8 bits a byte, random letters over 13.
MOST_BITS = 8.0
# A byte that costs more than this on its own is hardly known to a language.
RARE_BITS = 14.0
_BLOCK = 1 << 20
_MASKS = [np.uint32((1 << 8 * (k + 1)) - 1) for k in range(ORDER + 1)]

# Lower-case A-Z; every other ASCII character that is no letter counts as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def byte_runs(text: str):
    """Blocks of 32-bit keys, one for each byte of a text: the byte, below the three before it."""
    raw = np.concatenate([np.full(ORDER, 32, np.uint8), _FOLD[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]])
    for start in range(0, len(raw) - ORDER, _BLOCK):
        part = raw[start : start + _BLOCK + ORDER].astype(np.uint32)
        yield part[:-3] << np.uint32(24) | part[1:-2] << np.uint32(16) | part[2:-1] << np.uint32(8) | part[3:]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which of them are there."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits for all languages, by order from 0 to ``ORDER``.

    ``grams[k]`` are contexts of k bytes with the byte that follows, seen in
    any language, and ``bits[k]`` the full cost of that byte in each one;
    ``contexts[k]`` and ``escapes[k]`` are the contexts alone and the cost of
    leaving them for a shorter one (0 where a language has not seen them).
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @staticmethod
    def from_counts(languages: list[str], lang: np.ndarray, key: np.ndarray, count: np.ndarray) -> LanguageModel:
        """Build the trees from (language number, key, count) rows."""
        grams, bits, contexts, escapes = [], [], [], []
        for k in range(ORDER + 1):
            part = key & _MASKS[k]
            all_grams = np.unique(part)
            all_contexts = np.unique(all_grams >> np.uint32(8))
            seen = np.zeros((len(all_grams), len(languages)))
            np.add.at(seen, (np.searchsorted(all_grams, part), lang), count)
            home = np.searchsorted(all_contexts, all_grams >> np.uint32(8))
            total, kinds = np.zeros((2, len(all_contexts), len(languages)))
            np.add.at(total, home, seen)
            np.add.at(kinds, home, seen > 0)
            leave = np.where(total > 0, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0.0)
            shorter = bits[-1][np.searchsorted(grams[-1], all_grams & _MASKS[k - 1])] if k else 8.0
            direct = np.log2(np.maximum(total + kinds, 1))[home] - np.log2(np.maximum(seen, 1))
            grams.append(all_grams)
            bits.append(np.where(seen > 0, direct, leave[home] + shorter))
            contexts.append(all_contexts)
            escapes.append(leave)
        return LanguageModel(languages, grams, bits, contexts, escapes)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for a whole text."""
        total = np.zeros(len(self.languages))
        for keys in byte_runs(text):
            for k in range(ORDER, -1, -1):
                places, found = _find(self.grams[k], keys & _MASKS[k])
                total += self.bits[k][places[found]].sum(axis=0)
                keys = keys[~found]
                if not len(keys):
                    break
                places, found = _find(self.contexts[k], (keys & _MASKS[k]) >> np.uint32(8))
                total += self.escapes[k][places[found]].sum(axis=0)
            total += 8.0 * len(keys)
        return total

    def knows_script(self, text: str) -> bool:
        """Whether at least half of a text's letters begin with a byte that some language uses."""
        known = set(self.grams[0][self.bits[0].min(axis=1) < RARE_BITS].tolist())
        firsts = [x.encode("utf-8", "replace")[0] for x in text.lower() if x.isalpha()]
        return 2 * sum(x in known for x in firsts) >= len(firsts)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, all languages being equally likely before."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        lengths = self.code_lengths(text)
        return self.languages[int(lengths.argmin())], float(1 / np.exp2(np.maximum(lengths.min() - lengths, -1000)).sum())


def train_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; rows without text or language are ignored.

    About ``per_language`` documents of each language are used, chosen by a
    hash of their id; all of them where there are fewer. The counts that
    reach the driver are bounded by that sample.
    """
    rows = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [], [], [], [])
    chance = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def counts(texts: list[str]) -> dict[str, list]:
        found = [[np.unique(keys, return_counts=True) for keys in byte_runs(text)] for text in texts]
        return {
            "keys": [np.concatenate([k for k, _ in runs] or [[]]).astype(np.int64) for runs in found],
            "counts": [np.concatenate([n for _, n in runs] or [[]]).astype(np.int64) for runs in found],
        }

    table = (
        map_texts(rows.filter(draw < chance[F.col("lang")]), counts, "lang string, keys array<bigint>, counts array<bigint>", ("lang",))
        .select("lang", F.explode(F.arrays_zip("keys", "counts")).alias("x"))
        .groupBy("lang", "x.keys").agg(F.sum("x.counts").alias("n")).toPandas()
    )
    if table.empty:
        return LanguageModel([], [], [], [], [])
    learned = sorted(set(table["lang"]))
    return LanguageModel.from_counts(
        learned, np.searchsorted(learned, table["lang"].to_numpy(str)), table["keys"].to_numpy(np.uint32), table["n"].to_numpy(float)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, from its whole text.

    A null text or one without a letter gets ``und`` and the score 0.
    """

    def predict(texts: list[str | None]) -> dict[str, list]:
        found = [model.predict(text) for text in texts]
        return {"lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

    return map_texts(docs, predict, "doc_id bigint, lang_pred string, score double", ("doc_id",))


def readable_texts(docs: DataFrame, model: LanguageModel, most_bits: float = MOST_BITS) -> DataFrame:
    """(doc_id, readable) for every row of ``docs``.

    A text is readable if it has a letter and some language codes it in at
    most ``most_bits`` a byte. Code lengths say nothing about a script that no
    language of the model uses, so such texts count as readable too, as do all
    texts with a letter if the model has no languages.
    """

    def readable(text: str | None) -> bool:
        if not text or not any(map(str.isalpha, text)):
            return False
        if not model.languages or not model.knows_script(text):
            return True
        return bool(model.code_lengths(text).min() <= most_bits * len(text.encode("utf-8", "replace")))

    return map_texts(docs, lambda texts: {"readable": [readable(x) for x in texts]}, "doc_id bigint, readable boolean", ("doc_id",))
