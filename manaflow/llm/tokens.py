"""Encoding of texts with tokenizers that never join characters across spaces.

Such a tokenizer gives the same ids for a text as for its words one by one,
so each distinct word is encoded once per process and then looked up.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_MOST_WORDS = 300_000


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


class WordEncoder:
    """A tokenizer file with a bounded memory of encoded words."""

    def __init__(self, path: str | None = None, content: str | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content) if content else Tokenizer.from_file(path)
        self.known_ids: dict[str, list[int]] = {}
        self.known_starts: dict[str, list[int]] = {}

    @staticmethod
    def _look_up(words: list[str], known: dict[str, list[int]], encode: Callable[[list[str]], list[list[int]]]) -> list[list[int]]:
        if len(known) > _MOST_WORDS:
            known.clear()
        new = [word for word in dict.fromkeys(words) if word not in known]
        if new:
            known.update(zip(new, encode(new)))
        return [known[word] for word in words]

    def _ids(self, words: list[str]) -> list[list[int]]:
        # The fast call leaves out the offsets.
        return [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _starts(self, words: list[str]) -> list[list[int]]:
        return [[start for start, _ in found.offsets] for found in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def ids(self, text: str) -> np.ndarray:
        """The token ids of a whole text."""
        found = self._look_up(_words(text), self.known_ids, self._ids)
        return np.fromiter(chain.from_iterable(found), np.uint32)

    def starts(self, text: str) -> np.ndarray:
        """For each token of a whole text, the place of its first character."""
        words = _words(text)
        found = self._look_up(words, self.known_starts, self._starts)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        counts = np.fromiter(map(len, found), np.int64, len(found))
        within = np.fromiter(chain.from_iterable(found), np.int64)
        return np.repeat(np.cumsum(sizes) - sizes, counts) + within


@lru_cache(maxsize=2)
def encoder(content: str) -> WordEncoder:
    """One encoder per process for a tokenizer given as the content of its file."""
    return WordEncoder(content=content)
