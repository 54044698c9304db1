"""Token counts per section of a document from a single encoding.

The whole text is encoded once. Each token then goes to the section that
holds its first character, also when it reaches into the next one, so the
counts of all sections add up to the count of the document.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from manaflow.llm.batches import map_texts
from manaflow.llm.tokens import encoder


def section_starts(text: str) -> np.ndarray:
    """Where the sections of a text begin: at its first character and after every line break."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.concatenate([[0], np.flatnonzero(points == 10) + 1])


def tokens_per_section(token_starts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of tokens whose first character lies in each section."""
    return np.bincount(np.searchsorted(starts, token_starts, side="right") - 1, minlength=len(starts))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, section_tokens) for every row of ``docs`` (doc_id, text).

    ``section_tokens`` has one count per line of the text. A null or empty
    text is one section without tokens. ``tokenizer`` is the content of a
    tokenizer file.
    """

    def count(texts: list[str | None]) -> dict[str, list]:
        tokens = encoder(tokenizer)
        found = [tokens_per_section(tokens.starts(text or ""), section_starts(text or "")) for text in texts]
        return {"n_tokens": [int(x.sum()) for x in found], "section_tokens": found}

    return map_texts(docs, count, "doc_id bigint, n_tokens bigint, section_tokens array<bigint>", ("doc_id",))
