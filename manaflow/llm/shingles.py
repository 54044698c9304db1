"""Word shingles as 64-bit hashes, computed for whole texts with NumPy.

Words are maximal runs of characters other than ASCII white space, after
lower-casing A-Z only. All functions are deterministic across machines.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_PRIME = np.uint64(0x9E3779B97F4A7C15 | 1)
_POWERS = np.ones(1, dtype=np.uint64)
_BLOCK = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 256) * 2, _PRIME)]), dtype=np.uint64)
    return _POWERS[:n]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order.

    Long texts are taken in blocks cut at white space, so memory stays within
    a small multiple of the block (or of the longest single word).
    """
    out, start, size = [], 0, len(text)
    raw = np.frombuffer(text, dtype=np.uint8)
    while start < size:
        end = min(size, start + _BLOCK)
        while end < size and not _WHITE[raw[end - 1]]:
            gap = np.flatnonzero(_WHITE[raw[end : end + _BLOCK]])
            end = end + int(gap[0]) + 1 if len(gap) else min(size, end + _BLOCK)
        out.append(_block_hashes(raw[start:end]))
        start = end
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def _block_hashes(raw: np.ndarray) -> np.ndarray:
    inside = ~_WHITE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    letters = _LOWER[raw[inside]].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    sums = np.add.reduceat(letters * _powers(int(lengths.max()))[place], firsts)
    return mix64(sums + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text.

    A text with fewer words is one shingle, the whole word sequence; a text
    without words (or None) has the empty set.
    """
    words = word_hashes(text) if text else np.zeros(0, dtype=np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total = total * _PRIME + words[i : i + n]
    return np.unique(mix64(total))
