"""Simple-8b coding of token ids in 64-bit words.

The top four bits of a word select how many ids it holds and how wide each
is. One selector holds a single value of up to 60 bits, the escape for ids
that fit no narrower one.
"""

from __future__ import annotations

import numpy as np

#: Ids per word for selectors 0 to 13; each gets 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack(ids: np.ndarray) -> np.ndarray:
    """Words that hold ``ids`` in order, each with as many as fit."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64)
    bits = np.maximum(np.frexp(ids.astype(float))[1], 1).astype(np.uint8)
    selectors = np.full(n, len(COUNTS) - 1, np.uint8)
    runs = {1: bits}
    size = 1
    while size * 2 <= min(n, COUNTS[0]):
        runs[size * 2] = np.maximum(runs[size][:-size], runs[size][size:])
        size *= 2
    for selector in range(len(COUNTS) - 2, -1, -1):
        count, width = int(COUNTS[selector]), WIDTHS[selector]
        if count > n:
            break
        half = max(size for size in runs if size <= count)
        widest = np.maximum(runs[half][: n - count + 1], runs[half][count - half : count - half + n - count + 1])
        selectors[: n - count + 1][widest <= width] = selector
    steps, starts, place = COUNTS[selectors].tolist(), [], 0
    while place < n:
        starts.append(place)
        place += steps[place]
    starts = np.array(starts)
    chosen = selectors[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        for i in range(COUNTS[selector]):
            words[rows] |= ids[starts[rows] + i].astype(np.uint64) << np.uint64(i * WIDTHS[selector])
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack` stored."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for i in range(COUNTS[selector]):
            ids[starts[rows] + i] = words[rows] >> np.uint64(i * WIDTHS[selector]) & mask
    return ids
