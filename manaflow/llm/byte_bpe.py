"""Byte-level byte-pair encoding with a rank queue, and decoding.

A text is cut into pieces by a pattern, and each piece starts as single
bytes. The two neighbouring tokens whose joined bytes have the lowest rank
are merged, leftmost first, until no joined pair has a rank.

The queue behind this has one bucket of positions per rank and a bitmap, in
two levels, of the buckets in use: the lowest set bit names the next rank.
Tokens form a linked list over the bytes. A position whose pair has changed
since it was queued is skipped when its turn comes. Each merge costs the same
however long the piece is, so a piece of a million letters is no special case,
and many short pieces share one queue, since none of them affects another.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame

from manaflow.llm.batches import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LEAF_BITS = 8
# Pieces kept with their ids, characters looked up together and bytes that share a queue; all only bound memory.
_MOST_PIECES = 600_000
_TEXTS_AT_ONCE = 1 << 20
_QUEUE_BYTES = 1 << 18


class RankQueue:
    """Positions waiting under their ranks: a heap for each rank and a bitmap of the ranks in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = defaultdict(list)
        self.leaves: dict[int, int] = defaultdict(int)
        self.root = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            self._mark(rank)
        heappush(bucket, position)

    def fill(self, rank: int, positions: list[int]) -> None:
        """Give an empty bucket its positions in ascending order."""
        self.buckets[rank] = positions
        self._mark(rank)

    def _mark(self, rank: int) -> None:
        leaf = rank >> _LEAF_BITS
        self.leaves[leaf] |= 1 << (rank & (1 << _LEAF_BITS) - 1)
        self.root |= 1 << leaf

    def lowest(self) -> int:
        """The lowest rank in use."""
        leaf = (self.root & -self.root).bit_length() - 1
        bits = self.leaves[leaf]
        return (leaf << _LEAF_BITS) + (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> None:
        """Take an emptied bucket out of use."""
        leaf = rank >> _LEAF_BITS
        self.leaves[leaf] ^= 1 << (rank & (1 << _LEAF_BITS) - 1)
        if not self.leaves[leaf]:
            self.root ^= 1 << leaf


class ByteEncoder:
    """Encodes and decodes texts by the ranks of a vocabulary, given as bytes -> rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        # Rank of every two bytes; -1 where they don't merge.
        self.double = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each non-empty piece, 4 bytes each."""
        data = b"".join(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths) - lengths
        size = len(data)
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        is_start = np.zeros(size + 1, bool)
        is_start[starts] = is_start[size] = True
        pairs = np.full(size, -1)
        pairs[:-1] = np.where(is_start[1:-1], -1, self.double[codes[:-1] * 256 + codes[1:]])

        rank_of, first = self.ranks.get, is_start.tolist()
        following, previous = list(range(1, size + 1)), list(range(-1, size))
        ids, pair_rank = self.single[codes].tolist(), pairs.tolist()
        queue = RankQueue()
        order = np.argsort(pairs, kind="stable")
        order = order[np.searchsorted(pairs[order], 0):]
        edges = [0, *(np.flatnonzero(np.diff(pairs[order])) + 1).tolist(), len(order)]
        order = order.tolist()
        for low, high in zip(edges, edges[1:]):
            if high:
                queue.fill(pair_rank[order[low]], order[low:high])

        while queue.root:
            rank = queue.lowest()
            bucket = queue.buckets[rank]
            lowest = rank
            while bucket and lowest == rank:  # a new pair of lower rank goes first
                here = heappop(bucket)
                if pair_rank[here] != rank:
                    continue  # stale: one of the two tokens has merged with another
                middle = following[here]
                end = following[middle]
                ids[here] = rank
                ids[middle] = pair_rank[middle] = pair_rank[here] = -1
                following[here] = end
                previous[end] = here
                if not first[end]:
                    new = rank_of(data[here:following[end]])
                    if new is not None:
                        pair_rank[here] = new
                        queue.push(new, here)
                        if new < lowest:
                            lowest = new
                if not first[here]:
                    before = previous[here]
                    new = rank_of(data[before:end])
                    if new is None:
                        pair_rank[before] = -1
                    else:
                        pair_rank[before] = new
                        queue.push(new, before)
                        if new < lowest:
                            lowest = new
            if not bucket:
                queue.close(rank)

        merged = np.array(ids)
        ends = 4 * np.cumsum(np.add.reduceat(merged >= 0, starts))
        written = merged[merged >= 0].astype("<u4").tobytes()
        return [written[low:high] for low, high in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, pieces: list[str]) -> None:
        part: list[str] = []
        size = 0
        for piece in pieces:
            whole = self.ranks.get(piece.encode("utf-8", "replace"))
            if whole is not None:  # a piece that is itself a token needs no merging
                self.known[piece] = whole.to_bytes(4, "little")
                continue
            part.append(piece)
            size += len(piece)
            if size > _QUEUE_BYTES:
                self._learn_part(part)
                part, size = [], 0
        if part:
            self._learn_part(part)

    def _learn_part(self, pieces: list[str]) -> None:
        found = self.merge([piece.encode("utf-8", "replace") for piece in pieces])
        self.known.update(zip(pieces, found))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(self.pieces(text))
            size += len(text)
            if size > _TEXTS_AT_ONCE:
                yield from self._encode_pieces(waiting)
                waiting, size = [], 0
        yield from self._encode_pieces(waiting)

    def _encode_pieces(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > _MOST_PIECES:
            self.known.clear()
        self._learn([piece for piece in dict.fromkeys(chain.from_iterable(texts)) if piece not in self.known])
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a sequence of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(content: str) -> dict[bytes, int]:
    """Ranks from a file's content: on each line a token in base 64, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


@lru_cache(maxsize=2)
def byte_encoder(content: str) -> ByteEncoder:
    """One encoder per process for a rank file given by its content."""
    return ByteEncoder(read_ranks(content))


def encode_bytes(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids) for every row of ``docs`` (doc_id, text); ``ids`` are 4 bytes each, lowest first.

    Null and empty texts have no ids. Repeated rows are encoded each. Other
    columns are ignored, and an empty table gives an empty result. ``ranks`` is
    the content of a rank file.
    """

    def encode(texts: list[str | None]) -> dict[str, list]:
        ids = list(byte_encoder(ranks).encode(text or "" for text in texts))
        return {"n_tokens": [len(i) // 4 for i in ids], "ids": ids}

    return map_texts(docs, encode, "doc_id bigint, n_tokens bigint, ids binary", ("doc_id",))


def check_round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of the bytes decoded from them.

    Ids and decoded bytes stay in the task that makes them, so only digests
    are returned. Rows are treated as in :func:`encode_bytes`.
    """

    def digest(texts: list[str | None]) -> dict[str, list]:
        encoder = byte_encoder(ranks)
        out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for ids in encoder.encode(text or "" for text in texts):
            out["n_tokens"].append(len(ids) // 4)
            out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(encoder.decode(ids)).hexdigest())
        return out

    return map_texts(docs, digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", ("doc_id",))
