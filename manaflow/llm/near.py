"""Near-duplicate detection with SetSketch registers.

A text is the set of its word shingles. A sketch keeps, for each of many hash
functions, the least hash of the set on an exponential scale; sketches of
parts merge by taking the greater registers. Texts that agree in a band of
registers are candidates. The registers and both set sizes give a likelihood
for the similarity, which sorts out hopeless pairs; all others are confirmed
on their full sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.llm.batches import map_texts
from manaflow.llm.shingles import mix64, shingle_set
from manaflow.operators.graph import linked_components
from manaflow.operators.joins import small_side
from manaflow.operators.materialize import materialize

BANDS, ROWS = 28, 5
BASE = 1.02
TOP = (1 << 16) - 2
HUB_ROUNDS = 3
# Members of a bucket that are compared with one another at once; bounds the memory of a task, not the pairs.
CHUNK = 512
ROWS_PER_TASK = 250_000
SLOTS = 1 << 22
# From so many pairs a text on, sets are cheaper to make than sketches are to compare.
CROWDED = 50
SLACK = 0.15
_SEEDS = mix64(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes; all 0 for the empty set."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        least = np.minimum(least, [(part * seed).min() for seed in _SEEDS])
    if not len(shingles):
        return np.zeros(len(_SEEDS), np.uint16)
    scale = (64 * np.log(2) - np.log(least.astype(float) + 1)) / np.log(BASE)
    return np.clip(np.floor(scale) + 1, 0, TOP).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of each pair of sketches (rows of ``a`` and ``b``) given the set sizes."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - above - below
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    best, chosen = np.full(len(a), -np.inf), np.zeros(len(a))
    for j in np.linspace(0, 1, 51):
        possible = j <= np.minimum(u / v, v / u) + 1e-9
        more, less = (-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j))
        chance = above * np.log(more + 1e-12) + below * np.log(less + 1e-12) + same * np.log(np.maximum(1 - more - less, 1e-12))
        better = possible & (chance > best)
        best, chosen = np.where(better, chance, best), np.where(better, j, chosen)
    return chosen


def _sketches(texts: list[str | None]) -> dict[str, list]:
    sets = [shingle_set(text.encode("utf-8", "replace")) if text else np.zeros(0, np.uint64) for text in texts]
    rows = [sketch(s) for s in sets]
    salt = np.arange(1, BANDS + 1, dtype=np.uint64)
    bands = []
    for row in rows:
        mixed = salt
        for column in row.reshape(BANDS, ROWS).T:
            mixed = mix64(mixed * np.uint64(0x100000001B3) + column)
        bands.append(mixed.astype(np.int64))
    return {
        "n_shingles": [len(s) for s in sets],
        "set_key": [int(np.bitwise_xor.reduce(mix64(s + np.uint64(1)), initial=np.uint64(0)).astype(np.int64)) for s in sets],
        "set_sum": [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets],
        "registers": [row.tobytes() for row in rows],
        "bands": bands,
    }


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct hashes are at least ``percent`` similar."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs that can be ``percent`` similar by their sketches.

    The estimate may fall short of the true similarity by ``SLACK``.
    """
    floor = percent / 100 - SLACK

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("ra", "rb")
            )
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("na", "nb")]
            keep = pa.array(estimate(left, right, *sizes) >= floor)
            yield batch.select(["a", "b"]).filter(keep)

    side = sketches.select("doc_id", "registers", "n_shingles")
    both = pairs.join(side.toDF("a", "ra", "na"), "a").join(side.toDF("b", "rb", "nb"), "b")
    return both.select("a", "b", "ra", "rb", "na", "nb").mapInArrow(run, "a bigint, b bigint")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full shingle sets are at least ``percent`` similar.

    Only texts that occur in a pair travel. They become sets at their pairs,
    as a compressed text is much smaller than the hashes of its shingles.
    """

    def run(batches):
        @lru_cache(maxsize=16)
        def shingles(text: str | None) -> np.ndarray:
            return shingle_set((text or "").encode("utf-8", "replace"))

        for batch in batches:
            keep = []
            for left, right in zip(batch.column("ta"), batch.column("tb")):
                keep.append(similar(shingles(left.as_py()), shingles(right.as_py()), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    paired = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.join(small_side(paired), "doc_id", "left_semi")
    both = pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
    return both.select("a", "b", "ta", "tb").mapInArrow(run, "a bigint, b bigint").distinct()


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` stored, and read back in as few tasks as their number needs; each task of a later shuffle leaves files."""
    stored = materialize(rows)
    return stored.coalesce(1 + stored.count() // ROWS_PER_TASK)


def _open_buckets(members: DataFrame) -> DataFrame:
    """(bucket, doc_id, part, mates) for buckets whose documents are not all in one component yet.

    ``mates`` is how many documents share the bucket.
    """
    spread = members.groupBy("bucket").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.count(F.lit(1)).alias("mates"))
    return members.select("bucket", "doc_id", "size", "part").join(spread.filter("lo < hi").select("bucket", "mates"), "bucket")


def _with_hub(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """(a, b): each member with one central document of its bucket, if that is in another component.

    Pairs whose sizes alone rule out a link are left out.

    Copies with different edits resemble their common original more than one
    another, and the original sits in the fullest buckets. The first turn
    takes the document with the most mates, later ones draw by their number.
    """
    weights = members.groupBy("doc_id").agg(F.sum("mates").alias("weight"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 30)) / F.lit(float(1 << 30)) if turn else F.lit(1.0)
    hub = F.max(F.struct(F.col("weight") * draw, "doc_id", "size", "part")).alias("hub")
    hubs = members.join(weights, "doc_id").groupBy("bucket").agg(hub)
    apart = members.join(hubs, "bucket").filter("part <> hub.part")
    alike = apart.filter(100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size"))
    return alike.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()


def _block_ends(table: pa.Table) -> list[int]:
    """Where the blocks of a sorted table begin, and its end."""
    keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")])
    return [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(table)]


def _index_pairs(chunk: np.ndarray, low: np.ndarray, high: np.ndarray, ends: list[int], at_once: int = 1 << 17):
    """Row numbers of all pairs to compare within the blocks, some blocks at a time."""
    ones, others, size = [], [], 0
    for start, stop in zip(ends, ends[1:]):
        left = start + np.flatnonzero(chunk[start:stop] == low[start])
        right = start + np.flatnonzero(chunk[start:stop] == high[start])
        one, other = np.repeat(left, len(right)), np.tile(right, len(left))
        if low[start] == high[start]:
            one, other = one[one < other], other[one < other]
        ones.append(one)
        others.append(other)
        size += len(one)
        if size > at_once:
            yield np.concatenate(ones), np.concatenate(others)
            ones, others, size = [], [], 0
    if ones:
        yield np.concatenate(ones), np.concatenate(others)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, at least the number of its hashes that any other of the sets holds too.

    Hashes are counted by their last bits, so memory does not follow the sets.
    """
    counts = np.zeros(SLOTS, np.uint8)
    slots = [(s & np.uint64(SLOTS - 1)).astype(np.int64) for s in sets]
    for places in slots:
        once = np.unique(places)
        counts[once] = np.minimum(counts[once] + 1, 2)
    return np.array([np.count_nonzero(counts[places] > 1) for places in slots], int)


class _Parts:
    """Which components are one, as far as a task knows."""

    def __init__(self, parts: np.ndarray):
        self.upper = {part: part for part in parts.tolist()}

    def top(self, part: int) -> int:
        while self.upper[part] != part:
            self.upper[part] = part = self.upper[self.upper[part]]
        return part

    def join(self, a: int, b: int) -> None:
        self.upper[self.top(a)] = self.top(b)


def _linked_in_blocks(members: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between a bucket's members from different components, enough of them to connect all that are linked.

    Members are dealt into chunks, and every two chunks of a bucket meet in one
    block with their texts. There all sketches are compared at once. Of the
    likely pairs, those with too many shingles that nobody else in the block has
    are out, and the others are confirmed on their full sets unless links found
    before connect them already. So only as many rows leave as there are
    components to join, however many pairs a block has. A pair that shares
    several buckets is judged in the first of them.
    """
    floor = percent / 100 - SLACK

    def run(batches):
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table]).combine_chunks()
            ends = _block_ends(waiting)
            yield from linked(waiting.slice(0, ends[-2]), ends[:-1])
            waiting = waiting.slice(ends[-2])  # the last block may go on in the next batch
        if waiting is not None and len(waiting):
            yield from linked(waiting, _block_ends(waiting))

    def linked(table, ends):
        if not len(table):
            return
        ids, part, size, band, chunk, low, high = (table.column(c).to_numpy() for c in ("doc_id", "part", "size", "band", "chunk", "low", "high"))
        registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(len(ids), BANDS, ROWS)
        parts, texts, flat = _Parts(part), table.column("text"), registers.reshape(len(ids), -1)
        for one, other in _index_pairs(chunk, low, high, ends):
            fits = (part[one] != part[other]) & (100 * np.minimum(size[one], size[other]) >= percent * np.maximum(size[one], size[other]))
            one, other = one[fits], other[fits]
            if len(one) > CROWDED * len(ids):
                one, other, _ = possible(texts, one, other)
            near = [np.zeros((3, 0))]
            for start in range(0, len(one), 1 << 14):
                i, j = one[start : start + (1 << 14)], other[start : start + (1 << 14)]
                first = (registers[i] == registers[j]).all(axis=2).argmax(axis=1) == band[i]
                i, j = i[first], j[first]
                likeness = estimate(flat[i], flat[j], size[i].astype(float), size[j].astype(float))
                near.append(np.stack([i, j, likeness])[:, likeness >= floor])
            one, other, likeness = np.concatenate(near, axis=1)
            likeliest = np.argsort(-likeness, kind="stable")
            one, other, sets = possible(texts, one[likeliest].astype(int), other[likeliest].astype(int))
            found = []
            for i, j in zip(one.tolist(), other.tolist()):
                a, b = part[i].item(), part[j].item()
                if parts.top(a) != parts.top(b) and similar(sets[i], sets[j], percent):
                    parts.join(a, b)
                    found.append((i, j))
            if found:
                i, j = np.array(found).T
                yield pa.RecordBatch.from_pydict({"a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j])})

    def possible(texts, one, other):
        """The pairs whose texts have enough shingles that occur in others, and the sets of all these texts."""
        rows = np.unique(np.concatenate([one, other])).tolist()
        sets = {row: shingle_set((texts[row].as_py() or "").encode("utf-8", "replace")) for row in rows}
        sizes, common = np.zeros(len(texts), int), np.zeros(len(texts), int)
        sizes[rows], common[rows] = [len(s) for s in sets.values()], _shared(list(sets.values()))
        enough = (100 + percent) * np.minimum(common[one], common[other]) >= percent * (sizes[one] + sizes[other])
        return one[enough], other[enough], sets

    chunks = F.ceil(F.col("mates") / CHUNK).cast("int")
    dealt = members.drop("size").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), chunks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    band = F.expr("array_position(bands, bucket) - 1").alias("band")
    wanted = small_side(materialize(members.select("doc_id").distinct()))
    texts = docs.join(wanted, "doc_id", "left_semi").repartition("doc_id").dropDuplicates(["doc_id", "text"])
    sketched = sketches.join(wanted, "doc_id", "left_semi").select("doc_id", F.col("n_shingles").alias("size"), "registers", "bands")
    blocks = dealt.join(sketched, "doc_id").select(
        "bucket", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "doc_id", "size", "part", band, "registers"
    ).filter("band >= 0").join(texts, "doc_id")
    together = blocks.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return together.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets are at least ``percent``
    similar; ``component_id`` is the least id reachable over links. Texts
    without words have an empty set and no links. Rows that share an id are
    one document, and rows without an id have no component.

    Equal sets are settled by one aggregate. In each large bucket of candidates
    all members are then compared with one of them, a few times over; most
    groups are connected by that. What remains are pairs from different
    components, and all of these are compared, so no candidate is left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, set_key bigint, set_sum bigint, registers binary, bands array<bigint>"
    sketches = materialize(map_texts(texts, _sketches, schema, ("doc_id",)))
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_key", "set_sum"]
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    copies = materialize(filled.select("doc_id", *same).join(classes, same).select("doc_id", "first_id").distinct())
    chosen = materialize(
        filled.join(copies.filter("doc_id = first_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", *same])
    )
    members = chosen.select(F.explode("bands").alias("bucket"), "doc_id", F.col("n_shingles").alias("size"), F.col("doc_id").alias("part"))

    links = copies.filter("doc_id <> first_id").toDF("a", "b")
    members = _stored(_open_buckets(members))
    for turn in range(HUB_ROUNDS):
        large = members.filter(F.col("mates") > CHUNK)
        if large.isEmpty():
            break
        likely = materialize(_likely(_with_hub(large, turn, percent), chosen, percent))
        found = materialize(_confirmed(likely, texts, percent))
        links = _stored(links.union(found))
        if 10 * found.count() <= likely.count():
            break  # too few links to place all members anew
        labels = linked_components(links, "a", "b").toDF("doc_id", "component")
        placed = members.join(labels, "doc_id", "left").select("bucket", "doc_id", "size", F.coalesce("component", "doc_id").alias("part"))
        members = _stored(_open_buckets(placed))
    links = _stored(links.union(_linked_in_blocks(members, chosen, texts, percent)))
    labels = linked_components(links, "a", "b").toDF("doc_id", "component")
    return sketches.select("doc_id", "n_shingles").join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
