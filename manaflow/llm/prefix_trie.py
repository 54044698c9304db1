"""Prefix tree of conversations from one ROLLUP over positional turn columns.

A conversation is laid out in rows of ``WIDTH`` turn columns. Grouping these
by ROLLUP gives a row for every distinct beginning, at every depth at once,
and the grouping id tells how many turns it has. A longer conversation goes on
in further rows, keyed by the node that the row before ended in, so one
grouping serves conversations of any length.

A node is known by the sum of its turns' ids, each a 96-bit hash of place,
role and text. No conversation is ever collected into one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manaflow.operators.materialize import materialize

WIDTH = 8
_ID = "decimal(38,0)"
_WORDS = r"[^\x20\x09-\x0D]+"


def turn_id(place: Column, role: Column, text: Column) -> Column:
    """A positive number of 96 bits for a turn at a place."""
    high = F.xxhash64(place, role, text).cast("decimal(20,0)") + F.lit(Decimal(2**63))
    low = F.hash(text, role, place).cast("bigint") + 2**31
    return (high * F.lit(Decimal(2**32)) + low).cast(_ID)


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, id, words, node): turns in order, with the node that each one leads to."""
    text, role = (F.coalesce(name, F.lit("")) for name in ("text", "role"))
    short = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.xxhash64(text).alias("h"), F.hash(text).alias("g"), F.regexp_count(text, F.lit(_WORDS)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "h", "g")
    placed = short.withColumn("place", F.row_number().over(order))
    return placed.select("conv_id", "place", turn_id(F.col("place"), F.struct("role", "g"), F.col("h")).alias("id"), "words").withColumn(
        "node", F.sum("id").over(Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)).cast(_ID)
    )


def roll_up_turns(steps: DataFrame) -> DataFrame:
    """(node, parent, depth, words, conv_id, n_convs): every distinct beginning of one turn or more."""
    columns = [f"turn_{i}" for i in range(1, WIDTH + 1)]
    block = F.floor((F.col("place") - 1) / WIDTH).cast("int")
    slot = (F.col("place") - 1) % WIDTH
    rows = steps.withColumn("block", block).groupBy("conv_id", "block").agg(
        F.min_by(F.col("node") - F.col("id"), "place").cast(_ID).alias("start"),
        *[F.max(F.when(slot == i, F.struct("id", "words"))).alias(name) for i, name in enumerate(columns)],
    )
    names = ", ".join(columns)
    rolled = rows.sparkSession.sql(
        f"""SELECT block, start, {names}, grouping_id() AS skipped, min(conv_id) AS conv_id, count(*) AS n_convs
            FROM {{rows}} GROUP BY block, start, ROLLUP({names})""", rows=rows,
    )
    # ROLLUP leaves out columns from the right: 0, 1, 3, 7... are the bits of those left out.
    grouped = F.lit(WIDTH) - F.bit_count("skipped")
    path = F.filter(F.array(*columns), lambda turn: turn.isNotNull())
    reached = rolled.select("block", "start", grouped.alias("grouped"), path.alias("path"), "conv_id", "n_convs").filter(
        (F.col("grouped") > 0) & (F.size("path") == F.col("grouped"))
    )
    before = F.aggregate(F.slice("path", 1, F.col("grouped") - 1), F.col("start"), lambda total, turn: (total + turn["id"]).cast(_ID))
    last = F.element_at("path", -1)
    return reached.select(
        (before + last["id"]).cast(_ID).alias("node"), before.alias("parent"), (F.col("block") * WIDTH + F.col("grouped")).cast("long").alias("depth"),
        last["words"].alias("words"), "conv_id", "n_convs",
    )


def digest_ids(ids: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's distinct ``conv_id`` in ascending order, joined by commas.

    Ids are first joined in ranges of 65,536 numbers, in parallel. The task that
    then hashes a node's ranges one after the other holds one of them at a time.
    """
    ranges = ids.groupBy("node", F.shiftright("conv_id", 16).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_set("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )

    def hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.decimal128(38, 0)), "ends_sha256": pa.array([h for _, h in done], pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.decimal128(38, 0)), "ends_sha256": [state.hexdigest()]})

    dealt = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return dealt.mapInArrow(hash_ranges, f"node {_ID}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, the least conversation that begins so; depth, its number
    of turns; parent_conv_id, the same of the beginning one turn shorter; n_convs;
    n_children; n_leaves, the beginnings at or under it that go no further;
    saved_tokens, the words that need not be processed again when beginnings at
    or under it are shared; ends_sha256, a digest of the conversations that end there.

    ``conversations`` (conv_id) may name conversations without turns; they end
    at depth 0. Turns are ordered by ``turn``, null first, then role and text.
    Null roles and texts count as empty; rows without conv_id are left out. Rows
    that repeat are turns of their own. Without any conversation the result is empty.
    """
    steps = materialize(number_turns(turns))
    zero = F.lit(0).cast(_ID)
    named = steps.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    starts = named.distinct().select("conv_id", F.lit(0).alias("place"), zero.alias("id"), F.lit(0).cast("long").alias("words"), zero.alias("node"))
    root = starts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).select(
        "node", F.lit(None).cast(_ID).alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "conv_id", "n_convs"
    )
    nodes = materialize(roll_up_turns(steps).union(root))
    children = materialize(nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")))

    # The least conversation of a node is also the least of every node that it reaches below. So each conversation owns
    # the nodes from some depth on, and what others repeat of them can be summed along each conversation by itself.
    childless = nodes.join(children, "node", "left_anti").select("conv_id").distinct().withColumn("leaf", F.lit(1))
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from")).join(childless, "conv_id", "left")
    below = Window.partitionBy("conv_id").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    repeated = F.when(F.col("owned_from").isNull() | (F.col("place") < F.col("owned_from")), F.col("words")).otherwise(0)
    along = steps.union(starts.select(steps.columns)).join(owned, "conv_id", "left").select(
        "conv_id", "place", "node", F.sum(repeated).over(below).alias("saved"), "leaf"
    )
    sums = along.groupBy("node").agg(F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    last = steps.union(starts.select(steps.columns)).groupBy("conv_id").agg(F.max_by("node", "place").alias("node"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")).join(
        children.select(F.col("node").alias("parent")), "parent", "left_semi")
    return (
        nodes.join(above, "parent", "left").join(children, "node", "left").join(sums, "node").join(digest_ids(last), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
