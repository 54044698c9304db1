"""Iterative graph operators on DataFrames.

All three run as a loop of joins and aggregates; the driver holds only the
plans and a convergence number. Each round's result is a reliable
checkpoint, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.operators.materialize import materialize

LINKS_PER_TASK = 250_000

# ---------------------------------------------------------------- linked lists

def chain_lengths(links: DataFrame, group: str, node: str, nxt: str) -> DataFrame:
    """Length of the path from each node to the end of its linked list.

    ``links`` holds one row per (group, node) with the next node (NULL at the
    end). Pointer jumping doubles the hop length each round, so ``log2(n)``
    rounds of joins suffice; a node caught in a cycle keeps a non-NULL
    successor and gets a NULL length.
    """
    state = links.select(group, node, F.col(nxt).alias("_succ"), F.lit(1).cast("long").alias("_dist"))
    state = materialize(state)
    rounds = 0
    while True:
        pending = state.filter(F.col("_succ").isNotNull()).count()
        if pending == 0:
            break
        total = state.count()
        if rounds > total.bit_length() + 1:
            break
        hop = state.select(
            F.col(group).alias("_g"), F.col(node).alias("_n"),
            F.col("_succ").alias("_succ2"), F.col("_dist").alias("_dist2"),
        )
        joined = state.join(
            hop, (F.col(group) == F.col("_g")) & (F.col("_succ") == F.col("_n")), "left"
        )
        found = F.col("_n").isNotNull()
        state = materialize(
            joined.select(
                group, node,
                F.when(found, F.col("_succ2")).otherwise(F.col("_succ")).alias("_succ"),
                F.when(found, F.col("_dist") + F.col("_dist2")).otherwise(F.col("_dist")).alias("_dist"),
            )
        )
        rounds += 1
    return state.select(
        group, node, F.when(F.col("_succ").isNull(), F.col("_dist")).alias("length")
    )


# ---------------------------------------------------------------- components

def linked_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an edge list, as (node, component) rows.

    ``component`` is the least node reachable. Nodes without an edge to another
    node don't appear. Each round reattaches every node's larger neighbours to
    its least neighbour and then its smaller ones likewise (alternating large
    and small stars), so a chain of n nodes is settled in about log n rounds.
    Least neighbours are partial aggregates and the join that spreads them can
    be split, so a node with very many edges never sits whole in one task.
    """
    links = materialize(
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .filter("node <> component").distinct()
    )
    before = None
    while (now := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()) != before:
        before = now
        # Rounds never add links, so the last count tells how few tasks are enough; a single one needs no shuffle.
        tasks = 1 + now[0] // LINKS_PER_TASK
        both = links.union(links.select(F.col("component"), F.col("node"))).coalesce(tasks)
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("_least"))
        large = (
            both.join(least, "node").filter("component > node")
            .select(F.col("component").alias("node"), F.col("_least").alias("component"))
            .filter("node <> component").distinct()
        )
        least = large.groupBy("node").agg(F.min("component").alias("_least"))
        small = (
            large.join(least, "node").select(F.col("component").alias("node"), F.col("_least").alias("component"))
            .filter("node <> component")
        )
        links = materialize(small.union(least).coalesce(tasks).distinct().coalesce(tasks))
    return links


def connected_components(memberships: DataFrame, item: str, node: str) -> DataFrame:
    """Connected components of nodes linked by shared items (e.g. cards by combos).

    Labels are the least node id in each component. Each item links its nodes
    to the least of them, so no pair of nodes is ever materialised, and the
    links are settled by :func:`linked_components`.
    """
    links = materialize(memberships.select(item, node).distinct())
    centres = links.groupBy(item).agg(F.min(node).alias("_centre"))
    found = linked_components(links.join(centres, item), node, "_centre")
    labels = (
        links.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left")
        .select(node, F.coalesce("component", node).alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")


# ---------------------------------------------------------------- pagerank

def cooccurrence_pagerank(
    memberships: DataFrame, item: str, node: str, damping: float = 0.85, tol: float = 1e-12,
    max_rounds: int = 2000, check_every: int = 5,
) -> DataFrame:
    """Weighted PageRank on the node graph where w(a, b) = number of shared items.

    With ``contrib(a) = r(a) / W(a)`` (``W`` the sum of a node's weights) and
    ``S(c)`` the sum of the contributions of item ``c``'s members, the
    weighted in-flow of node ``b`` is the sum over the items ``c`` holding
    ``b`` of ``S(c) - contrib(b)``. Each round is therefore two partially
    aggregated group-bys over the memberships (per item, then per node) and
    the node-pair weight matrix is never built; an item with a huge member
    list is summed map-side like any other.

    Nodes without links (alone in all their items) spread their rank evenly;
    their ranks are equal and follow from two counts.

    Shared items make the weights symmetric, so the rounds are steps of the
    Chebyshev semi-iteration, which needs about a third of the rounds of plain
    repetition for the same result. Nodes and items travel as numbers, and
    each round's ranks are checkpointed, so plans stay one round deep.
    Iterates until the L1 change of a round is below ``tol`` (checked every
    ``check_every`` rounds); failing to converge raises.
    """
    named = materialize(memberships.select(item, node).distinct())
    names = materialize(named.select(node).distinct().withColumn("_node", F.monotonically_increasing_id()))
    items = materialize(
        named.groupBy(item).agg(F.count(F.lit(1)).alias("_size")).withColumn("_item", F.monotonically_increasing_id())
    )
    sized = materialize(named.join(names, node).join(items, item).select("_item", "_node", "_size"))
    nodes = materialize(sized.groupBy("_node").agg(F.sum(F.col("_size") - 1).alias("_w")))
    links = sized.filter("_size > 1").select("_item", "_node")
    counts = nodes.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_w") == 0, 1)).alias("k")).first()
    n, k = counts["n"], counts["k"]
    if n == 0:
        return names.select(node, F.lit(0.0).alias("rank"))
    # What every node gets besides its links: r = (1 - damping) / n + damping * k * r / n for a node without links.
    base = (1.0 - damping) / n / (1.0 - damping * k / n)
    state = nodes.select("_node", "_w", F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("_prev"))
    step = 1.0
    for rounds in range(1, max_rounds + 1):
        contrib = state.select("*", F.when(F.col("_w") > 0, F.col("rank") / F.col("_w")).otherwise(F.lit(0.0)).alias("_c"))
        per_item = links.join(contrib.select("_node", "_c"), "_node").groupBy("_item").agg(F.sum("_c").alias("_s"))
        inflow = links.join(per_item, "_item").groupBy("_node").agg(F.sum("_s").alias("_in"), F.count(F.lit(1)).alias("_shared"))
        plain = F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in") - F.col("_shared") * F.col("_c"), F.lit(0.0))
        state = materialize(
            contrib.join(inflow, "_node", "left").select(
                "_node", "_w", (F.lit(step) * plain + F.lit(1.0 - step) * F.col("_prev")).alias("rank"), F.col("rank").alias("_prev")
            )
        )
        step = 1 / (1 - damping**2 * (0.5 if rounds == 1 else step / 4))
        if rounds % check_every == 0:
            delta = state.select(F.sum(F.abs(F.col("rank") - F.col("_prev")))).first()[0]
            if delta < tol:
                return state.join(names, "_node").select(node, "rank")
    raise RuntimeError(f"PageRank did not converge to {tol} in {max_rounds} rounds")
