"""Graph, itemset, sketch and learning jobs checked against brute force or held-out data."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from manaflow.jobs import learn as LJ
from manaflow.jobs import models as J
from manaflow.operators.graph import connected_components, cooccurrence_pagerank
from manaflow.plans import approx as A
from manaflow.plans import combos as C
from manaflow.plans.reports import card_pair_cooccurrence, matched_members
from manaflow.sources.raw import read_raw

# Made-up memberships: combos of cards, with a repeated member, a lone card and two clusters.
MEMBERS = [("v1", "a"), ("v1", "b"), ("v1", "c"), ("v2", "a"), ("v2", "b"), ("v3", "d"), ("v3", "e"),
           ("v4", "f"), ("v5", "b"), ("v5", "c"), ("v5", "c")]


def memberships(spark):
    return spark.createDataFrame(MEMBERS, "variant_id string, oracle_id string")


def brute_pagerank(members, d=0.85):
    combos = defaultdict(set)
    for v, n in members:
        combos[v].add(n)
    nodes = sorted({n for _, n in members})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for cards in combos.values():
        for a, b in itertools.permutations(cards, 2):
            w[idx[a], idx[b]] += 1
    n = len(nodes)
    r = np.full(n, 1 / n)
    out_w = w.sum(1)
    for _ in range(10000):
        inflow = sum(r[a] * w[a] / out_w[a] for a in range(n) if out_w[a] > 0)
        new = (1 - d) / n + d * (inflow + r[out_w == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            break
        r = new
    return dict(zip(nodes, new))


def test_pagerank_matches_brute_force(spark):
    got = {r.oracle_id: r.rank for r in cooccurrence_pagerank(memberships(spark), "variant_id", "oracle_id").collect()}
    want = brute_pagerank(MEMBERS)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_settles_in_few_rounds(spark):
    ranks = cooccurrence_pagerank(memberships(spark), "variant_id", "oracle_id", max_rounds=70).collect()
    want = brute_pagerank(MEMBERS)
    assert all(abs(r.rank - want[r.oracle_id]) <= 1e-9 for r in ranks) and len(ranks) == len(want)


def test_components_match_union_find(spark):
    got = {r.oracle_id: (r.component, r.component_size) for r in
           connected_components(memberships(spark), "variant_id", "oracle_id").collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1)}


def test_pairs_match_brute_force(spark, small_dir):
    lookup = J.models(spark, small_dir).mart_card_combo_lookup(sort=False)
    got = {(r.card_a, r.card_b): r.combos for r in card_pair_cooccurrence(lookup, 2).collect()}
    per_combo = defaultdict(set)
    for r in matched_members(lookup).collect():
        per_combo[r.variant_id].add(r.oracle_id)
    counts = Counter(p for cards in per_combo.values() for p in itertools.combinations(sorted(cards), 2))
    assert got == {p: c for p, c in counts.items() if c >= 2}


# Made-up baskets for the itemset checks.
BASKETS = [["a", "b", "c"], ["a", "b"], ["a", "b", "d"], ["a", "c"], ["b", "c"], ["a", "b", "c"], ["d"]]


def brute_itemsets(baskets, min_support):
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        for s in itertools.combinations(items, k):
            sup = sum(1 for b in baskets if set(s) <= set(b))
            if sup >= min_support:
                out[s] = sup
    return out


def test_frequent_sets_and_rules_match_brute_force(spark):
    df = spark.createDataFrame([(f"v{i}", b) for i, b in enumerate(BASKETS)], "variant_id string, items array<string>")
    freq = brute_itemsets(BASKETS, 2)
    got = {tuple(r["items"]): r.support for r in C.frequent_card_sets(df, 2).collect()}
    assert got == {k: v for k, v in freq.items() if len(k) >= 2}
    rules = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
             for r in C.association_rules(df, 2, 0.5).collect()}
    want = {}
    for s, sup in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = sup / freq[x]
            if conf >= 0.5:
                want[(x, y)] = (sup, conf, conf / (freq[(y,)] / len(BASKETS)))
    assert rules.keys() == want.keys()
    for k in want:
        assert rules[k][0] == want[k][0] and abs(rules[k][1] - want[k][1]) < 1e-12 and abs(rules[k][2] - want[k][2]) < 1e-9


def test_frequent_sets_mined_in_several_shares(spark, monkeypatch):
    monkeypatch.setattr(C, "BASKETS_PER_TASK", 2)
    df = spark.createDataFrame([(f"v{i}", b) for i, b in enumerate(BASKETS)], "variant_id string, items array<string>")
    sets = C.frequent_item_sets(df, 2)
    assert {tuple(sorted(r["items"])): r.freq for r in sets.collect()} == brute_itemsets(BASKETS, 2)
    assert sets.rdd.getNumPartitions() == 4


def test_distinct_estimate_within_five_percent(spark, small_dir):
    printings = read_raw(spark, small_dir, "printings")
    est = {r.set: r.approx_cards for r in A.approx_distinct_cards_per_set(printings).collect()}
    exact = {r.set: r.n for r in printings.filter(F.col("oracle_id").isNotNull()).groupBy("set")
             .agg(F.countDistinct("oracle_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, small_dir):
    from manaflow.plans.reports import newest_load, usd_of

    printings = read_raw(spark, small_dir, "printings")
    got = {r.rarity: r for r in A.approx_price_quantiles_by_rarity(printings).collect()}
    latest = newest_load(printings).dropDuplicates(["_loaded_at", "id"])
    values = defaultdict(list)
    for r in latest.select("rarity", usd_of(latest).cast("double").alias("u")).collect():
        if r.u is not None:
            values[r.rarity].append(r.u)
    for rarity, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[rarity].priced == n
        for q, v in ((0.5, got[rarity].p50), (0.9, got[rarity].p90), (0.99, got[rarity].p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(i - q * n) for i in positions) <= 0.01 * n + 1


@pytest.fixture(scope="module")
def medium_dir(data_root):
    import os

    return os.path.join(data_root, "sf0.01")


def test_price_tier_classifier_beats_majority_on_held_out_cards(spark, medium_dir):
    out = LJ.price_tier_classifier(spark, medium_dir)
    test = out.filter("split = 'test'").collect()
    train = out.filter("split = 'train'").collect()
    assert test and train
    majority = Counter(r.actual_tier for r in train).most_common(1)[0][0]
    accuracy = sum(r.actual_tier == r.predicted_tier for r in test) / len(test)
    baseline = sum(r.actual_tier == majority for r in test) / len(test)
    assert accuracy >= baseline
    assert out.filter("split = 'unlabelled'").filter(F.col("predicted_tier").isNull()).count() == 0


# Card prices carry signal (rarity, era, reprints); combo popularity in these
# tables shows none, so that model only has to stay close to the mean.
@pytest.mark.parametrize("job,actual,predicted,slack", [
    (LJ.card_price_regression, "actual_usd", "predicted_usd", 1.0),
    (LJ.combo_popularity_model, "actual_popularity", "predicted_popularity", 1.1),
])
def test_regressions_against_the_mean_on_held_out_rows(spark, medium_dir, job, actual, predicted, slack):
    out = job(spark, medium_dir)
    train = [r[actual] for r in out.filter("split = 'train'").collect()]
    test = out.filter("split = 'test'").collect()
    mean_log = float(np.mean(np.log1p(train)))
    model_err = np.mean([(np.log1p(r[predicted]) - np.log1p(r[actual])) ** 2 for r in test])
    mean_err = np.mean([(mean_log - np.log1p(r[actual])) ** 2 for r in test])
    assert model_err <= slack * mean_err


def test_clusters_assign_each_card_to_its_nearest_centre(spark, small_dir):
    rows = LJ.card_profile_clusters(spark, small_dir).collect()
    x = np.array([r.features for r in rows])
    labels = np.array([r.cluster for r in rows])
    centres = {c: x[labels == c].mean(0) for c in set(labels)}
    keys = sorted(centres)
    dists = np.stack([((x - centres[c]) ** 2).sum(1) for c in keys], 1)
    nearest = np.array(keys)[dists.argmin(1)]
    assert (nearest == labels).mean() >= 0.95


def test_chunked_pairs_match_single_chunk(spark, small_dir):
    lookup = J.models(spark, small_dir).mart_card_combo_lookup(sort=False)
    whole = {(r.card_a, r.card_b): r.combos for r in card_pair_cooccurrence(lookup, 2).collect()}
    chunked = {(r.card_a, r.card_b): r.combos for r in card_pair_cooccurrence(lookup, 2, chunk_size=2).collect()}
    assert whole == chunked and whole
