"""Templates, decks, collections, feed checks and the catalog refresh against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.jobs import catalog_refresh as C
from manaflow.jobs import reports
from manaflow.operators.materialize import materialize
from manaflow.plans.decks import cheapest_combo_per_effect, combos_for_collection
from manaflow.plans.feeds import cards_rotated_out, feed_disagreements
from manaflow.plans.templates import cards_matching_templates, search_predicate
from manaflow.schemas import COMBO_CARD_SCHEMA, PRIMARY_FORMATS, PRINTING_SCHEMA
from manaflow.sources.raw import Feeds

# Made-up cards: id, type, text, cost, power, keywords, colours.
CARDS = [
    ("c1", "Instant", "Destroy it or DIE trying.", 3.0, None, ["Flash"], "B"),
    ("c2", "Sorcery", "Untap all.", 2.0, "", [], "WU"),
    ("c3", "Artifact Creature", None, 1.5, "3", ["Flying", "Flash"], ""),
    ("c4", None, "dies", None, "1+*", None, "WUBRG"),
    ("c5", "Creature", "it dies or it flies", 9.0, "12", ["flying"], "G"),
]


@pytest.mark.parametrize("search, expected", [
    ("t:instant", "1"), ("T:INSTANT or t:sorcery mv<=2", "12"), ('o:"or it"', "5"), ("pow>=3", "35"), ("pow>=0 t:artifact", "3"),
    ("kw:FLYING", "35"), ("id<=wu", "23"), ("id<=c", "3"), ("mv<=1.5", "3"), (' o:"dies"   id<=g ', "5"),
    ("t:instant or", None), ("or", None), ("t:", None), ("power>3", None), ('o:"open', None), ("t:instant cmc=2", None), ("mv<=x", None),
])
def test_search_strings(spark, search, expected):
    cards = spark.createDataFrame(CARDS, "oracle_id string, type_line string, oracle_text string, cmc double, power string, "
                                         "keywords array<string>, color_identity string")
    predicate = search_predicate(search)
    assert (predicate is None) == (expected is None)
    if expected:
        assert "".join(sorted(r.oracle_id[1] for r in cards.filter(predicate).collect())) == expected


def test_templates_left_out_are_reported(spark):
    cards = spark.createDataFrame([(*c, "name") for c in CARDS], "oracle_id string, type_line string, oracle_text string, cmc double, "
                                  "power string, keywords array<string>, color_identity string, card_name string")
    templates = spark.createDataFrame([(1, "t:instant"), (2, "t:instant"), (3, None), (4, "  "), (5, "what?")], "template_id bigint, scryfall_query string")
    matched, left_out = cards_matching_templates(templates, cards)
    assert sorted(map(tuple, matched.collect())) == [(1, "c1", "name"), (2, "c1", "name")]
    assert sorted((r.template_id, r.reason) for r in left_out.collect()) == [(3, "missing"), (4, "missing"), (5, "not understood")]
    matched, left_out = cards_matching_templates(templates.filter("template_id > 2"), cards)
    assert matched.count() == 0 and left_out.count() == 3


def test_cheapest_combo_matches_every_combo_and_deck(spark):
    draw = random.Random(1)
    identities = ["C", "", "w", "WU", "UBR", "WUBRG", "G", "X", "bg"]
    combos = [(f"v{i}", draw.choice(identities), draw.choices([1, 2, 3, None], k=draw.randrange(4))) for i in range(80)]
    costs = {v: (Decimal(draw.randrange(1, 9)), draw.random() < 0.8) for v, _, _ in combos}
    expected = {}
    for size in range(6):
        for deck in itertools.combinations("WUBRG", size):
            for v, identity, effects in combos:
                price, complete = costs[v]
                if complete and set(identity.upper()) - {"C"} <= set(deck):
                    for effect in set(effects) - {None}:
                        key = (effect, "".join(deck) or "C")
                        expected[key] = min(expected.get(key, (price, v)), (price, v))
    variants = spark.createDataFrame([(v, c, [(e,) for e in effects]) for v, c, effects in combos],
                                     "variant_id string, color_identity string, combo_produces array<struct<feature_id:bigint>>")
    priced = spark.createDataFrame([(v, *x) for v, x in costs.items()], "variant_id string, cards_total decimal(31,3), complete boolean")
    features = spark.createDataFrame([(1, "one"), (2, "two")], "feature_id bigint, feature_name string")
    found = cheapest_combo_per_effect(variants, priced, features).collect()
    assert {(r.feature_id, r.deck_colors): (r.cards_total, r.variant_id) for r in found} == expected
    assert len(found) == len(expected) and {r.feature_name for r in found if r.feature_id == 3} == {None}


def test_combos_for_collection_match_every_pair(spark):
    draw = random.Random(2)
    names = ["Land", "Orb", "Elf", "Æther", "Ring", "Bolt"]
    owned = {(f"s{i}", name) for i in range(12) for name in draw.sample(names, draw.randrange(1, 6))}
    combos = {f"v{i}": draw.choices([*names, " land ", "ORB", "never printed", "", None], k=draw.randrange(6)) for i in range(60)} | {"none": None}
    expected = set()
    for collection in {c for c, _ in owned}:
        have = {name.lower() for c, name in owned if c == collection}
        for v, cards in combos.items():
            members = {c.strip().lower() for c in cards or [] if c and c.strip()}
            lacking = members - have
            if members & have and len(lacking) <= 1:
                expected.add((collection, v, len(members), next(iter(lacking), None)))
    rows = spark.createDataFrame([(c, f" {name.upper()}") for c, name in owned] * 2, "collection string, name string")
    variants = spark.createDataFrame(list(combos.items()), "variant_id string, combo_cards array<string>")
    found = [tuple(r) for r in combos_for_collection(rows, variants).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_feed_disagreements(spark):
    legal = ", ".join(f"legal_{f} string" for f in PRIMARY_FORMATS)
    schema = f"oracle_id string, card_name string, type_line string, cmc double, color_identity string, {legal}"
    same = ["NOT_LEGAL"] * (len(PRIMARY_FORMATS) - 2)
    # Made-up cards: c1 agrees but for its form, c2 differs in all kinds of fields, c3 is in one feed only.
    primary = [("c1", "Orb ", "Elf", 2.0, "WU", "BANNED", None, *same), ("c2", "Orb", "Elf", 2.0, "", "LEGAL", "LEGAL", *same), ("c3", "x", "x", 1.0, "W", None, None, *same)]
    secondary = [("c1", "\tORB", "elf", 2.0, "UWWC", "NOT_LEGAL", "LEGAL", *same), ("c2", "Orb 2", None, 2.5, "G", "BANNED", "LEGAL", *same)]
    found = feed_disagreements(spark.createDataFrame(primary, schema), spark.createDataFrame(secondary, schema))
    assert sorted(map(tuple, found.collect())) == [
        ("c2", "card_name", "Orb", "Orb 2"), ("c2", "cmc", "2.0", "2.5"), ("c2", "color_identity", "", "G"),
        ("c2", f"legal_{PRIMARY_FORMATS[0]}", "LEGAL", "BANNED"),
    ]


def test_cards_rotated_out(spark):
    days = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    # Made-up histories of a printing's status, oldest load first; "-" is a load without it.
    histories = {
        "p1": ("a", "s1", "legal legal not_legal"), "p2": ("a", "s2", "legal - Not_Legal"), "p3": ("b", "s1", "legal legal not_legal"),
        "p4": ("b", "s2", "not_legal legal legal"), "p5": ("c", "s1", "- - not_legal"), "p6": ("d", "s1", "legal not_legal not_legal"),
        "p7": ("e", "s1", "legal legal not_legal"), "p8": ("e", "s1", "legal not_legal -"), "p9": (None, "s1", "legal legal not_legal"),
    }
    rows = [(i, day, card, s, f"name {i}", (status,)) for i, (card, s, states) in histories.items() for day, status in zip(days, states.split()) if status != "-"]
    df = spark.createDataFrame(rows * 2, "id string, _loaded_at timestamp_ntz, oracle_id string, `set` string, name string, legalities struct<standard:string>")
    found = sorted(map(tuple, cards_rotated_out(df).collect()))
    assert found == [("s1", "a", "name p1", 1), ("s1", "e", "name p7", 1), ("s2", "a", "name p2", 1)]


def test_catalog_refresh_equals_a_rebuild(spark, odd_dir, scratch):
    feeds = Feeds(spark, odd_dir)
    tables = {feed: feeds.table(feed) for feed in C.CURRENT}
    newest = max(t.select(F.max("_partition_date")).first()[0] for t in tables.values())
    changes = C.incremental_catalog_refresh(spark, odd_dir, scratch)
    rebuilt = {r.oracle_id: tuple(r) for r in C.catalog_of(*tables.values()).collect()}
    earlier = {r.oracle_id: tuple(r) for r in C.catalog_of(*[t.filter(F.col("_partition_date") < F.lit(newest)) for t in tables.values()]).collect()}
    published = spark.read.parquet(C.VersionedTable(spark, f"{scratch}/catalog").current_path())
    assert {r.oracle_id: tuple(r) for r in published.collect()} == rebuilt
    expected = {i: "inserted" if i not in earlier else "updated" for i, row in rebuilt.items() if earlier.get(i) != row}
    assert {r.oracle_id: r.change for r in changes.collect()} == expected and expected
    again = C.refresh_catalog(spark, {feed: t.filter(F.col("_partition_date") == F.lit(newest)) for feed, t in tables.items()}, scratch)
    assert again.count() == 0 and C.VersionedTable(spark, f"{scratch}/catalog").count() == len(rebuilt)


def test_catalog_refresh_compares_stored_cards(spark, scratch, monkeypatch):
    """No plan repeats the catalog's rules for every column that is compared."""
    stamps = [T.StructField("_loaded_at", T.TimestampNTZType()), T.StructField("_partition_date", T.DateType())]

    def load(schema, *cards):
        rows = [{"_loaded_at": dt.datetime(2026, 1, 1), "_partition_date": dt.date(2026, 1, 1), **card} for card in cards]
        full = T.StructType(stamps + [field for field in schema.fields if not field.name.startswith("_")])
        return spark.createDataFrame([tuple(row.get(name) for name in full.fieldNames()) for row in rows], full)

    sizes = []

    def measured(df):
        sizes.append(len(df._jdf.queryExecution().optimizedPlan().toString()))
        return materialize(df)

    monkeypatch.setattr(C, "materialize", measured)
    # Made-up cards.
    loads = {"printings": load(PRINTING_SCHEMA, {"id": "p1", "oracle_id": "a", "name": "A"}, {"id": "p2", "oracle_id": "b", "name": "B"}),
             "combo_cards": load(COMBO_CARD_SCHEMA)}
    assert {(r.oracle_id, r.change) for r in C.refresh_catalog(spark, loads, scratch).collect()} == {("a", "inserted"), ("b", "inserted")}
    assert max(sizes) < 100_000


@pytest.mark.parametrize("job", [reports.cards_matching_templates, reports.cheapest_combo_per_effect, reports.feed_disagreements,
                                 reports.card_format_rotation_forecast])
def test_jobs_run_on_odd_tables(spark, odd_dir, job):
    rows = job(spark, odd_dir).collect()
    assert len(rows) == len({tuple(r)[:2] for r in rows})
