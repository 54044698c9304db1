"""From made-up JSON deliveries to published tables, whatever the form of the files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from manaflow.jobs.json_feeds import land_json_feeds, load_json_feeds, published_lookup
from manaflow.schemas import MANIFEST_SCHEMA
from manaflow.sources.deliveries import delivered_files, one_value_per_line, read_delivery

LOADS = ["20260105T060000000000", "20260205T060000000123", "20260305T060000000000"]
# Made-up cards and combos with odd texts.
CARDS = [
    {"id": f"p{i}", "oracle_id": f"c{i}", "name": name, "set": "s", "set_name": "Set", "rarity": "rare", "cmc": 2, "type_line": "Artifact",
     "color_identity": [], "keywords": [], "games": ["paper"], "prices": {"usd": "1.50"}, "legalities": {"commander": "legal"}, "released_at": "2020-01-01"}
    for i, name in enumerate(["Æther — Orb", "Plain, Card", " "])
]
COMBOS = [
    {"id": f"{i}-{i + 1}", "status": "OK", "identity": "C", "of": ["Æther — Orb", " plain, card", None], "uses": [], "description": "a\nb", "notes": "",
     "produces": [{"feature_id": i, "feature_name": "x", "quantity": 1}], "popularity": i, "legalities": {"modern": True}, "prices": {"tcgplayer": " "}}
    for i in range(7)
]


def write(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(content)


def deliver(folder, loads, lines, page_size):
    for load in loads:
        text = "\n".join(map(json.dumps, CARDS)) if lines else json.dumps(CARDS, indent=1, ensure_ascii=False)
        write(f"{folder}/printings/load={load}", "cards.json", text)
        pages = [COMBOS[i:i + page_size] for i in range(0, len(COMBOS), page_size)] + [[]]
        for number, records in enumerate(pages):
            page = {"count": len(COMBOS), "next": f"page {number + 1}" if number + 1 < len(pages) else None, "results": records}
            for copy in "ab" if number == 0 else "a":  # the first page is delivered twice
                write(f"{folder}/variants/load={load}", f"{number}{copy}.json", json.dumps(page, indent=None if lines else 2))


@pytest.fixture()
def manifest(spark):
    """Made-up fetches: the last one offers no file of all cards."""
    rows = [(dt.datetime(2026, month, 5), 0, kind, f"file {month}", None, 1, "", "") for month, kind in [(1, "default_cards"), (2, "default_cards"), (3, "rulings")]]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def rows(table):
    return sorted(map(repr, table.collect()))


def test_form_of_files_page_cuts_and_restarts_do_not_matter(spark, scratch, manifest):
    local = scratch.removeprefix("file:")
    deliver(f"{local}/one", LOADS, lines=True, page_size=100)
    deliver(f"{local}/two", LOADS[:1], lines=False, page_size=3)
    one, fetches = land_json_feeds(spark, f"{local}/one", manifest, f"{scratch}/raw1")
    land_json_feeds(spark, f"{local}/two", manifest, f"{scratch}/raw2")
    deliver(f"{local}/two", LOADS[1:], lines=False, page_size=2)
    for _ in range(2):
        two, _ = land_json_feeds(spark, f"{local}/two", manifest, f"{scratch}/raw2")
    assert rows(one["printings"]) == rows(two["printings"])
    assert rows(one["variants"]) == rows(two["variants"])
    assert len(rows(one["printings"])) == 2 * len(CARDS) and len(rows(one["variants"])) == 3 * len(COMBOS)
    assert sorted((r.fetched_at.month, r.status) for r in fetches.collect()) == [(1, "offered"), (2, "offered"), (3, "missing_file")]
    stamps = {r[0] for r in two["variants"].select("_loaded_at").distinct().collect()}
    assert dt.datetime(2026, 2, 5, 6, 0, 0, 123) in stamps


def test_records_that_do_not_fit_are_an_error(spark, scratch, manifest):
    local = scratch.removeprefix("file:")
    write(f"{local}/bad/features/load={LOADS[0]}", "0.json", json.dumps({"count": 1, "next": None, "results": [{"id": "seven"}]}))
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        land_json_feeds(spark, f"{local}/bad", manifest, f"{scratch}/raw")


def test_published_tables_are_found_by_name(spark, scratch, manifest):
    local = scratch.removeprefix("file:")
    deliver(f"{local}/given", LOADS, lines=True, page_size=4)
    for _ in range(2):
        load_json_feeds(spark, f"{local}/given", manifest, f"{scratch}/out", database="json_test")
        lookup = published_lookup(spark, "json_test").collect()
        assert len(lookup) == 2 * len(COMBOS) and {r.oracle_id for r in lookup} == {"c0", "c1"}
        assert spark.sql("SELECT count(*) FROM json_test.mart_card_catalog").first()[0] == len(CARDS)
        assert spark.sql("SELECT status FROM json_test.bulk_fetches WHERE download_uri IS NULL").first()[0] == "missing_file"


def test_compressed_files(spark, scratch):
    # Made-up records.
    rows = spark.range(3).selectExpr("id", "concat('card ', id) as name")
    rows.write.json(f"{scratch}/cards/load=20260101T000000000000", compression="gzip")
    assert all(one_value_per_line(spark, path) for path in delivered_files(spark, f"{scratch}/cards"))
    assert sorted((r.id, r.name) for r in read_delivery(spark, f"{scratch}/cards", rows.schema).collect()) == [(0, "card 0"), (1, "card 1"), (2, "card 2")]
