"""Feed validation rules and quarantine routing on made-up rows."""

from __future__ import annotations

import datetime as dt

from manaflow.plans import quality as Q

SCHEMA = ("_loaded_at timestamp_ntz, _partition_date date, id string, oracle_id string, released_at string, "
          "legalities struct<commander:string, modern:string>, prices struct<usd:string, eur:string>")
TS, DAY = dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)

# Made-up raw printings, each breaking one or more rules.
ROWS = [
    (TS, DAY, "ok", "c1", "2024-01-01", ("legal", "banned"), ("1.00", None)),
    (TS, DAY, "ok", "c1", "2024-01-01", ("legal", "banned"), ("1.00", None)),
    (TS, DAY, "no-card", None, "2024-01-01", ("legal", "legal"), ("1.00", None)),
    (TS, DAY, "blank", "c2", "2024-01-01", ("legal", ""), ("  ", None)),
    (TS, DAY, "bad-price", "c3", "2024-02-30", None, ("1,00", "abc")),
    (TS, DAY, "undated", "c4", None, ("weird", None), (None, None)),
]


def test_rule_counts_and_quarantine(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    counts, quarantine, passed = Q.validate_primary_feed(df)
    got = {r.rule: r.rows for r in counts.collect()}
    assert got == {
        "missing_oracle_id": 1, "blank_price": 1, "bad_price": 1, "missing_release_date": 1,
        "bad_release_date": 1, "unknown_status": 2, "missing_legalities": 1, "repeated_row": 1,
    }
    rules = {r.id: sorted(r.rules) for r in quarantine.collect()}
    assert rules == {"no-card": ["missing_oracle_id"], "bad-price": ["bad_price", "bad_release_date"]}
    assert sorted(r.id for r in passed.collect()) == ["blank", "ok", "ok", "undated"]
    assert passed.columns == df.columns
