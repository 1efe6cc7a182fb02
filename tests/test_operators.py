"""Operators against brute-force Python versions, on inputs with a hot key and odd rows."""

from __future__ import annotations

import datetime as dt
import random
from fleetwise.operators.latest import latest_per_key
from fleetwise.operators.occurrence import first_occurrence_flags

D0 = dt.date(2024, 1, 1)


def _rows_with_hot_key(seed: int, n: int = 3000):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        # Entity 7 holds about half of all rows; some entities are NULL.
        entity = 7 if rng.random() < 0.5 else rng.choice([None, 1, 2, 3, 4, 5, 6, 8, 9])
        rows.append((entity, D0 + dt.timedelta(days=rng.randrange(20)), rng.randrange(6)))
    return rows


def test_first_occurrence_flags_match_brute_force(spark):
    rows = _rows_with_hot_key(1)
    df = spark.createDataFrame(rows, "contact long, day date, vehicle long")
    got = sorted(
        (r.contact is None, r.contact or 0, r.day, r.vehicle, str(r.flag))
        for r in first_occurrence_flags(df, "contact", ["day", "vehicle"], "flag",
                                        null_for_smallest_entity=True).collect()
    )
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    smallest = min(r[0] for r in rows if r[0] is not None)
    expected, seen = [], set()
    for contact, day, vehicle in ordered:
        if contact is None:
            flag = None
        elif contact in seen:
            flag = False
        else:
            seen.add(contact)
            flag = None if contact == smallest else True
        expected.append((contact is None, contact or 0, day, vehicle, str(flag)))
    assert got == sorted(expected)


def test_latest_per_key_keeps_greatest_version_and_collapses_copies(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(5), rng.choice(["x", "y", None])) for _ in range(500)]
    rows += rows[:50]  # exact copies
    df = spark.createDataFrame(rows, "k long, v long, payload string")
    got = {r.k: (r.v, r.payload) for r in latest_per_key(df, ["k"], "v").collect()}
    assert len(got) == len({r[0] for r in rows})
    for k, (v, payload) in got.items():
        assert v == max(r[1] for r in rows if r[0] == k)
        assert (k, v, payload) in rows
