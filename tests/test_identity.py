"""Vehicle identity groups against a search id by id."""

from __future__ import annotations

import datetime as dt
import random

from fleetwise.plans.identity import build_vehicle_identity_groups

SCHEMA = "id long, date date, vin string, supplier_serial_number string"
DAY = dt.date(2024, 1, 1)


def _keys(spark, rows):
    return {r.id: (r.vehicle_key, r.n_ids, r.first_day, r.last_day) for r in build_vehicle_identity_groups(spark.createDataFrame(rows, SCHEMA)).collect()}


def _by_hand(rows):
    keys = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if any(x and x.strip() and x == y for x, y in zip(a[2:], b[2:])) and keys[a[0]] > keys[b[0]]:
                    keys[a[0]], changed = keys[b[0]], True
    days = {k: [r[1] for r in rows if keys[r[0]] == k] for k in keys.values()}
    return {i: (k, sum(x == k for x in keys.values()), min(days[k]), max(days[k])) for i, k in keys.items()}


def test_random_snapshots(spark):
    rng = random.Random(7)
    numbers = [None, "", " ", "\u00a0", " \t"] + [f"F{i}" for i in range(45)]
    rows = [(rng.randrange(60), DAY + dt.timedelta(rng.randrange(30)), rng.choice(numbers), rng.choice(numbers)) for _ in range(70)]
    assert _keys(spark, rows + rows[:5]) == _by_hand(rows)


def test_kinds_of_numbers_stay_apart_and_links_pass_on(spark):
    later = DAY + dt.timedelta(9)
    rows = [(5, DAY, "A", "B"), (4, later, "B", "A"), (3, DAY, "A", None), (2, later, "C", "D"), (3, DAY, "C", ""), (9, DAY, "a", " A")]
    assert _keys(spark, rows) == {5: (2, 3, DAY, later), 3: (2, 3, DAY, later), 2: (2, 3, DAY, later), 4: (4, 1, later, later), 9: (9, 1, DAY, DAY)}


def test_no_rows(spark):
    assert _keys(spark, []) == {}
