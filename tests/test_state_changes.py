"""State intervals and restated counts on small made-up snapshots."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest

from fleetwise.plans.rules import FLEET_GROUPS
from fleetwise.plans.state_changes import build_fleet_count_restatements, build_maintenance_turnaround, build_vehicle_state_history
from fleetwise.sources.tables import read_table

SCHEMA = "id long, date date, loaded_at timestamp, vehicle_status_name string, group_id long, contact_id long, type_name string"


def _row(vehicle, day, status, loaded=None, contact=None):
    return vehicle, dt.date(2024, 1, day), dt.datetime(2024, 1, loaded or day, 12), status, 1, contact, "t"


@pytest.fixture(scope="module")
def snapshot(spark):
    rows = [
        _row(1, 1, "A"), _row(1, 2, "B"), _row(1, 2, "A", loaded=9), _row(1, 5, "A"), _row(1, 6, "A", contact=7), _row(1, 8, "A"),
        _row(2, 1, None), _row(2, 1, "a"), _row(2, 2, "A"), _row(3, 1, "A", loaded=4),
    ]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def test_intervals_cover_unchanged_states(snapshot):
    got = {(r.id, r.valid_from.day): (r.valid_to and r.valid_to.day, r.vehicle_status_name, r.contact_id, r.n_days)
           for r in build_vehicle_state_history(snapshot).collect()}
    assert got == {
        (1, 1): (5, "A", None, 3), (1, 6): (7, "A", 7, 1), (1, 8): (None, "A", None, 1),
        (2, 1): (1, "a", None, 1), (2, 2): (None, "A", None, 1), (3, 1): (None, "A", None, 1),
    }


def test_restated_counts(spark, snapshot):
    sold = "S18. Asset Sold"
    rows = [_row(1, 1, sold, loaded=2), _row(1, 1, None, loaded=3), _row(2, 1, sold), _row(2, 1, None), _row(3, 1, sold, loaded=5)]
    got = {r.fleet_group: (r.n_reported, r.n_final, r.change)
           for r in build_fleet_count_restatements(spark.createDataFrame(rows * 2, SCHEMA)).collect()}
    assert got == {"Sold Vehicles": (2, 2, 0), None: (0, 1, 1)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_maintenance_stays_match_walking_through_each_vehicle(spark, folder):
    snapshot = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "vehicle_snapshots")
    named = {status: name for name, statuses in FLEET_GROUPS for status in statuses}
    latest = {}
    for r in snapshot.select("id", "date", "loaded_at", "vehicle_status_name", "group_id").collect():
        version = (r.loaded_at, r[3] is not None, r[3] or "", r[4] is not None, r[4] or 0)
        latest[r.id, r.date] = max(latest.get((r.id, r.date), version), version)
    vehicles, stays = {}, {}
    for (vehicle, day), version in sorted(latest.items()):
        if named.get(version[2]):
            vehicles.setdefault(vehicle, []).append((day, named[version[2]], version[4] if version[3] else None))
    for days in vehicles.values():
        for i in range(1, len(days)):
            if days[i][1] == "In Maintenance" != days[i - 1][1]:
                after = next((d for d in days[i:] if d[1] != "In Maintenance"), None)
                back = after is not None and after[1] in ("Active Fleet", "Available Fleet")
                stays.setdefault((days[i][0].replace(day=1), days[i][2]), []).append((after, (after[0] - days[i][0]).days if back else None))
    expected = {key: (len(found), sum(a is None for a, _ in found), len(took := [n for _, n in found if n is not None]),
                      statistics.median(took) if took else None) for key, found in stays.items()}
    got = {(r.month, r.group_id): tuple(r)[2:] for r in build_maintenance_turnaround(snapshot).collect()}
    assert got == expected and expected
