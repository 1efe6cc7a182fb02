"""Handovers from a stream that is stopped, resumed and corrected, against the whole snapshot at once."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from fleetwise.sources.tables import SCHEMAS, read_table
from fleetwise.streaming.handovers import vehicle_handovers
from tests.conftest import sf_dir


def _by_hand(rows):
    latest = {}
    for r in rows:
        holder = r["contact_id"] if r["historically_current"] else None
        version = (r["loaded_at"], holder is not None, holder or 0)
        latest[r["id"], r["date"]] = max(latest.get((r["id"], r["date"]), version), version)
    found, last = [], {}
    for (vehicle, day), (_, held, holder) in sorted(latest.items()):
        if held:
            before = last.get(vehicle)
            if before and before[0] != holder:
                found.append((vehicle, day, before[0], holder, before[1], (day - before[1]).days - 1))
            last[vehicle] = (holder, day)
    return found


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_whole_snapshot(spark):
    snapshot = read_table(spark, sf_dir("sf0.001"), "vehicle_snapshots")
    expected = _by_hand(snapshot.select("id", "date", "loaded_at", "historically_current", "contact_id").collect())
    assert expected and _rows(vehicle_handovers(spark, sf_dir("sf0.001"))) == expected


def test_late_and_corrected_rows_after_restarts(spark):
    rng, work = random.Random(3), tempfile.mkdtemp(prefix="handovers-")
    folder, names = os.path.join(work, "vehicle_snapshots.parquet"), ["id", "date", "loaded_at", "historically_current", "contact_id"]
    schema, seen = SCHEMAS["vehicle_snapshots"], []
    for _ in range(4):
        # Few vehicles, days, times and contacts, so that rows often correct others or tie with them. Some ids exceed 2**53.
        rows = [dict(zip(names, (rng.randrange(4), dt.date(2024, 1, 1 + rng.randrange(12)), dt.datetime(2024, 2, 1 + rng.randrange(5)),
                                 rng.choice([True, True, True, False, None]), rng.choice([None, 1, 2, 2**60, 2**60 + 1])))) for _ in range(25)]
        seen += rows
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows + rows[:3]], schema).coalesce(1).write.mode("append").parquet(folder)
        assert _rows(vehicle_handovers(spark, work, root=os.path.join(work, "state"))) == _by_hand(seen)
