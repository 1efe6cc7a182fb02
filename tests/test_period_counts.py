"""Vehicle counts over periods from stored daily summaries, against counting the vehicles."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetwise.plans.period_counts import DailySummaries, build_daily_summaries, build_period_counts
from fleetwise.plans.rules import FLEET_GROUPS
from fleetwise.sources.tables import read_table
from tests.conftest import data_root


def _start(day, period):
    if period == "week":
        return day - dt.timedelta(days=day.weekday())
    return day.replace(day=1, month=day.month if period == "month" else (day.month - 1) // 3 * 3 + 1)


def test_counts_come_close_and_days_are_replaced_alone(spark, tmp_path):
    snapshot = read_table(spark, os.path.join(data_root(), "odd"), "vehicle_snapshots")
    days = {}
    for r in snapshot.select("id", "date", "loaded_at", "vehicle_status_name").collect():
        version = (r.loaded_at, r.vehicle_status_name is not None, r.vehicle_status_name or "")
        days[r.id, r.date] = max(days.get((r.id, r.date), version), version)
    summaries = DailySummaries(spark, str(tmp_path / "summaries"))
    summaries.replace(build_daily_summaries(snapshot))
    got = {(r.period, r.period_start, r.fleet_group): (r.n_vehicle_days, r.n_vehicles) for r in build_period_counts(summaries.read()).collect()}
    named = {status: name for name, statuses in FLEET_GROUPS for status in statuses}
    exact = {}
    for (vehicle, day), (_, known, status) in days.items():
        for period in ("week", "month", "quarter"):
            exact.setdefault((period, _start(day, period), named.get(status) if known else None), []).append(vehicle)
    assert set(got) == set(exact)
    for key, vehicles in exact.items():
        assert got[key][0] == len(vehicles) and abs(got[key][1] / len(set(vehicles)) - 1) < 0.05

    # One day is delivered anew without half of its vehicles.
    day = max(d for _, d in days)
    late = snapshot.where((F.col("date") != day) | (F.col("id") % 2 == 0))
    summaries.replace(build_daily_summaries(late.where(F.col("date") == day)), [day])
    anew = build_period_counts(build_daily_summaries(late))
    assert sorted(map(str, build_period_counts(summaries.read()).collect())) == sorted(map(str, anew.collect()))
