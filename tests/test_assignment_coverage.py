"""Retention and overlap reports against listing every covered day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetwise.operators.coverage import coverage_steps, disjoint_pieces
from fleetwise.plans.assignment_coverage import build_assignment_overlap_periods, build_contact_retention_cohorts
from fleetwise.sources.tables import SCHEMAS

AS_OF = dt.date(2024, 3, 10)
DAY = dt.timedelta(days=1)


def _rows(seed, n, vehicles=4, contacts=6):
    rng, rows = random.Random(seed), []
    for i in range(n):
        start = dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 460), hours=rng.randint(0, 23))
        end = start + dt.timedelta(days=rng.choice([0, 1, 3, 20, 90]))
        current = rng.choice([True, False, False, None])
        contact = rng.choice([None, *range(contacts)])
        rows.append((i // 2, rng.randrange(vehicles), contact, start, start, rng.choice([end, end, None]), current, start))
    return rows + rows[:3]


def _days(row):
    start = row[3].date()
    end = AS_OF if row[6] else row[5] and row[5].date() - DAY
    return {start + i * DAY for i in range((min(end, AS_OF) - start).days + 1)} if end else set()


@pytest.mark.parametrize("seed,n", [(1, 60), (2, 12), (3, 200), (4, 0)])
def test_overlap_periods(spark, seed, n):
    rows, expected = _rows(seed, n) if n else [], []
    for vehicle in {r[1] for r in rows}:
        own = [(r, _days(r)) for r in rows if r[1] == vehicle]
        count = {}
        for _, days in own:
            for day in days:
                count[day] = count.get(day, 0) + 1
        crowded = sorted(d for d, k in count.items() if k > 1)
        while crowded:
            period = [crowded.pop(0)]
            while crowded and crowded[0] == period[-1] + DAY:
                period.append(crowded.pop(0))
            there = [r for r, days in own if days & set(period)]
            expected.append((vehicle, period[0], period[-1], max(count[d] for d in period), len({r[0] for r in there}),
                             len({r[2] for r in there} - {None})))
    got = build_assignment_overlap_periods(spark.createDataFrame(rows, SCHEMAS["vehicle_assignments"]), AS_OF).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert n < 50 or len(expected) > 2


@pytest.mark.parametrize("seed,n", [(5, 40), (6, 150), (7, 0)])
def test_retention_cohorts(spark, seed, n):
    rows = _rows(seed, n, contacts=25) if n else []
    months = {}
    for r in rows:
        if r[2] is not None:
            months.setdefault(r[2], set()).update(d.replace(day=1) for d in _days(r))
    months = {c: m for c, m in months.items() if m}
    expected = []
    for cohort in {min(m) for m in months.values()}:
        members, month, since = [m for m in months.values() if min(m) == cohort], cohort, 0
        while month <= AS_OF:
            active = sum(month in m for m in members)
            expected.append((cohort, month, since, len(members), active, active / len(members)))
            month, since = (month + 31 * DAY).replace(day=1), since + 1
    got = build_contact_retention_cohorts(spark.createDataFrame(rows, SCHEMAS["vehicle_assignments"]), AS_OF).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert all(r.retention == 1 for r in got if r.months_since == 0)


def test_pieces_cover_each_number_once(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(3), a := rng.randint(0, 60), a + rng.randint(-2, 12)) for _ in range(80)]
    df = spark.createDataFrame(rows, "k int, a int, b int")
    listed = [(r.k, x) for r in disjoint_pieces(df, ["k"], "a", "b").collect() for x in range(r.a, r.b + 1)]
    assert sorted(listed) == sorted({(k, x) for k, a, b in rows for x in range(a, b + 1)})
    steps = {(r.k, r["at"]): r.n for r in coverage_steps(df, ["k"], "a", "b").collect()}
    for (k, at), n in steps.items():
        assert n == sum(a <= at <= b for key, a, b in rows if key == k)
