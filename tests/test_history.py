"""Operator history on hand-worked cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from fleetwise.plans import history
from fleetwise.sources.tables import read_table
from tests.conftest import sf_dir, spark_rows

def _day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, 9, 0)


def test_hand_worked_history(spark):
    # Seven assignments over a ten-day calendar with as_of on day 6.
    rows = [
        (1, 1, 10, _day(1), None, _day(3), False, _day(3)),
        (2, 1, 20, _day(4), None, None, True, _day(4)),
        (3, 2, 30, _day(2), None, _day(5), False, _day(5)),
        (4, 2, 40, _day(4), None, None, True, _day(4)),
        (5, 3, 10, _day(5), None, None, True, _day(5)),
        (6, 4, 50, _day(5), None, _day(5), False, _day(5)),
        (7, 5, 60, _day(8), None, None, True, _day(8)),
    ]
    from fleetwise.sources.tables import SCHEMAS

    assignments = spark.createDataFrame(rows, SCHEMAS["vehicle_assignments"])
    calendar = spark.createDataFrame(
        [(dt.date(2024, 1, d), 2024, 1, 1, False) for d in range(1, 11)], SCHEMAS["day_calendar"]
    )
    got = {
        (r.vehicle_id, r.date.day): r.historical_operator_count
        for r in history.build_operator_history(assignments, calendar, "2024-01-06").collect()
    }
    expected = {
        (1, 1): 1, (1, 2): 1, (1, 3): 1, (1, 4): 2, (1, 5): 2, (1, 6): 2,
        (2, 2): 2, (2, 3): 2, (2, 5): 3, (2, 6): 3,
        (3, 5): 1, (3, 6): 1,
        (4, 5): 1, (4, 6): 1,
    }
    assert got == expected


def test_history_never_decreases(spark):
    df = history.operator_count_monotonic_check(spark, sf_dir("sf0.01"))
    assert df.count() == 0


@pytest.mark.parametrize("job", [history.operator_history, history.ambiguous_vehicle_days, history.contact_first_day_flag],
                         ids=lambda f: f.__name__)
def test_larger_fleets_get_more_tasks(spark, monkeypatch, job):
    before = spark_rows(job(spark, sf_dir("sf0.001")))
    monkeypatch.setattr(history, "DAYS_PER_TASK", 500)
    assignments = read_table(spark, sf_dir("sf0.001"), "vehicle_assignments")
    partitions = history.day_partitions(assignments)
    assert partitions > 8
    assert spark_rows(job(spark, sf_dir("sf0.001"))) == before
    table = history.build_contact_first_day_flag(
        history.build_assignment_days(assignments, read_table(spark, sf_dir("sf0.001"), "day_calendar"), partitions=partitions), partitions)
    plan = table._jdf.queryExecution().executedPlan().toString()
    by_day = re.findall(r"hashpartitioning\(contact_id#\d+L, date#\d+, vehicle_id#\d+L, (\d+)\)", plan)
    assert by_day and set(by_day) == {str(partitions)}


def test_falling_counts_are_found_in_any_number_of_partitions(spark):
    rows = [(v, dt.date(2024, 1, d), n) for v in range(20) for d, n in enumerate([1, 3, 2, 3, 0], 1)]
    counts = spark.createDataFrame(rows, "vehicle_id long, date date, historical_operator_count long")
    for partitions in (None, 13):
        found = history.build_operator_count_monotonic_check(counts, partitions).collect()
        assert sorted((r.vehicle_id, r.date.day, r.prev_max) for r in found) == [(v, d, 3) for v in range(20) for d in (3, 5)]
