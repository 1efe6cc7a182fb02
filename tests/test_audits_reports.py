"""Data-quality audits against SQL, and distinct counts."""

from __future__ import annotations

import pytest

from fleetwise.operators.distinct_counts import distinct_per_group
from fleetwise.plans import audits, audits_sql
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    ("snapshot_duplicate_vehicle_days", audits.snapshot_duplicate_vehicle_days,
     audits_sql.SNAPSHOT_DUPLICATE_VEHICLE_DAYS_SQL),
    ("location_key_audit", audits.location_key_audit, audits_sql.LOCATION_KEY_AUDIT_SQL),
    ("segment_key_collisions", audits.segment_key_collisions, audits_sql.SEGMENT_KEY_COLLISIONS_SQL),
    ("assignment_anomalies", audits.assignment_anomalies, audits_sql.ASSIGNMENT_ANOMALIES_SQL),
    ("snapshot_assignment_mismatch", audits.snapshot_assignment_mismatch,
     audits_sql.SNAPSHOT_ASSIGNMENT_MISMATCH_SQL),
    ("snapshot_load_latency", audits.snapshot_load_latency, audits_sql.SNAPSHOT_LOAD_LATENCY_SQL),
    ("snapshot_name_collisions", audits.snapshot_name_collisions, audits_sql.SNAPSHOT_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data, name, job, sql):
    base = sf_dir(data)
    assert_same_rows(job(spark, base), duck_for(base), sql)


def test_distinct_counts(spark):
    # One group of 50,000 distinct values and many tiny groups with repeats.
    big = spark.range(0, 50_000).selectExpr("'big' AS g", "id AS v")
    small = spark.range(0, 3_000).selectExpr("CAST(id % 300 AS STRING) AS g", "id % 7 AS v")
    df = big.unionByName(small)
    got = {r.g: r.n for r in distinct_per_group(df, ["g"], "v", "n").collect()}
    assert got["big"] == 50_000
    for g in range(300):
        assert got[str(g)] == len({i % 7 for i in range(3_000) if i % 300 == g})
