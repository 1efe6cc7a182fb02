"""Streaming merges: equal to their batch definitions, and restartable without loss or duplicates."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fleetwise.operators.latest import latest_per_key
from fleetwise.plans.fact import fleet_daily_fact
from fleetwise.sources.tables import read_table
from fleetwise.streaming.latest_version import (
    assignment_latest_version,
    snapshot_latest_version,
    snapshot_table,
)
from tests.conftest import sf_dir, spark_rows


def _split_into_files(spark, base, name, parts, target):
    """Copy a table into ``parts`` files of a folder named like the table, in delivery order."""
    df = read_table(spark, base, name)
    out = os.path.join(target, f"{name}.parquet")
    df.repartition(parts).write.parquet(out)
    return sorted(f for f in os.listdir(out) if f.endswith(".parquet")), out


def _keys(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_snapshot_latest_version_matches_batch(spark):
    base = sf_dir("odd")
    got = snapshot_latest_version(spark, base)
    expected = latest_per_key(read_table(spark, base, "vehicle_snapshots"), ["id", "date"], "loaded_at")
    assert got.count() == got.select("id", "date").distinct().count()
    assert _keys(got, ["id", "date", "loaded_at"]) == _keys(expected, ["id", "date", "loaded_at"])
    # Every kept row is one of the input rows.
    assert got.exceptAll(read_table(spark, base, "vehicle_snapshots")).count() == 0


def test_snapshot_stream_resumes_after_stop(spark):
    base = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="resume-")
    files, folder = _split_into_files(spark, base, "vehicle_snapshots", 4, os.path.join(work, "all"))
    source = os.path.join(work, "source", "vehicle_snapshots.parquet")
    os.makedirs(source)
    root = os.path.join(work, "state")
    # First run sees two files and stops; the second run sees all four.
    for f in files[:2]:
        os.link(os.path.join(folder, f), os.path.join(source, f))
    first = snapshot_latest_version(spark, os.path.dirname(source), root=root, max_files_per_trigger=1)
    assert first.count() > 0
    for f in files[2:]:
        os.link(os.path.join(folder, f), os.path.join(source, f))
    second = snapshot_latest_version(spark, os.path.dirname(source), root=root, max_files_per_trigger=1)
    expected = latest_per_key(read_table(spark, base, "vehicle_snapshots"), ["id", "date"], "loaded_at")
    assert _keys(second, ["id", "date", "loaded_at"]) == _keys(expected, ["id", "date", "loaded_at"])


def test_replayed_batch_changes_nothing(spark):
    base = sf_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="replay-")
    table = snapshot_table(spark, root)
    batch = read_table(spark, base, "vehicle_snapshots")
    table.merge(batch)
    once = spark_rows(table.read())
    table.merge(batch)
    assert spark_rows(table.read()) == once


def test_older_version_never_replaces_newer(spark):
    base = sf_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="older-")
    table = snapshot_table(spark, root)
    rows = read_table(spark, base, "vehicle_snapshots")
    newer = rows.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    table.merge(newer)
    table.merge(rows.withColumn("name", F.lit("stale")))
    assert table.read().where(F.col("name") == "stale").count() == 0


def test_assignment_latest_version_matches_batch(spark):
    base = sf_dir("odd")
    got = assignment_latest_version(spark, base)
    expected = latest_per_key(read_table(spark, base, "vehicle_assignments"), ["assignment_id"], "updated_at")
    assert got.count() == got.select("assignment_id").distinct().count()
    assert _keys(got, ["assignment_id", "updated_at"]) == _keys(expected, ["assignment_id", "updated_at"])
    assert got.exceptAll(read_table(spark, base, "vehicle_assignments")).count() == 0
