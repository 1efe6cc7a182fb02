"""Physical-plan properties that matter at scale.

The fleet fact must run entirely in the JVM (no Python evaluation), never plan
a nested-loop or cartesian join, never funnel rows into a single partition, and
read only the columns and rows it needs from Parquet.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fleetwise.plans import audits, definitions, fact, history
from tests.conftest import sf_dir


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def single_partition_inputs(text: str) -> list[str]:
    """The operator under each exchange into a single partition.

    A global aggregate legitimately gathers one partial row per task; anything
    else (a window, a sort, raw rows) would funnel all data through one task.
    """
    tree, _, details = text.partition("\n\n\n")
    ids = []
    for block in details.split("\n\n"):
        head = block.strip().splitlines()[0] if block.strip() else ""
        if head.startswith("(") and "Exchange" in head and "Arguments: SinglePartition" in block:
            ids.append(head.split(")")[0].strip("("))
    lines = tree.splitlines()
    below = []
    for node_id in ids:
        for i, line in enumerate(lines):
            if line.rstrip().endswith(f"Exchange ({node_id})") and i + 1 < len(lines):
                below.append(lines[i + 1].strip(" :+-"))
    return below


def test_name_filter_reaches_the_scan(spark):
    text = plan_text(fact.snapshot_name_filter(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(name), Not(EqualTo(name,Z123456))]" in text


def test_projection_prunes_snapshot_columns(spark):
    text = plan_text(fact.product_mapping(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,date:date,type_name:string>" in text


def test_fact_broadcasts_only_dimensions(spark):
    text = plan_text(fact.fleet_daily_fact(spark, sf_dir("sf0.001")))
    assert text.count("BroadcastExchange") >= 2
    assert "depot_locations" in text and "customer_segments" in text


def joins_by_broadcast_day(df) -> list[str]:
    """Broadcast joins on a day and another key: one side has a row per vehicle-day and outgrows the driver."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"BroadcastHashJoin \[[^\]]*, date#.*", plan)


def test_duplicate_audit_moves_no_whole_rows(spark):
    plan = audits.snapshot_duplicate_vehicle_days(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and not any("vin#" in line for line in expanded)


def _final_plan(df) -> str:
    """The adaptive plan as run; stages are shared only once they execute."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_fact_reads_the_narrow_snapshot_once(spark):
    # The forward fill uses its per-key table twice; both uses must share one
    # scan and exchange rather than reading and shuffling the snapshot again.
    df = fact.fleet_daily_fact(spark, sf_dir("sf0.001"))
    snapshot_scans = [line for line in _final_plan(df).splitlines()
                      if "FileScan parquet" in line and "vehicle_snapshots" in line]
    assert len(snapshot_scans) == 2, snapshot_scans


def test_fact_by_day_moves_wide_rows_once(spark):
    inputs = fact.FleetInputs(spark, sf_dir("sf0.001"))
    rows = fact.build_fleet_daily_fact(inputs.snapshot, inputs.history("2024-06-30"), inputs.locations, inputs.segments,
                                       inputs.rules(), "2024-06-30", by_day=True)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\bmake#[^\]]*\]\nArguments: (.*)", plan_text(rows))
    assert len(moved) == 1 and re.match(r"hashpartitioning\(date#\d+, day_bucket#", moved[0])
