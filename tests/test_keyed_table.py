"""The upserted table: reading by URI, and stops between the steps of a merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from fleetwise.sources.tables import SCHEMAS
from fleetwise.streaming.latest_version import assignment_latest_version, assignment_table


def _batch(spark, versions):
    rows = [(i, 1, 2, dt.datetime(2024, 1, 1), None, None, True, dt.datetime(2024, 1, day)) for i, day in versions]
    return spark.createDataFrame(rows, SCHEMAS["vehicle_assignments"])


def _days(table):
    return sorted((r.assignment_id, r.updated_at.day) for r in table.read().collect())


def test_table_folder_given_by_uri_streams_all_rows(spark, tmp_path):
    _batch(spark, [(i, 1) for i in range(20)]).repartition(3).write.parquet(str(tmp_path / "in" / "vehicle_assignments.parquet"))
    by_path = assignment_latest_version(spark, str(tmp_path / "in"), str(tmp_path / "a"))
    by_uri = assignment_latest_version(spark, f"file://{tmp_path}/in", str(tmp_path / "b"))
    assert by_path.count() == by_uri.count() == 20


@pytest.mark.parametrize("stop_at", ["data", "manifests"])
def test_a_stopped_merge_loses_nothing(spark, tmp_path, monkeypatch, stop_at):
    from pyspark.sql import DataFrameWriter

    table = assignment_table(spark, str(tmp_path), width=10)
    table.merge(_batch(spark, [(i, 1) for i in range(30)]))
    write = DataFrameWriter.parquet

    def stopped(self, path, *args, **kwargs):
        if f"/{stop_at}/" in path:
            raise KeyboardInterrupt
        write(self, path, *args, **kwargs)

    batch = _batch(spark, [(5, 3), (40, 2)])
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopped)
        with pytest.raises(KeyboardInterrupt):
            table.merge(batch)
    assert _days(table) == [(i, 1) for i in range(30)]
    for _ in range(2):
        assignment_table(spark, str(tmp_path), width=10).merge(batch)
        assert _days(table) == [(i, 3 if i == 5 else 1) for i in range(30)] + [(40, 2)]


def test_a_merge_moves_whole_rows_once(spark, tmp_path, monkeypatch):
    plans = []
    write = DataFrameWriter.partitionBy

    def record(writer, *columns):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record)
    assignment_table(spark, str(tmp_path)).merge(_batch(spark, [(1, 2), (1, 3), (2, 1)]))
    assert [plan.count("Exchange ") for plan in plans] == [1]
