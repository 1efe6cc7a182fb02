"""Shared fixtures: one local Spark session, DuckDB over the same tables, and comparison helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from fleetwise.session import build_session
from fleetwise.sources.tables import SCHEMAS

TABLES = list(SCHEMAS)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetwise-tests-")
    session = build_session(
        app_name="fleetwise-tests",
        master="local[8]",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra_conf={"spark.driver.memory": "8g", "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    yield session
    session.stop()


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if not isinstance(v, float) else (False, "float", v) for v in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    assert [c.lower() for c in got] == [c.lower() for c in columns], (got, columns)
    return normalize(rel.fetchall())


def assert_same_rows(df, con, sql: str):
    expected = duck_rows(con, sql, df.columns)
    actual = spark_rows(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(f"rows differ; missing={missing} extra={extra}")
