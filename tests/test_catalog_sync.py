"""Mirroring a definition folder into a stored catalog copy, and publishing results under stable names."""

from __future__ import annotations

import os

import pytest

from fleetwise.operators.table_set import TableSet
from fleetwise.plans.catalog_sync import deployed_catalog, sync_definition_folder
from fleetwise.sources.tables import SCHEMAS


@pytest.fixture
def catalog(spark, tmp_path):
    """Made-up inventories: one dataset to keep, one without a folder, objects of another project."""
    rows = {
        "catalog_datasets": [("p", "ops", "EU", None), ("p", "old", "EU", None), ("raw", "src", "EU", None), ("raw", "old", "EU", None)],
        "catalog_objects": [("p", "ops", "kept", "VIEW", None, None), ("p", "ops", "orphan", "VIEW", None, None), ("p", "ops", "table", "TABLE", None, None),
                            ("p", "ops", "taken", "TABLE", None, None), ("p", "old", "gone", "VIEW", None, None), ("raw", "old", "stays", "TABLE", None, None)],
        "dataset_access": [("raw", "src", None, "view", None, "p", "ops", "kept"), ("raw", "src", None, "view", None, "p", "ops", "kept"),
                           ("p", "old", None, "view", None, "p", "ops", "kept"), ("p", "ops", "READER", "groupByEmail", "a@b", None, None, None)],
    }
    copy = TableSet(spark, str(tmp_path / "copy"))
    copy.commit({name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})
    return copy


def _folder(root, texts):
    for path, text in texts.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text)


def test_catalog_follows_the_folder(spark, catalog, tmp_path):
    root = tmp_path / "sql"
    texts = {"ops/kept.sql": "select 1 from raw.src.a join old.gone x", "ops/taken.sql": "select 1 from raw.src.b ", "new/_v.sql": "select 1 from raw.src.c "}
    _folder(root, texts)
    (root / "empty").mkdir()
    definitions, changes = sync_definition_folder(spark, str(root), catalog, "p")
    assert {(r.action, r.dataset, r.view_name) for r in changes.collect()} == {
        ("create_dataset", "new", None), ("create_dataset", "empty", None), ("create_view", "new", "_v"), ("update_view", "ops", "kept"),
        ("update_view", "ops", "taken"), ("drop_view", "ops", "orphan"), ("grant", "new", "_v"), ("drop_dataset", "old", None)}
    expected = {("ops", "kept", "VIEW", texts["ops/kept.sql"], 1), ("ops", "table", "TABLE", None, 0), ("ops", "taken", "TABLE", None, 0),
                ("new", "_v", "VIEW", texts["new/_v.sql"], 1), ("empty", None, None, None, 0)}
    assert {tuple(r) for r in deployed_catalog(catalog.read(), definitions, "p").collect()} == expected
    assert {(r.project, r.object_name) for r in catalog.read()["catalog_objects"].collect()} >= {("raw", "stays")}
    definitions, changes = sync_definition_folder(spark, str(root), catalog, "p")
    assert {r.action for r in changes.collect()} <= {"update_view", "grant"}
    assert {r.object_name for r in catalog.read(1)["catalog_objects"].collect()} >= {"orphan", "gone"}


def test_tables_change_together(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    assert tables.read() == {} and tables.version() is None
    one = spark.createDataFrame([(1, "x")], "`a b` int, s string")
    tables.commit({"one": one, "two": one})
    # What a run that stopped before its end leaves behind.
    os.makedirs(tmp_path / "commits" / "2")
    assert tables.version() == 1
    tables.commit({"two": one.limit(0)})
    read = tables.read()
    assert read["one"].collect() == one.collect() and read["one"].schema == one.schema and read["two"].count() == 0
    assert tables.read(1)["two"].count() == 1
