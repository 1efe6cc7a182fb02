"""Column rules of the fleet fact and catalog decisions, each worked out by hand for a few rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetwise.plans import catalog, rules
from fleetwise.sources.tables import SCHEMAS

AS_OF = "2024-07-01"
RULES = rules.FleetRules(moped_makes=["Hummer"], cargo_makes=["Packer"], house_makes=["Own"])


def _applied(spark, schema, rows, *columns):
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "i int, " + schema)
    return [tuple(r)[1:] for r in df.select("i", *columns).orderBy("i").collect()]


@pytest.mark.parametrize("vehicle_type,expected", [
    ("B2B|Rent", "Rent"), ("B2B|RTO", "RTO"), ("B2B|Buffer-Paid", "Buffer"), ("B2B|Buy", "Sale"), ("B2B|Maintenance", "Maintenance Only"),
    ("B2B|Buy-Maintenance", "Sale & Maintenance Contract"), ("B2B|Buffer-Unpaid", "Not Allocated"), ("b2b|rent", "Not Allocated"), (None, "Not Allocated")])
def test_product_follows_the_type(spark, vehicle_type, expected):
    assert _applied(spark, "t string", [(vehicle_type,)], rules.product(F.col("t"))) == [(expected,)]


def test_sku_and_model_labels(spark):
    make, model = F.col("make"), F.col("model")
    got = _applied(spark, "make string, model string", [("Hummer", "S"), ("Packer", None), ("Own", "1"), ("Other", "2"), ("hummer", "S"), (None, "x")],
                   rules.vehicle_sku(make, RULES), rules.make_model(make, model, RULES), rules.make_model_detail(make, model))
    assert got == [("Moped", "Hummer S", "Hummer S"), ("Cargo Bike", None, None), ("Bike", "Own 1", "Own 1"), ("Bike", "Third Party Bike", "Other 2"),
                   ("Bike", "Third Party Bike", "hummer S"), ("Bike", "Third Party Bike", None)]


def test_identifiers_and_archive_mark(spark):
    schema = "vin string, supplier_serial_number string, iot_device_type string, iot_serial_number string, archived_at timestamp_ntz"
    later = dt.datetime(2030, 1, 1)
    got = _applied(spark, schema, [("", " ", None, "x", None), ("V", "", "T", "", later)], *rules.identifier_columns(), rules.is_archived(F.col("archived_at")))
    assert got == [(None, " ", None, "x", False), ("V", None, "T", None, True)]


def test_operator_depends_on_the_assignment_being_current(spark):
    got = _applied(spark, "current boolean, contact string", [(True, "Ann"), (True, None), (False, "Ann"), (None, "Ann")],
                   rules.fleetio_operator(F.col("current"), F.col("contact")))
    assert got == [("Ann",), (None,), ("Unassigned",), (None,)]


def test_age_counts_days_up_to_today(spark):
    day = dt.date(2024, 7, 1)
    got = _applied(spark, "d date", [(day,), (day - dt.timedelta(days=366),), (day + dt.timedelta(days=1),), (None,)], rules.vehicle_age_days(F.col("d"), AS_OF))
    assert got == [(0,), (366,), (None,), (None,)]


@pytest.fixture
def decided(spark):
    """Made-up definitions and inventories: a new view, a known one, a name that a table holds, an orphan and two stray datasets."""
    definitions = spark.createDataFrame([("a", "new", "", ""), ("a", "known", "", ""), ("a", "taken", "", "")],
                                        "dataset string, view_name string, sql_text string, path string")
    objects = spark.createDataFrame([
        ("p", "a", "known", "VIEW", None, None), ("p", "a", "taken", "TABLE", None, None), ("p", "a", "orphan", "VIEW", None, None),
        ("p", "a", "data", "TABLE", None, None), ("p", "stray", "x", "VIEW", None, None), ("q", "a", "new", "VIEW", None, None)], SCHEMAS["catalog_objects"])
    datasets = spark.createDataFrame([("p", "a", "EU", None), ("p", "stray", "EU", None), ("q", "b", "EU", None)], SCHEMAS["catalog_datasets"])
    managed = spark.createDataFrame([("a",), ("b",)], "dataset string")
    return definitions, objects, datasets, managed


def test_upserts_and_drift(decided):
    definitions, objects, datasets, managed = decided
    upserts = {tuple(r) for r in catalog.build_view_upsert_plan(definitions, objects, "p").collect()}
    assert upserts == {("a", "new", "create_view", None), ("a", "known", "update_view", "VIEW"), ("a", "taken", "update_view", "TABLE")}
    drift = {tuple(r) for r in catalog.build_view_drift(definitions, managed, objects, "p").collect()}
    assert drift == {("a", "orphan", "drop_view"), ("a", "new", "missing_view"), ("a", "taken", "missing_view")}
    found = {tuple(r) for r in catalog.build_dataset_drift(managed, datasets, objects, "p").collect()}
    assert found == {("a", "keep", 4), ("b", "create_dataset", 0), ("stray", "drop_dataset", 1)}


def test_grants_and_the_order_of_steps(spark, decided):
    definitions, objects, datasets, managed = decided
    lineage = spark.createDataFrame(
        [("a", "new", 0, "q", "b", "t"), ("a", "new", 1, "q", "b", "u"), ("a", "known", 0, "q", "b", "t"), ("a", "taken", 0, "q", "b", "t")],
        "dataset string, view_name string, position int, dep_project string, dep_dataset string, dep_table string")
    access = spark.createDataFrame([("q", "b", None, "view", None, "p", "a", "known"), ("q", "b", "READER", "groupByEmail", "x@y", "p", "a", "new")],
                                   SCHEMAS["dataset_access"])
    missing = sorted(tuple(r) for r in catalog.build_missing_view_grants(lineage, access, "p").collect())
    assert missing == [("q", "b", "p", "a", "new"), ("q", "b", "p", "a", "taken")]
    steps = {tuple(r) for r in catalog.build_view_sync_change_set(managed, definitions, lineage, objects, datasets, access, "p").collect()}
    # A table in a view's place gets no grant.
    assert steps == {(1, "create_dataset", "b", None, None), (2, "create_view", "a", "new", None), (2, "update_view", "a", "known", None),
                     (2, "update_view", "a", "taken", None), (3, "drop_view", "a", "orphan", None), (4, "grant", "a", "new", "q.b"),
                     (5, "drop_dataset", "stray", None, None)}
