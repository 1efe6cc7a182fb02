"""Hand-worked cases for the fleet rules, one change at a time from a base row.

The base vehicle is named Z1, active (status S10), on a B2B rental type, held by
the contact "[B2B] | C0 | Elm" with operator count 1, current, not archived,
and assigned ten days before as_of. Contacts, customers and makes are invented.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetwise.plans.fact import build_fleet_daily_fact
from fleetwise.plans.rules import FleetRules
from fleetwise.sources.tables import SCHEMAS

AS_OF = "2024-03-01"
DAY = dt.date(2024, 2, 20)
RULES = FleetRules(
    contract_contacts=["[B2B] | C0 | Alder"],
    resale_contacts=["[B2B] | C0 | Cedar"],
    excluded_contacts=["[B2B] | C1 | NoService"],
    moped_makes=["Vmo"],
    cargo_makes=["Haul"],
    house_makes=["HouseA"],
)


def base_row(**changes):
    row = {name: None for name in SCHEMAS["vehicle_snapshots"].fieldNames()}
    row.update(
        id=1, date=DAY, name="Z1", group_id=1, contact_full_name="[B2B] | C0 | Elm", type_name="B2B|Rent",
        make="HouseA", model="M1", vehicle_status_name="S10. Active", historically_current=True,
        vehicle_created_at=dt.datetime(2023, 1, 1), vehicle_assignment_created_at=dt.datetime(2024, 2, 20, 9),
        loaded_at=dt.datetime(2024, 2, 21),
    )
    row.update(changes)
    return row


def run(spark, rows, counts=None, locations=None, segments=None, as_of=AS_OF):
    schema = SCHEMAS["vehicle_snapshots"]
    snapshot = spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)
    if counts is None:
        counts = [(r["id"], r["date"], 1) for r in rows]
    history = spark.createDataFrame(counts, "vehicle_id long, date date, historical_operator_count long")
    loc_names = SCHEMAS["depot_locations"].fieldNames()
    if locations is None:
        loc = dict.fromkeys(loc_names)
        loc.update(group_id=1, country_short="C0", site_owner="Own", site="Site A", maintenance_type="Onsite")
        locations = [loc]
    locs = spark.createDataFrame([tuple(r[c] for c in loc_names) for r in locations], SCHEMAS["depot_locations"])
    segs = spark.createDataFrame(segments if segments is not None else [("elm", "C0", "SEG-1")],
                                 SCHEMAS["customer_segments"])
    out = build_fleet_daily_fact(snapshot, history, locs, segs, RULES, as_of)
    return sorted((r.asDict() for r in out.collect()), key=lambda d: (d["date_snapshot"], d["vehicle_id"]))


FLAGS = ["customer_uptime_numerator", "customer_uptime_denominator", "true_uptime_numerator",
         "true_uptime_denominator", "is_new_vehicle", "is_live", "is_current_fleet", "is_vehicles_moved_b2b"]


def flags(row):
    return {f: row[f] for f in FLAGS}


def test_base_row(spark):
    (row,) = run(spark, [base_row()])
    assert (row["b2x"], row["customer"], row["product_family"], row["fleet_group"]) == (
        "B2B", "Elm", "Rental", "Active Fleet")
    assert row["b2x_segment"] == "SEG-1" and row["location"] == "C0 - Own - Site A"
    assert flags(row) == {f: f != "is_new_vehicle" for f in FLAGS}


def test_null_contact(spark):
    (row,) = run(spark, [base_row(contact_full_name=None)])
    assert row["b2x"] == "Unassigned" and row["customer"] is None
    assert not any(row[f] for f in FLAGS[:4]) and row["is_live"] is False
    assert row["is_vehicles_moved_b2b"] is None


def test_previous_contact_is_forward_filled(spark):
    rows = run(spark, [base_row(), base_row(date=DAY + dt.timedelta(days=1), contact_full_name=None)])
    assert (rows[1]["b2x_previous"], rows[1]["customer_previous"]) == ("B2B", "Elm")
    assert rows[1]["b2x"] == "Unassigned"


def test_b2b_name_without_customer(spark):
    (row,) = run(spark, [base_row(contact_full_name="[B2B] | solo")])
    assert row["b2x"] == "B2B" and row["customer"] is None
    assert not any(row[f] for f in FLAGS[:4]) and row["is_vehicles_moved_b2b"] is True


def test_marker_not_at_start(spark):
    (row,) = run(spark, [base_row(contact_full_name="x [B2B] | C0 | Elm", type_name="1-rent")])
    assert row["b2x"] == "B2C" and row["product_family"] == "Rental"


@pytest.mark.parametrize("count,family,out_count", [
    (1, "New Outright Sale", 1), (2, "Used Outright Sale", 2), (None, "New Outright Sale", 0),
])
def test_sales_by_operator_count(spark, count, family, out_count):
    counts = [] if count is None else [(1, DAY, count)]
    (row,) = run(spark, [base_row(type_name="B2B|Buy")], counts=counts)
    assert row["product_family"] == family and row["historical_operator_count"] == out_count


@pytest.mark.parametrize("assigned,family", [
    (dt.datetime(2023, 3, 1), "New Outright Sale"), (dt.datetime(2023, 2, 28), "Expired Outright Sale"),
])
def test_sale_expiry(spark, assigned, family):
    (row,) = run(spark, [base_row(type_name="B2B|Buy", vehicle_assignment_created_at=assigned)])
    assert row["product_family"] == family


@pytest.mark.parametrize("contact", [None, "[B2B] | C1 | NoService"])
def test_unexpired_sale_without_valid_contact_is_b2c(spark, contact):
    (row,) = run(spark, [base_row(type_name="B2B|Buy", contact_full_name=contact)])
    assert row["product_family"] == "B2C"


def test_pickup_spellings(spark):
    hyphen, plain = run(spark, [base_row(vehicle_status_name="S24. Awaiting Pick-up"),
                                base_row(id=2, vehicle_status_name="S24. Awaiting Pickup")])
    assert hyphen["true_uptime_numerator"] and hyphen["true_uptime_denominator"]
    assert not plain["true_uptime_numerator"] and not plain["true_uptime_denominator"]
    assert hyphen["fleet_group"] == plain["fleet_group"] == "In Maintenance"


def test_available_fleet_is_never_new(spark):
    (row,) = run(spark, [base_row(vehicle_status_name="S9. Fleet Available")], counts=[])
    assert row["is_new_vehicle"] is False


def test_sold_vehicle(spark):
    (row,) = run(spark, [base_row(vehicle_status_name="S18. Asset Sold")])
    assert row["is_live"] is False and row["is_current_fleet"] is False
    assert row["is_vehicles_moved_b2b"] is True


def test_unlisted_status(spark):
    (row,) = run(spark, [base_row(vehicle_status_name="S99. Unlisted")])
    assert row["fleet_group"] is None and row["fleet_group_finance"] is None
    assert flags(row) == dict.fromkeys(FLAGS, False)


def test_acj_vehicle(spark):
    (row,) = run(spark, [base_row(name="ACJ1")])
    assert not any(row[f] for f in FLAGS[:4]) and row["is_live"] is True


@pytest.mark.parametrize("name", ["Latest-1", None, "Z123456", "my SHELL car"])
def test_excluded_names(spark, name):
    assert run(spark, [base_row(name=name)]) == []


def test_group_without_location(spark):
    (row,) = run(spark, [base_row(group_id=99)])
    assert row["site"] == "Unknown" and row["location"] is None and row["b2x_segment"] is None


def test_segment_keys_differing_in_case_multiply_rows(spark):
    rows = run(spark, [base_row()], segments=[("elm", "C0", "SEG-1"), ("Elm", "C0", "SEG-2")])
    assert sorted(r["b2x_segment"] for r in rows) == ["SEG-1", "SEG-2"]


def test_investigation_site(spark):
    loc = dict.fromkeys(SCHEMAS["depot_locations"].fieldNames())
    loc.update(group_id=1, country_short="C0", site="Investigation Group", maintenance_type="Remote",
               site_owner="Own")
    (row,) = run(spark, [base_row()], locations=[loc])
    assert row["is_in_investigation"] is True and row["fleet_group_finance"] == "Bikes in Investigation"
    assert row["location"] == "C0 - Own - Remote"
