"""Business rules of the fleet fact table, as column expressions.

Every rule is a plain Spark ``Column`` built from ``when``/``isin``/``concat``
and friends, so the whole fact projection compiles into generated code. The
caller-specific lists (customers, makes) come from the ``rule_values`` table
through :class:`FleetRules`; the status lists below are fixed by the fleet
system's status codes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.functions.dates import as_date_literal, days_between, plus_years, safe_date, to_day
from fleetwise.functions.text import blank_to_null, split_part_or_null, starts_with
from fleetwise.operators.dimensions import collect_bounded
from fleetwise.sources.tables import read_table

B2B_MARKER = "[B2B]"
CONTACT_DELIMITER = " | "

# Vehicle status -> operational fleet group. Statuses match as whole strings.
FLEET_GROUPS: list[tuple[str, list[str]]] = [
    ("Boxed Bikes", ["S0. Staging", "S2. On Inventory", "S3. Assembled", "S4. Quality Assured"]),
    ("In Maintenance", [
        "S5. Assembly Maintenance", "S6. Freight Issue", "S8. In Transfer", "S11. Maintenance",
        "S22. Maintenance Customer", "S24. Awaiting Pickup", "S24. Awaiting Pick-up",
        "S31. Needs Maintenance - B2B", "S33. Long Term Maintenance", "S23. External Maintenance",
        "S39. Asset Quarantine",
    ]),
    ("Available Fleet", [
        "S9. Fleet Available", "S13. Reserved", "S15. Sales (New)", "S17. For Delivery",
        "S32. Fleet Available - B2B",
    ]),
    ("Active Fleet", ["S10. Active", "S12. Internal Use", "S30. Works Well - B2B"]),
    ("Pending Write Off", ["S34. Awaiting Decommission", "S40. Overdue Investigation"]),
    ("Write Off Vehicles", [
        "S7. DOA", "S19. RMA", "S19. Warranty Inquiry", "S20. Part Redistribution", "S21. Decommissioned",
    ]),
    ("In Recovery", ["S14. In Recovery"]),
    ("Incoming Fleet", ["S1. In Transit"]),
    ("Sales Allocation", ["S16. Sales (Used)"]),
    ("Sold Vehicles", ["S18. Asset Sold"]),
]

# Fleet groups whose vehicles the finance view counts as stock, plus one extra status.
FINANCE_STOCK_GROUPS = ["Boxed Bikes", "In Maintenance", "Available Fleet", "Incoming Fleet", "Sales Allocation"]
FINANCE_STOCK_EXTRA_STATUS = "S34. Awaiting Decommission"

# Statuses counted by the true-uptime numerator, and the extra ones only the denominator counts.
TRUE_UPTIME_NUMERATOR_STATUSES = [
    "S8. In Transfer", "S9. Fleet Available", "S10. Active", "S12. Internal Use", "S13. Reserved",
    "S15. Sales (New)", "S16. Sales (Used)", "S17. For Delivery", "S24. Awaiting Pick-up",
    "S30. Works Well - B2B", "S32. Fleet Available - B2B",
]
TRUE_UPTIME_DENOMINATOR_EXTRA = ["S11. Maintenance", "S14. In Recovery", "S31. Needs Maintenance - B2B"]

# Vehicle types: rental, buffer, sale and maintenance products.
RENTAL_TYPES = ["B2B|Rent", "B2B|RTO", "B2B|Buffer-Paid"]
BUFFER_TYPES = ["B2B|Buffer-Paid", "B2B|Buffer-Unpaid"]
UNPAID_BUFFER_TYPE = "B2B|Buffer-Unpaid"
SALE_TYPE = "B2B|Buy"
MAINTENANCE_TYPES = ["B2B|Buy-Maintenance", "B2B|Maintenance"]
UNALLOCATED_TYPE = "Default"
# Substrings of consumer types that mark a rental, and ones that mark an owned vehicle.
RENTAL_TYPE_FRAGMENTS = ["1-rent", "2-rto", "Buffer"]
OWNED_TYPE_FRAGMENTS = ["3-buy", "2-own"]

# Vehicle type -> product name; anything else is "Not Allocated".
PRODUCTS = [
    ("B2B|Rent", "Rent"),
    ("B2B|RTO", "RTO"),
    ("B2B|Buffer-Paid", "Buffer"),
    ("B2B|Buy", "Sale"),
    ("B2B|Buy-Maintenance", "Sale & Maintenance Contract"),
    ("B2B|Maintenance", "Maintenance Only"),
]

B2B_FAMILIES = ["Rental", "Maintenance Contracts", "Used Outright Sale", "New Outright Sale"]
NOT_CURRENT_FLEET_GROUPS = ["Write Off Vehicles", "Sold Vehicles"]
WRITTEN_OFF_GROUPS = ["Write Off Vehicles", "Pending Write Off"]

# Vehicle name rules: the placeholder name and fragments of test and shell vehicles.
PLACEHOLDER_NAME = "Z123456"
EXCLUDED_NAME_FRAGMENTS = ["test", "shell"]
UNCOUNTED_NAME_PREFIX = "ACJ"

INVESTIGATION_SITE = "Investigation Group"

RULE_LISTS = [
    "CONTRACT_CONTACTS", "RESALE_CONTACTS", "EXCLUDED_CONTACT", "MOPED_MAKES", "CARGO_MAKES", "HOUSE_MAKES",
]
MAX_RULE_ROWS = 10_000


@dataclass(frozen=True)
class FleetRules:
    """Caller-supplied business lists (one operator's customers and makes)."""

    contract_contacts: list[str] = field(default_factory=list)
    resale_contacts: list[str] = field(default_factory=list)
    excluded_contacts: list[str] = field(default_factory=list)
    moped_makes: list[str] = field(default_factory=list)
    cargo_makes: list[str] = field(default_factory=list)
    house_makes: list[str] = field(default_factory=list)

    @property
    def excluded_customers(self) -> list[str]:
        """Customer part (third ' | ' element) of each excluded contact."""
        out = []
        for contact in self.excluded_contacts:
            parts = contact.split(CONTACT_DELIMITER)
            if len(parts) > 2:
                out.append(parts[2])
        return out

    @classmethod
    def from_rows(cls, rows) -> "FleetRules":
        lists: dict[str, set[str]] = {name: set() for name in RULE_LISTS}
        for row in rows:
            if row["list_name"] in lists and row["value"] is not None:
                lists[row["list_name"]].add(row["value"])
        return cls(*[sorted(lists[name]) for name in RULE_LISTS])


def rules_from_table(rule_values: DataFrame) -> FleetRules:
    """Read the rule lists; the table is configuration and must stay small."""
    return FleetRules.from_rows(collect_bounded(rule_values, MAX_RULE_ROWS, "rule_values"))


def load_rules(spark: SparkSession, base_dir: str) -> FleetRules:
    return rules_from_table(read_table(spark, base_dir, "rule_values"))


# Null-safe list tests ---------------------------------------------------------------


def _in(c: Column, values: list[str]) -> Column:
    """``c IN values`` with a NULL result for NULL ``c``; false for an empty list."""
    return c.isin(values) if values else F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))


def _not_in(c: Column, values: list[str]) -> Column:
    return ~_in(c, values)


def _contains_any(c: Column, fragments: list[str]) -> Column:
    out = None
    for f in fragments:
        out = c.contains(f) if out is None else (out | c.contains(f))
    return out


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _null_string() -> Column:
    return F.lit(None).cast("string")


def _null_bool() -> Column:
    return F.lit(None).cast("boolean")


# Names ------------------------------------------------------------------------------------


def keep_vehicle_name(name: Column) -> Column:
    """Keep real vehicles: drop NULL names, the placeholder and test/shell names (any case)."""
    cond = name.isNotNull() & (name != F.lit(PLACEHOLDER_NAME))
    for fragment in EXCLUDED_NAME_FRAGMENTS:
        cond = cond & ~F.lower(name).contains(fragment)
    return cond


def counted_name(name: Column) -> Column:
    """Name is known and is not an uncounted (ACJ) vehicle code."""
    return name.isNotNull() & ~starts_with(name, UNCOUNTED_NAME_PREFIX)


# Contacts ---------------------------------------------------------------------------------


def is_b2b_contact(contact: Column) -> Column:
    return starts_with(contact, B2B_MARKER)


def b2x(contact: Column) -> Column:
    return (
        F.when(is_b2b_contact(contact), F.lit("B2B"))
        .when(contact.isNotNull(), F.lit("B2C"))
        .otherwise(F.lit("Unassigned"))
    )


def contact_token(contact: Column) -> Column:
    """Customer part of a structured contact name, NULL when it has fewer than three parts."""
    return split_part_or_null(contact, CONTACT_DELIMITER, 2)


def customer(contact: Column) -> Column:
    return F.when(is_b2b_contact(contact), contact_token(contact)).otherwise(contact)


def b2x_segment(contact: Column, current: Column, segment: Column) -> Column:
    return (
        F.when(is_b2b_contact(contact), segment)
        .when(contact.isNotNull() & (current == F.lit(True)), F.lit("B2C"))
        .otherwise(_null_string())
    )


def eligible_customer(cust: Column, rules: FleetRules) -> Column:
    """Customer is known and not the excluded customer."""
    return cust.isNotNull() & _not_in(cust, rules.excluded_customers)


# Locations -------------------------------------------------------------------------------------

LOCATION_DEFAULTED = [
    ("group_ancestry", "fleetio_group_ancestry"), ("site_owner", "site_owner"), ("site", "site"),
    ("city", "city"), ("city_short", "city_short"), ("state", "state"), ("state_short", "state_short"),
    ("supply_region", "supply_region"), ("supply_region_short", "supply_region_short"),
]
LOCATION_DEFAULTED_GEO = [
    ("country", "country"), ("country_short", "country_short"), ("region", "region"),
    ("region_short", "region_short"), ("mega_region", "mega_region"), ("mega_region_short", "mega_region_short"),
]
UNKNOWN = "Unknown"


def location_label(maintenance_type: Column, country_short: Column, site_owner: Column, site: Column) -> Column:
    """Location label from stored (undefaulted) values; any NULL part makes it NULL."""
    sep = F.lit(" - ")
    return (
        F.when(maintenance_type == F.lit("Onsite"), F.concat(country_short, sep, site_owner, sep, site))
        .when(maintenance_type == F.lit("Remote"), F.concat(country_short, sep, site_owner, F.lit(" - Remote")))
        .otherwise(F.concat(country_short, F.lit(" - Other Sites")))
    )


def location_columns(prefix: str = "loc_") -> list[Column]:
    """The 16 location output columns from joined location columns named ``prefix + name``."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    cols = [F.coalesce(c(src), F.lit(UNKNOWN)).alias(out) for src, out in LOCATION_DEFAULTED]
    cols.append(c("is_launched").alias("city_is_launched"))
    cols += [F.coalesce(c(src), F.lit(UNKNOWN)).alias(out) for src, out in LOCATION_DEFAULTED_GEO]
    cols += [
        c("maintenance_type").alias("site_maintenance_type"),
        c("timezone").alias("timezone"),
        location_label(c("maintenance_type"), c("country_short"), c("site_owner"), c("site")).alias("location"),
    ]
    return cols


def is_in_investigation(site: Column) -> Column:
    return _false_if_null(site == F.lit(INVESTIGATION_SITE))


# Products -------------------------------------------------------------------------------------


def product_family(contact: Column, type_name: Column, operator_count: Column,
                   assignment_created_at: Column, rules: FleetRules, as_of: str | None) -> Column:
    """Eight-way product family; the first matching rule wins and NULL comparisons fail.

    ``operator_count`` is the raw history count (NULL when the history has no
    row for the vehicle-day); sale expiry is one year after the assignment's
    creation day, judged on ``as_of``.
    """
    today = as_date_literal(as_of)
    owned = _contains_any(type_name, OWNED_TYPE_FRAGMENTS)
    sale = (_in(contact, rules.resale_contacts) & owned) | (type_name == F.lit(SALE_TYPE))
    expiry = plus_years(to_day(assignment_created_at), 1)
    not_excluded = _not_in(contact, rules.excluded_contacts)
    rental = type_name.isin(RENTAL_TYPES) | (
        contact.contains(B2B_MARKER)
        & (type_name != F.lit(UNPAID_BUFFER_TYPE))
        & _contains_any(type_name, RENTAL_TYPE_FRAGMENTS)
    )
    maintenance = (_in(contact, rules.contract_contacts) & owned) | type_name.isin(MAINTENANCE_TYPES)
    unexpired = today <= expiry
    return (
        F.when(rental, F.lit("Rental"))
        .when(maintenance, F.lit("Maintenance Contracts"))
        .when(sale & (operator_count > 1) & not_excluded & unexpired, F.lit("Used Outright Sale"))
        .when(sale & ((operator_count == 1) | operator_count.isNull()) & not_excluded & unexpired,
              F.lit("New Outright Sale"))
        .when(sale & (today > expiry), F.lit("Expired Outright Sale"))
        .when(type_name == F.lit(UNPAID_BUFFER_TYPE), F.lit("Unpaid Buffer"))
        .when(type_name == F.lit(UNALLOCATED_TYPE), F.lit("Not Allocated"))
        .otherwise(F.lit("B2C"))
    )


def product(type_name: Column) -> Column:
    out = F
    for src, name in PRODUCTS:
        out = out.when(type_name == F.lit(src), F.lit(name))
    return out.otherwise(F.lit("Not Allocated"))


def vehicle_sku(make: Column, rules: FleetRules) -> Column:
    return (
        F.when(_in(make, rules.moped_makes), F.lit("Moped"))
        .when(_in(make, rules.cargo_makes), F.lit("Cargo Bike"))
        .otherwise(F.lit("Bike"))
    )


def make_model_detail(make: Column, model: Column) -> Column:
    return F.concat(make, F.lit(" "), model)


def make_model(make: Column, model: Column, rules: FleetRules) -> Column:
    own_makes = rules.moped_makes + rules.cargo_makes + rules.house_makes
    return F.when(_in(make, own_makes), make_model_detail(make, model)).otherwise(F.lit("Third Party Bike"))


# Status groups ------------------------------------------------------------------------------------


def fleet_group(status: Column) -> Column:
    out = F
    for group, statuses in FLEET_GROUPS:
        out = out.when(status.isin(statuses), F.lit(group))
    return out.otherwise(_null_string())


def fleet_group_finance(in_investigation: Column, group: Column, status: Column) -> Column:
    return (
        F.when(in_investigation, F.lit("Bikes in Investigation"))
        .when(group.isin(FINANCE_STOCK_GROUPS) | (status == F.lit(FINANCE_STOCK_EXTRA_STATUS)),
              F.lit("Stock (Inventory)"))
        .when(group == F.lit("Active Fleet"), F.lit("Leased Asset"))
        .otherwise(_null_string())
    )


# Identifiers, operator and age -------------------------------------------------------------------

IDENTIFIERS = [
    ("vin", "vin"), ("supplier_serial_number", "frame_serial_number"),
    ("iot_device_type", "iot_device_type"), ("iot_serial_number", "iot_serial_number"),
]


def identifier_columns() -> list[Column]:
    return [blank_to_null(F.col(src)).alias(out) for src, out in IDENTIFIERS]


def is_archived(archived_at: Column) -> Column:
    return archived_at.isNotNull()


def fleetio_operator(current: Column, contact: Column) -> Column:
    return (
        F.when(current == F.lit(True), contact)
        .when(current == F.lit(False), F.lit("Unassigned"))
        .otherwise(_null_string())
    )


def vehicle_age_days(assembly_date: Column, as_of: str | None) -> Column:
    today = as_date_literal(as_of)
    return F.when(assembly_date.isNull() | (assembly_date > today), F.lit(None).cast("long")).otherwise(
        days_between(today, safe_date(assembly_date))
    )


# Final flags -----------------------------------------------------------------------------------------


def customer_uptime_flags(group: Column, type_name: Column, cust: Column, archived: Column,
                          current: Column, name: Column, rules: FleetRules) -> tuple[Column, Column]:
    common = (
        type_name.isNotNull() & ~type_name.isin(BUFFER_TYPES)
        & eligible_customer(cust, rules)
        & (archived == F.lit(False))
        & (current == F.lit(True))
        & counted_name(name)
    )
    numerator = _false_if_null(common & (group == F.lit("Active Fleet")))
    denominator = _false_if_null(common & group.isin("Active Fleet", "In Recovery", "In Maintenance"))
    return numerator, denominator


def true_uptime_flags(status: Column, cust: Column, name: Column, rules: FleetRules) -> tuple[Column, Column]:
    eligible = eligible_customer(cust, rules) & counted_name(name)
    numerator = _false_if_null(eligible & status.isin(TRUE_UPTIME_NUMERATOR_STATUSES))
    denominator = _false_if_null(
        eligible & status.isin(TRUE_UPTIME_NUMERATOR_STATUSES + TRUE_UPTIME_DENOMINATOR_EXTRA)
    )
    return numerator, denominator


def is_new_vehicle(group: Column) -> Column:
    """Only boxed vehicles count as new; the operator count is always defaulted, so the
    available-fleet branch of the original rule can never fire."""
    return _false_if_null(group == F.lit("Boxed Bikes"))


def is_current_fleet(group: Column) -> Column:
    return _false_if_null(group.isNotNull() & ~group.isin(NOT_CURRENT_FLEET_GROUPS))


def is_live(current: Column, group: Column, cust: Column, rules: FleetRules) -> Column:
    return _false_if_null((current == F.lit(True)) & is_current_fleet(group) & eligible_customer(cust, rules))


def is_vehicles_moved_b2b(b2x_value: Column, current: Column, family: Column, group: Column) -> Column:
    moved = (
        (b2x_value == F.lit("B2B"))
        & (current == F.lit(True))
        & family.isin(B2B_FAMILIES)
        & group.isNotNull() & ~group.isin(WRITTEN_OFF_GROUPS)
    )
    return (
        F.when(moved, F.lit(True))
        .when((current == F.lit(True)) & (b2x_value != F.lit("B2B")), _null_bool())
        .otherwise(F.lit(False))
    )
