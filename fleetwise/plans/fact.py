"""The fleet fact table: one row per kept snapshot row, 70 analysis-ready columns.

Plan shape (see ``build_fleet_daily_fact``):

* the snapshot is filtered by vehicle name first, so the filter reaches the
  Parquet scan;
* two narrow lookups keyed by vehicle and day -- the last known contact per
  vehicle name and the operator history -- are joined with each other, and the
  wide snapshot rows meet them in a single shuffle join;
* depot locations and customer segments are small, size-checked dimension
  tables and are broadcast;
* every business rule is a built-in column expression in one projection.

Besides the fact itself, each rule group is exposed as its own job over the
raw snapshot, for review and for data-quality work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise import DEFAULT_AS_OF
from fleetwise.operators.fill import last_known_lookup
from fleetwise.operators.storage import with_partition_bucket
from fleetwise.plans import rules as R
from fleetwise.plans.history import operator_history_table
from fleetwise.sources.tables import read_table

FACT_COLUMNS = [
    "date_snapshot", "zid", "vehicle_id", "fleetio_group", "fleetio_group_id",
    "fleetio_group_ancestry", "site_owner", "site", "city", "city_short", "state", "state_short",
    "supply_region", "supply_region_short", "city_is_launched", "country", "country_short", "region",
    "region_short", "mega_region", "mega_region_short", "site_maintenance_type", "timezone", "location",
    "original_location", "b2x", "b2x_previous", "b2x_segment", "customer", "customer_previous",
    "product_family", "product", "vehicle_sku", "make", "model", "make_model", "make_model_detail",
    "is_in_investigation", "fleet_group", "fleet_group_finance", "fleetio_status", "fleetio_type",
    "archived_at_utc", "is_archived", "vin", "frame_serial_number", "iot_device_type", "iot_serial_number",
    "current_assignment", "vehicle_assignment_created_at_utc", "vehicle_assignment_started_at_utc",
    "vehicle_assignment_ended_at_utc", "vehicle_created_at_utc", "fleetio_operator", "contact_id",
    "historical_operator_count", "assembly_date", "vehicle_age_days", "write_off_date", "write_off_type",
    "vehicle_assignment_id", "meter_unit", "customer_uptime_numerator", "customer_uptime_denominator",
    "true_uptime_numerator", "true_uptime_denominator", "is_new_vehicle", "is_live", "is_current_fleet",
    "is_vehicles_moved_b2b",
]


def _c(name: str) -> Column:
    return F.col(name)


def prefixed_locations(locations: DataFrame, prefix: str = "loc_") -> DataFrame:
    return locations.select(*[F.col(c).alias(prefix + c) for c in locations.columns])


def attach_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Left lookup of depot attributes by group id (repeated keys multiply rows)."""
    loc = prefixed_locations(locations)
    return df.join(loc, df["group_id"] == loc["loc_group_id"], "left")


def attach_segment(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Left lookup of the customer segment by contact token and location country.

    The key is the lower-cased third part of the contact name (no B2B prefix
    required) and the stored location ``country_short``.
    """
    seg = (
        segments.select(
            F.lower(F.col("customer")).alias("seg_customer_key"),
            F.col("country").alias("seg_country"),
            F.col("segment").alias("seg_segment"),
        )
    )
    cond = (F.lower(R.contact_token(df["contact_full_name"])) == seg["seg_customer_key"]) & (
        df["loc_country_short"] == seg["seg_country"]
    )
    return df.join(seg, cond, "left")


def attach_history(df: DataFrame, history: DataFrame) -> DataFrame:
    """Left join of the raw operator count for each (vehicle, day).

    The history has a row per vehicle-day. Its sorted files are hundreds of times smaller than its rows in
    memory, so going by their size Spark would send it whole to the driver and to every task.
    """
    hist = history.select(
        F.col("vehicle_id").alias("id"), "date", F.col("historical_operator_count").alias("raw_operator_count")
    ).hint("merge")
    return df.join(hist, on=["id", "date"], how="left")


def build_fleet_daily_fact(
    snapshot: DataFrame,
    history: DataFrame,
    locations: DataFrame,
    segments: DataFrame,
    rules: R.FleetRules,
    as_of: str | None = DEFAULT_AS_OF,
    since=None,
    by_day: bool = False,
) -> DataFrame:
    """The 70-column fleet fact table over the name-filtered snapshot.

    With ``since`` (a date) only the fact rows dated on or after it are built;
    earlier snapshot rows feed nothing but the last-known-contact carry-over.
    With ``by_day`` the rows of a day come out in few partitions, ready for a table
    partitioned by day. The snapshot rows then meet their lookups in that distribution,
    so the wide rows are moved once and before the derived columns are added.
    """
    base = snapshot.where(R.keep_vehicle_name(_c("name")))
    previous = last_known_lookup(base, "name", "date", "id", "contact_full_name", "prev_contact", since=since)
    lookup = attach_history(previous, history)
    if since is not None:
        base = base.where(_c("date") >= F.lit(since))
    keys = ["name", "date", "id"]
    if by_day:
        base, lookup = (with_partition_bucket(side, "date", ["id"], "day_bucket") for side in (base, lookup))
        keys = ["date", "day_bucket", "name", "id"]
    wide = base.join(lookup.hint("merge"), on=keys, how="inner")
    wide = attach_segment(attach_location(wide, locations), segments)

    contact = _c("contact_full_name")
    last_contact = F.coalesce(contact, _c("prev_contact"))
    current = _c("historically_current")
    status = _c("vehicle_status_name")
    in_investigation = R.is_in_investigation(_c("loc_site"))
    group = R.fleet_group(status)

    projected = wide.select(
        _c("date").alias("date_snapshot"),
        _c("name").alias("zid"),
        _c("id").alias("vehicle_id"),
        _c("group_name").alias("fleetio_group"),
        _c("group_id").alias("fleetio_group_id"),
        *R.location_columns("loc_"),
        _c("original_location"),
        R.b2x(contact).alias("b2x"),
        R.b2x(last_contact).alias("b2x_previous"),
        R.b2x_segment(contact, current, _c("seg_segment")).alias("b2x_segment"),
        R.customer(contact).alias("customer"),
        R.customer(last_contact).alias("customer_previous"),
        R.product_family(contact, _c("type_name"), _c("raw_operator_count"),
                         _c("vehicle_assignment_created_at"), rules, as_of).alias("product_family"),
        R.product(_c("type_name")).alias("product"),
        R.vehicle_sku(_c("make"), rules).alias("vehicle_sku"),
        _c("make"),
        _c("model"),
        R.make_model(_c("make"), _c("model"), rules).alias("make_model"),
        R.make_model_detail(_c("make"), _c("model")).alias("make_model_detail"),
        in_investigation.alias("is_in_investigation"),
        group.alias("fleet_group"),
        R.fleet_group_finance(in_investigation, group, status).alias("fleet_group_finance"),
        status.alias("fleetio_status"),
        _c("type_name").alias("fleetio_type"),
        _c("archived_at").alias("archived_at_utc"),
        R.is_archived(_c("archived_at")).alias("is_archived"),
        *R.identifier_columns(),
        current.alias("current_assignment"),
        _c("vehicle_assignment_created_at").alias("vehicle_assignment_created_at_utc"),
        _c("vehicle_assignment_started_at").alias("vehicle_assignment_started_at_utc"),
        _c("vehicle_assignment_ended_at").alias("vehicle_assignment_ended_at_utc"),
        _c("vehicle_created_at").alias("vehicle_created_at_utc"),
        R.fleetio_operator(current, contact).alias("fleetio_operator"),
        _c("contact_id"),
        F.coalesce(_c("raw_operator_count"), F.lit(0).cast("long")).alias("historical_operator_count"),
        _c("assembly_date"),
        R.vehicle_age_days(_c("assembly_date"), as_of).alias("vehicle_age_days"),
        _c("write_off_date"),
        _c("write_off_type"),
        _c("vehicle_assignment_id"),
        _c("meter_unit"),
    )
    return add_final_flags(projected, rules).select(*FACT_COLUMNS)


def add_final_flags(fact: DataFrame, rules: R.FleetRules) -> DataFrame:
    """The eight final flags, computed from the fact's own columns."""
    cu_num, cu_den = R.customer_uptime_flags(
        _c("fleet_group"), _c("fleetio_type"), _c("customer"), _c("is_archived"),
        _c("current_assignment"), _c("zid"), rules,
    )
    tu_num, tu_den = R.true_uptime_flags(_c("fleetio_status"), _c("customer"), _c("zid"), rules)
    return fact.withColumns({
        "customer_uptime_numerator": cu_num,
        "customer_uptime_denominator": cu_den,
        "true_uptime_numerator": tu_num,
        "true_uptime_denominator": tu_den,
        "is_new_vehicle": R.is_new_vehicle(_c("fleet_group")),
        "is_live": R.is_live(_c("current_assignment"), _c("fleet_group"), _c("customer"), rules),
        "is_current_fleet": R.is_current_fleet(_c("fleet_group")),
        "is_vehicles_moved_b2b": R.is_vehicles_moved_b2b(
            _c("b2x"), _c("current_assignment"), _c("product_family"), _c("fleet_group")
        ),
    })


# Table-level jobs -------------------------------------------------------------------------


class FleetInputs:
    """The six fleet input tables of one folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def snapshot(self) -> DataFrame:
        return self.table("vehicle_snapshots")

    @property
    def locations(self) -> DataFrame:
        return self.table("depot_locations")

    @property
    def segments(self) -> DataFrame:
        return self.table("customer_segments")

    def rules(self) -> R.FleetRules:
        return R.rules_from_table(self.table("rule_values"))

    def history(self, as_of: str | None) -> DataFrame:
        return operator_history_table(
            self.spark, self.table("vehicle_assignments"), self.table("day_calendar"), as_of
        )


def fleet_daily_fact(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """The 70-column fleet fact table."""
    inputs = FleetInputs(spark, base_dir)
    return build_fleet_daily_fact(
        inputs.snapshot, inputs.history(as_of), inputs.locations, inputs.segments, inputs.rules(), as_of
    )


def snapshot_name_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows of real vehicles: no NULL, placeholder, test or shell names."""
    return read_table(spark, base_dir, "vehicle_snapshots").where(R.keep_vehicle_name(_c("name")))


def snapshot_passthrough_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row and column of the snapshot, unchanged (the stub battery and servicing views)."""
    snapshot = read_table(spark, base_dir, "vehicle_snapshots")
    return snapshot.select(*snapshot.columns)


def _located(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = FleetInputs(spark, base_dir)
    return attach_location(inputs.snapshot, inputs.locations)


def snapshot_location_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depot attributes for each snapshot row, defaulted, with the derived location label."""
    return _located(spark, base_dir).select("id", "date", "group_id", *R.location_columns("loc_"))


def snapshot_segment_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer segment of each located snapshot row and the derived b2x segment."""
    inputs = FleetInputs(spark, base_dir)
    df = attach_segment(_located(spark, base_dir), inputs.segments)
    contact = _c("contact_full_name")
    return df.select(
        "id", "date", "group_id", "contact_full_name", _c("seg_segment").alias("segment"),
        R.b2x_segment(contact, _c("historically_current"), _c("seg_segment")).alias("b2x_segment"),
    )


def contact_b2x_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """B2B / B2C / Unassigned class and customer name of each snapshot contact."""
    contact = _c("contact_full_name")
    return read_table(spark, base_dir, "vehicle_snapshots").select(
        "id", "date", "contact_full_name", R.b2x(contact).alias("b2x"), R.customer(contact).alias("customer")
    )


def contact_name_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structure of each distinct contact name, for reviewing malformed B2B names."""
    counted = (
        read_table(spark, base_dir, "vehicle_snapshots")
        .where(_c("contact_full_name").isNotNull())
        .groupBy("contact_full_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    from fleetwise.functions.text import split_parts

    parts = split_parts(_c("contact_full_name"), R.CONTACT_DELIMITER)
    clean = F.forall(parts, lambda p: (p != F.lit("")) & ~p.rlike(r"(?U)^\s|\s$"))
    is_b2b = R.is_b2b_contact(_c("contact_full_name"))
    return counted.select(
        "contact_full_name",
        F.get(parts, 0).alias("marker"),
        F.get(parts, 1).alias("country_part"),
        F.get(parts, 2).alias("customer_part"),
        F.size(parts).alias("n_parts"),
        is_b2b.alias("is_b2b"),
        (is_b2b & (F.size(parts) == 3) & clean).alias("is_well_formed"),
        "n_rows",
    )


def _with_history(spark: SparkSession, base_dir: str, as_of: str | None) -> tuple[DataFrame, FleetInputs]:
    inputs = FleetInputs(spark, base_dir)
    return attach_history(inputs.snapshot, inputs.history(as_of)), inputs


def product_family(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Product family of each snapshot row."""
    df, inputs = _with_history(spark, base_dir, as_of)
    family = R.product_family(_c("contact_full_name"), _c("type_name"), _c("raw_operator_count"),
                              _c("vehicle_assignment_created_at"), inputs.rules(), as_of)
    return df.select("id", "date", "contact_full_name", "type_name", family.alias("product_family"))


def product_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product name of each snapshot row's vehicle type."""
    return read_table(spark, base_dir, "vehicle_snapshots").select(
        "id", "date", "type_name", R.product(_c("type_name")).alias("product")
    )


def vehicle_sku_make_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU and make-model labels of each snapshot row."""
    inputs = FleetInputs(spark, base_dir)
    rules = inputs.rules()
    make, model = _c("make"), _c("model")
    return inputs.snapshot.select(
        "id", "date", "make", "model",
        R.vehicle_sku(make, rules).alias("vehicle_sku"),
        R.make_model(make, model, rules).alias("make_model"),
        R.make_model_detail(make, model).alias("make_model_detail"),
    )


def fleet_group_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operational fleet group of each snapshot row's status."""
    return read_table(spark, base_dir, "vehicle_snapshots").select(
        "id", "date", "vehicle_status_name", R.fleet_group(_c("vehicle_status_name")).alias("fleet_group")
    )


def finance_group_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Investigation flag and finance fleet group of each located snapshot row."""
    status = _c("vehicle_status_name")
    in_investigation = R.is_in_investigation(_c("loc_site"))
    return _located(spark, base_dir).select(
        "id", "date", "group_id", "vehicle_status_name",
        in_investigation.alias("is_in_investigation"),
        R.fleet_group_finance(in_investigation, R.fleet_group(status), status).alias("fleet_group_finance"),
    )


def vehicle_identifier_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers with empty strings turned into NULL, and the archived flag."""
    return read_table(spark, base_dir, "vehicle_snapshots").select(
        "id", "date", *R.identifier_columns(), R.is_archived(_c("archived_at")).alias("is_archived")
    )


def operator_and_age(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Current operator, joined operator count and vehicle age of each snapshot row."""
    df, _ = _with_history(spark, base_dir, as_of)
    return df.select(
        "id", "date",
        R.fleetio_operator(_c("historically_current"), _c("contact_full_name")).alias("fleetio_operator"),
        F.coalesce(_c("raw_operator_count"), F.lit(0).cast("long")).alias("historical_operator_count"),
        R.vehicle_age_days(_c("assembly_date"), as_of).alias("vehicle_age_days"),
    )


def customer_uptime_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer uptime numerator and denominator of each snapshot row."""
    inputs = FleetInputs(spark, base_dir)
    num, den = R.customer_uptime_flags(
        R.fleet_group(_c("vehicle_status_name")), _c("type_name"), R.customer(_c("contact_full_name")),
        R.is_archived(_c("archived_at")), _c("historically_current"), _c("name"), inputs.rules(),
    )
    return inputs.snapshot.select(
        "id", "date", num.alias("customer_uptime_numerator"), den.alias("customer_uptime_denominator")
    )


def true_uptime_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """True uptime numerator and denominator of each snapshot row."""
    inputs = FleetInputs(spark, base_dir)
    num, den = R.true_uptime_flags(
        _c("vehicle_status_name"), R.customer(_c("contact_full_name")), _c("name"), inputs.rules()
    )
    return inputs.snapshot.select(
        "id", "date", num.alias("true_uptime_numerator"), den.alias("true_uptime_denominator")
    )


def fleet_state_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """New-vehicle, live and current-fleet flags of each snapshot row."""
    inputs = FleetInputs(spark, base_dir)
    rules = inputs.rules()
    group = R.fleet_group(_c("vehicle_status_name"))
    return inputs.snapshot.select(
        "id", "date",
        R.is_new_vehicle(group).alias("is_new_vehicle"),
        R.is_live(_c("historically_current"), group, R.customer(_c("contact_full_name")), rules).alias("is_live"),
        R.is_current_fleet(group).alias("is_current_fleet"),
    )


def b2b_move_flag(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Three-valued flag for current B2B vehicles moved into a B2B product family."""
    df, inputs = _with_history(spark, base_dir, as_of)
    contact = _c("contact_full_name")
    family = R.product_family(contact, _c("type_name"), _c("raw_operator_count"),
                              _c("vehicle_assignment_created_at"), inputs.rules(), as_of)
    flag = R.is_vehicles_moved_b2b(R.b2x(contact), _c("historically_current"), family,
                                   R.fleet_group(_c("vehicle_status_name")))
    return df.select("id", "date", flag.alias("is_vehicles_moved_b2b"))


def last_known_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last known contact per vehicle name (forward fill) and the previous b2x and customer."""
    base = snapshot_name_filter(spark, base_dir)
    lookup = last_known_lookup(base, "name", "date", "id", "contact_full_name", "prev_contact")
    last_contact = F.coalesce(_c("contact_full_name"), _c("prev_contact"))
    return base.join(lookup.hint("merge"), on=["name", "date", "id"], how="inner").select(
        "id", "date", "name", "contact_full_name",
        last_contact.alias("last_contact"),
        R.b2x(last_contact).alias("b2x_previous"),
        R.customer(last_contact).alias("customer_previous"),
    )
