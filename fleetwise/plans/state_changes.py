"""How vehicle states change over the snapshot days, and how late deliveries change what was reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise.functions.dates import to_day
from fleetwise.plans.rules import fleet_group
from fleetwise.sources.tables import read_table

STATE = ["vehicle_status_name", "group_id", "contact_id", "type_name"]


def build_vehicle_state_history(snapshot: DataFrame) -> DataFrame:
    """One row per longest run of snapshot days on which a vehicle's status, depot, contact and type stay the same.

    The latest loaded version of a vehicle-day counts; ties take the greatest state. A run is valid until the day before
    the vehicle's next one. The windows hold one row per day of one vehicle.
    """
    days = snapshot.groupBy("id", "date").agg(F.max(F.struct("loaded_at", *STATE)).alias("latest")).select(
        "id", "date", F.struct(*[F.col(f"latest.{c}").alias(c) for c in STATE]).alias("state"))
    by_day = Window.partitionBy("id").orderBy("date")
    runs = (days.withColumn("starts", ~F.col("state").eqNullSafe(F.lag("state").over(by_day)))
            .withColumn("run", F.count_if("starts").over(by_day))
            .groupBy("id", "run").agg(F.min("date").alias("valid_from"), F.first("state").alias("state"), F.count("*").alias("n_days")))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("run"))
    return runs.withColumn("valid_to", F.date_sub(following, 1)).select("id", "valid_from", "valid_to", "state.*", "n_days")


def build_fleet_count_restatements(snapshot: DataFrame, lag_days: int = 1) -> DataFrame:
    """Vehicles per day and fleet group as reported ``lag_days`` after the day, as known now, and the change.

    A vehicle counts in the group of its latest loaded version; ties take the greatest status.
    """
    version = F.struct("loaded_at", "vehicle_status_name")
    on_time = to_day(F.col("loaded_at")) <= F.date_add("date", lag_days)
    days = snapshot.groupBy("id", "date").agg(F.max(F.when(on_time, version)).alias("reported"), F.max(version).alias("final"))
    counted = F.explode(F.array(*[
        F.struct(F.col(name).isNotNull().alias("counts"), fleet_group(F.col(f"{name}.vehicle_status_name")).alias("fleet_group"),
                 F.lit(name).alias("view")) for name in ("reported", "final")]))
    groups = days.select("date", counted.alias("c")).select("date", "c.*").where("counts").groupBy("date", "fleet_group").agg(
        *[F.count_if(F.col("view") == name).alias(f"n_{name}") for name in ("reported", "final")])
    return groups.withColumn("change", F.col("n_final") - F.col("n_reported"))


def build_maintenance_turnaround(snapshot: DataFrame) -> DataFrame:
    """Maintenance stays per month and depot in which they began: ``n_stays``, ``n_open``, ``n_returned`` and ``median_days``.

    A stay is a longest run of a vehicle's days in maintenance; days of unlisted statuses are passed over. It has returned if the
    vehicle's next day is in service or ready for it, and took the days from its first day to that one. Open stays have no later day.
    Stays that begin with the vehicle's first known day are left out, since no one knows how long they had lasted.
    """
    days = snapshot.groupBy("id", "date").agg(F.max(F.struct("loaded_at", "vehicle_status_name", "group_id")).alias("latest")).select(
        "id", "date", "latest.group_id", fleet_group(F.col("latest.vehicle_status_name")).alias("fleet_group")).where("fleet_group IS NOT NULL")
    by_day = Window.partitionBy("id").orderBy("date")
    kept = F.col("fleet_group") == "In Maintenance"
    # Only the days on which a vehicle enters or leaves maintenance are compared further.
    turns = days.withColumn("kept", kept).withColumn("before", F.lag("kept").over(by_day)).where("before IS NULL OR kept <> before")
    stays = turns.withColumns({"left": F.lead("date").over(by_day), "next_group": F.lead("fleet_group").over(by_day)}).where("kept AND NOT before")
    returned = F.coalesce(F.col("next_group").isin("Active Fleet", "Available Fleet"), F.lit(False))
    return stays.groupBy(F.trunc("date", "month").alias("month"), "group_id").agg(
        F.count("*").alias("n_stays"), F.count_if(F.col("left").isNull()).alias("n_open"), F.count_if(returned).alias("n_returned"),
        F.median(F.when(returned, F.date_diff("left", "date"))).cast("double").alias("median_days"))


def vehicle_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each vehicle's state, to look up any vehicle on any day."""
    return build_vehicle_state_history(read_table(spark, base_dir, "vehicle_snapshots"))


def fleet_count_restatements(spark: SparkSession, base_dir: str, lag_days: int = 1) -> DataFrame:
    """How late and corrected deliveries changed the first reported vehicle counts."""
    return build_fleet_count_restatements(read_table(spark, base_dir, "vehicle_snapshots"), lag_days)


def maintenance_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long vehicles stay in maintenance, per month and depot."""
    return build_maintenance_turnaround(read_table(spark, base_dir, "vehicle_snapshots"))
