"""Data-quality audits of the fleet inputs.

Each audit explains rows that the fleet fact treats specially: duplicated
vehicle-days, lookup keys that repeat or miss, names shared by vehicles,
assignment rows that cover no day, and snapshot rows that disagree with the
assignment history. They are aggregations and anti/semi joins; where only a
small share of rows is suspicious, the suspicious keys are found first on key
columns alone and the wide rows are touched only for those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.functions.dates import to_day
from fleetwise.sources.tables import read_table


def build_snapshot_duplicate_vehicle_days(snapshot: DataFrame) -> DataFrame:
    """Vehicle-days delivered more than once, with how their copies differ.

    Copies of one vehicle-day are told apart by a 64-bit hash of the whole row, so that only four short columns are moved.
    """
    keys = ["id", "date"]
    dup_keys = snapshot.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    # Hashes pass over nulls, so where they are is hashed as well.
    row_hash = F.xxhash64(*snapshot.columns, *(F.isnull(c) for c in snapshot.columns))
    rows = snapshot.select(*keys, "loaded_at", "vehicle_status_name", row_hash.alias("row_hash"))
    dups = rows.join(dup_keys.select(*keys), keys, "left_semi")
    stats = dups.groupBy(*keys).agg(
        F.count_distinct("row_hash").alias("n_distinct_rows"),
        F.count_distinct("loaded_at").alias("n_loads"),
        (F.count_distinct("vehicle_status_name")
         + F.max(F.col("vehicle_status_name").isNull().cast("long"))).alias("n_statuses"),
    )
    return dup_keys.join(stats, keys, "inner").select(
        "id", "date", "n_rows", "n_distinct_rows", "n_loads", "n_statuses"
    )


def build_location_key_audit(snapshot: DataFrame, locations: DataFrame) -> DataFrame:
    """Depot keys that repeat, and snapshot group ids without a depot row."""
    duplicate = (
        locations.where(F.col("group_id").isNotNull())
        .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit("duplicate_key").alias("issue"), "group_id", "n_rows")
    )
    used = snapshot.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = locations.select("group_id").where(F.col("group_id").isNotNull()).distinct()
    unmatched = used.join(known, "group_id", "left_anti").select(
        F.lit("unmatched").alias("issue"), "group_id", "n_rows"
    )
    return duplicate.unionByName(unmatched)


def build_segment_key_collisions(segments: DataFrame) -> DataFrame:
    """Case-insensitive segment lookup keys held by several rows."""
    return (
        segments.where(F.col("customer").isNotNull() & F.col("country").isNotNull())
        .groupBy(F.lower(F.col("customer")).alias("customer_key"), "country")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("segment").alias("n_segments"))
        .where(F.col("n_rows") >= 2)
    )


def build_assignment_anomalies(assignments: DataFrame) -> DataFrame:
    """Assignment rows the operator history treats specially, one output row per input row.

    Rows are grouped on all columns first (NULLs equal), which yields the
    repeat count directly; flags are computed once per distinct row and the
    rows are expanded back to their multiplicity.
    """
    cols = assignments.columns
    counted = assignments.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    flags = {
        "null_contact": F.col("contact_id").isNull(),
        "null_current": F.col("current").isNull(),
        "open_not_current": ~F.coalesce(F.col("current"), F.lit(False)) & F.col("ended_at").isNull(),
        "same_day": F.coalesce(
            F.col("ended_at").isNotNull() & (to_day(F.col("ended_at")) == to_day(F.col("created_at"))), F.lit(False)
        ),
        "ends_before_start": F.coalesce(F.col("ended_at") < F.col("created_at"), F.lit(False)),
        "repeated": F.col("_n") > 1,
    }
    any_flag = None
    for cond in flags.values():
        any_flag = cond if any_flag is None else (any_flag | cond)
    return (
        counted.where(any_flag)
        .select("assignment_id", "vehicle_id", *[c.alias(k) for k, c in flags.items()],
                F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"))
        .drop("_i")
    )


def build_snapshot_assignment_mismatch(snapshot: DataFrame, assignments: DataFrame) -> DataFrame:
    """Snapshot rows whose assignment id is unknown or belongs to another vehicle or contact.

    The check runs once per distinct (assignment id, vehicle, contact) of the
    snapshot -- one per assignment spell rather than one per day -- and the
    verdicts are joined back to the daily rows.
    """
    rows = snapshot.where(F.col("vehicle_assignment_id").isNotNull()).select(
        "id", "date", "vehicle_assignment_id", "contact_id"
    )
    spells = rows.select("vehicle_assignment_id", "id", "contact_id").distinct()
    a = assignments.select(
        F.col("assignment_id").alias("vehicle_assignment_id"), F.col("vehicle_id").alias("id"), "contact_id"
    ).distinct()
    ids = a.select("vehicle_assignment_id").distinct().withColumn("_has_id", F.lit(True))
    vehicles = a.select("vehicle_assignment_id", "id").distinct().withColumn("_has_vehicle", F.lit(True))
    pairs = a.select(
        F.col("vehicle_assignment_id").alias("_p_aid"), F.col("id").alias("_p_id"),
        F.col("contact_id").alias("_p_contact"), F.lit(True).alias("_has_pair"),
    )
    checked = (
        spells.join(ids, "vehicle_assignment_id", "left")
        .join(vehicles, ["vehicle_assignment_id", "id"], "left")
        .join(pairs, (F.col("vehicle_assignment_id") == F.col("_p_aid")) & (F.col("id") == F.col("_p_id"))
              & F.col("contact_id").eqNullSafe(F.col("_p_contact")), "left")
    )
    issue = (
        F.when(F.col("_has_id").isNull(), F.lit("unknown_assignment"))
        .when(F.col("_has_vehicle").isNull(), F.lit("other_vehicle"))
        .when(F.col("_has_pair").isNull(), F.lit("other_contact"))
    )
    verdicts = checked.select(
        F.col("vehicle_assignment_id").alias("_v_aid"), F.col("id").alias("_v_id"),
        F.col("contact_id").alias("_v_contact"), issue.alias("issue"),
    ).where(F.col("issue").isNotNull())
    joined = rows.join(
        verdicts,
        (F.col("vehicle_assignment_id") == F.col("_v_aid")) & (F.col("id") == F.col("_v_id"))
        & F.col("contact_id").eqNullSafe(F.col("_v_contact")),
        "inner",
    )
    return joined.select("id", "date", "vehicle_assignment_id", "issue")


def build_snapshot_load_latency(snapshot: DataFrame) -> DataFrame:
    """Per snapshot day: rows, late rows (more than a day), the worst delay and vehicles."""
    delay = F.datediff(to_day(F.col("loaded_at")), F.col("date"))
    return snapshot.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > 1).alias("n_late"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.count_distinct("id").alias("n_vehicles"),
    )


def build_snapshot_name_collisions(snapshot: DataFrame) -> DataFrame:
    """Vehicle names carried by two or more vehicle ids."""
    return (
        snapshot.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_distinct("id").alias("n_vehicles"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .where(F.col("n_vehicles") >= 2)
    )


# Table-level jobs ----------------------------------------------------------------------


def snapshot_duplicate_vehicle_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle-days that occur more than once in the daily snapshot."""
    return build_snapshot_duplicate_vehicle_days(read_table(spark, base_dir, "vehicle_snapshots"))


def location_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depot location keys that repeat or that snapshot rows reference without a match."""
    return build_location_key_audit(
        read_table(spark, base_dir, "vehicle_snapshots"), read_table(spark, base_dir, "depot_locations")
    )


def segment_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer segment rows that collide on the case-insensitive lookup key."""
    return build_segment_key_collisions(read_table(spark, base_dir, "customer_segments"))


def assignment_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment rows with no contact, unknown state, no covered days, or repeats."""
    return build_assignment_anomalies(read_table(spark, base_dir, "vehicle_assignments"))


def snapshot_assignment_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows that disagree with the assignment history."""
    return build_snapshot_assignment_mismatch(
        read_table(spark, base_dir, "vehicle_snapshots"), read_table(spark, base_dir, "vehicle_assignments")
    )


def snapshot_load_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot day, how many rows arrived late and how late."""
    return build_snapshot_load_latency(read_table(spark, base_dir, "vehicle_snapshots"))


def snapshot_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle names shared by several vehicle ids."""
    return build_snapshot_name_collisions(read_table(spark, base_dir, "vehicle_snapshots"))
