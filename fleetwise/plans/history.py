"""Operator history: how many operators each vehicle has had, as of each day.

The count follows the fleet fact's definition, which is not "distinct
operators of this vehicle": it is 1 plus the number of contacts whose first
day anywhere in the fleet fell on this vehicle on or before the day. Days
covered by two or more assignments are dropped from the output (their flags
still count for later days).

Steps, each available on its own:

    assignment_intervals   the day interval each assignment row covers
    assignment_days        intervals expanded to calendar days
    vehicle_date_spine     every day from a vehicle's first assignment to as_of
    contact_first_day_flag the assignment-day on which a contact first appears
    filled_operator_days   spine with contacts and flags attached
    operator_history       running count on unambiguous days
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise import DEFAULT_AS_OF
from fleetwise.functions.dates import as_date_literal, to_day
from fleetwise.operators.intervals import date_spine, expand_to_calendar
from fleetwise.operators.occurrence import first_occurrence_flags
from fleetwise.operators.storage import spread_by, write_keyed_table
from fleetwise.sources.tables import read_table

DAYS_PER_TASK = 1_000_000


def build_assignment_intervals(assignments: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Start and end day of each assignment row (repeats kept).

    Starts on the creation day. Ends on ``as_of`` while current, else on the day
    before the end day; a NULL ``current`` counts as not current and a missing
    end gives a NULL end. ``covers_days`` tells whether the interval is non-empty.
    """
    start = to_day(F.col("created_at"))
    end = F.when(F.col("current") == F.lit(True), as_date_literal(as_of)).otherwise(
        F.date_sub(to_day(F.col("ended_at")), 1)
    )
    return assignments.select(
        "assignment_id",
        "vehicle_id",
        "contact_id",
        start.alias("start_date"),
        end.alias("end_date"),
    ).withColumn("covers_days", F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False)))


def day_partitions(assignments: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> int | None:
    """How many partitions the vehicle-days need for about ``DAYS_PER_TASK`` each; None if the session's own number is enough.

    Days are expanded from a small table and then sorted and grouped, which takes memory in proportion
    to a task's days. So the number of tasks is to grow with the fleet, not the days of each.
    """
    last = as_date_literal(as_of)
    held = F.datediff(F.least("end_date", last), "start_date") + 1
    per_vehicle = build_assignment_intervals(assignments, as_of).groupBy("vehicle_id").agg(
        F.greatest(F.datediff(last, F.min("start_date")) + 1, F.lit(0)).alias("spine"),
        F.sum(F.when(F.col("covers_days"), F.greatest(held, F.lit(0)))).alias("held"),
    )
    days = max(n or 0 for n in per_vehicle.agg(F.sum("spine"), F.sum("held")).first())
    partitions = -(-days // DAYS_PER_TASK)
    return partitions if partitions > int(assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def build_assignment_days(assignments: DataFrame, calendar: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                          partitions: int | None = None) -> DataFrame:
    """One row per (assignment row, calendar row) whose day lies in the assignment's interval."""
    intervals = build_assignment_intervals(assignments, as_of).where("covers_days")
    return expand_to_calendar(
        intervals, "start_date", "end_date", calendar, "my_date", keep=["vehicle_id", "contact_id"],
        partitions=partitions,
    )


def build_vehicle_date_spine(assignments: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                             partitions: int | None = None) -> DataFrame:
    """Every day from each vehicle's earliest assignment creation day through ``as_of``."""
    bounds = assignments.groupBy("vehicle_id").agg(
        F.min(to_day(F.col("created_at"))).alias("start_date")
    ).withColumn("end_date", as_date_literal(as_of))
    return date_spine(bounds, "vehicle_id", "start_date", "end_date", partitions=partitions)


def build_contact_first_day_flag(days: DataFrame, partitions: int | None = None) -> DataFrame:
    """Flag each contact's first assignment-day fleet-wide (lowest vehicle on ties).

    NULL contacts get NULL; the first day of the smallest contact id gets NULL
    too: the definition compares each contact with the previous one in a single
    ordering over (contact, day), so the very first contact has nothing to differ from.
    """
    return first_occurrence_flags(
        days, entity="contact_id", order=["date", "vehicle_id"], flag="is_new_contact",
        null_for_smallest_entity=True, partitions=partitions,
    ).select("vehicle_id", "contact_id", "date", "is_new_contact")


def build_filled_operator_days(spine: DataFrame, flags: DataFrame, partitions: int | None = None) -> DataFrame:
    """The spine with each flagged assignment-day attached; idle days keep NULLs."""
    spine, flags = (spread_by(side, partitions, "vehicle_id", "date") for side in (spine, flags))
    return spine.join(flags, on=["vehicle_id", "date"], how="left").select(
        "vehicle_id", "date", "contact_id", "is_new_contact"
    )


def build_operator_history(assignments: DataFrame, calendar: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Daily cumulative operator count per vehicle, one row per unambiguous vehicle-day.

    Assignment-days are first reduced to one row per vehicle-day (row count and
    number of first-day flags). Spine rows and those per-day rows are then
    stacked and scanned by one pair of windows that share a single exchange on
    ``vehicle_id``: a running sum of flags up to and including each day, and
    the number of assignment rows on the day itself. No join is needed, and a
    window partition holds one vehicle's history, at most two rows per day.
    """
    partitions = day_partitions(assignments, as_of)
    days = build_assignment_days(assignments, calendar, as_of, partitions)
    flags = build_contact_first_day_flag(days, partitions)
    per_day = spread_by(flags, partitions, "vehicle_id", "date").groupBy("vehicle_id", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_new_contact")).alias("n_new"),
    ).withColumn("on_spine", F.lit(False))
    spine = build_vehicle_date_spine(assignments, as_of, partitions).select(
        "vehicle_id", "date", F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_new"),
        F.lit(True).alias("on_spine"),
    )
    stacked = spread_by(spine.unionByName(per_day), partitions, "vehicle_id")
    up_to_day = Window.partitionBy("vehicle_id").orderBy("date").rangeBetween(Window.unboundedPreceding, 0)
    same_day = Window.partitionBy("vehicle_id", "date")
    return (
        stacked.withColumns({
            "historical_operator_count": (F.lit(1) + F.sum("n_new").over(up_to_day)).cast("long"),
            "day_rows": F.sum("n_rows").over(same_day),
        })
        .where(F.col("on_spine") & (F.col("day_rows") <= 1))
        .select("vehicle_id", "date", "historical_operator_count")
    )


def build_ambiguous_vehicle_days(filled: DataFrame) -> DataFrame:
    """Vehicle-days with two or more filled rows, with their row and contact counts."""
    return (
        filled.groupBy("vehicle_id", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.col("contact_id")).alias("n_contacts"),
        )
        .where(F.col("n_rows") >= 2)
    )


def build_operator_count_monotonic_check(history: DataFrame, partitions: int | None = None) -> DataFrame:
    """History rows whose count is below 1 or below an earlier day's count of the vehicle."""
    earlier = Window.partitionBy("vehicle_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        spread_by(history, partitions, "vehicle_id").withColumn("prev_max", F.max("historical_operator_count").over(earlier))
        .where(
            (F.col("historical_operator_count") < 1)
            | (F.col("historical_operator_count") < F.col("prev_max"))
        )
        .select("vehicle_id", "date", "historical_operator_count", "prev_max")
    )


# Table-level jobs -----------------------------------------------------------------


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "vehicle_assignments"), read_table(spark, base_dir, "day_calendar")


def assignment_intervals(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Day interval each assignment row covers."""
    return build_assignment_intervals(read_table(spark, base_dir, "vehicle_assignments"), as_of)


def assignment_days(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Assignment intervals expanded into calendar days, both ends inclusive."""
    return build_assignment_days(*_inputs(spark, base_dir), as_of)


def vehicle_date_spine(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Dense vehicle-day spine from each vehicle's first assignment day to as_of."""
    return build_vehicle_date_spine(read_table(spark, base_dir, "vehicle_assignments"), as_of)


def contact_first_day_flag(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Assignment-days with the flag marking each contact's first day in the fleet."""
    assignments, calendar = _inputs(spark, base_dir)
    partitions = day_partitions(assignments, as_of)
    return build_contact_first_day_flag(build_assignment_days(assignments, calendar, as_of, partitions), partitions)


def filled_operator_days(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Spine with contacts and first-day flags attached; idle days stay empty."""
    assignments, calendar = _inputs(spark, base_dir)
    partitions = day_partitions(assignments, as_of)
    flags = build_contact_first_day_flag(build_assignment_days(assignments, calendar, as_of, partitions), partitions)
    return build_filled_operator_days(build_vehicle_date_spine(assignments, as_of, partitions), flags, partitions)


def ambiguous_vehicle_days(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Vehicle-days dropped from the history because several assignments cover them."""
    return build_ambiguous_vehicle_days(filled_operator_days(spark, base_dir, as_of))


def operator_history_table(spark: SparkSession, assignments: DataFrame, calendar: DataFrame,
                           as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Compute the history and write it as a table keyed by (vehicle_id, date)."""
    history = build_operator_history(assignments, calendar, as_of)
    # The history comes out of windows partitioned by vehicle and sorted by day.
    return write_keyed_table(spark, history, "operator_history", ["vehicle_id", "date"], clustered=True)


def operator_history(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Daily cumulative historical operator count per vehicle, written as a keyed table."""
    return operator_history_table(spark, *_inputs(spark, base_dir), as_of)


def operator_count_monotonic_check(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Vehicle-days whose operator count falls below an earlier day's or below 1."""
    partitions = day_partitions(read_table(spark, base_dir, "vehicle_assignments"), as_of)
    return build_operator_count_monotonic_check(operator_history(spark, base_dir, as_of), partitions)
