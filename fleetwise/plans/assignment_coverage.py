"""Reports on the time that assignments cover: who keeps a vehicle over the months, and when several assignments collide.

Both work on the first and last day of each assignment and never list the days in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise import DEFAULT_AS_OF
from fleetwise.functions.dates import as_date_literal
from fleetwise.operators.coverage import coverage_steps, disjoint_pieces
from fleetwise.operators.latest import latest_per_key
from fleetwise.plans.history import build_assignment_intervals
from fleetwise.session import store_for_run
from fleetwise.sources.tables import read_table


def _covered_intervals(assignments: DataFrame, as_of: str | None) -> DataFrame:
    """The intervals that cover days up to ``as_of``, cut off there."""
    last = as_date_literal(as_of)
    return build_assignment_intervals(assignments, as_of).where(F.col("covers_days") & (F.col("start_date") <= last)).withColumn(
        "end_date", F.least("end_date", last))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month(number: Column) -> Column:
    """The first day of a month given by its number."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def build_contact_retention_cohorts(assignments: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """For each month in which contacts first held a vehicle, how many of them hold one in that and each later month.

    ``assignments`` has one row per assignment. A contact is active in a month if any of its assignments covers a day of it; one who
    comes back counts again. Rows run from the cohort's month through that of ``as_of``, with 0 where no one is active.
    """
    months = _covered_intervals(assignments, as_of).where("contact_id IS NOT NULL").select(
        "contact_id", _month_number(F.col("start_date")).alias("first"), _month_number(F.col("end_date")).alias("last"))
    held = disjoint_pieces(months, ["contact_id"], "first", "last").withColumn(
        "cohort", F.min("first").over(Window.partitionBy("contact_id")))
    # One row per cohort and month in which its number of active contacts changes.
    active = store_for_run(coverage_steps(held, ["cohort"], "first", "last", "number", "n_active").join(
        held.where("first = cohort").groupBy("cohort").agg(F.count("*").alias("n_contacts")), "cohort"), "active-contacts")
    last = _month_number(as_date_literal(as_of))
    every = active.select("cohort", "n_contacts").distinct().select("cohort", "n_contacts", F.explode(F.sequence("cohort", last)).alias("number"))
    so_far = Window.partitionBy("cohort").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    counts = every.join(active.select("cohort", "number", "n_active"), ["cohort", "number"], "left").withColumn(
        "n_active", F.last("n_active", ignorenulls=True).over(so_far))
    return counts.select(
        _month(F.col("cohort")).alias("cohort_month"), _month(F.col("number")).alias("month"),
        (F.col("number") - F.col("cohort")).cast("int").alias("months_since"), "n_contacts", "n_active",
        (F.col("n_active") / F.col("n_contacts")).alias("retention"))


def _counted(covering: DataFrame, member: str, periods: DataFrame, name: str) -> DataFrame:
    """How many different members have an interval that touches each period; ``covering`` gives the periods each interval touches."""
    members = disjoint_pieces(covering.where(F.col(member).isNotNull()), ["vehicle_id", member], "first_period", "last_period")
    steps = coverage_steps(members, ["vehicle_id"], "first_period", "last_period", "period", name)
    so_far = Window.partitionBy("vehicle_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return periods.join(steps, ["vehicle_id", "period"], "left").withColumn(
        name, F.coalesce(F.last(name, ignorenulls=True).over(so_far), F.lit(0)).cast("long"))


def build_assignment_overlap_periods(assignments: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """The longest periods in which two or more assignment rows cover every day of a vehicle, and what collides there.

    Columns: ``vehicle_id``, ``first_day``, ``last_day``, ``max_rows`` (the most rows on one day), and the different assignments and
    contacts among all rows that touch the period. Repeated rows and earlier versions are rows of their own, as in the operator history.
    """
    day = F.unix_date
    rows = store_for_run(_covered_intervals(assignments, as_of).select(
        "vehicle_id", "assignment_id", "contact_id", day("start_date").alias("start"), day("end_date").alias("end")), "covered-days")
    order = Window.partitionBy("vehicle_id").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    crowded, before = F.col("n") >= 2, F.coalesce(F.lag("n").over(order) >= 2, F.lit(False))
    steps = store_for_run(coverage_steps(rows, ["vehicle_id"], "start", "end").withColumns({
        "begins": (crowded & ~before).cast("long"), "ends": (~crowded & before).cast("long"), "next": F.lead("at").over(order),
    }).withColumns({"begun": F.sum("begins").over(so_far), "ended": F.sum("ends").over(so_far)}), "coverage-steps")
    # Periods are numbered from 1 for each vehicle.
    periods = steps.where(crowded).groupBy("vehicle_id", F.col("begun").alias("period")).agg(
        F.min("at").alias("first"), (F.max("next") - 1).alias("last"), F.max("n").alias("max_rows"))
    # A row touches the periods that end on its first day or later and begin on its last day or earlier.
    bounds = rows.select("vehicle_id", "assignment_id", "contact_id", "start", (F.col("end") + 1).alias("after")).distinct()
    at_start = steps.select("vehicle_id", F.col("at").alias("start"), (F.col("ended") + 1).alias("first_period"))
    at_end = steps.select("vehicle_id", F.col("at").alias("after"), (F.col("begun") - F.col("begins")).alias("last_period"))
    covering = bounds.join(at_start, ["vehicle_id", "start"]).join(at_end, ["vehicle_id", "after"])
    periods = _counted(covering, "assignment_id", periods, "n_assignments")
    periods = _counted(covering, "contact_id", periods, "n_contacts")
    return periods.select("vehicle_id", F.date_from_unix_date("first").alias("first_day"), F.date_from_unix_date("last").alias("last_day"),
                          F.col("max_rows").cast("long").alias("max_rows"), "n_assignments", "n_contacts")


def contact_retention_cohorts(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Monthly retention of contacts, by the month in which they first held a vehicle."""
    versions = read_table(spark, base_dir, "vehicle_assignments")
    return build_contact_retention_cohorts(latest_per_key(versions, ["assignment_id"], "updated_at"), as_of)


def assignment_overlap_periods(spark: SparkSession, base_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Periods in which a vehicle has several assignments at once."""
    return build_assignment_overlap_periods(read_table(spark, base_dir, "vehicle_assignments"), as_of)
