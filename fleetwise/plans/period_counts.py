"""Distinct vehicles over any period, answered from small summaries stored for each day.

A day's summary has, for each fleet group, the number of vehicles and a sketch of which ones they are. Sketches of several days
merge into one that estimates the distinct vehicles on any of them, so a week, a month or a quarter never reads the snapshot again. When
a late delivery changes a day, the summaries of that day alone are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators.latest import latest_per_key
from fleetwise.operators.table_set import TableSet
from fleetwise.plans import rules
from fleetwise.session import delete_at_exit, new_table_path
from fleetwise.sources.tables import read_table

PERIODS = ("week", "month", "quarter")
# 2 ** 14 buckets: a standard error of 0.8 %, in at most 16 KiB for each day and group.
SKETCH_BITS = 14


def build_daily_summaries(snapshot: DataFrame) -> DataFrame:
    """One row per day and fleet group: ``n_vehicles`` and ``vehicles``, a sketch of their ids.

    A vehicle counts once per day, with the status that was delivered last.
    """
    versions = snapshot.select("id", "date", F.struct("loaded_at", "vehicle_status_name").alias("version"))
    group = rules.fleet_group(F.col("version.vehicle_status_name")).alias("fleet_group")
    return latest_per_key(versions, ["id", "date"], "version").select("id", "date", group).groupBy("date", "fleet_group").agg(
        F.count("*").alias("n_vehicles"), F.hll_sketch_agg("id", SKETCH_BITS).alias("vehicles"))


class DailySummaries:
    """Stored summaries, with each day's replaceable by itself."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = TableSet(spark, path)

    def replace(self, summaries: DataFrame, days: list[dt.date] | None = None) -> None:
        """Store the summaries of the given days in place of those there are; without ``days``, of all days."""
        stored = self._tables.read().get("summaries")
        if days is not None:
            summaries = summaries.where(F.col("date").isin(days))
            if stored is not None:
                summaries = stored.where(~F.col("date").isin(days)).unionByName(summaries)
        self._tables.commit({"summaries": summaries})

    def read(self) -> DataFrame:
        return self._tables.read()["summaries"]


def build_period_counts(summaries: DataFrame) -> DataFrame:
    """Vehicles per fleet group in each calendar week, month and quarter, from daily summaries alone.

    ``n_vehicle_days`` adds up the days exactly; ``n_vehicles`` estimates how many different vehicles were in the group on at least one day.
    """
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in PERIODS]))
    return summaries.select("fleet_group", "n_vehicles", "vehicles", starts.alias("in")).groupBy(
        "in.period", "in.period_start", "fleet_group").agg(
        F.sum("n_vehicles").alias("n_vehicle_days"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).cast("double").alias("n_vehicles"))


def fleet_period_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the daily summaries of the snapshot and answer all weeks, months and quarters from them."""
    path = new_table_path(spark, "daily-summaries")
    delete_at_exit(spark, path)
    stored = DailySummaries(spark, path)
    stored.replace(build_daily_summaries(read_table(spark, base_dir, "vehicle_snapshots")))
    return build_period_counts(stored.read())
