"""The vehicle master key: which vehicle ids stand for one physical vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators.components import connected_components
from fleetwise.sources.tables import read_table

# Columns that identify a frame. Equal values in different columns mean nothing.
FRAME_COLUMNS = ["vin", "supplier_serial_number"]


def build_vehicle_identity_groups(snapshot: DataFrame) -> DataFrame:
    """One row per vehicle id with the smallest id of its physical vehicle, the number of its ids and its first and last day.

    Two ids are one vehicle if they ever share a frame number, directly or through other ids. Values of white space only
    identify nothing. Each id is linked to the smallest id with the same frame number, never to all others.
    """
    ids = snapshot.groupBy("id").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    frames = snapshot.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("number")) for c in FRAME_COLUMNS])).alias("frame")).where(
        F.col("frame.number").rlike(r"(?U)\S")).distinct()
    least = frames.groupBy("frame").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(frames.join(least, "frame").select(F.col("id").alias("a"), "b"))
    keyed = ids.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("vehicle_key", F.coalesce("component", "id"))
    vehicles = keyed.groupBy("vehicle_key").agg(
        F.count("*").alias("n_ids"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    return keyed.select("id", "vehicle_key").join(vehicles, "vehicle_key").select("id", "vehicle_key", "n_ids", "first_day", "last_day")


def vehicle_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recognise vehicles that were registered again under another id, so that each counts once."""
    return build_vehicle_identity_groups(read_table(spark, base_dir, "vehicle_snapshots"))
