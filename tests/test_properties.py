"""Properties of the fleet jobs over the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetwise.plans import fact, history
from fleetwise.plans.fact import build_fleet_daily_fact
from fleetwise.plans.rules import rules_from_table
from fleetwise.sources.tables import read_table
from tests.conftest import sf_dir, spark_rows


def test_history_has_one_row_per_vehicle_day(spark):
    df = history.operator_history(spark, sf_dir("odd"))
    assert df.count() == df.select("vehicle_id", "date").distinct().count()
    assert df.where(F.col("historical_operator_count") < 1).count() == 0


def test_numerators_imply_denominators(spark):
    df = fact.fleet_daily_fact(spark, sf_dir("odd"))
    assert df.where(F.col("customer_uptime_numerator") & ~F.col("customer_uptime_denominator")).count() == 0
    assert df.where(F.col("true_uptime_numerator") & ~F.col("true_uptime_denominator")).count() == 0
    # Only is_vehicles_moved_b2b may be NULL among the flags.
    for flag in ["customer_uptime_numerator", "true_uptime_denominator", "is_new_vehicle", "is_live",
                 "is_current_fleet", "is_in_investigation", "is_archived"]:
        assert df.where(F.col(flag).isNull()).count() == 0, flag


def test_unique_dimension_keys_keep_one_fact_row_per_kept_snapshot_row(spark):
    base = sf_dir("odd")
    locations = read_table(spark, base, "depot_locations").dropDuplicates(["group_id"])
    segments = read_table(spark, base, "customer_segments").withColumn("k", F.lower("customer")) \
        .dropDuplicates(["k", "country"]).drop("k")
    hist = history.operator_history(spark, base)
    rules = rules_from_table(read_table(spark, base, "rule_values"))
    df = build_fleet_daily_fact(read_table(spark, base, "vehicle_snapshots"), hist, locations, segments, rules)
    assert df.count() == fact.snapshot_name_filter(spark, base).count()


def test_repartitioned_inputs_give_the_same_fact(spark):
    base = sf_dir("sf0.001")
    hist = history.operator_history(spark, base)
    rules = rules_from_table(read_table(spark, base, "rule_values"))
    args = (hist, read_table(spark, base, "depot_locations"), read_table(spark, base, "customer_segments"), rules)
    snapshot = read_table(spark, base, "vehicle_snapshots")
    one = build_fleet_daily_fact(snapshot, *args)
    other = build_fleet_daily_fact(snapshot.repartition(7, "name"), *args)
    assert spark_rows(one) == spark_rows(other)
