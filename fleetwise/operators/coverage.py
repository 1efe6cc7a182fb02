"""What a set of intervals covers, found from the ends of the intervals alone.

Bounds are whole numbers and both belong to the interval (days or months counted from some start). The cost follows the number of
different starts and ends, never the length of the intervals. Rows with equal keys and starts are combined before they are
moved, so a key has at most as many rows as there are days, however many intervals it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def disjoint_pieces(intervals: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Intervals (``keys``, ``start``, ``end``) that cover the same numbers for each key as the given ones, each number once."""
    longest = intervals.where(F.col(start) <= F.col(end)).groupBy(*keys, start).agg(F.max(end).alias(end))
    before = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    covered = longest.withColumn("_covered", F.max(end).over(before))
    return covered.withColumn(start, F.greatest(F.col(start), F.col("_covered") + 1)).where(F.col(start) <= F.col(end)).drop("_covered")


def coverage_steps(intervals: DataFrame, keys: list[str], start: str, end: str, at: str = "at", n: str = "n") -> DataFrame:
    """How many intervals of each key cover the numbers from ``at`` up to the next row's: ``keys``, ``at`` and ``n``."""
    ends = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
                             F.struct((F.col(end) + 1).alias("at"), F.lit(-1).alias("change"))))
    changes = intervals.where(F.col(start) <= F.col(end)).select(*keys, ends.alias("_step")).groupBy(
        *keys, F.col("_step.at").alias(at)).agg(F.sum("_step.change").alias("_change"))
    so_far = Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(*keys, at, F.sum("_change").over(so_far).alias(n))


def longest_runs(intervals: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Intervals that touch or follow each other without a gap, joined: one row per ``keys`` and longest run of numbers."""
    longest = intervals.where(F.col(start) <= F.col(end)).groupBy(*keys, start).agg(F.max(end).alias(end))
    by_start = Window.partitionBy(*keys).orderBy(start)
    covered = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = longest.withColumn("_begins", covered.isNull() | (F.col(start) > covered + 1))
    return begins.withColumn("_run", F.count_if("_begins").over(by_start)).groupBy(*keys, "_run").agg(
        F.min(start).alias(start), F.max(end).alias(end)).drop("_run")
