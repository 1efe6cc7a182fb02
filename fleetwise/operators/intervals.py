"""Date spines and interval-to-day expansion.

A range join of intervals against a calendar (``day BETWEEN start AND end``)
has no equi-join key, so Spark would plan a nested-loop join whose cost grows
with intervals x calendar days. Here each interval is exploded into its days
with ``sequence`` (cost follows the output size) and then equi-joined to the
calendar, which keeps the calendar's own gaps and repeats meaningful.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Round-robin ``df`` over ``partitions``, or else the session's shuffle parallelism.

    The count is explicit so that adaptive execution keeps the partitions even
    when the table is small; round robin lets no key concentrate rows.
    """
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def date_spine(bounds: DataFrame, key: str, start: str, end: str, day: str = "date",
               partitions: int | None = None) -> DataFrame:
    """One row per ``key`` and each day from ``start`` through ``end``.

    ``bounds`` holds one row per key; no rows come out when start is NULL or
    after end. The bounds table is small and its output large, so it is spread
    round robin over ``partitions`` (default: the session's shuffle parallelism) before exploding.
    """
    return _spread(bounds.where(F.col(start) <= F.col(end)), partitions).select(
        F.col(key), F.explode(F.sequence(F.col(start), F.col(end))).alias(day)
    )


def expand_to_calendar(
    intervals: DataFrame,
    start: str,
    end: str,
    calendar: DataFrame,
    calendar_day: str,
    keep: list[str],
    day: str = "date",
    partitions: int | None = None,
) -> DataFrame:
    """Join each interval to every calendar row whose day lies in [start, end].

    Repeated calendar days give repeated rows and days missing from the
    calendar give none, exactly as an inner range join would. Bounds are first
    clamped to the calendar's own range so that far-future end dates never
    explode into days the calendar cannot match.
    """
    cal_days = calendar.select(F.col(calendar_day).alias(day)).where(F.col(day).isNotNull())
    lo, hi = cal_days.agg(F.min(day), F.max(day)).first()
    if lo is None:
        return intervals.select(*[F.col(c) for c in keep], F.lit(None).cast("date").alias(day)).limit(0)
    s = F.greatest(F.col(start), F.lit(lo))
    e = F.least(F.col(end), F.lit(hi))
    # Intervals are few and their days many: spread the intervals evenly over
    # tasks (round robin, so no key can concentrate them) before exploding.
    # A partition count is given so that adaptive execution does not coalesce
    # the small interval table back into one task.
    spread = _spread(intervals.where(s <= e), partitions)
    exploded = spread.select(*[F.col(c) for c in keep], F.explode(F.sequence(s, e)).alias(day))
    return exploded.join(cal_days, on=day, how="inner").select(*keep, day)
