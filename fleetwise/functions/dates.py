"""Date helpers with the semantics the fleet rules need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date_literal(value: str | dt.date | None) -> Column:
    """A date literal; ``None`` means the session's current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def to_day(ts: Column) -> Column:
    """Calendar day of a timestamp (without time zone) or date."""
    return ts.cast("date")


def plus_years(day: Column, years: int = 1) -> Column:
    """Add whole years; 29 February maps to 28 February in a common year."""
    return F.add_months(day, 12 * years)


def days_between(end: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``end`` as a long."""
    return F.datediff(end, start).cast("long")


def safe_date(value: Column) -> Column:
    """Cast to a date, NULL where the value cannot be read as one."""
    return value.try_cast("date")
