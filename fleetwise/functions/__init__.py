"""Column-level helpers built only from Spark's built-in expressions."""

from fleetwise.functions.dates import days_between, plus_years, safe_date, to_day
from fleetwise.functions.text import blank_to_null, split_part_or_null, starts_with

__all__ = [
    "blank_to_null",
    "days_between",
    "plus_years",
    "safe_date",
    "split_part_or_null",
    "starts_with",
    "to_day",
]
