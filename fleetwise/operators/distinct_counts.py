"""Distinct counts per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """The number of different non-null values of ``value`` per group.

    Repeats go before the shuffle already, and a group is spread over all tasks by its values until the final count.
    """
    return df.select(*keys, value).distinct().groupBy(*keys).agg(F.count(value).alias(out))
