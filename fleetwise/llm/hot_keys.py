"""Joins in which a single key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CROWD_SHARE = 100_000


def rows_with(rows: DataFrame, keys: DataFrame, on: list[str], count: str, total: int) -> DataFrame:
    """The rows whose key is listed, with the listed columns; ``count`` says how many rows have the key, out of ``total``.

    Keys with more than one in ``CROWD_SHARE`` of all rows would crowd a task of a join. There are fewer than ``CROWD_SHARE`` of
    these, so they go to every task, and their rows stay where they are. All other keys are joined as usual. A count may
    be too low; it decides only where the rows are joined.
    """
    crowded = total // CROWD_SHARE
    often = F.broadcast(keys.where(F.col(count) > crowded))
    rest = rows.join(often.select(*on), on, "left_anti").join(keys.where(F.col(count) <= crowded), on)
    return rows.join(often, on).unionByName(rest)
