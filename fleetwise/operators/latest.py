"""Keep the latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``.

    Implemented as ``max(struct(version, other columns))`` per key, a plain
    aggregation that Spark combines map side, so a hot key never gathers all
    its versions in one task. Ties on the version are broken by the remaining
    column values, which makes the choice repeatable across runs and retries.
    Exact repeated rows collapse to one.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(F.col(version), *[F.col(c) for c in others]).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*keys, "_latest.*")
        .select(*df.columns)
    )
