"""First-occurrence flags without a window over a (possibly hot) entity key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.operators.storage import cut_lineage, spread_by


def first_occurrence_flags(
    rows: DataFrame,
    entity: str,
    order: list[str],
    flag: str,
    null_for_smallest_entity: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Flag, per non-null ``entity``, exactly one row at its least ``order`` value.

    The result has the columns ``entity``, ``order`` and ``flag``, one output
    row per input row: NULL ``entity`` gives a NULL flag, the first row of each
    entity is true and its other rows false. With ``null_for_smallest_entity``
    the first row of the smallest entity gets NULL instead of true.

    Rows tied on (entity, order) are identical in the output except for the
    flag, so the input is first reduced to one row per distinct
    (entity, order) with its multiplicity, and rows are re-expanded at the end.
    The first key of each entity is found with an aggregation (combined map
    side, so one entity holding a large share of rows is no hot spot) and
    joined back on the full (entity, order) key, which spreads evenly. With
    ``partitions`` the rows are spread over that many.
    """
    keys = [entity, *order]
    counted = spread_by(rows, partitions, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # One row per entity; checkpointed because it is read twice (for the
    # smallest entity and for the join back) and is far smaller than ``rows``.
    firsts = (
        counted.where(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
        .select(entity, *[F.col(f"_first.{c}").alias(c) for c in order], F.lit(True).alias("_is_first"))
    )
    firsts = cut_lineage(firsts)
    if null_for_smallest_entity:
        smallest = firsts.agg(F.min(entity).alias(entity)).select(entity, F.lit(True).alias("_smallest"))
        firsts = firsts.join(F.broadcast(smallest), on=entity, how="left")
    else:
        firsts = firsts.withColumn("_smallest", F.lit(False))
    joined = counted.join(firsts, on=keys, how="left")
    expanded = joined.select(*keys, "_is_first", "_smallest", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"))
    is_first = F.coalesce(F.col("_is_first"), F.lit(False)) & (F.col("_i") == 1)
    value = (
        F.when(F.col(entity).isNull(), F.lit(None).cast("boolean"))
        .when(is_first & F.coalesce(F.col("_smallest"), F.lit(False)), F.lit(None).cast("boolean"))
        .otherwise(is_first)
    )
    return expanded.select(*keys, value.alias(flag))
