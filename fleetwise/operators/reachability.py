"""Transitive reachability over an edge table, by iterative distributed joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.operators.storage import cut_lineage


def reachable_nodes(edges: DataFrame, src: list[str], dst: list[str], depth: str = "min_depth") -> DataFrame:
    """All (source, node) pairs connected by one or more edges, with the fewest edges.

    ``edges`` has source columns ``src`` and target columns ``dst`` (same arity); a target equal to a source continues
    along that source's edges. Each round doubles the distance covered: a shortest path of up to twice the
    distance so far is one of exactly that distance and a known rest. So the number of rounds grows with the logarithm of
    the longest path, and cycles end. The driver only tests whether any path is as long as the distance covered.
    """
    if len(src) != len(dst):
        raise ValueError("source and target key lists must have the same length")
    # Rounds are materialized, so that no plan carries the lineage of earlier ones.
    rounds = [cut_lineage(edges.select(*src, *dst).distinct().withColumn(depth, F.lit(1)))]
    distance = 1
    while True:
        # Only the last round can hold paths of the whole distance.
        farthest = rounds[-1].where(F.col(depth) == distance)
        if farthest.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        reached = reduce(DataFrame.unionByName, rounds)
        rest = reached.select(*[F.col(s).alias(f"_from_{i}") for i, s in enumerate(src)],
                              *[F.col(d).alias(f"_to_{i}") for i, d in enumerate(dst)], F.col(depth).alias("_more"))
        meets = reduce(lambda a, b: a & b, [F.col(d) == F.col(f"_from_{i}") for i, d in enumerate(dst)])
        longer = farthest.join(rest, meets).groupBy(*src, *[F.col(f"_to_{i}").alias(d) for i, d in enumerate(dst)]).agg(
            (F.min("_more") + distance).alias(depth))
        rounds.append(cut_lineage(longer.join(reached, src + dst, "left_anti").select(*src, *dst, depth)))
        distance *= 2
