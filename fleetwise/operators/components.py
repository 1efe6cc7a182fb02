"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.session import store_for_run


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach: columns ``node`` and ``component``; links have columns ``a`` and ``b``.

    Every round hangs the larger neighbours of each node, then the smaller ones, onto its smallest neighbour. The
    number of rounds grows with the logarithm of the longest path. No node's neighbours are ever gathered in one row.
    Nodes without a link to another node do not appear.
    """
    edges, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        edges = store_for_run(edges, "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = small.unionByName(least.withColumnRenamed("least", "b")).distinct()
