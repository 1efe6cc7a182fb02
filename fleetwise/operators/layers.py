"""Layers and cycles of a large directed graph, in rounds that double the distance covered.

A round knows which nodes lie exactly 1, 2, 4, 8, ... edges apart, so a chain of a million edges takes 20 rounds. Each round is a
join of that table with itself; the driver only sees how many nodes are left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.session import store_for_run


def _twice_as_far(jumps: DataFrame) -> DataFrame:
    further = jumps.select(F.col("a").alias("b"), F.col("b").alias("c"))
    return store_for_run(jumps.join(further, "b").select("a", F.col("c").alias("b")).distinct(), "graph-jumps")


def longest_paths(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The number of edges on the longest path from each node, and the nodes from which a path never has to end.

    ``edges`` has columns ``a`` and ``b``; repeats change nothing. Nodes without an edge of their own are left out: their paths have no
    edge. The first table (``node``, ``length``) holds for nodes that aren't in the second (``node``).
    """
    jumps = store_for_run(edges.select("a", "b").distinct(), "graph-jumps")
    lengths = jumps.select(F.col("a").alias("node"), F.lit(0).alias("length")).distinct()
    reach, before = 1, None
    while True:
        far = jumps.select(F.col("a").alias("node")).distinct()
        n_far = far.count()
        # A path of twice as many edges as there are nodes with long paths comes back to one of them.
        if n_far == 0 or (before is not None and before <= reach // 2):
            return lengths, far
        # Up to now lengths count fewer than ``reach`` edges. Nodes with longer paths go on where a jump takes them.
        beyond = jumps.join(lengths, F.col("b") == F.col("node"), "left").groupBy("a").agg(
            (F.max(F.coalesce("length", F.lit(0))) + reach).alias("longer"))
        lengths = store_for_run(lengths.join(beyond, F.col("node") == F.col("a"), "left").select(
            "node", F.coalesce("longer", "length").alias("length")), "path-lengths")
        jumps, reach, before = _twice_as_far(jumps), reach * 2, n_far


def least_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches through any number of edges, itself included: ``node`` and ``least``."""
    jumps = edges.select("a", "b")
    least = store_for_run(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("least", F.col("node")), "least-nodes")
    while True:
        ahead = jumps.join(least, F.col("b") == F.col("node")).groupBy("a").agg(F.min("least").alias("ahead"))
        joined = least.join(ahead, F.col("node") == F.col("a"), "left")
        found = store_for_run(joined.select("node", F.least("least", "ahead").alias("least"), (
            F.coalesce("ahead", "least") < F.col("least")).alias("changed")), "least-nodes")
        least = found.select("node", "least")
        if found.where("changed").isEmpty():
            return least
        jumps = _twice_as_far(jumps)


def nodes_on_cycles(edges: DataFrame) -> DataFrame:
    """All nodes that reach themselves through one or more edges (``node``).

    Each node is coloured by the smallest node it reaches. Nodes that their colour reaches in turn form a knot with it: either they lie on
    cycles or the colour stands alone. Knots are taken out until no edge is left. Few passes are needed if names are in no
    particular order along the edges.
    """
    edges, found = store_for_run(edges.select("a", "b").distinct(), "cycle-edges"), []
    empty = edges.select(F.col("a").alias("node")).limit(0)
    while not edges.isEmpty():
        colour = least_reachable(edges)
        coloured = (edges.join(colour.select(F.col("node").alias("a"), F.col("least").alias("colour")), "a")
                    .join(colour.select(F.col("node").alias("b"), F.col("least").alias("other")), "b"))
        inner = store_for_run(coloured.where("colour = other").select("a", "b", "colour"), "cycle-colours")
        back = least_reachable(inner.select(F.col("b").alias("a"), F.col("a").alias("b")))
        knots = store_for_run(colour.join(back.withColumnRenamed("least", "back"), "node", "left").where(
            (F.col("back") == F.col("least")) | (F.col("node") == F.col("least"))).select("node"), "cycle-knots")
        # An edge inside a knot closes a cycle.
        closed = inner.join(knots.select(F.col("node").alias("a")), "a", "left_semi").join(
            knots.select(F.col("node").alias("b")), "b", "left_semi")
        found.append(closed.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        edges = store_for_run(edges.join(knots.select(F.col("node").alias("a")), "a", "left_anti").join(
            knots.select(F.col("node").alias("b")), "b", "left_anti").select("a", "b"), "cycle-edges")
    return reduce(DataFrame.unionByName, found, empty)
