"""In which order views can be built, given that a view can only be created after every view it reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators.layers import longest_paths, nodes_on_cycles
from fleetwise.plans.definitions import DEFAULT_PROJECT, build_view_definitions, build_view_lineage
from fleetwise.session import store_for_run
from fleetwise.sources.tables import read_table


def _node(dataset: str, view: str) -> Column:
    """A view's name behind its hash, so that neighbours in a chain are in no particular order."""
    name = F.concat_ws("/", dataset, view)
    return F.concat(F.hex(F.xxhash64(name)), F.lit(" "), name)


def build_view_build_order(definitions: DataFrame, lineage: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    """One row per view with its ``status``, ``build_level`` and ``n_reads``, the different views it reads.

    Views of one level can be built together once all lower levels are there. ``cycle`` marks views that read themselves, directly or
    through others, and ``blocked`` those that read such a view at some distance; neither has a level. References to tables,
    to other projects and to names without a definition don't count.
    """
    views = store_for_run(definitions.select("dataset", "view_name", _node("dataset", "view_name").alias("node")), "views")
    reads = lineage.where(F.col("dep_project") == project).select(
        _node("dataset", "view_name").alias("a"), _node("dep_dataset", "dep_table").alias("b")).distinct()
    edges = store_for_run(reads.join(views.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b"), "view-reads")
    lengths, endless = longest_paths(edges)
    held = store_for_run(endless.withColumn("held", F.lit(True)), "held-views")
    # A cycle lies among views that are held up, so only these are searched.
    core = edges.join(held.select(F.col("node").alias("a")), "a", "left_semi").join(held.select(F.col("node").alias("b")), "b", "left_semi")
    cycles = nodes_on_cycles(core).distinct().withColumn("on_cycle", F.lit(True))
    n_reads = edges.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_reads"))
    status = F.when(F.col("on_cycle"), "cycle").when(F.col("held"), "blocked").otherwise("ordered")
    return (views.join(n_reads, "node", "left").join(lengths, "node", "left").join(held, "node", "left").join(cycles, "node", "left")
            .select("dataset", "view_name", status.alias("status"),
                    F.when(F.col("held").isNull(), F.coalesce("length", F.lit(0))).cast("int").alias("build_level"),
                    F.coalesce("n_reads", F.lit(0)).cast("long").alias("n_reads")))


def view_build_order(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """The order in which the views of the definition folder can be built."""
    definitions = store_for_run(build_view_definitions(read_table(spark, base_dir, "repo_files")), "view-definitions")
    return build_view_build_order(definitions, build_view_lineage(definitions, project), project)
