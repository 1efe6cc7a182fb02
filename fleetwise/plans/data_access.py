"""Who can read which tables through authorized views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators.reachability import reachable_nodes
from fleetwise.plans.catalog import CatalogInputs
from fleetwise.plans.definitions import DEFAULT_PROJECT

DEPENDENCY = ["dep_project", "dep_dataset", "dep_table"]


def build_indirect_data_access(lineage: DataFrame, dataset_access: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Tables and views that a reader reaches only through views, with the fewest views passed (``n_views``).

    A view hands on what it reads if the dataset read has an access entry for the view. Readers see everything in the datasets
    that name them. Paths are followed once per view, however many readers it has.
    """
    granted = dataset_access.where("entity_type = 'view'").select(
        F.col("project").alias("dep_project"), F.col("dataset").alias("dep_dataset"), F.col("view_project").alias("from_project"),
        F.col("view_dataset").alias("from_dataset"), F.col("view_name").alias("from_view"))
    reads = lineage.select(F.lit(project).alias("from_project"), F.col("dataset").alias("from_dataset"),
                           F.col("view_name").alias("from_view"), *DEPENDENCY).distinct()
    handed_on = reads.join(granted, [c for c in reads.columns if c != "dep_table"], "left_semi")
    reached = reachable_nodes(handed_on, ["from_project", "from_dataset", "from_view"], DEPENDENCY, "n_views")
    by_dataset = reached.groupBy("from_project", "from_dataset", *DEPENDENCY).agg(F.min("n_views").alias("n_views"))

    reader = F.when(F.col("entity_type") == "specialGroup", F.concat_ws(":", "project", "entity_id")).otherwise(F.col("entity_id"))
    readers = dataset_access.where("entity_type <> 'view' AND entity_id IS NOT NULL").select(
        "entity_type", reader.alias("reader"), F.col("project").alias("from_project"), F.col("dataset").alias("from_dataset")).distinct()
    own = readers.withColumnsRenamed({"from_project": "dep_project", "from_dataset": "dep_dataset"})
    return (readers.join(by_dataset, ["from_project", "from_dataset"])
            .groupBy("entity_type", "reader", *DEPENDENCY).agg(F.min("n_views").cast("int").alias("n_views"))
            .join(own, own.columns, "left_anti").select("entity_type", "reader", *DEPENDENCY, "n_views"))


def indirect_data_access(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Readers who see tables through chains of authorized views without access to the tables' own dataset."""
    c = CatalogInputs(spark, base_dir)
    return build_indirect_data_access(c.lineage(project), c.table("dataset_access"), project)
