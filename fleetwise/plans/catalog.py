"""Catalog synchronization reports for a folder of view definitions.

A synchronization mirrors the definition folder into the warehouse: it creates
missing datasets, creates or updates every view, drops views that lost their
file, grants each view read access to the datasets it reads, and drops
datasets that lost their folder. These jobs compute each of those decisions
from tables -- the folder listing and inventories of the deployed catalog --
and return them as DataFrames. They report only: nothing is created, changed
or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators.reachability import reachable_nodes
from fleetwise.plans.definitions import (
    DEFAULT_PROJECT,
    build_managed_datasets,
    build_view_definitions,
    build_view_lineage,
)
from fleetwise.sources.tables import read_table


def _objects_of(catalog_objects: DataFrame, project: str) -> DataFrame:
    return catalog_objects.where(F.col("project") == F.lit(project)).select(
        "dataset", F.col("object_name").alias("view_name"), "object_type"
    ).distinct()


def build_view_upsert_plan(definitions: DataFrame, catalog_objects: DataFrame,
                           project: str = DEFAULT_PROJECT) -> DataFrame:
    """``create_view`` when the name is free in the catalog, else ``update_view``."""
    existing = _objects_of(catalog_objects, project).withColumnRenamed("object_type", "existing_type")
    return definitions.select("dataset", "view_name").join(existing, ["dataset", "view_name"], "left").select(
        "dataset",
        "view_name",
        F.when(F.col("existing_type").isNull(), F.lit("create_view")).otherwise(F.lit("update_view")).alias("action"),
        "existing_type",
    )


def build_view_drift(definitions: DataFrame, managed: DataFrame, catalog_objects: DataFrame,
                     project: str = DEFAULT_PROJECT) -> DataFrame:
    """Deployed views without a definition (``drop_view``) and definitions without a view (``missing_view``)."""
    views = _objects_of(catalog_objects, project).where(F.col("object_type") == F.lit("VIEW")).select(
        "dataset", "view_name"
    )
    desired = definitions.select("dataset", "view_name")
    drops = (
        views.join(managed, "dataset", "left_semi")
        .join(desired, ["dataset", "view_name"], "left_anti")
        .withColumn("action", F.lit("drop_view"))
    )
    missing = desired.join(views, ["dataset", "view_name"], "left_anti").withColumn("action", F.lit("missing_view"))
    return drops.unionByName(missing)


def build_dataset_drift(managed: DataFrame, catalog_datasets: DataFrame, catalog_objects: DataFrame,
                        project: str = DEFAULT_PROJECT) -> DataFrame:
    """``create_dataset``, ``keep`` or ``drop_dataset`` per dataset, with the objects a drop removes."""
    deployed = catalog_datasets.where(F.col("project") == F.lit(project)).select("dataset").distinct()
    counts = (
        catalog_objects.where(F.col("project") == F.lit(project))
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("n_objects"))
    )
    both = managed.withColumn("_m", F.lit(True)).join(deployed.withColumn("_d", F.lit(True)), "dataset", "full_outer")
    action = (
        F.when(F.col("_m") & F.col("_d"), F.lit("keep"))
        .when(F.col("_m"), F.lit("create_dataset"))
        .otherwise(F.lit("drop_dataset"))
    )
    return both.join(counts, "dataset", "left").select(
        "dataset", action.alias("action"), F.coalesce("n_objects", F.lit(0).cast("long")).alias("n_objects")
    )


def build_missing_view_grants(lineage: DataFrame, dataset_access: DataFrame,
                              project: str = DEFAULT_PROJECT) -> DataFrame:
    """Distinct (source dataset, view) pairs lacking the authorized-view access entry."""
    needed = lineage.select(
        "dep_project", "dep_dataset", F.lit(project).alias("project"), "dataset", "view_name"
    ).distinct()
    granted = dataset_access.where(F.col("entity_type") == F.lit("view")).select(
        F.col("project").alias("dep_project"),
        F.col("dataset").alias("dep_dataset"),
        F.col("view_project").alias("project"),
        F.col("view_dataset").alias("dataset"),
        F.col("view_name"),
    )
    return needed.join(granted, ["dep_project", "dep_dataset", "project", "dataset", "view_name"], "left_anti")


def build_view_sync_change_set(managed: DataFrame, definitions: DataFrame, lineage: DataFrame,
                               catalog_objects: DataFrame, catalog_datasets: DataFrame,
                               dataset_access: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Every effect of one synchronization run, by ordered step (1 to 5)."""
    datasets = build_dataset_drift(managed, catalog_datasets, catalog_objects, project)
    upserts = build_view_upsert_plan(definitions, catalog_objects, project)
    drift = build_view_drift(definitions, managed, catalog_objects, project)
    grants = build_missing_view_grants(lineage, dataset_access, project)
    grantable = upserts.where(
        F.col("existing_type").isNull() | (F.col("existing_type") == F.lit("VIEW"))
    ).select("dataset", "view_name")
    null_s = F.lit(None).cast("string")

    def part(df: DataFrame, step: int, action, view_name, target) -> DataFrame:
        return df.select(
            F.lit(step).cast("int").alias("step"), action.alias("action"), F.col("dataset"),
            view_name.alias("view_name"), target.alias("target"),
        )

    return (
        part(datasets.where(F.col("action") == "create_dataset"), 1, F.col("action"), null_s, null_s)
        .unionByName(part(upserts, 2, F.col("action"), F.col("view_name"), null_s))
        .unionByName(part(drift.where(F.col("action") == "drop_view"), 3, F.col("action"), F.col("view_name"), null_s))
        .unionByName(part(
            grants.join(grantable, ["dataset", "view_name"], "left_semi"), 4, F.lit("grant"), F.col("view_name"),
            F.concat(F.col("dep_project"), F.lit("."), F.col("dep_dataset")),
        ))
        .unionByName(part(datasets.where(F.col("action") == "drop_dataset"), 5, F.col("action"), null_s, null_s))
    )


def build_transitive_view_lineage(lineage: DataFrame, definitions: DataFrame,
                                  project: str = DEFAULT_PROJECT) -> DataFrame:
    """Every node each view reaches through one or more references, with the fewest edges."""
    edges = lineage.select(
        F.lit(project).alias("src_project"), F.col("dataset").alias("src_dataset"),
        F.col("view_name").alias("src_view"), "dep_project", "dep_dataset", "dep_table",
    )
    reached = reachable_nodes(
        edges, ["src_project", "src_dataset", "src_view"], ["dep_project", "dep_dataset", "dep_table"]
    )
    views = definitions.select(
        F.lit(project).alias("dep_project"), F.col("dataset").alias("dep_dataset"),
        F.col("view_name").alias("dep_table"), F.lit(True).alias("is_view"),
    )
    return reached.join(views, ["dep_project", "dep_dataset", "dep_table"], "left").select(
        F.col("src_dataset").alias("dataset"), F.col("src_view").alias("view_name"),
        "dep_project", "dep_dataset", "dep_table",
        F.col("min_depth").cast("int").alias("min_depth"),
        F.coalesce("is_view", F.lit(False)).alias("is_view"),
    )


def build_source_table_fanout(lineage: DataFrame) -> DataFrame:
    """How many views, datasets and references read each table directly."""
    return lineage.groupBy("dep_project", "dep_dataset", "dep_table").agg(
        F.count_distinct("dataset", "view_name").alias("n_views"),
        F.count_distinct("dataset").alias("n_datasets"),
        F.count(F.lit(1)).alias("n_refs"),
    )


def build_dangling_view_references(lineage: DataFrame, definitions: DataFrame, catalog_objects: DataFrame,
                                   project: str = DEFAULT_PROJECT) -> DataFrame:
    """References to objects that neither exist in the catalog nor are defined."""
    keys = ["dep_project", "dep_dataset", "dep_table"]
    catalog = catalog_objects.select(
        F.col("project").alias("dep_project"), F.col("dataset").alias("dep_dataset"),
        F.col("object_name").alias("dep_table"),
    )
    defined = definitions.select(
        F.lit(project).alias("dep_project"), F.col("dataset").alias("dep_dataset"),
        F.col("view_name").alias("dep_table"),
    )
    return (
        lineage.join(catalog, keys, "left_anti")
        .join(defined, keys, "left_anti")
        .select("dataset", "view_name", "position", *keys)
    )


# Table-level jobs ----------------------------------------------------------------------------


class CatalogInputs:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base_dir = spark, base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def files(self) -> DataFrame:
        return self.table("repo_files")

    @property
    def definitions(self) -> DataFrame:
        return build_view_definitions(self.files)

    @property
    def managed(self) -> DataFrame:
        return build_managed_datasets(self.files)

    def lineage(self, project: str) -> DataFrame:
        return build_view_lineage(self.definitions, project)


def view_upsert_plan(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Whether a synchronization creates or updates each desired view."""
    c = CatalogInputs(spark, base_dir)
    return build_view_upsert_plan(c.definitions, c.table("catalog_objects"), project)


def view_drift(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Views without definitions and definitions without views, in managed datasets."""
    c = CatalogInputs(spark, base_dir)
    return build_view_drift(c.definitions, c.managed, c.table("catalog_objects"), project)


def dataset_drift(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Datasets a synchronization creates, keeps or drops, with the objects a drop removes."""
    c = CatalogInputs(spark, base_dir)
    return build_dataset_drift(c.managed, c.table("catalog_datasets"), c.table("catalog_objects"), project)


def missing_view_grants(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """(Source dataset, view) pairs lacking an authorized-view access entry."""
    c = CatalogInputs(spark, base_dir)
    return build_missing_view_grants(c.lineage(project), c.table("dataset_access"), project)


def view_sync_change_set(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """All effects of one synchronization run, by ordered step; reports only."""
    c = CatalogInputs(spark, base_dir)
    return build_view_sync_change_set(
        c.managed, c.definitions, c.lineage(project), c.table("catalog_objects"),
        c.table("catalog_datasets"), c.table("dataset_access"), project,
    )


def transitive_view_lineage(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """All upstream tables and views of each view, through any number of views."""
    c = CatalogInputs(spark, base_dir)
    return build_transitive_view_lineage(c.lineage(project), c.definitions, project)


def source_table_fanout(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Views, datasets and references reading each table directly."""
    return build_source_table_fanout(CatalogInputs(spark, base_dir).lineage(project))


def dangling_view_references(spark: SparkSession, base_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """References in view SQL to objects that neither exist nor are defined."""
    c = CatalogInputs(spark, base_dir)
    return build_dangling_view_references(c.lineage(project), c.definitions, c.table("catalog_objects"), project)
